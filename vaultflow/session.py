"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import atexit
import contextlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and turns joins whose
# measured side is small into broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}
# Java never compiles a method of more bytecode than this, so a generated one runs
# many times slower; Spark then generates several small ones instead.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def bound_methods(spark: SparkSession, size: str = "8000") -> None:
    """Keep generated code compilable, unless the session was started with a limit of its own."""
    if not spark.sparkContext.getConf().contains(METHOD_LIMIT):
        spark.conf.set(METHOD_LIMIT, size)


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "8m") -> None:
    """Hand rows to Python functions in batches of a few MB, unless the session was started with a size of its own.

    Spark otherwise counts rows only, and ten thousand long texts can fill a worker's memory.
    """
    if not spark.sparkContext.getConf().contains(BATCH_BYTES):
        spark.conf.set(BATCH_BYTES, size)


def build_session(master: str | None = None, app_name: str = "vaultflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streams keep their progress there and batch jobs write their tables
    below it. The setting must name storage every executor can reach. Only
    a local master, whose executors share the driver's disk, may leave it
    unset: a fresh temporary folder is then set for the session.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="vaultflow-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs "
            "that write tables or keep stream progress")
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on the file system that Spark would read it from."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0][0].strip() if rows else None


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file by renaming a finished one over it, so readers see the old or the new text."""
    context = spark.sparkContext
    hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
    target, fresh = hadoop.Path(path), hadoop.Path(f"{path}-{uuid.uuid4().hex}")
    files = hadoop.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    out = target.getFileSystem(conf).create(fresh, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = context._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files.rename(fresh, target, options)


class WorkFolder:
    """Intermediate tables of one job, below the shared checkpoint folder.

    ``keep`` writes a DataFrame once as Parquet and returns the reread table,
    which cuts lineage, gives the optimizer true sizes and survives lost
    executors. ``drop`` removes a table that later steps no longer need;
    whatever is left goes when the driver's Python process ends.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{checkpoint_dir(spark)}/vaultflow/work/{job}-{uuid.uuid4().hex}"
        atexit.register(self._close)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        self._delete(f"{self.path}/{name}")

    def _delete(self, path: str) -> None:
        context = self.spark.sparkContext
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)

    def _close(self) -> None:
        if self.spark.sparkContext._jsc is not None:
            with contextlib.suppress(Exception):  # the JVM may be gone at exit
                self._delete(self.path)
