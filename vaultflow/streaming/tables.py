"""Writing and reading the streams' output tables."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultflow.session import checkpoint_dir, read_text, replace_text

PARTITION_COLUMNS = ("chain_id", "vault_address")
MOST_VERSIONS = 40


def stream_root(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder of one stream job over given inputs, under the shared checkpoint dir.

    The same job over the same inputs always maps to the same folder, so a
    restarted run resumes from its checkpoint instead of starting over.
    """
    return _root(spark, f"streams/{job}", inputs)


def published_root(spark: SparkSession, *inputs: str) -> str:
    """Stable folder of the tables published by the full refresh over given inputs."""
    return _root(spark, "tables", inputs)


def _root(spark: SparkSession, name: str, inputs: tuple[str, ...]) -> str:
    tag = hashlib.sha1("|".join(os.path.abspath(i) if "://" not in i else i
                                for i in inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/vaultflow/{name}-{tag}"


def overwrite_partitions(df: DataFrame, path: str, partition_by=PARTITION_COLUMNS) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_vaults(rows: DataFrame, vaults: DataFrame, path: str) -> None:
    """Replace all stored rows of the given vaults by ``rows``; other vaults stay as they are.

    The rows are written as a new version of these vaults, in few files however many
    vaults there are. Every vault also gets a row without a value in ``stored``: the last
    version that has one holds all rows of the vault, also if there are none. Readers
    follow the file ``VERSIONS``, which is replaced when the new version is complete.
    """
    spark, versions = rows.sparkSession, _versions(rows.sparkSession, path)
    new = (rows.join(vaults, list(PARTITION_COLUMNS), "left_semi").withColumn("stored", F.lit(True))
           .unionByName(vaults.select(*PARTITION_COLUMNS).distinct(), allowMissingColumns=True))
    number = int(versions[-1][1:9]) + 1 if versions else 0
    if len(versions) >= MOST_VERSIONS:  # one version of all vaults takes their place
        others = _current(spark, path, versions).join(vaults, list(PARTITION_COLUMNS), "left_anti")
        new, versions = new.unionByName(others.select(*new.columns)), []
    version = f"v{number:08d}-{uuid.uuid4().hex[:8]}"
    new.write.mode("errorifexists").parquet(f"{path}/version={version}")
    replace_text(spark, f"{path}/VERSIONS", "\n".join([*versions, version]))


def _versions(spark: SparkSession, path: str) -> list[str]:
    return (read_text(spark, f"{path}/VERSIONS") or "").split()


def _current(spark: SparkSession, path: str, versions: list[str]) -> DataFrame:
    """The rows of each vault's last version, with those that only name the vault."""
    df = spark.read.option("basePath", path).parquet(*[f"{path}/version={v}" for v in versions])
    if len(versions) == 1:
        return df
    last = df.filter("stored IS NULL").groupBy(*PARTITION_COLUMNS).agg(F.max("version").alias("version"))
    return df.join(last, [*PARTITION_COLUMNS, "version"], "left_semi")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table of ``replace_vaults`` with the given column order and types."""
    versions = _versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    df = _current(spark, path, versions).filter("stored")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
