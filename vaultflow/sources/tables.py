"""Access to the raw input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultflow.session import path_exists
from vaultflow.sources.schemas import INPUT_SCHEMAS

# without these there is nothing to index; a folder that lacks one is the wrong folder
REQUIRED = frozenset({"raw_logs", "blocks", "heads", "traces"})


class InputTables:
    """Reads ``<base>/<name>.parquet`` with the table's explicit schema.

    Logs, blocks, heads and traces must be there: reading an absent one fails.
    Any other table that is absent reads as an empty DataFrame with its schema,
    so that jobs depending on optional inputs (for example vault reads that
    were never taken) still run and simply find no rows.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        if name not in REQUIRED and not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
