"""Top-k rows per group without sorting a hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    salt_on: str, salts: int = DEFAULT_SALTS, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by ``order``).

    Level 1 keeps the top k of each (group, salt) slice, where the salt is a
    hash of ``salt_on``; level 2 ranks the at most ``k × salts`` survivors of
    each group. Both levels plan as window group limits, so a group with
    millions of members is cut down inside many tasks first.
    """
    salted = df.withColumn("__salt", F.pmod(F.hash(F.col(salt_on)), F.lit(salts)))
    inner = Window.partitionBy(*keys, "__salt").orderBy(*order)
    survivors = (salted.withColumn("__r", F.row_number().over(inner))
                 .filter(F.col("__r") <= k).drop("__r", "__salt"))
    outer = Window.partitionBy(*keys).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(outer).cast("int"))
            .filter(F.col(rank_col) <= k))
