"""Ordered scans within a group, split by range so hot groups parallelise.

Every as-of question the jobs ask ("the first later settlement", "the last
earlier rate change", "the highest earlier price") is a running aggregate
over rows of one group (a vault, a vault and owner, ...) in chain order. A
plain window partitioned by the group puts a whole group in one task, and
one vault can hold a large share of all logs. ``ordered_scan`` therefore
works in two levels:

1. rows are windowed within (group, bucket), where the bucket is a coarse,
   order-preserving range such as ``block_number // 4096``; this shuffle
   spreads a hot group over many tasks;
2. one summary row per (group, bucket) carries the bucket's aggregate; a
   window over these few rows gives each bucket the aggregate of all
   buckets before it, which is joined back and combined.

Supported aggregates: ``last`` (last non-null value), ``max`` and ``sum``.
With ``descending=True`` the scan runs backwards, which turns "last earlier"
into "first later" without frames ending at unbounded following (those are
recomputed per row).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width in blocks for chain-ordered scans (about 17 minutes of
# 250 ms blocks). Wider buckets mean fewer summary rows, narrower ones smaller
# window partitions for a hot group.
BLOCK_BUCKET = 4096


@dataclass(frozen=True)
class Scan:
    out: str                 # output column
    value: Column            # non-null on rows that contribute
    how: str = "last"        # last | max | sum
    inclusive: bool = False  # include the current row


def block_bucket(width: int = BLOCK_BUCKET) -> Column:
    return F.floor(F.col("block_number") / F.lit(width)).cast("bigint")


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan],
                 bucket: Column, descending: bool = False) -> DataFrame:
    """Add one column per ``Scan``: the running aggregate in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a group. Rows
    with a null key form their own group; callers that need null keys to
    match nothing filter them first.
    """
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    tmp = [f"__v{i}" for i in range(len(scans))]
    base = df.withColumn("__bk", bucket)
    for name, scan in zip(tmp, scans):
        base = base.withColumn(name, scan.value)

    inner = Window.partitionBy(*keys, "__bk").orderBy(*sort)
    l1_cols = []
    for name, scan in zip(tmp, scans):
        frame = inner.rowsBetween(Window.unboundedPreceding, 0 if scan.inclusive else -1)
        l1_cols.append(_running(scan.how, F.col(name), frame).alias(f"{name}_in"))
    level1 = base.select("*", *l1_cols)

    # One row per (group, bucket) with the bucket's own aggregate.
    order_struct = [F.col(c) for c in order]
    summaries = []
    for name, scan in zip(tmp, scans):
        if scan.how == "last":
            tagged = F.when(F.col(name).isNotNull(), F.struct(*order_struct, F.col(name).alias("v")))
            agg = (F.min(tagged) if descending else F.max(tagged)).getField("v")
        elif scan.how == "max":
            agg = F.max(name)
        else:
            agg = F.sum(name)
        summaries.append(agg.alias(f"{name}_bucket"))
    summary = level1.groupBy(*keys, "__bk").agg(*summaries)
    outer = (Window.partitionBy(*keys).orderBy(F.col("__bk").desc() if descending else F.col("__bk").asc())
             .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*keys, "__bk", *[
        _running(scan.how, F.col(f"{name}_bucket"), outer).alias(f"{name}_carry")
        for name, scan in zip(tmp, scans)])

    joined = level1.join(carry, [*keys, "__bk"], "left")
    results = []
    for name, scan in zip(tmp, scans):
        inside, before = F.col(f"{name}_in"), F.col(f"{name}_carry")
        if scan.how == "last":
            combined = F.coalesce(inside, before)
        elif scan.how == "max":
            combined = F.greatest(inside, before)
        else:
            combined = F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0))
        results.append(combined.alias(scan.out))
    drop = {"__bk", *tmp, *[f"{n}_in" for n in tmp], *[f"{n}_carry" for n in tmp]}
    keep = [c for c in joined.columns if c not in drop]
    return joined.select(*keep, *results)


def _running(how: str, col: Column, frame) -> Column:
    if how == "last":
        return F.last(col, ignorenulls=True).over(frame)
    if how == "max":
        return F.max(col).over(frame)
    if how == "sum":
        return F.sum(col).over(frame)
    raise ValueError(f"unknown scan aggregate {how!r}")
