"""Gains of withdrawals, matched with the deposits their shares came from, first in, first out.

An owner's deposits in a vault lie one after the other on a line of shares: each
covers the shares from the sum of earlier deposits up to its own end. Withdrawals
take the line from its start. Where the next one begins follows from running sums:
with W the shares withdrawn and D those deposited so far, a withdrawal ends at
W + min(0, the least D - W at any withdrawal so far), because what earlier deposits
couldn't cover is never made up for. The starts of both kinds cut the line into
pieces that belong to one deposit and one withdrawal each; the last start of either
kind before a piece tells which. So nobody's history is walked through row by row,
and no deposit is compared with all withdrawals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.operators.asof import Scan, block_bucket, ordered_scan
from vaultflow.session import WorkFolder
from vaultflow.sources.schemas import AMOUNT

OWNER = ["chain_id", "vault_address", "owner_address"]
POS = ["block_number", "log_index"]
RANGE_ROWS = 20_000  # starts on one owner's line from which on it is cut into ranges
RANGES = 512

GAIN_COLUMNS = (*OWNER, "withdraw_block_number", "withdraw_log_index", "deposit_block_number", "deposit_log_index",
                "withdrawn_at", "deposited_at", "shares", "cost", "proceeds", "gain")


def share_line(returns: DataFrame) -> DataFrame:
    """Every return with its place ``start`` to ``end`` on its owner's line of shares.

    For withdrawals that is the covered part; the rest is in ``uncovered``.
    """
    zero = F.lit(0).cast(AMOUNT)
    paid_in = F.col("return_type") == "deposit"
    sums = ordered_scan(returns, OWNER, POS, [Scan("deposited", F.when(paid_in, F.col("shares")), "sum"),
                                              Scan("withdrawn", F.when(~paid_in, F.col("shares")), "sum", inclusive=True)], block_bucket())
    sums = sums.withColumn("deposited", F.col("deposited").cast(AMOUNT)).withColumn("withdrawn", F.col("withdrawn").cast(AMOUNT))
    missing = F.when(~paid_in, F.greatest(F.col("withdrawn") - F.col("deposited"), zero).cast(AMOUNT))
    short = ordered_scan(sums, OWNER, POS, [Scan("short_before", missing, "max"), Scan("short", missing, "max", inclusive=True)], block_bucket())
    end = F.when(paid_in, F.col("deposited") + F.col("shares")).otherwise(F.col("withdrawn") - F.col("short"))
    start = F.when(paid_in, F.col("deposited")).otherwise(F.col("withdrawn") - F.col("shares") - F.coalesce("short_before", zero))
    return (short.withColumn("start", start.cast(AMOUNT)).withColumn("end", end.cast(AMOUNT))
            .withColumn("uncovered", F.when(~paid_in, F.col("short") - F.coalesce("short_before", zero)).otherwise(zero).cast(AMOUNT))
            .drop("deposited", "withdrawn", "short", "short_before"))


def _line_range(points: DataFrame) -> tuple[DataFrame, Column]:
    """Points with the number of the range that they lie in; a short line is one range.

    Lines with very many starts are cut at quantiles, so their ranges have about as
    many starts each, however uneven the amounts are.
    """
    long = points.groupBy(*OWNER).agg(F.count("*").alias("n")).filter(F.col("n") > RANGE_ROWS).select(*OWNER)
    cuts = [k / RANGES for k in range(1, RANGES)]
    borders = points.join(long, OWNER, "left_semi").groupBy(*OWNER).agg(
        F.percentile_approx(F.col("start").cast("double"), cuts, 10 * RANGES).alias("borders"))
    below = F.size(F.filter("borders", lambda b: b <= F.col("start").cast("double")))
    return points.join(borders, OWNER, "left"), F.when(F.col("borders").isNull(), 0).otherwise(below).cast("bigint")


def realized_gains(returns: DataFrame) -> DataFrame:
    """One row per withdrawal and deposit that it takes shares from, with cost, proceeds and gain.

    Shares that earlier deposits don't cover are a row without a deposit, cost and gain.
    """
    work = WorkFolder(returns.sparkSession, "gains")
    line = work.keep(share_line(returns.filter(F.col("owner_address").isNotNull())), "line")
    event = F.struct(F.col("block_number").alias("b"), F.col("log_index").alias("l"), F.col("event_timestamp").alias("t"), "assets", "shares")
    points, bucket = _line_range(line.filter(F.col("start") < F.col("end")).select(*OWNER, "start", "end", "return_type", event.alias("e")))
    paid_in = F.col("return_type") == "deposit"
    order = ["start", "return_type"]
    placed = ordered_scan(points, OWNER, order, [
        Scan("d", F.when(paid_in, F.struct("e", "end")), "last", inclusive=True),
        Scan("w", F.when(~paid_in, F.struct("e", "end")), "last", inclusive=True)], bucket)
    cut = ordered_scan(placed, OWNER, order, [Scan("next", F.col("start"), "last")], bucket, descending=True)
    # a piece ends at the next start, or where its withdrawal does
    shares = (F.least("next", "w.end", "d.end") - F.col("start")).cast(AMOUNT)
    covered = (cut.filter(F.col("w.end") > F.col("start")).withColumn("taken", shares).filter(F.col("taken") > 0)
               .select(*OWNER, F.col("w.e").alias("w"), F.col("d.e").alias("d"), "taken"))
    rest = line.filter(F.col("uncovered") > 0).select(*OWNER, event.alias("w"), F.lit(None).cast(covered.schema["d"].dataType).alias("d"),
                                                      F.col("uncovered").alias("taken"))

    def part(of: str) -> Column:
        return F.col(f"{of}.assets").cast("double") * F.col("taken").cast("double") / F.col(f"{of}.shares").cast("double")

    return (covered.unionByName(rest).withColumn("cost", part("d")).withColumn("proceeds", part("w"))
            .select(*OWNER, F.col("w.b").alias("withdraw_block_number"), F.col("w.l").alias("withdraw_log_index"),
                    F.col("d.b").alias("deposit_block_number"), F.col("d.l").alias("deposit_log_index"),
                    F.col("w.t").alias("withdrawn_at"), F.col("d.t").alias("deposited_at"), F.col("taken").alias("shares"),
                    "cost", "proceeds", (F.col("proceeds") - F.col("cost")).alias("gain")))
