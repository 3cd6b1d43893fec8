"""Share-price snapshots: anchor, rates, high-water mark, yield and fees.

Only settlements create snapshots. For a snapshot X at time t:

* anchor a: among earlier snapshots of the vault, B is the last one with
  time <= t - 12h and F the first one after it (if still earlier than X);
  the nearer of the two to t - 12h wins, B on ties;
* X is eligible when a exists, the anchor's price is positive and t > t_a;
* rates in force: the last earlier RatesUpdated, else the registered ones;
* mark_before: the highest price of earlier eligible snapshots, from 0.

Every step is an ``ordered_scan`` keyed by vault, bucketed by block range
or by hour, so a hot vault is processed by many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.functions.decimal_math import (management_fee_udf,
                                              performance_fee_udf,
                                              share_price_udf)
from vaultflow.functions.timecols import ntz_to_epoch_seconds, range_start
from vaultflow.operators.asof import Scan, block_bucket, ordered_scan
from vaultflow.sources.schemas import PRICE

VAULT = ["chain_id", "vault_address"]
POS = ["block_number", "log_index"]
KEY = ["chain_id", "block_number", "log_index"]
ANCHOR_LAG_SECONDS = 12 * 3600
HOUR_BUCKET_SECONDS = 3600
APY_LIMIT = 10000.0

SNAPSHOT_COLUMNS = ("chain_id", "vault_address", "block_number", "log_index", "event_timestamp",
                    "settlement_type", "total_assets", "total_shares", "share_price", "apy",
                    "delta_hours", "management_fee", "performance_fee", "management_rate",
                    "performance_rate", "entrance_rate", "exit_rate", "high_water_mark")

_SNAP = "struct<b:bigint,l:int,t:timestamp_ntz,p:decimal(38,18)>"


def priced_settlements(settlements: DataFrame) -> DataFrame:
    """Settlements with their exact share price."""
    return settlements.withColumn("share_price", share_price_udf("total_assets", "total_shares"))


def _snap_struct():
    return F.struct(F.col("block_number").alias("b"), F.col("log_index").alias("l"),
                    F.col("event_timestamp").alias("t"), F.col("share_price").alias("p"))


def nearest_snapshot_anchor(priced: DataFrame, lag_seconds: int = ANCHOR_LAG_SECONDS) -> DataFrame:
    """Anchor of every snapshot: the earlier one nearest to ``t − lag``."""
    snaps = priced.select(*VAULT, *POS, "event_timestamp", "share_price")
    # The next snapshot in chain order of each snapshot (candidate F of a probe landing on it).
    nxt = ordered_scan(snaps.withColumn("me", _snap_struct()), VAULT, POS,
                       [Scan("next_snap", F.col("me"), "last")], block_bucket(), descending=True)
    secs = ntz_to_epoch_seconds(F.col("event_timestamp"))
    points = nxt.select(*VAULT, secs.alias("ts"), F.lit(0).alias("kind"), *POS,
                        F.struct(F.col("me").alias("cur"), F.col("next_snap").alias("nxt")).alias("hit"),
                        F.lit(None).cast("bigint").alias("x_block"), F.lit(None).cast("int").alias("x_log"))
    probes = snaps.select(*VAULT, (secs - lag_seconds).alias("ts"), F.lit(1).alias("kind"), *POS,
                          F.lit(None).cast(f"struct<cur:{_SNAP},nxt:{_SNAP}>").alias("hit"),
                          F.col("block_number").alias("x_block"), F.col("log_index").alias("x_log"))
    bucket = F.floor(F.col("ts") / F.lit(HOUR_BUCKET_SECONDS)).cast("bigint")
    scanned = ordered_scan(points.unionByName(probes), VAULT, ["ts", "kind", *POS],
                           [Scan("before", F.col("hit"), "last")], bucket)
    first = snaps.groupBy(*VAULT).agg(F.min(_snap_struct()).alias("first_snap"))
    p = scanned.filter(F.col("kind") == 1).join(first, VAULT, "left")
    x_pos = F.struct(F.col("x_block"), F.col("x_log"))
    target = F.col("ts")
    b = F.col("before.cur")
    f = F.when(b.isNotNull(), F.col("before.nxt")).otherwise(F.col("first_snap"))
    b_ok = b.isNotNull() & (F.struct(b.b, b.l) < x_pos)
    f_ok = f.isNotNull() & (F.struct(f.b, f.l) < x_pos)
    dist_b = target - ntz_to_epoch_seconds(b.t)
    dist_f = ntz_to_epoch_seconds(f.t) - target
    anchor = (F.when(b_ok & f_ok, F.when(dist_b <= F.abs(dist_f), b).otherwise(f))
              .when(b_ok, b).when(f_ok, f))
    return p.select(*VAULT, F.col("x_block").alias("block_number"), F.col("x_log").alias("log_index"),
                    anchor.b.alias("anchor_block_number"), anchor.l.alias("anchor_log_index"),
                    anchor.t.alias("anchor_time"), anchor.p.alias("anchor_price"))


def registered_rates(vaults: DataFrame) -> DataFrame:
    return vaults.select(*VAULT, F.col("management_rate").alias("reg_m"),
                         F.col("performance_rate").alias("reg_f"))


def rates_as_of(settlements: DataFrame, changes: DataFrame, vaults: DataFrame) -> DataFrame:
    """Fee rates in force at each settlement (last earlier change, else registered)."""
    rate_t = "struct<m:int,f:int>"
    s = settlements.select(*VAULT, *POS, F.lit(True).alias("is_s"), F.lit(None).cast(rate_t).alias("r"))
    c = (changes.filter(F.col("change_kind") == "rates")
         .select(*VAULT, *POS, F.lit(False).alias("is_s"),
                 F.struct(F.col("management_rate").alias("m"), F.col("performance_rate").alias("f")).alias("r")))
    scanned = ordered_scan(s.unionByName(c), VAULT, POS, [Scan("in_force", F.col("r"), "last")], block_bucket())
    return (scanned.filter("is_s").join(registered_rates(vaults), VAULT, "left")
            .select(*VAULT, *POS,
                    F.coalesce(F.col("in_force.m"), F.col("reg_m"), F.lit(0)).alias("management_rate"),
                    F.coalesce(F.col("in_force.f"), F.col("reg_f"), F.lit(0)).alias("performance_rate")))


def _eligible(df: DataFrame) -> DataFrame:
    ok = (F.col("anchor_block_number").isNotNull() & (F.col("anchor_price") > 0)
          & (F.col("event_timestamp") > F.col("anchor_time")))
    return df.withColumn("eligible", F.coalesce(ok, F.lit(False)))


def high_water_mark(anchored: DataFrame, initial_mark: float | str = 0) -> DataFrame:
    """Running high-water mark over earlier eligible snapshots.

    The mark starts at ``initial_mark`` (0 by default, so the first eligible
    snapshot is charged on its whole price).
    """
    scanned = ordered_scan(anchored, VAULT, POS,
                           [Scan("mark_prev", F.when(F.col("eligible"), F.col("share_price")), "max")],
                           block_bucket())
    start = F.lit(str(initial_mark)).cast(PRICE)
    before = F.greatest(F.coalesce(F.col("mark_prev"), start), start).cast(PRICE)
    return (scanned.withColumn("mark_before", before)
            .withColumn("mark_after", F.when(F.col("eligible"),
                                             F.greatest(F.col("mark_before"), F.col("share_price")))
                        .otherwise(F.col("mark_before")).cast(PRICE))
            .drop("mark_prev"))


def snapshot_model(settlements: DataFrame, changes: DataFrame, vaults: DataFrame,
                   deployments: DataFrame, initial_mark: float | str = 0) -> DataFrame:
    """Settlements with price, anchor, eligibility, rates, mark and metrics."""
    priced = priced_settlements(settlements)
    anchors = nearest_snapshot_anchor(priced).drop("vault_address")
    rates = rates_as_of(settlements, changes, vaults).drop("vault_address")
    base = _eligible(priced.join(anchors, KEY, "left").join(rates, KEY, "left"))
    marked = high_water_mark(base, initial_mark)
    secs = F.timestamp_diff("SECOND", F.col("anchor_time"), F.col("event_timestamp"))
    ratio = F.try_divide(F.col("total_assets").cast("double"), F.col("total_shares").cast("double"))
    anchor_ratio = F.try_divide(F.col("anchor_total_assets").cast("double"),
                                F.col("anchor_total_shares").cast("double"))
    hours = secs.cast("double") / 3600.0
    raw_apy = (F.pow(F.try_divide(ratio, anchor_ratio), F.try_divide(F.lit(8760.0), hours)) - 1.0) * 100.0
    anchor_totals = priced.select(
        "chain_id", F.col("block_number").alias("anchor_block_number"),
        F.col("log_index").alias("anchor_log_index"),
        F.col("total_assets").alias("anchor_total_assets"),
        F.col("total_shares").alias("anchor_total_shares"))
    el = F.col("eligible")
    finite = (raw_apy.isNotNull() & ~F.isnan(raw_apy) & (F.abs(raw_apy) != F.lit(float("inf")))
              & (raw_apy < APY_LIMIT))
    dep = deployments.select(*VAULT, F.col("entrance_rate").alias("dep_entrance"),
                             F.col("exit_rate").alias("dep_exit"))
    return (marked.join(anchor_totals, ["chain_id", "anchor_block_number", "anchor_log_index"], "left")
            .join(dep, VAULT, "left")
            .select("*",
                    F.when(el & finite, F.round(raw_apy, 6)).alias("apy"),
                    F.when(el, F.round(hours, 6)).alias("delta_hours"),
                    F.when(el, management_fee_udf("total_assets", "management_rate", secs))
                    .alias("management_fee"),
                    F.when(el, performance_fee_udf("share_price", "mark_before", "total_shares",
                                                   "performance_rate")).alias("performance_fee"),
                    F.when(el, F.col("dep_entrance")).alias("entrance_rate"),
                    F.when(el, F.col("dep_exit")).alias("exit_rate"),
                    F.col("mark_after").alias("high_water_mark")))


def build_vault_snapshots(model: DataFrame) -> DataFrame:
    return model.select(*SNAPSHOT_COLUMNS)


def latest_per_vault(snapshots: DataFrame) -> DataFrame:
    """Row with the greatest (block_number, log_index) per vault.

    A grouped max over a struct: partially aggregated before the shuffle,
    so a vault with many snapshots costs one small row per task.
    """
    cols = [c for c in snapshots.columns if c not in ("chain_id", "vault_address")]
    return (snapshots.groupBy(*VAULT)
            .agg(F.max(F.struct(*POS, *[c for c in cols if c not in POS])).alias("s"))
            .select(*VAULT, "s.*")
            .select(*snapshots.columns))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    return latest_per_vault(snapshots)


DEFAULT_AS_OF = dt.datetime(2025, 6, 1)


def snapshot_as_of(snapshots: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   lag: dt.timedelta = dt.timedelta(hours=12)) -> DataFrame:
    """Each vault's newest snapshot at or before ``as_of − lag``."""
    cutoff = F.lit(as_of - lag).cast("timestamp_ntz")
    return latest_per_vault(snapshots.filter(F.col("event_timestamp") <= cutoff))


def time_range_filter(snapshots: DataFrame, range_key: str = "all",
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Snapshots at or after ``as_of`` minus the named range (no upper bound)."""
    start = range_start(as_of, range_key)
    return snapshots if start is None else snapshots.filter(F.col("event_timestamp") >= start)


def build_vault_state(vaults: DataFrame, changes: DataFrame, model: DataFrame) -> DataFrame:
    """Current state per registered vault; each field set by its last write."""
    pos = [F.col("block_number").alias("b"), F.col("log_index").alias("l")]
    ch = changes.groupBy(*VAULT).agg(
        F.max(F.when(F.col("change_kind") == "rates", F.struct(*pos, F.col("management_rate").alias("m"),
                                                               F.col("performance_rate").alias("f"))))
        .alias("rates"),
        F.max(F.when(F.col("change_kind") == "status", F.struct(*pos, F.col("status").alias("v"))))
        .alias("st"),
        F.max(F.when(F.col("change_kind") == "total_assets",
                     F.struct(*pos, F.col("total_assets").alias("v")))).alias("ta"),
        F.max(F.struct(*pos, F.col("event_timestamp").alias("t"))).alias("last_change"))
    el = F.col("eligible")
    sn = model.groupBy(*VAULT).agg(
        F.max(F.when(el, F.struct(*pos, F.col("mark_after").alias("v")))).alias("hwm"),
        F.max(F.when(el & (F.col("mark_after") > F.col("mark_before")),
                     F.struct(*pos, F.col("event_timestamp").alias("t")))).alias("last_mark"))
    v = vaults.select(*VAULT, "management_rate", "performance_rate").join(ch, VAULT, "left").join(sn, VAULT, "left")
    last_write = F.greatest(F.col("last_change"), F.col("last_mark"))
    return v.select(*VAULT,
                    F.coalesce(F.col("rates.m"), F.col("management_rate"), F.lit(0)).alias("management_rate"),
                    F.coalesce(F.col("rates.f"), F.col("performance_rate"), F.lit(0)).alias("performance_rate"),
                    F.coalesce(F.col("st.v"), F.lit("open")).alias("status"),
                    F.coalesce(F.col("ta.v"), F.lit(0).cast("decimal(38,0)")).alias("total_assets"),
                    F.coalesce(F.col("hwm.v"), F.lit(0).cast(PRICE)).alias("high_water_mark"),
                    last_write.t.alias("updated_at"))
