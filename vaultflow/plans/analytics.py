"""Analytics over the model tables: waits, activity, concentration, returns.

Approximate answers use mergeable sketches (quantile summaries, HLL) that
aggregate partially inside each task; exact answers use grouped
aggregates. Top-k and running values go through the salted and bucketed
helpers so that a hot vault or wallet never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.functions.decimal_math import management_fee_udf
from vaultflow.functions.timecols import ntz_to_epoch_seconds
from vaultflow.operators.asof import Scan, block_bucket, ordered_scan
from vaultflow.operators.graph import connected_components
from vaultflow.operators.lifecycle import cancel_requests, settle_requests
from vaultflow.operators.positions import ZERO_ADDRESS, share_ledger_balances
from vaultflow.operators.topk import top_k_per_group
from vaultflow.plans.context import VaultData
from vaultflow.sources.schemas import AMOUNT, FEE

VAULT = ["chain_id", "vault_address"]
KEY = ["chain_id", "block_number", "log_index"]
SECONDS_PER_DAY = 86400


def settlement_wait_quantiles(data: VaultData) -> DataFrame:
    """Approximate p50/p90/p99 wait from deposit request to settlement per vault.

    ``percentile_approx`` with accuracy 10,000 keeps rank error under 0.01 %
    of each vault's count; mean and count are exact.
    """
    wait = F.timestamp_diff("SECOND", F.col("event_timestamp"), F.col("settled_at"))
    q = F.percentile_approx(F.col("wait"), [0.5, 0.9, 0.99], 10000)
    return (data.deposit_requests.filter(F.col("settled_at").isNotNull()).withColumn("wait", wait)
            .groupBy(*VAULT)
            .agg(F.count(F.lit(1)).alias("settled_requests"), q.alias("q"),
                 F.avg(F.col("wait").cast("double")).alias("mean_wait_s"))
            .select(*VAULT, "settled_requests", F.col("q")[0].cast("bigint").alias("p50_wait_s"),
                    F.col("q")[1].cast("bigint").alias("p90_wait_s"),
                    F.col("q")[2].cast("bigint").alias("p99_wait_s"), "mean_wait_s"))


def claim_latency(data: VaultData) -> DataFrame:
    """Claim latency and the open claim backlog per vault and side.

    A settled request waits for its owner's claim (``Deposit`` /
    ``Withdraw``); the keeper works that backlog. For requests that reached
    settlement, per vault and side: how many were claimed, how many still
    wait (``open_claims``) and since when (``oldest_open_settled_at``), and
    approximate p50/p90/p99 plus exact mean and maximum seconds from
    settlement to claim. A completed request's ``updated_at`` is its claim
    time (a cancel makes it ``canceled`` instead). One grouped aggregate
    over both lifecycle tables: partial aggregation runs inside each task,
    so a hot vault costs one partial row per task, not one task.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return (df.filter(F.col("status").isin("settled", "completed"))
                .select(*VAULT, F.lit(name).alias("side"), "status", "settled_at", "updated_at"))

    rows = side(data.deposit_requests, "deposit").unionByName(side(data.redeem_requests, "redeem"))
    done = F.col("status") == "completed"
    latency = F.when(done, F.timestamp_diff("SECOND", F.col("settled_at"), F.col("updated_at")))
    q = F.percentile_approx(F.col("latency"), [0.5, 0.9, 0.99], 10000)
    return (rows.withColumn("latency", latency)
            .groupBy(*VAULT, "side")
            .agg(F.count(F.lit(1)).alias("settled_requests"),
                 F.count("latency").alias("claimed_requests"),
                 F.count(F.when(~done, F.lit(1))).alias("open_claims"),
                 F.min(F.when(~done, F.col("settled_at"))).alias("oldest_open_settled_at"),
                 q.alias("q"),
                 F.avg(F.col("latency").cast("double")).alias("mean_latency_s"),
                 F.max("latency").alias("max_latency_s"))
            .select(*VAULT, "side", "settled_requests", "claimed_requests", "open_claims",
                    "oldest_open_settled_at",
                    F.col("q")[0].cast("bigint").alias("p50_latency_s"),
                    F.col("q")[1].cast("bigint").alias("p90_latency_s"),
                    F.col("q")[2].cast("bigint").alias("p99_latency_s"),
                    "mean_latency_s", "max_latency_s"))


def _activity_wallets(data: VaultData) -> DataFrame:
    req = data.requests.select("chain_id", "event_timestamp", F.col("owner_address").alias("wallet"))
    ret = data.returns.select("chain_id", "event_timestamp", F.col("owner_address").alias("wallet"))
    peer = data.peer_transfers.select("chain_id", "event_timestamp", F.col("party_address").alias("wallet"))
    return req.unionByName(ret).unionByName(peer).withColumn("wallet", F.lower("wallet"))


HLL_LG_K = 16


def approx_daily_active_wallets(data: VaultData) -> DataFrame:
    """Distinct active wallets per chain and UTC day from an HLL sketch.

    The sketch (log2 K = 16, about 0.4 % standard error) merges across
    tasks and stays exact in its list mode for small counts.
    """
    return (_activity_wallets(data).withColumn("day", F.to_date("event_timestamp"))
            .groupBy("chain_id", "day")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("wallet", HLL_LG_K)).cast("double")
                 .alias("approx_wallets")))


HEAVY_SHARE = 0.01


def heavy_hitter_wallets(data: VaultData, threshold: float = HEAVY_SHARE) -> DataFrame:
    """Wallets making at least ``threshold`` of a chain's deposit requests.

    Counts are exact grouped counts (combined inside each task before the
    shuffle, so a hot wallet costs one row per task), which meets any
    approximation bound.
    """
    per = data.deposit_facts.groupBy("chain_id", "owner_address").agg(F.count(F.lit(1)).alias("n"))
    tot = data.deposit_facts.groupBy("chain_id").agg(F.count(F.lit(1)).alias("total"))
    share = F.col("n") / F.col("total")
    return (per.join(tot, "chain_id").withColumn("est_share", share.cast("double"))
            .filter(F.col("est_share") >= threshold).select("chain_id", "owner_address", "est_share"))


def wallet_clusters(data: VaultData) -> DataFrame:
    """Wallets grouped by connected peer transfers per chain."""
    edges = (data.peer_transfers.select("chain_id", F.col("from_address").alias("src"),
                                        F.col("to_address").alias("dst"))
             .filter((F.col("src") != ZERO_ADDRESS) & (F.col("dst") != ZERO_ADDRESS)
                     & F.col("src").isNotNull() & F.col("dst").isNotNull())
             .distinct())
    comp = connected_components(edges, ["chain_id"])
    sizes = comp.groupBy("chain_id", "label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, ["chain_id", "label"]).select(
        "chain_id", F.col("node").alias("wallet_address"), F.col("label").alias("cluster_id"),
        "cluster_size")


def apy_anomalies(data: VaultData) -> DataFrame:
    """Snapshots with overflowed APY, a price below the anchor, or no shares."""
    m = data.snapshot_model
    reasons = F.array(
        F.when(F.col("eligible") & F.col("apy").isNull(), F.lit("apy_overflow")),
        F.when(F.col("eligible") & (F.col("share_price") < F.col("anchor_price")), F.lit("price_drop")),
        F.when(F.col("total_shares") == 0, F.lit("zero_supply")))
    return (m.select(*VAULT, "block_number", "log_index", "share_price", "anchor_price",
                     F.explode(F.filter(reasons, lambda x: x.isNotNull())).alias("reason"))
            .select(*VAULT, "block_number", "log_index", "reason", "share_price", "anchor_price"))


def share_ledger(data: VaultData) -> DataFrame:
    return share_ledger_balances(data.transfers)


def holder_concentration(data: VaultData) -> DataFrame:
    """Share-supply concentration per vault from positive ledger balances."""
    contracts = (data.deployments.select("chain_id", "vault_address", F.col("vault_address").alias("holder_address"))
                 .unionByName(data.deployments.select("chain_id", "vault_address",
                                                      F.col("silo_address").alias("holder_address"))))
    bal = (share_ledger(data).filter(F.col("balance") > 0)
           .join(contracts, ["chain_id", "vault_address", "holder_address"], "left_anti"))
    b = F.col("balance").cast("double")
    stats = bal.groupBy(*VAULT).agg(
        F.count(F.lit(1)).alias("holders"), F.sum("balance").cast(AMOUNT).alias("total"),
        F.max("balance").alias("top1"), F.sum(b * b).alias("sum_sq"))
    top10 = (top_k_per_group(bal, VAULT, [F.col("balance").desc(), F.col("holder_address")], 10,
                             salt_on="holder_address")
             .groupBy(*VAULT).agg(F.sum("balance").alias("top10")))
    total = F.col("total").cast("double")
    return (stats.join(top10, VAULT).select(
        *VAULT, "holders", "total", (F.col("top1").cast("double") / total).alias("top1_share"),
        (F.col("top10").cast("double") / total).alias("top10_share"),
        (F.col("sum_sq") / (total * total)).alias("hhi")))


def daily_vault_metrics(data: VaultData) -> DataFrame:
    """Per vault and UTC day: closing snapshot and new request volume."""
    snaps = (data.snapshots.withColumn("day", F.to_date("event_timestamp"))
             .groupBy(*VAULT, "day")
             .agg(F.max(F.struct("block_number", "log_index", "share_price", "total_assets",
                                 "total_shares")).alias("c"),
                  F.count(F.lit(1)).alias("snapshot_count")))
    dep = (data.deposit_requests.withColumn("day", F.to_date("event_timestamp")).groupBy(*VAULT, "day")
           .agg(F.count(F.lit(1)).alias("deposit_requests"), F.sum("assets").alias("deposit_assets")))
    red = (data.redeem_requests.withColumn("day", F.to_date("event_timestamp")).groupBy(*VAULT, "day")
           .agg(F.count(F.lit(1)).alias("redeem_requests"), F.sum("shares").alias("redeem_shares")))
    k = [*VAULT, "day"]
    zero = F.lit(0).cast(AMOUNT)
    return (snaps.join(dep, k, "full").join(red, k, "full")
            .select(*k, F.col("c.share_price").alias("close_share_price"),
                    F.col("c.total_assets").alias("close_total_assets"),
                    F.col("c.total_shares").alias("close_total_shares"),
                    F.coalesce("snapshot_count", F.lit(0)).cast("bigint").alias("snapshot_count"),
                    F.coalesce("deposit_requests", F.lit(0)).cast("bigint").alias("deposit_requests"),
                    F.coalesce("deposit_assets", zero).cast(AMOUNT).alias("deposit_assets"),
                    F.coalesce("redeem_requests", F.lit(0)).cast("bigint").alias("redeem_requests"),
                    F.coalesce("redeem_shares", zero).cast(AMOUNT).alias("redeem_shares")))


def chain_tvl_by_token(data: VaultData) -> DataFrame:
    """TVL per chain and underlying token from each vault's latest snapshot."""
    v = data.vaults.select(*VAULT, F.col("asset_address").alias("token_address"))
    latest = data.latest.select(*VAULT, "total_assets", F.lit(1).alias("has"))
    return (v.join(latest, VAULT, "left").groupBy("chain_id", "token_address")
            .agg(F.coalesce(F.sum("total_assets"), F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("tvl"),
                 F.count(F.lit(1)).alias("vault_count"),
                 F.count("has").alias("vaults_with_snapshot")))


def performance_fee_revenue_monthly(data: VaultData) -> DataFrame:
    """Performance fees per vault and calendar month."""
    return (data.snapshots.filter(F.col("performance_fee").isNotNull())
            .withColumn("month", F.trunc(F.to_date("event_timestamp"), "month"))
            .groupBy(*VAULT, "month")
            .agg(F.sum("performance_fee").cast(FEE).alias("performance_fees"),
                 F.count(F.lit(1)).alias("charged_snapshots"),
                 F.max("performance_fee").alias("max_fee")))


def vault_fee_accrual(data: VaultData) -> DataFrame:
    """Management fees accrued and performance fees charged per vault and month.

    The per-snapshot management fee covers the look-back to the snapshot's
    anchor, so consecutive snapshots overlap and their sum overstates what
    the vault earned. Here every interval between two consecutive snapshots
    of a vault (chain order) accrues ``assets × rate / 10000 × seconds /
    year`` once, with the assets and management rate as they stood after
    the earlier snapshot. An interval is cut at calendar-month boundaries
    (UTC) and each piece is priced exactly and credited to its month, so a
    month without snapshots still accrues. Time after a vault's last
    snapshot has no end yet and accrues nothing. Performance fees are the
    snapshots' charged fees, credited to the snapshot's month.

    A piece whose rate or assets are unknown has a null fee; a month where
    every piece is unknown reports a null accrual (and total).
    """
    snaps = data.snapshots.select(*VAULT, "block_number", "log_index", "event_timestamp",
                                  "total_assets", "management_rate", "performance_fee")
    state = F.struct(F.col("event_timestamp").alias("t"), F.col("total_assets").alias("a"),
                     F.col("management_rate").alias("m"))
    # The previous snapshot of each snapshot, by a bucketed scan so that a hot
    # vault spreads over many tasks.
    paired = ordered_scan(snaps.withColumn("me", state), VAULT, ["block_number", "log_index"],
                          [Scan("prev", F.col("me"), "last")], block_bucket())
    t0, t1 = F.col("prev.t"), F.col("event_timestamp")
    month_starts = F.sequence(F.trunc(F.to_date(t0), "month"), F.trunc(F.to_date(t1), "month"),
                              F.expr("INTERVAL 1 MONTH"))
    pieces = (paired.filter(F.col("prev").isNotNull() & (t1 > t0))
              .select(*VAULT, t0.alias("t0"), t1.alias("t1"), F.col("prev.a").alias("assets"),
                      F.col("prev.m").alias("rate"), F.explode(month_starts).alias("month")))
    month_ts = F.col("month").cast("timestamp_ntz")
    start = F.greatest(F.col("t0"), month_ts)
    end = F.least(F.col("t1"), F.add_months(F.col("month"), 1).cast("timestamp_ntz"))
    secs = ntz_to_epoch_seconds(end) - ntz_to_epoch_seconds(start)
    accrued = (pieces.withColumn("secs", secs)
               .withColumn("fee", management_fee_udf("assets", "rate", "secs"))
               .groupBy(*VAULT, "month")
               .agg(F.sum("secs").alias("accrual_seconds"),
                    F.sum("fee").cast(FEE).alias("accrued")))
    charged = (snaps.withColumn("month", F.trunc(F.to_date("event_timestamp"), "month"))
               .groupBy(*VAULT, "month")
               .agg(F.count(F.lit(1)).alias("snapshot_count"),
                    F.sum("performance_fee").cast(FEE).alias("performance_fee")))
    k = [*VAULT, "month"]
    joined = accrued.join(charged, k, "full")
    management = F.when(F.col("accrual_seconds").isNull(), F.lit(0).cast(FEE)).otherwise(F.col("accrued"))
    performance = F.coalesce(F.col("performance_fee"), F.lit(0).cast(FEE))
    return joined.select(*k, F.coalesce(F.col("snapshot_count"), F.lit(0)).alias("snapshot_count"),
                         F.coalesce(F.col("accrual_seconds"), F.lit(0)).alias("accrual_seconds"),
                         management.alias("management_fee_accrued"),
                         performance.alias("performance_fee"),
                         (management + performance).cast(FEE).alias("total_fee"))


def top_depositors(data: VaultData, k: int = 10) -> DataFrame:
    """Top owners of each vault by completed deposit assets."""
    t = data.request_totals.filter(F.col("completed_deposits") > 0)
    totals = t.groupBy(*VAULT).agg(F.sum("completed_deposits").alias("vault_total"))
    top = top_k_per_group(t, VAULT, [F.col("completed_deposits").desc(), F.col("owner_address")], k,
                          salt_on="owner_address")
    return (top.join(totals, VAULT).select(
        *VAULT, "rank", "owner_address", "completed_deposits",
        (F.col("completed_deposits").cast("double") / F.col("vault_total").cast("double")).alias("share")))


def referral_leaderboard(data: VaultData) -> DataFrame:
    """Per chain and referrer: attributed requests, assets, owners and vaults."""
    r = data.deposit_requests.filter(F.col("referral_address").isNotNull())
    return (r.groupBy("chain_id", "referral_address")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("assets").cast(AMOUNT).alias("assets"),
                 F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("assets"))),
                            F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("completed_assets"),
                 F.count_distinct("owner_address").alias("owners"),
                 F.count_distinct("vault_address").alias("vaults")))


def request_cancel_rates(data: VaultData) -> DataFrame:
    """Deposit request counts by status per vault and the canceled share."""
    def n(st):
        return F.count(F.when(F.col("status") == st, F.lit(1))).alias(st)
    return (data.deposit_requests.groupBy(*VAULT)
            .agg(F.count(F.lit(1)).alias("requests"), n("pending"), n("settled"), n("completed"),
                 n("canceled"),
                 F.coalesce(F.sum(F.when(F.col("status") == "canceled", F.col("assets"))),
                            F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("canceled_assets"))
            .select(*VAULT, "requests", "pending", "settled", "completed", "canceled",
                    (F.col("canceled") / F.col("requests")).cast("double").alias("cancel_rate"),
                    "canceled_assets"))


def settlement_reconciliation(data: VaultData) -> DataFrame:
    """Reported settled amount against the requests each settlement settled."""
    reqs = data.requests
    s = settle_requests(reqs, data.settlements).filter(F.col("settle_block_number").isNotNull())
    dep = reqs.filter(F.col("side") == "deposit")
    c = cancel_requests(dep, data.signals).select(*KEY, "first_cancel_block", "first_cancel_log")
    m = (reqs.select(*KEY, "amount").join(s, KEY).join(c, KEY, "left"))
    cancelled_first = (F.col("first_cancel_block").isNotNull()
                       & (F.struct("first_cancel_block", "first_cancel_log")
                          < F.struct("settle_block_number", "settle_log_index")))
    m = m.filter(~F.coalesce(cancelled_first, F.lit(False)))
    matched = (m.groupBy("chain_id", F.col("settle_block_number").alias("block_number"),
                         F.col("settle_log_index").alias("log_index"))
               .agg(F.count(F.lit(1)).alias("matched_requests"), F.sum("amount").alias("matched_amount")))
    reported = F.when(F.col("settlement_type") == "deposit", F.col("settled_assets")).otherwise(
        F.col("settled_shares"))
    zero = F.lit(0).cast(AMOUNT)
    return (data.settlements.join(matched, KEY, "left")
            .select(*VAULT, "block_number", "log_index", "settlement_type",
                    F.coalesce("matched_requests", F.lit(0)).cast("bigint").alias("matched_requests"),
                    F.coalesce("matched_amount", zero).cast(AMOUNT).alias("matched_amount"),
                    reported.alias("reported_amount"))
            .withColumn("difference", (F.col("reported_amount") - F.col("matched_amount")).cast(AMOUNT)))


def max_drawdown_by_vault(data: VaultData) -> DataFrame:
    """Largest peak-to-trough fall of share price per vault."""
    s = data.snapshots.filter(F.col("share_price") > 0).select(*VAULT, "block_number", "log_index",
                                                               "share_price")
    peaks = ordered_scan(s, VAULT, ["block_number", "log_index"],
                         [Scan("peak", F.col("share_price"), "max", inclusive=True)], block_bucket())
    dd = 1.0 - F.col("share_price").cast("double") / F.col("peak").cast("double")
    best = (peaks.withColumn("dd", dd).groupBy(*VAULT)
            .agg(F.max(F.struct(F.col("dd"), (-F.col("block_number")).alias("nb"),
                                (-F.col("log_index")).alias("nl"), F.col("peak"), F.col("share_price"),
                                F.col("block_number"), F.col("log_index"))).alias("m")))
    return best.select(*VAULT, F.col("m.dd").alias("max_drawdown"), F.col("m.peak").alias("peak_price"),
                       F.col("m.share_price").alias("trough_price"),
                       F.col("m.block_number").alias("trough_block_number"),
                       F.col("m.log_index").alias("trough_log_index"))


def user_cohort_retention(data: VaultData) -> DataFrame:
    """Monthly cohorts by first deposit request and their later activity."""
    month = F.trunc(F.to_date("event_timestamp"), "month")
    first = (data.deposit_facts.groupBy("chain_id", "owner_address")
             .agg(F.min(month).alias("cohort_month")))
    active = (data.requests.select("chain_id", "owner_address", month.alias("month"))
              .unionByName(data.returns.select("chain_id", "owner_address", month.alias("month")))
              .distinct())
    last_month = active.groupBy("chain_id").agg(F.max("month").alias("last_month"))
    sizes = first.groupBy("chain_id", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (sizes.join(last_month, "chain_id")
               .withColumn("month_offset", F.explode(F.sequence(
                   F.lit(0), F.months_between("last_month", "cohort_month").cast("int"))))
               .filter(F.col("month_offset") >= 0))
    hits = (active.join(first, ["chain_id", "owner_address"])
            .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
            .filter(F.col("month_offset") >= 0)
            .groupBy("chain_id", "cohort_month", "month_offset")
            .agg(F.count(F.lit(1)).alias("active_owners")))
    return (offsets.join(hits, ["chain_id", "cohort_month", "month_offset"], "left")
            .select("chain_id", "cohort_month", F.col("month_offset").cast("int"), "cohort_size",
                    F.coalesce("active_owners", F.lit(0)).cast("bigint").alias("active_owners")))


PROPENSITY_WINDOW_DAYS = 30
PRIOR_WEIGHT = 5.0


def redeem_propensity(data: VaultData, as_of: dt.datetime | None = None) -> DataFrame:
    """Chance that an owner requests a redeem within 30 days of a completed deposit.

    Each completed deposit claim (a Deposit log) is a trial; it succeeds if
    the owner requests a redeem in the same vault within 30 days after it.
    Claims whose 30-day window is not yet over at the end of the chain's data
    (or at ``as_of``) are no trials yet, but every owner with a claim is scored.
    The score is the owner's success rate shrunk towards the vault's rate with a
    prior weight of five trials, so owners with little history lean on their
    vault's behaviour. A vault without trials takes its chain's rate, and a
    chain without any takes one half.
    """
    claims = data.returns.filter(F.col("return_type") == "deposit").select(
        *VAULT, "owner_address", F.col("event_timestamp").alias("t"),
        F.col("block_number").alias("cb"), F.col("log_index").alias("cl"))
    redeems = data.requests.filter(F.col("side") == "redeem").select(
        *VAULT, "owner_address", F.col("event_timestamp").alias("rt"))
    horizon = F.timestamp_add("DAY", F.lit(PROPENSITY_WINDOW_DAYS), F.col("t"))
    # First redeem request after each claim, by an as-of scan per owner and vault.
    probes = claims.select(*VAULT, "owner_address", F.col("t").alias("ts"), F.lit(1).alias("kind"),
                           "cb", "cl", F.lit(None).cast("timestamp_ntz").alias("hit"))
    hits = redeems.select(*VAULT, "owner_address", F.col("rt").alias("ts"), F.lit(0).alias("kind"),
                          F.lit(None).cast("bigint").alias("cb"), F.lit(None).cast("int").alias("cl"),
                          F.col("rt").alias("hit"))
    day = F.floor(F.unix_date(F.to_date("ts")) / F.lit(7)).cast("bigint")
    nxt = (ordered_scan(probes.unionByName(hits), [*VAULT, "owner_address"], ["ts", "kind", "cb", "cl"],
                        [Scan("next_redeem", F.col("hit"), "last")], day, descending=True)
           .filter(F.col("kind") == 1))
    trials = nxt.withColumn("t", F.col("ts"))
    if as_of is None:
        # the data of a chain ends at its last ingested event
        ends = data.headers.groupBy("chain_id").agg(F.max("event_timestamp").alias("end"))
        trials = trials.join(F.broadcast(ends), "chain_id")  # one row per chain
    else:
        trials = trials.withColumn("end", F.lit(as_of).cast("timestamp_ntz"))
    # a deposit whose window is still open teaches nothing yet, but its owner is scored
    success = F.col("next_redeem").isNotNull() & (F.col("next_redeem") <= horizon)
    trials = trials.withColumn("success", F.when(horizon <= F.col("end"), success.cast("int")))
    owner = (trials.groupBy(*VAULT, "owner_address")
             .agg(F.count("success").alias("trials"),
                  F.coalesce(F.sum("success"), F.lit(0)).alias("redeems_within_30d")))
    vault = owner.groupBy(*VAULT).agg(F.sum("trials").alias("n"), F.sum("redeems_within_30d").alias("k"))
    chain = vault.groupBy("chain_id").agg(F.try_divide(F.sum("k"), F.sum("n")).alias("chain_rate"))
    vault_rate = vault.join(F.broadcast(chain), "chain_id").select(
        *VAULT, F.coalesce(F.try_divide("k", "n"), "chain_rate", F.lit(0.5)).alias("vault_rate"))
    return (owner.join(vault_rate, VAULT).select(
        *VAULT, "owner_address", "trials", F.col("redeems_within_30d").cast("bigint"),
        F.col("vault_rate").cast("double"),
        ((F.col("redeems_within_30d") + PRIOR_WEIGHT * F.col("vault_rate"))
         / (F.col("trials") + PRIOR_WEIGHT)).cast("double").alias("propensity")))


FORECAST_DAYS = 7


def tvl_forecast(data: VaultData, days: int = FORECAST_DAYS) -> DataFrame:
    """Seven-day total-assets forecast per vault from its daily closing history.

    A least-squares line through each vault's daily closing total assets,
    fitted from grouped sums (count, Σx, Σy, Σxy, Σx²), so the fit is one
    partially aggregated pass. A vault with a single day forecasts a flat
    line. Forecasts are clipped at zero.
    """
    daily = (data.snapshots.withColumn("day", F.to_date("event_timestamp"))
             .groupBy(*VAULT, "day")
             .agg(F.max(F.struct("block_number", "log_index", "total_assets")).alias("c"))
             .select(*VAULT, "day", F.unix_date("day").cast("double").alias("x"),
                     F.col("c.total_assets").cast("double").alias("y")))
    fit = daily.groupBy(*VAULT).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("day").alias("last_day"), F.max(F.struct("x", "y")).alias("last"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    fc = fit.select(*VAULT, "n", "last_day", slope.alias("slope"), intercept.alias("intercept"))
    out = fc.withColumn("horizon_day", F.explode(F.sequence(F.lit(1), F.lit(days))))
    target = F.date_add("last_day", F.col("horizon_day"))
    pred = F.col("intercept") + F.col("slope") * F.unix_date(target).cast("double")
    return out.select(*VAULT, target.alias("forecast_day"), F.col("horizon_day").cast("int"),
                      F.greatest(pred, F.lit(0.0)).alias("forecast_total_assets"),
                      F.col("slope").alias("daily_trend"), F.col("n").alias("history_days"))
