"""Data-quality reports: broken schema rules and daily log integrity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.operators.events import TRACKED_TOPICS, with_decoded_args
from vaultflow.plans.context import VaultData
from vaultflow.sources.logs import LOG_KEY, block_times, dedup_logs

VAULT = ["chain_id", "vault_address"]
RATE_LIMIT_BPS = 10000


def _log_record() -> F.Column:
    return F.concat_ws(":", F.col("chain_id").cast("string"), F.col("block_number").cast("string"),
                       F.col("log_index").cast("string"))


def _vault_record() -> F.Column:
    return F.concat_ws(":", F.col("chain_id").cast("string"), F.lower("vault_address"))


def constraint_violations(data: VaultData) -> DataFrame:
    """One row per (record, broken rule) with the rule's name."""
    logs = "log"
    dup = (data.raw_logs.groupBy(*LOG_KEY).count().filter(F.col("count") > 1)
           .select(F.lit(logs).alias("record_kind"), _log_record().alias("record"),
                   F.lit("duplicate_log").alias("rule")))
    d = data.decoded
    decode_rules = d.filter(F.col("status") != "ok").select(
        F.lit(logs).alias("record_kind"), _log_record().alias("record"), F.col("status").alias("rule"))
    missing = d.filter(F.col("event_timestamp").isNull()).select(
        F.lit(logs).alias("record_kind"), _log_record().alias("record"), F.lit("missing_block").alias("rule"))
    et = F.col("event_type")
    zero = (((et == "deposit_request") & (F.col("assets") == 0))
            | ((et == "redeem_request") & (F.col("shares") == 0))
            | (et.isin("deposit", "withdraw") & ((F.col("assets") == 0) | (F.col("shares") == 0))))
    zero_rows = d.filter((F.col("status") == "ok") & zero).select(
        F.lit(logs).alias("record_kind"), _log_record().alias("record"), F.lit("zero_amount").alias("rule"))
    rate_logs = d.filter((F.col("status") == "ok") & (et == "rates_updated")
                         & ((F.col("rate_new_management") > RATE_LIMIT_BPS)
                            | (F.col("rate_new_performance") > RATE_LIMIT_BPS))).select(
        F.lit(logs).alias("record_kind"), _log_record().alias("record"), F.lit("rate_range").alias("rule"))
    v = data.vaults
    rate_vaults = v.filter((F.col("management_rate") > RATE_LIMIT_BPS)
                           | (F.col("performance_rate") > RATE_LIMIT_BPS)).select(
        F.lit("vault").alias("record_kind"), _vault_record().alias("record"), F.lit("rate_range").alias("rule"))
    unknown_asset = v.filter(F.col("deposit_token_id").isNull()).select(
        F.lit("vault").alias("record_kind"), _vault_record().alias("record"),
        F.lit("unknown_asset").alias("rule"))
    read = data.vault_reads.select("chain_id", F.lower("address").alias("vault_address")).distinct()
    unread = data.deployments.select(*VAULT).join(read, VAULT, "left_anti").select(
        F.lit("vault").alias("record_kind"), _vault_record().alias("record"),
        F.lit("unread_vault").alias("rule"))
    parts = [dup, decode_rules, missing, zero_rows, rate_logs, rate_vaults, unknown_asset, unread]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def log_integrity_audit(data: VaultData, headroom: int = 4) -> DataFrame:
    """Daily counts per chain of raw rows, copies, foreign, malformed and held logs."""
    distinct = dedup_logs(data.raw_logs)
    vaults = (data.deployments.select("chain_id", F.col("vault_address").alias("address_l"))
              .withColumn("is_vault", F.lit(True)))
    heads = F.broadcast(data.heads.select("chain_id", "head_block"))
    tracked = F.col("topic0").isin(list(TRACKED_TOPICS))
    rows = (with_decoded_args(distinct.withColumn("address_l", F.lower("address")))
            .join(block_times(data.blocks), ["chain_id", "block_number"], "left")
            .join(vaults, ["chain_id", "address_l"], "left")
            .join(heads, "chain_id", "left")
            .withColumn("day", F.to_date("event_timestamp")))
    is_vault = F.coalesce(F.col("is_vault"), F.lit(False))
    held = F.coalesce(F.col("block_number") > F.col("head_block") - headroom, F.lit(True))

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")
    return (rows.groupBy("chain_id", "day")
            .agg(F.sum("copies").cast("bigint").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_logs"),
                 n(~is_vault).alias("foreign_logs"),
                 n(is_vault & ~F.coalesce(tracked, F.lit(False))).alias("untracked_logs"),
                 n(is_vault & F.coalesce(tracked, F.lit(False)) & (F.col("status") != "ok")).alias("malformed_logs"),
                 n(is_vault & held).alias("held_logs"))
            .select("chain_id", "day", "raw_rows", "distinct_logs",
                    (F.col("raw_rows") - F.col("distinct_logs")).alias("redelivered_rows"),
                    "foreign_logs", "untracked_logs", "malformed_logs", "held_logs"))
