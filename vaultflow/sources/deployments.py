"""Vault deployments discovered from call traces, with hand-set settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORY_COLUMNS = ("chain_id", "vault_address", "silo_address", "genesis_block_number",
                   "tx_hash", "continue_indexing", "keeper_bot_enabled",
                   "entrance_rate", "exit_rate")


# Reference SQL (DuckDB dialect) of deployment discovery; tests compare with it.
DISCOVER_DEPLOYMENTS_SQL = """
WITH t AS (
  SELECT DISTINCT chain_id, tx_hash, block_number, trace_address, upper(type) AS type,
         lower(to_address) AS to_address FROM traces),
p AS (
  SELECT *, CASE WHEN coalesce(trace_address, '') = '' THEN []::INTEGER[]
                 ELSE list_transform(string_split(trace_address, ','), lambda x: trim(x)::INTEGER) END AS path
  FROM t WHERE to_address IS NOT NULL),
silo AS (
  SELECT chain_id, tx_hash, arg_min(to_address, path) AS silo_address, min(path) AS silo_path,
         min(block_number) AS block_number
  FROM p WHERE type = 'CREATE' GROUP BY 1, 2),
vault AS (
  SELECT p.chain_id, p.tx_hash, arg_max(p.to_address, p.path) AS vault_address
  FROM p JOIN silo s ON p.chain_id = s.chain_id AND p.tx_hash = s.tx_hash
  WHERE p.type = 'CREATE2' AND p.path < s.silo_path GROUP BY 1, 2),
per_tx AS (
  SELECT v.chain_id, v.vault_address, s.silo_address, s.block_number AS genesis_block_number, v.tx_hash
  FROM vault v JOIN silo s ON v.chain_id = s.chain_id AND v.tx_hash = s.tx_hash),
first_tx AS (
  SELECT chain_id, vault_address,
         arg_min(silo_address, (genesis_block_number, tx_hash)) AS silo_address,
         min(genesis_block_number) AS genesis_block_number,
         arg_min(tx_hash, (genesis_block_number, tx_hash)) AS tx_hash
  FROM per_tx GROUP BY 1, 2),
s AS (SELECT *, lower(vault_address) AS va FROM deployment_settings),
latest AS (
  SELECT s.chain_id, s.va,
         bool_and(coalesce(continue_indexing, true)) AS continue_indexing,
         bool_and(coalesce(keeper_bot_enabled, true)) AS keeper_bot_enabled,
         max(entrance_rate) AS entrance_rate, max(exit_rate) AS exit_rate
  FROM s JOIN (SELECT chain_id, va, max(updated_at) AS u FROM s GROUP BY 1, 2) m
    ON s.chain_id = m.chain_id AND s.va = m.va AND s.updated_at = m.u
  GROUP BY 1, 2)
SELECT f.chain_id, f.vault_address, f.silo_address, f.genesis_block_number, f.tx_hash,
       coalesce(l.continue_indexing, true) AS continue_indexing,
       coalesce(l.keeper_bot_enabled, true) AS keeper_bot_enabled, l.entrance_rate, l.exit_rate
FROM first_tx f LEFT JOIN latest l ON f.chain_id = l.chain_id AND f.vault_address = l.va
"""


def trace_path(trace_address):
    """``'1,10'`` -> [1, 10]; the root's empty text -> []. Arrays of ints
    compare lexicographically with a prefix first, i.e. in depth-first order."""
    return F.when(F.coalesce(trace_address, F.lit("")) == "", F.array().cast("array<int>")).otherwise(
        F.transform(F.split(trace_address, ","), lambda x: F.trim(x).cast("int")))


def current_settings(settings: DataFrame) -> DataFrame:
    """Per (chain, vault) the setting row(s) with the latest ``updated_at``.

    Among rows tied on that time a flag is false if any row says false and a
    rate takes the largest non-null value. Flags default to true.
    """
    s = settings.withColumn("vault_address", F.lower("vault_address"))
    latest = s.groupBy("chain_id", "vault_address").agg(F.max("updated_at").alias("updated_at"))
    return (s.join(latest, ["chain_id", "vault_address", "updated_at"])
            .groupBy("chain_id", "vault_address")
            .agg(F.bool_and(F.coalesce("continue_indexing", F.lit(True))).alias("continue_indexing"),
                 F.bool_and(F.coalesce("keeper_bot_enabled", F.lit(True))).alias("keeper_bot_enabled"),
                 F.max("entrance_rate").alias("entrance_rate"),
                 F.max("exit_rate").alias("exit_rate")))


def discover_deployments(traces: DataFrame, settings: DataFrame) -> DataFrame:
    """Vault, silo and genesis block of each deployment transaction.

    Per (chain, transaction) in depth-first order: the silo is the first
    CREATE with a created address; the vault is the last CREATE2 with a
    created address before it. A vault deployed twice keeps its earliest
    deployment. Repeated trace rows count once.
    """
    t = (traces.dropDuplicates(["chain_id", "tx_hash", "trace_address"])
         .withColumn("path", trace_path(F.col("trace_address")))
         .withColumn("to_address", F.lower("to_address")))
    created = t.filter(F.col("to_address").isNotNull())
    silo = (created.filter(F.upper("type") == "CREATE")
            .groupBy("chain_id", "tx_hash")
            .agg(F.min(F.struct("path", "to_address", "block_number")).alias("silo")))
    vault = (created.filter(F.upper("type") == "CREATE2").join(silo, ["chain_id", "tx_hash"])
             .filter(F.col("path") < F.col("silo.path"))
             .groupBy("chain_id", "tx_hash")
             .agg(F.max(F.struct("path", "to_address")).alias("vault"),
                  F.first("silo").alias("silo")))
    per_tx = vault.select(
        "chain_id", "tx_hash",
        F.col("vault.to_address").alias("vault_address"),
        F.col("silo.to_address").alias("silo_address"),
        F.col("silo.block_number").alias("genesis_block_number"))
    first = (per_tx.groupBy("chain_id", "vault_address")
             .agg(F.min(F.struct("genesis_block_number", "tx_hash", "silo_address")).alias("d"))
             .select("chain_id", "vault_address", "d.silo_address", "d.genesis_block_number", "d.tx_hash"))
    return (first.join(current_settings(settings), ["chain_id", "vault_address"], "left")
            .select("chain_id", "vault_address", "silo_address", "genesis_block_number", "tx_hash",
                    F.coalesce("continue_indexing", F.lit(True)).alias("continue_indexing"),
                    F.coalesce("keeper_bot_enabled", F.lit(True)).alias("keeper_bot_enabled"),
                    "entrance_rate", "exit_rate"))


def active_deployments(deployments: DataFrame, chain_id: int | None = None) -> DataFrame:
    """Deployments still being indexed, optionally for one chain."""
    out = deployments.filter(F.col("continue_indexing"))
    if chain_id is not None:
        out = out.filter(F.col("chain_id") == chain_id)
    return out.select("chain_id", "vault_address", "silo_address", "genesis_block_number")
