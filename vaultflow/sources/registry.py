"""Chains, tokens and vaults registered from public reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.functions.ids import vault_id_col
from vaultflow.sources.schemas import AMOUNT, PRICE


# Reference SQL (DuckDB dialect) of the chains dimension; tests compare with it.
REGISTER_CHAINS_SQL = """
SELECT chainId AS chain_id, name,
       CASE WHEN coalesce(testnet, false) THEN 'testnet' ELSE 'mainnet' END AS network_type,
       nativeCurrency_symbol AS native_currency_symbol,
       json_extract_string(explorers, '$[0].url') AS explorer_url
FROM chain_registry WHERE chainId IN (SELECT chain_id FROM traces)
"""


def register_chains(chain_registry: DataFrame, traces: DataFrame) -> DataFrame:
    """Chains dimension for every registry chain that has a deployment trace."""
    used = traces.select("chain_id").distinct()
    reg = chain_registry.withColumnRenamed("chainId", "chain_id")
    return (reg.join(used, "chain_id", "left_semi")
            .select("chain_id", "name",
                    F.when(F.coalesce("testnet", F.lit(False)), F.lit("testnet"))
                    .otherwise(F.lit("mainnet")).alias("network_type"),
                    F.col("nativeCurrency_symbol").alias("native_currency_symbol"),
                    F.get_json_object("explorers", "$[0].url").alias("explorer_url")))


def register_tokens(token_reads: DataFrame) -> DataFrame:
    """One token per (chain, lower address); the earliest read wins.

    Among reads tied on ``read_at`` the smallest symbol wins, nulls last.
    Values are copied as read.
    """
    r = token_reads.withColumn("address", F.lower("address"))
    first = (r.groupBy("chain_id", "address")
             .agg(F.min(F.struct("read_at", F.col("symbol").isNull().alias("no_symbol"),
                                 "symbol", "name", "decimals")).alias("r")))
    return first.select(
        vault_id_col(F.col("chain_id"), F.col("address")).alias("token_id"),
        "chain_id", "address", "r.symbol", "r.name", "r.decimals",
        F.col("r.read_at").alias("created_at"))


def first_vault_reads(vault_reads: DataFrame) -> DataFrame:
    """Earliest read of each (chain, lower address); later reads never win."""
    r = vault_reads.withColumn("address", F.lower("address"))
    cols = [c for c in vault_reads.columns if c not in ("chain_id", "address", "read_at")]
    return (r.groupBy("chain_id", "address")
            .agg(F.min(F.struct("read_at", *cols)).alias("r"))
            .select("chain_id", F.col("address").alias("vault_address"), "r.*"))


def register_vaults(deployments: DataFrame, vault_reads: DataFrame, tokens: DataFrame) -> DataFrame:
    """Registered vaults: discovered deployments that were read, with defaults."""
    reads = first_vault_reads(vault_reads)
    share = tokens.select("chain_id", F.col("address").alias("vault_address"),
                          F.col("token_id").alias("vault_token_id"))
    asset = tokens.select("chain_id", F.col("address").alias("asset_l"),
                          F.col("token_id").alias("deposit_token_id"))
    v = (deployments.select("chain_id", "vault_address")
         .join(reads, ["chain_id", "vault_address"])
         .withColumn("asset_l", F.lower("asset"))
         .join(share, ["chain_id", "vault_address"], "left")
         .join(asset, ["chain_id", "asset_l"], "left"))
    return v.select(
        vault_id_col(F.col("chain_id"), F.col("vault_address")).alias("vault_id"),
        "chain_id", "vault_address", "name", "vault_token_id", "deposit_token_id",
        F.lit("yield_farming").alias("strategy_type"), F.lit("open").alias("status"),
        F.lit(0).cast(AMOUNT).alias("total_assets"),
        F.coalesce("management_rate", F.lit(0)).alias("management_rate"),
        F.coalesce("performance_rate", F.lit(0)).alias("performance_rate"),
        F.lit(0).cast(PRICE).alias("high_water_mark"),
        F.lit(0).cast(AMOUNT).alias("min_deposit"),
        F.lower("owner").alias("administrator_address"),
        F.lower("safe").alias("safe_address"),
        F.lower("valuation_manager").alias("price_oracle_address"),
        F.lower("whitelist_manager").alias("whitelist_manager_address"),
        F.lower("fee_receiver").alias("fee_receiver_address"),
        F.lower("fee_registry").alias("fee_registry_address"),
        F.col("asset_l").alias("asset_address"))


VAULT_COLUMNS = ("vault_id", "chain_id", "vault_address", "name", "vault_token_id",
                 "deposit_token_id", "strategy_type", "status", "total_assets",
                 "management_rate", "performance_rate", "high_water_mark", "min_deposit",
                 "administrator_address", "safe_address", "price_oracle_address",
                 "whitelist_manager_address", "fee_receiver_address", "fee_registry_address")


def seed_indexer_cursors(vaults: DataFrame) -> DataFrame:
    """Initial cursor per newly registered vault: not started, syncing."""
    return vaults.select("vault_id", "chain_id", "vault_address",
                         F.lit(None).cast("bigint").alias("last_processed_block"),
                         F.lit(True).alias("is_syncing"), F.lit(False).alias("in_sync"))


def vault_dimension(vaults: DataFrame, tokens: DataFrame, deployments: DataFrame) -> DataFrame:
    """Vault with share and deposit token details, silo, flags and rates."""
    share = tokens.select("chain_id", F.col("address").alias("vault_address"),
                          F.col("symbol").alias("vault_symbol"),
                          F.col("decimals").alias("vault_decimals"))
    asset = tokens.select("chain_id", F.col("address").alias("asset_address"),
                          F.col("symbol").alias("token_symbol"),
                          F.col("decimals").alias("token_decimals"))
    dep = deployments.select("chain_id", "vault_address", "silo_address", "genesis_block_number",
                             "continue_indexing", "keeper_bot_enabled", "entrance_rate", "exit_rate")
    return (vaults.join(share, ["chain_id", "vault_address"], "left")
            .join(asset, ["chain_id", "asset_address"], "left")
            .join(dep, ["chain_id", "vault_address"], "left")
            .select("chain_id", "vault_id", "vault_address", F.col("name").alias("vault_name"),
                    "vault_symbol", "vault_decimals",
                    F.when(F.col("deposit_token_id").isNotNull(), F.col("asset_address"))
                    .alias("token_address"),
                    "token_symbol", "token_decimals", "silo_address", "genesis_block_number",
                    "continue_indexing", "keeper_bot_enabled", "entrance_rate", "exit_rate",
                    "management_rate", "performance_rate", "safe_address", "fee_receiver_address"))
