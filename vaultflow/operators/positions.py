"""Per-owner totals, claim flows, share ledgers and peer transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.sources.schemas import AMOUNT

VAULT = ["chain_id", "vault_address"]
OWNER = ["chain_id", "vault_address", "owner_address"]
ZERO_ADDRESS = "0x" + "0" * 40


def _zero():
    return F.lit(0).cast(AMOUNT)


def request_totals(deposit_requests: DataFrame, redeem_requests: DataFrame) -> DataFrame:
    """Pending, settled and completed totals of each side per owner and vault.

    Each side is aggregated on its own before the two are joined, so the
    number of requests on one side never multiplies the other. Canceled
    deposits count nowhere.
    """
    def side(df: DataFrame, amount: str, prefix: str, suffix: str) -> DataFrame:
        aggs = [F.sum(F.when(F.col("status") == st, F.col(amount))).alias(f"{st}_{suffix}")
                for st in ("pending", "settled", "completed")]
        return df.groupBy(*OWNER).agg(*aggs)
    d = side(deposit_requests, "assets", "d", "deposits")
    r = side(redeem_requests, "shares", "r", "redeems")
    cols = ["pending_deposits", "settled_deposits", "completed_deposits",
            "pending_redeems", "settled_redeems", "completed_redeems"]
    return (d.join(r, OWNER, "full")
            .select(*OWNER, *[F.coalesce(F.col(c), _zero()).cast(AMOUNT).alias(c) for c in cols]))


def user_flows(returns: DataFrame) -> DataFrame:
    """Assets deposited and withdrawn through claims and the net shares."""
    dep = F.col("return_type") == "deposit"
    return (returns.groupBy(*OWNER)
            .agg(F.sum(F.when(dep, F.col("assets"))).alias("d"),
                 F.sum(F.when(~dep, F.col("assets"))).alias("w"),
                 F.sum(F.when(dep, F.col("shares")).otherwise(-F.col("shares"))).alias("n"))
            .select(*OWNER, F.coalesce("d", _zero()).cast(AMOUNT).alias("deposited_assets"),
                    F.coalesce("w", _zero()).cast(AMOUNT).alias("withdrawn_assets"),
                    F.coalesce("n", _zero()).cast(AMOUNT).alias("net_shares")))


def claimable_owners(deposit_requests: DataFrame) -> DataFrame:
    """Sorted distinct owners with settled deposit requests waiting for a claim."""
    return (deposit_requests.filter(F.col("status") == "settled")
            .groupBy(*VAULT)
            .agg(F.sort_array(F.collect_set(F.lower("owner_address"))).alias("owners"))
            .select(*VAULT, "owners", F.size("owners").cast("bigint").alias("owner_count")))


def peer_transfers(transfers: DataFrame, deployments: DataFrame, address: str | None = None,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Transfers between wallets, one row per distinct party.

    A transfer touching any vault or silo of its chain is excluded (two
    anti joins against the small deployment table); the zero address is not
    excluded. ``direction`` is 'out' for the sender, 'in' for the receiver
    and 'self' when both are the party.
    """
    contracts = (deployments.select("chain_id", F.col("vault_address").alias("a"))
                 .unionByName(deployments.select("chain_id", F.col("silo_address").alias("a")))
                 .filter(F.col("a").isNotNull()).distinct())
    t = (transfers
         .join(contracts.withColumnRenamed("a", "from_address"), ["chain_id", "from_address"], "left_anti")
         .join(contracts.withColumnRenamed("a", "to_address"), ["chain_id", "to_address"], "left_anti"))
    parties = t.withColumn("party_address", F.explode(F.array_distinct(
        F.array(F.col("from_address"), F.col("to_address")))))
    parties = parties.filter(F.col("party_address").isNotNull())
    if address is not None:
        parties = parties.filter(F.col("party_address") == address.lower())
    is_from = F.col("party_address") == F.col("from_address")
    is_to = F.col("party_address") == F.col("to_address")
    direction = (F.when(is_from & is_to, F.lit("self")).when(is_from, F.lit("out"))
                 .otherwise(F.lit("in")))
    return parties.select("chain_id", "vault_address", "block_number", "log_index", "event_timestamp",
                          "party_address", direction.alias("direction"), "from_address",
                          "to_address", "amount", *extra)


def share_ledger_balances(transfers: DataFrame) -> DataFrame:
    """Net share balance of every holder from all transfers, mints and burns.

    Each transfer contributes one row per distinct party (a self-transfer
    nets to 0 and counts once); the zero address is no holder.
    """
    rows = transfers.withColumn("holder_address", F.explode(F.array_distinct(
        F.array(F.col("from_address"), F.col("to_address")))))
    rows = rows.filter(F.col("holder_address").isNotNull() & (F.col("holder_address") != ZERO_ADDRESS))
    h = F.col("holder_address")
    signed = (F.when((h == F.col("to_address")) & (h == F.col("from_address")), _zero())
              .when(h == F.col("to_address"), F.col("amount"))
              .otherwise(-F.col("amount")))
    return (rows.groupBy("chain_id", "vault_address", "holder_address")
            .agg(F.sum(signed).cast(AMOUNT).alias("balance"),
                 F.count(F.lit(1)).alias("transfer_count")))
