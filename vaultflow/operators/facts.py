"""Typed fact tables: projections of accepted, decoded vault logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.operators.events import request_id_as_long
from vaultflow.operators.ingest import accepted

# The event types that each table is made from.
REQUESTS = ("deposit_request", "redeem_request")
SETTLEMENTS = ("settle_deposit", "settle_redeem")
CLAIMS = ("deposit", "withdraw")
CHANGES = ("rates_updated", "total_assets_updated", "state_updated", "paused", "unpaused")
SIGNALS = ("deposit_canceled", "referral")
TRANSFERS = ("transfer",)
USERS = (*REQUESTS, *CLAIMS, "referral")

BASE = ("chain_id", "vault_address", "block_number", "log_index", "event_timestamp")


def _of(decoded: DataFrame, *types: str) -> DataFrame:
    return accepted(decoded).filter(F.col("event_type").isin(*types))


def deposit_request_facts(decoded: DataFrame) -> DataFrame:
    """Deposit requests with a positive amount, starting as pending."""
    return (_of(decoded, "deposit_request").filter(F.col("assets") > 0)
            .select(*BASE, request_id_as_long(F.col("request_id")).alias("request_id"),
                    F.col("owner").alias("owner_address"),
                    F.col("controller").alias("controller_address"),
                    F.col("sender").alias("sender_address"), "assets",
                    F.lit("pending").alias("status")))


def redeem_request_facts(decoded: DataFrame) -> DataFrame:
    """Redeem requests with a positive share amount, starting as pending."""
    return (_of(decoded, "redeem_request").filter(F.col("shares") > 0)
            .select(*BASE, request_id_as_long(F.col("request_id")).alias("request_id"),
                    F.col("owner").alias("owner_address"),
                    F.col("controller").alias("controller_address"),
                    F.col("sender").alias("sender_address"), "shares",
                    F.lit("pending").alias("status")))


def settlement_facts(decoded: DataFrame) -> DataFrame:
    """Deposit and redeem settlements with the vault totals after settling."""
    return (_of(decoded, *SETTLEMENTS)
            .select(*BASE,
                    F.when(F.col("event_type") == "settle_deposit", F.lit("deposit"))
                    .otherwise(F.lit("redeem")).alias("settlement_type"),
                    "epoch_id", "total_assets", F.col("total_supply").alias("total_shares"),
                    F.col("assets").alias("settled_assets"),
                    F.col("shares").alias("settled_shares")))


def transfer_facts(decoded: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Share-token transfers, mints, burns and zero amounts included."""
    return (_of(decoded, *TRANSFERS)
            .select(*BASE, "from_address", "to_address", F.col("value").alias("amount"), *extra))


def claim_logs(decoded: DataFrame) -> DataFrame:
    """Every accepted Deposit / Withdraw log, zero amounts included.

    Claims complete requests whatever their amounts; ``return_facts`` keeps
    only the positive ones.
    """
    return (_of(decoded, *CLAIMS)
            .select(*BASE, "transaction_hash",
                    F.when(F.col("event_type") == "deposit", F.lit("deposit"))
                    .otherwise(F.lit("withdraw")).alias("return_type"),
                    F.col("owner").alias("owner_address"), "assets", "shares"))


def return_facts(decoded: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Claims whose assets and shares are both positive."""
    return (claim_logs(decoded).filter((F.col("assets") > 0) & (F.col("shares") > 0))
            .select(*BASE, "return_type", "owner_address", "assets", "shares", *extra))


def vault_change_facts(decoded: DataFrame) -> DataFrame:
    """Rate, posted-valuation and status changes of vaults."""
    et = F.col("event_type")
    kind = (F.when(et == "rates_updated", F.lit("rates"))
            .when(et == "total_assets_updated", F.lit("total_assets"))
            .otherwise(F.lit("status")))
    status = (F.when(et == "paused", F.lit("paused"))
              .when(et == "unpaused", F.lit("open"))
              .when(et == "state_updated",
                    F.element_at(F.array(F.lit("open"), F.lit("closing"), F.lit("closed")),
                                 F.col("state") + 1)))
    return (_of(decoded, *CHANGES)
            .select(*BASE, kind.alias("change_kind"),
                    F.col("rate_new_management").alias("management_rate"),
                    F.col("rate_new_performance").alias("performance_rate"),
                    F.when(et == "total_assets_updated", F.col("total_assets")).alias("total_assets"),
                    status.alias("status")))


def request_signal_facts(decoded: DataFrame) -> DataFrame:
    """Deposit cancels and referrals, which rewrite earlier requests."""
    is_cancel = F.col("event_type") == "deposit_canceled"
    return (_of(decoded, *SIGNALS)
            .select(*BASE,
                    F.when(is_cancel, F.lit("cancel")).otherwise(F.lit("referral")).alias("signal_type"),
                    request_id_as_long(F.col("request_id")).alias("request_id"),
                    F.when(is_cancel, F.col("controller")).alias("controller_address"),
                    F.when(~is_cancel, F.col("owner")).alias("owner_address"),
                    F.when(~is_cancel, F.col("referral")).alias("referral_address"),
                    F.when(~is_cancel, F.col("assets")).alias("assets")))


def derive_users(decoded: DataFrame) -> DataFrame:
    """One user per (chain, owner) seen in requests, claims or referrals."""
    from vaultflow.functions.ids import vault_id_col
    seen = (_of(decoded, *USERS)
            .filter(F.col("owner").isNotNull())
            .groupBy("chain_id", F.col("owner").alias("address"))
            .agg(F.min("event_timestamp").alias("created_at")))
    return seen.select(vault_id_col(F.col("chain_id"), F.col("address")).alias("user_id"),
                       "chain_id", "address", "created_at")
