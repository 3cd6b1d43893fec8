"""Reports built from the tables of one finished refresh."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.plans import keeper, reports
from vaultflow.plans.context import VaultData
from vaultflow.plans.refresh import current_run, publish, refresh_vault_tables, run_table
from vaultflow.streaming.tables import published_root

KEY = ["chain_id", "block_number", "log_index"]
# model tables by the name they are published under
PUBLISHED = {
    "deployments": "discover_deployments", "chains": "register_chains", "tokens": "register_tokens", "headers": "ingest_vault_logs",
    "deposit_facts": "deposit_request_facts", "redeem_facts": "redeem_request_facts", "settlements": "settlement_facts",
    "transfers": "transfer_facts", "returns": "return_facts", "changes": "vault_change_facts", "signals": "request_signal_facts",
    "users": "derive_users", "deposit_requests": "build_deposit_requests", "redeem_requests": "build_redeem_requests",
    "snapshots": "build_vault_snapshots", "vault_state": "build_vault_state", "bot_status": "apply_keeper_reports",
}


class PublishedData(VaultData):
    """The model as one refresh run published it.

    Whatever a refresh derives is read from its tables, never built from raw logs.
    Chain heads, cursors, balances and metadata are no derived tables; they are read
    as they are now.
    """

    def __init__(self, spark: SparkSession, base: str, run_dir: str):
        super().__init__(spark, base)
        self.run_dir = run_dir

    def table(self, name: str) -> DataFrame:
        return run_table(self.spark, self.run_dir, name)

    @cached_property
    def vaults(self) -> DataFrame:
        return self.table("register_vaults").join(self.table("vault_assets"), ["chain_id", "vault_address"], "left")

    @property
    def decoded(self) -> DataFrame:
        raise AttributeError("published reports don't decode raw logs")

    def _with_hash(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.headers.select(*KEY, "transaction_hash"), KEY)

    @cached_property
    def deposit_requests_tx(self) -> DataFrame:
        return self._with_hash(self.deposit_requests)

    @cached_property
    def redeem_requests_tx(self) -> DataFrame:
        return self._with_hash(self.redeem_requests)

    @cached_property
    def returns_tx(self) -> DataFrame:
        return self._with_hash(self.returns)

    @cached_property
    def transfers_tx(self) -> DataFrame:
        return self._with_hash(self.transfers)


def _published(name: str) -> cached_property:
    found = cached_property(lambda self: self.table(PUBLISHED[name]))
    found.__set_name__(PublishedData, name)
    return found


for _name in PUBLISHED:
    setattr(PublishedData, _name, _published(_name))


def report_tables(data: PublishedData) -> dict[str, DataFrame]:
    """Every report for all chains and users."""
    readiness = keeper.keeper_readiness(data, bot_status=data.bot_status)
    return {
        "integrated_position": reports.integrated_position(data),
        "user_position": reports.user_position(data),
        "user_activity": reports.user_activity(data),
        "snapshot_history": reports.snapshot_history(data),
        "vault_metadata_report": reports.vault_metadata_report(data),
        "keeper_readiness": readiness,
        "keeper_actions": keeper.keeper_actions(data, readiness),
        "sync_status": keeper.sync_status(data, bot_status=data.bot_status),
    }


def publish_reports(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write all reports from the latest finished refresh and return their rows per chain.

    The refresh is chosen once, so all reports agree even if a newer one ends in the
    meantime; without any, one is made first. Reports are published together below
    ``<root>/reports``: readers see all old ones until the last new one is written, and
    a run that stopped leaves nothing that they would see.
    """
    root = (root or published_root(spark, base)).rstrip("/")
    if current_run(spark, root) is None:
        refresh_vault_tables(spark, base, root)
    tables = report_tables(PublishedData(spark, base, current_run(spark, root)))
    run_dir = publish(spark, f"{root}/reports", tables)
    counts = [run_table(spark, run_dir, name).groupBy("chain_id").agg(F.count("*").alias("rows"))
              .select(F.lit(name).alias("report_name"), "chain_id", "rows") for name in tables]
    return reduce(DataFrame.unionByName, counts)
