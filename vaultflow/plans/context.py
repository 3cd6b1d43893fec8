"""Lazily built model tables of one input folder.

``VaultData`` wires the operators together: each property is a DataFrame
defined from the raw inputs (or from other properties) and built once per
object. Nothing is computed until an action runs, so a report pays only for
the part of the model it touches, and Catalyst prunes the rest.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.operators import facts, ingest, lifecycle, positions, snapshots
from vaultflow.operators.events import EVENT_TYPES, topics_of
from vaultflow.sources import deployments as dep
from vaultflow.sources import registry
from vaultflow.sources.logs import DEFAULT_HEADROOM
from vaultflow.session import WorkFolder, bound_methods
from vaultflow.sources.tables import InputTables


class VaultData:
    def __init__(self, spark: SparkSession, base: str, headroom: int = DEFAULT_HEADROOM,
                 materialize: bool = True, overrides: dict[str, DataFrame] | None = None,
                 events: Iterable[str] = EVENT_TYPES, chain_id: int | None = None):
        self.spark = spark
        bound_methods(spark)  # decoding a log takes hundreds of expressions
        self.inputs = InputTables(spark, base)
        self.headroom = headroom
        self.materialize = materialize
        # Input tables supplied as DataFrames instead of files (for example the
        # logs a stream has staged so far), or ``decoded_logs`` instead of raw ones.
        self.overrides = dict(overrides or {})
        # Logs of other event types, or of other chains if one is given, are neither read nor decoded.
        self.events = frozenset(events)
        self.chain_id = chain_id
        self._work: WorkFolder | None = None
        self._tables = 0

    def _cut(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once as Parquet under the shared checkpoint folder, read it back.

        The decoded vault logs feed every fact table, lifecycle and metric,
        and the request lifecycles and snapshot model feed most reports;
        without a cut each branch of a report would rebuild them (and Spark
        would re-plan them many times over). A written table (rather than
        an RDD checkpoint) is columnar, so later reads prune columns and
        push filters down; it sits in shared storage, so a lost executor
        does not force a recompute from raw logs.
        """
        if not self.materialize:
            return df
        if self._work is None:
            self._work = WorkFolder(self.spark, "model")
        self._tables += 1
        return self._work.keep(df, f"t{self._tables}")

    def __getattr__(self, name: str):
        # raw input tables by name: data.raw_logs, data.blocks, ...
        if name not in ("inputs", "overrides") and name in _INPUT_NAMES:
            if name in self.overrides:
                return self.overrides[name]
            return self.inputs.read(name)
        raise AttributeError(name)

    # dimensions ---------------------------------------------------------
    @cached_property
    def deployments(self) -> DataFrame:
        return self._cut(dep.discover_deployments(self.traces, self.deployment_settings))

    @cached_property
    def chains(self) -> DataFrame:
        return registry.register_chains(self.chain_registry, self.traces)

    @cached_property
    def tokens(self) -> DataFrame:
        return registry.register_tokens(self.token_reads)

    @cached_property
    def vaults(self) -> DataFrame:
        return self._cut(registry.register_vaults(self.deployments, self.vault_reads, self.tokens))

    @cached_property
    def vault_dim(self) -> DataFrame:
        return registry.vault_dimension(self.vaults, self.tokens, self.deployments)

    # ingest and facts ---------------------------------------------------
    @cached_property
    def decoded(self) -> DataFrame:
        if "decoded_logs" in self.overrides:
            return self._cut(self.overrides["decoded_logs"])
        logs = self.raw_logs if self.chain_id is None else self.raw_logs.filter(F.col("chain_id") == self.chain_id)
        # written out, the ranges have a known size, and all logs needn't be shuffled to find those of the vaults
        ranges = self._cut(ingest.ingest_ranges(self.deployments, self.heads, self.headroom))
        return self._cut(ingest.dedup_decode(ingest.logs_in_ranges(logs, ranges, topics_of(self.events)), self.blocks))

    def _logs(self, event_types: Iterable[str]) -> DataFrame:
        """The decoded logs, if they hold all these event types."""
        missing = sorted(set(event_types) - self.events)
        if missing:
            raise ValueError(f"this model was built without the events {', '.join(missing)}")
        return self.decoded

    @cached_property
    def headers(self) -> DataFrame:
        return ingest.ingest_vault_logs(self._logs(EVENT_TYPES))

    @cached_property
    def deposit_facts(self) -> DataFrame:
        return facts.deposit_request_facts(self._logs(["deposit_request"]))

    @cached_property
    def redeem_facts(self) -> DataFrame:
        return facts.redeem_request_facts(self._logs(["redeem_request"]))

    @cached_property
    def settlements(self) -> DataFrame:
        return facts.settlement_facts(self._logs(facts.SETTLEMENTS))

    @cached_property
    def transfers(self) -> DataFrame:
        return facts.transfer_facts(self._logs(facts.TRANSFERS))

    @cached_property
    def claims(self) -> DataFrame:
        return facts.claim_logs(self._logs(facts.CLAIMS))

    @cached_property
    def returns(self) -> DataFrame:
        return facts.return_facts(self._logs(facts.CLAIMS))

    @cached_property
    def returns_tx(self) -> DataFrame:
        """Returns plus their transaction hash."""
        return facts.return_facts(self._logs(facts.CLAIMS), extra=("transaction_hash",))

    @cached_property
    def transfers_tx(self) -> DataFrame:
        return facts.transfer_facts(self._logs(facts.TRANSFERS), extra=("transaction_hash",))

    @cached_property
    def changes(self) -> DataFrame:
        return facts.vault_change_facts(self._logs(facts.CHANGES))

    @cached_property
    def signals(self) -> DataFrame:
        return facts.request_signal_facts(self._logs(facts.SIGNALS))

    @cached_property
    def users(self) -> DataFrame:
        return facts.derive_users(self._logs(facts.USERS))


    # lifecycles ---------------------------------------------------------
    @cached_property
    def requests(self) -> DataFrame:
        return lifecycle.request_rows(self._logs(facts.REQUESTS))

    @cached_property
    def outcomes(self) -> DataFrame:
        """Requests of both sides with their settlements and claims, found in one pass for both."""
        settled = self._cut(lifecycle.settle_requests(self.requests, self.settlements))
        return self._cut(lifecycle.with_outcomes(self.requests, settled, self.claims))

    @cached_property
    def deposit_requests_tx(self) -> DataFrame:
        """Final deposit requests plus the request's transaction hash."""
        return self._cut(lifecycle.deposit_lifecycles(self.outcomes, self.signals, extra=("transaction_hash",)))

    @cached_property
    def redeem_requests_tx(self) -> DataFrame:
        return lifecycle.redeem_lifecycles(self.outcomes, extra=("transaction_hash",))

    @cached_property
    def deposit_requests(self) -> DataFrame:
        return self.deposit_requests_tx.select(*lifecycle.DEPOSIT_REQUEST_COLUMNS)

    @cached_property
    def redeem_requests(self) -> DataFrame:
        return self.redeem_requests_tx.select(*lifecycle.REDEEM_REQUEST_COLUMNS)

    @cached_property
    def request_totals(self) -> DataFrame:
        return positions.request_totals(self.deposit_requests, self.redeem_requests)

    @cached_property
    def user_flows(self) -> DataFrame:
        return positions.user_flows(self.returns)

    @cached_property
    def peer_transfers(self) -> DataFrame:
        return positions.peer_transfers(self.transfers, self.deployments)

    # snapshots and state ------------------------------------------------
    @cached_property
    def snapshot_model(self) -> DataFrame:
        return self._cut(snapshots.snapshot_model(self.settlements, self.changes, self.vaults,
                                                  self.deployments))

    @cached_property
    def snapshots(self) -> DataFrame:
        return snapshots.build_vault_snapshots(self.snapshot_model)

    @cached_property
    def latest(self) -> DataFrame:
        return snapshots.latest_snapshot(self.snapshots)

    @cached_property
    def vault_state(self) -> DataFrame:
        return snapshots.build_vault_state(self.vaults, self.changes, self.snapshot_model)


_INPUT_NAMES = frozenset(["raw_logs", "blocks", "heads", "traces", "chain_registry", "token_reads",
                          "vault_reads", "deployment_settings", "safe_balances", "keeper_reports",
                          "vault_metadata", "indexer_cursors"])
