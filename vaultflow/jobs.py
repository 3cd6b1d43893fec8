"""Ready-to-run jobs: each takes a session and an input folder, returns a DataFrame.

The folder holds the raw inputs as ``<table>.parquet``. Every job builds
its result from those inputs (or from tables Spark derives from them), so
its work grows with the data. Jobs with parameters expose them as keyword
arguments with the documented defaults. Jobs that own a table also
publish it below the shared checkpoint folder (``plans/refresh.py``), together
with the rows they reject or hold back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.operators import events as ev
from vaultflow.operators import eta, facts, gains
from vaultflow.operators import ingest as ing
from vaultflow.operators import lifecycle as lc
from vaultflow.operators import positions as pos
from vaultflow.operators import snapshots as sn
from vaultflow.plans import accounts, analytics, keeper, performance, quality, reports, resume
from vaultflow.plans.context import VaultData
from vaultflow.plans.event_store import EventStore
from vaultflow.plans.refresh import job_root, publish_job
from vaultflow.sources import deployments as dep
from vaultflow.sources import logs as lg
from vaultflow.sources.registry import VAULT_COLUMNS, first_vault_reads, seed_indexer_cursors

DEFAULT_AS_OF = sn.DEFAULT_AS_OF


# Events behind the request lifecycles of both sides, and behind the snapshots.
LIFECYCLES = (*facts.REQUESTS, *facts.SETTLEMENTS, *facts.CLAIMS, *facts.SIGNALS)
SNAPSHOTS = (*facts.SETTLEMENTS, *facts.CHANGES)


def _data(spark: SparkSession, base: str, *events: str, chain_id: int | None = None) -> VaultData:
    """The model of a folder; with event types or a chain, only their logs are read and decoded."""
    return VaultData(spark, base, events=events or ev.EVENT_TYPES, chain_id=chain_id)


# sources and dimensions ------------------------------------------------------

def register_chains(spark: SparkSession, base: str) -> DataFrame:
    return publish_job(spark, base, "register_chains", register_chains=_data(spark, base).chains)


def discover_deployments(spark: SparkSession, base: str) -> DataFrame:
    found = _data(spark, base).deployments.select(*dep.FACTORY_COLUMNS)
    return publish_job(spark, base, "discover_deployments", discover_deployments=found)


def active_deployments(spark: SparkSession, base: str, chain_id: int | None = None) -> DataFrame:
    return dep.active_deployments(_data(spark, base).deployments, chain_id)


def register_tokens(spark: SparkSession, base: str) -> DataFrame:
    return publish_job(spark, base, "register_tokens", register_tokens=_data(spark, base).tokens)


def register_vaults(spark: SparkSession, base: str) -> DataFrame:
    vaults = _data(spark, base).vaults
    return publish_job(spark, base, "register_vaults", register_vaults=vaults.select(*VAULT_COLUMNS),
                       indexer_seed=seed_indexer_cursors(vaults))


def vault_dimension(spark: SparkSession, base: str) -> DataFrame:
    return _data(spark, base).vault_dim


# raw logs ----------------------------------------------------------------------

def scan_logs(spark: SparkSession, base: str, contracts: DataFrame | None = None,
              from_block: int | None = None, to_block: int | None = None,
              topics: tuple[str, ...] = ev.TRACKED_TOPICS) -> DataFrame:
    d = _data(spark, base)
    if contracts is None:
        contracts = dep.active_deployments(d.deployments).select(
            "chain_id", F.col("vault_address").alias("address"))
    return lg.scan_logs(d.raw_logs, contracts, topics, from_block, to_block)


def decode_logs(spark: SparkSession, base: str) -> DataFrame:
    raw = _data(spark, base).raw_logs.filter(F.col("topic0").isin(list(ev.TRACKED_TOPICS)))
    unique = raw.dropDuplicates(list(lg.LOG_KEY)).withColumn("address", F.lower("address"))
    decoded = ev.with_decoded_args(unique).select(*ev.DECODED_COLUMNS)
    publish_job(spark, base, "decode_logs", rejected_logs=decoded.filter(F.col("status") != ev.STATUS_OK))
    return decoded


def confirmed_logs(spark: SparkSession, base: str, headroom: int = lg.DEFAULT_HEADROOM) -> DataFrame:
    d = _data(spark, base)
    publish_job(spark, base, "confirmed_logs", held_logs=lg.held_logs(d.raw_logs, d.heads, headroom))
    return lg.confirmed_logs(d.raw_logs, d.heads, headroom)


def dedup_logs(spark: SparkSession, base: str) -> DataFrame:
    return lg.dedup_logs(_data(spark, base).raw_logs)


def attach_block_time(spark: SparkSession, base: str) -> DataFrame:
    d = _data(spark, base)
    logs = d.raw_logs.select(*lg.LOG_KEY).distinct()
    return lg.attach_block_time(logs, d.blocks).select(*lg.LOG_KEY, "event_timestamp", "missing_block")


# ingest and facts ----------------------------------------------------------------

def event_store(spark: SparkSession, base: str) -> EventStore:
    """The stored event tables of an input folder, to which the ingest jobs append."""
    return EventStore(spark, job_root(spark, base, "events"))


def ingest_vault_logs(spark: SparkSession, base: str) -> DataFrame:
    """Event headers; appends those not stored yet, with their typed facts, the rejected logs and every vault's cursor."""
    return resume.append_vault_logs(_data(spark, base), event_store(spark, base))


def resume_vault_ingest(spark: SparkSession, base: str, cursors: DataFrame | None = None) -> DataFrame:
    """Ingest after every vault's saved cursor only; pass the stored ``indexer_state`` to go on from the last run."""
    return resume.resume_vault_ingest(_data(spark, base), event_store(spark, base), cursors)


def rejected_vault_logs(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined vault logs with the reason they were rejected."""
    return ing.rejected_logs(_data(spark, base).decoded)


def chain_order(spark: SparkSession, base: str) -> DataFrame:
    return ing.chain_order(_data(spark, base).headers)


def event_ids(spark: SparkSession, base: str) -> DataFrame:
    return ing.event_ids(_data(spark, base).headers)


def deposit_request_facts(spark: SparkSession, base: str) -> DataFrame:
    return _data(spark, base, "deposit_request").deposit_facts


def redeem_request_facts(spark: SparkSession, base: str) -> DataFrame:
    return _data(spark, base, "redeem_request").redeem_facts


def settlement_facts(spark: SparkSession, base: str) -> DataFrame:
    return _data(spark, base, *facts.SETTLEMENTS).settlements


def transfer_facts(spark: SparkSession, base: str) -> DataFrame:
    return _data(spark, base, *facts.TRANSFERS).transfers


def return_facts(spark: SparkSession, base: str) -> DataFrame:
    return _data(spark, base, *facts.CLAIMS).returns


def vault_change_facts(spark: SparkSession, base: str) -> DataFrame:
    return _data(spark, base, *facts.CHANGES).changes


def request_signal_facts(spark: SparkSession, base: str) -> DataFrame:
    return _data(spark, base, *facts.SIGNALS).signals


def derive_users(spark: SparkSession, base: str) -> DataFrame:
    return publish_job(spark, base, "derive_users", derive_users=_data(spark, base, *facts.USERS).users)


def peer_transfers(spark: SparkSession, base: str, address: str | None = None) -> DataFrame:
    d = _data(spark, base, *facts.TRANSFERS)
    return pos.peer_transfers(d.transfers, d.deployments, address)


# lifecycles ------------------------------------------------------------------------

def settle_requests(spark: SparkSession, base: str) -> DataFrame:
    d = _data(spark, base, *facts.REQUESTS, *facts.SETTLEMENTS)
    return lc.settle_requests(d.requests, d.settlements)


def cancel_requests(spark: SparkSession, base: str) -> DataFrame:
    d = _data(spark, base, *facts.REQUESTS, *facts.SIGNALS)
    dep_r = d.requests.filter(F.col("side") == "deposit")
    return lc.cancel_requests(dep_r, d.signals).select(
        "chain_id", "block_number", "log_index", "vault_address", "cancel_count",
        "first_cancel_at", "last_cancel_at")


def complete_requests(spark: SparkSession, base: str) -> DataFrame:
    d = _data(spark, base, *facts.REQUESTS, *facts.SETTLEMENTS, *facts.CLAIMS)
    settled = lc.settle_requests(d.requests, d.settlements)
    return lc.complete_requests(d.requests, settled, d.claims)


def attribute_referrals(spark: SparkSession, base: str) -> DataFrame:
    d = _data(spark, base, *facts.REQUESTS, *facts.SIGNALS)
    return lc.attribute_referrals(d.requests.filter(F.col("side") == "deposit"), d.signals)


def build_deposit_requests(spark: SparkSession, base: str) -> DataFrame:
    return publish_job(spark, base, "build_deposit_requests", build_deposit_requests=_data(spark, base, *LIFECYCLES).deposit_requests)


def build_redeem_requests(spark: SparkSession, base: str) -> DataFrame:
    return publish_job(spark, base, "build_redeem_requests", build_redeem_requests=_data(spark, base, *LIFECYCLES).redeem_requests)


def transition_parties(spark: SparkSession, base: str) -> DataFrame:
    d = _data(spark, base, *facts.REQUESTS, *facts.SETTLEMENTS)
    return lc.transition_parties(d.requests, d.settlements)


def request_totals(spark: SparkSession, base: str) -> DataFrame:
    return _data(spark, base, *LIFECYCLES).request_totals


def claimable_owners(spark: SparkSession, base: str) -> DataFrame:
    return pos.claimable_owners(_data(spark, base, *LIFECYCLES).deposit_requests)


def user_flows(spark: SparkSession, base: str) -> DataFrame:
    return _data(spark, base, *facts.CLAIMS).user_flows


# snapshots -------------------------------------------------------------------------

def nearest_snapshot_anchor(spark: SparkSession, base: str) -> DataFrame:
    d = _data(spark, base, *facts.SETTLEMENTS)
    return sn.nearest_snapshot_anchor(sn.priced_settlements(d.settlements)).select(
        "chain_id", "vault_address", "block_number", "log_index", "anchor_block_number",
        "anchor_log_index", "anchor_time")


def rates_as_of(spark: SparkSession, base: str) -> DataFrame:
    d = _data(spark, base, *SNAPSHOTS)
    return sn.rates_as_of(d.settlements, d.changes, d.vaults)


def high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    return _data(spark, base, *SNAPSHOTS).snapshot_model.select(
        "chain_id", "vault_address", "block_number", "log_index", "eligible", "share_price",
        "mark_before", "mark_after")


def build_vault_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return publish_job(spark, base, "build_vault_snapshots", build_vault_snapshots=_data(spark, base, *SNAPSHOTS).snapshots)


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return _data(spark, base, *SNAPSHOTS).latest


def snapshot_as_of(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   lag: dt.timedelta = dt.timedelta(hours=12)) -> DataFrame:
    return sn.snapshot_as_of(_data(spark, base, *SNAPSHOTS).snapshots, as_of, lag)


def time_range_filter(spark: SparkSession, base: str, range_key: str = "all",
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return sn.time_range_filter(_data(spark, base, *SNAPSHOTS).snapshots, range_key, as_of)


def build_vault_state(spark: SparkSession, base: str) -> DataFrame:
    return publish_job(spark, base, "build_vault_state", build_vault_state=_data(spark, base, *SNAPSHOTS).vault_state)


# reports ---------------------------------------------------------------------------

def integrated_position(spark: SparkSession, base: str, chain_id: int | None = None,
                        as_of: dt.datetime = DEFAULT_AS_OF, address: str | None = None) -> DataFrame:
    return reports.integrated_position(_data(spark, base, *LIFECYCLES, *facts.CHANGES, chain_id=chain_id), chain_id, as_of, address)


def user_position(spark: SparkSession, base: str, chain_id: int | None = None,
                  address: str | None = None) -> DataFrame:
    return reports.user_position(_data(spark, base, *LIFECYCLES, *facts.CHANGES, chain_id=chain_id), chain_id, address)


def user_activity(spark: SparkSession, base: str, chain_id: int | None = None,
                  address: str | None = None) -> DataFrame:
    return reports.user_activity(_data(spark, base, *LIFECYCLES, *facts.TRANSFERS, chain_id=chain_id), chain_id, address)


def paginate_activity(spark: SparkSession, base: str, address: str | None = None, offset: int = 0,
                      limit: int = 20) -> DataFrame:
    return reports.paginate_activity(_data(spark, base, *LIFECYCLES, *facts.TRANSFERS), address, offset, limit)


def paginate_positions(spark: SparkSession, base: str, address: str | None = None, chain_id: int | None = None,
                       offset: int = 0, limit: int = 20) -> DataFrame:
    return reports.paginate_positions(_data(spark, base, *LIFECYCLES, *facts.CHANGES, chain_id=chain_id), address, chain_id, offset, limit)


def result_totals(spark: SparkSession, base: str, address: str | None = None, offset: int = 0,
                  limit: int = 20) -> DataFrame:
    return reports.result_totals(_data(spark, base, *LIFECYCLES, *facts.TRANSFERS), address, offset, limit)


def snapshot_history(spark: SparkSession, base: str, chain_id: int | None = None,
                     range_key: str = "all", as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return reports.snapshot_history(_data(spark, base, *SNAPSHOTS, chain_id=chain_id), chain_id, range_key, as_of)


def vault_metadata_report(spark: SparkSession, base: str,
                          vault: tuple[int, str] | None = None) -> DataFrame:
    return reports.vault_metadata_report(_data(spark, base), vault)


# keeper ----------------------------------------------------------------------------

def vault_work_flags(spark: SparkSession, base: str) -> DataFrame:
    return keeper.vault_work_flags(_data(spark, base, *LIFECYCLES, *facts.CHANGES))


def apply_keeper_reports(spark: SparkSession, base: str) -> DataFrame:
    d = _data(spark, base)
    return publish_job(spark, base, "apply_keeper_reports", bot_status=keeper.apply_keeper_reports(d),
                       rejected_keeper_reports=keeper.rejected_keeper_reports(d))


def keeper_readiness(spark: SparkSession, base: str, chain_id: int | None = None) -> DataFrame:
    return keeper.keeper_readiness(_data(spark, base, *LIFECYCLES, *facts.CHANGES, chain_id=chain_id), chain_id)


def keeper_actions(spark: SparkSession, base: str) -> DataFrame:
    return keeper.keeper_actions(_data(spark, base, *LIFECYCLES, *facts.CHANGES))


def sync_status(spark: SparkSession, base: str, headroom: int = lg.DEFAULT_HEADROOM) -> DataFrame:
    return keeper.sync_status(_data(spark, base), headroom)


# quality ---------------------------------------------------------------------------

def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    return quality.constraint_violations(_data(spark, base))


def log_integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    return quality.log_integrity_audit(_data(spark, base))


# analytics -------------------------------------------------------------------------

def realized_gains(spark: SparkSession, base: str) -> DataFrame:
    """Every withdrawal's shares matched with the deposits they came from, first in, first out."""
    return gains.realized_gains(_data(spark, base, *facts.CLAIMS).returns)


def investor_statements(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    d = _data(spark, base, *facts.CLAIMS, *facts.SETTLEMENTS)
    return accounts.investor_statements(d.returns, d.settlements, as_of)


def investor_returns(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    d = _data(spark, base, *facts.CLAIMS, *facts.SETTLEMENTS)
    return performance.investor_returns(d.returns, d.settlements, as_of)


def token_yield_index(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    d = _data(spark, base, *facts.SETTLEMENTS)
    return performance.token_yield_index(d.settlements, first_vault_reads(d.vault_reads).withColumn("token_address", F.lower("asset")), as_of)


def claim_entitlements(spark: SparkSession, base: str) -> DataFrame:
    d = _data(spark, base, *LIFECYCLES)
    requests = eta.all_requests(d.deposit_requests, d.redeem_requests)
    return accounts.claim_entitlements(requests, lc.settle_requests(d.requests, d.settlements), d.settlements, d.returns)


def daily_request_backlog(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    d = _data(spark, base, *facts.REQUESTS, *facts.SETTLEMENTS, *facts.SIGNALS)
    canceled = lc.cancel_requests(d.requests.filter("side = 'deposit'"), d.signals)
    return accounts.daily_request_backlog(d.requests, lc.settle_requests(d.requests, d.settlements), canceled, as_of)


def fund_structure_tvl(spark: SparkSession, base: str) -> DataFrame:
    d = _data(spark, base, *SNAPSHOTS)
    tokens = first_vault_reads(d.vault_reads).withColumn("token_address", F.lower("asset"))
    return accounts.fund_structure_tvl(reports.vault_metadata_report(d), tokens, d.latest)


def redeem_liquidity(spark: SparkSession, base: str) -> DataFrame:
    return accounts.redeem_liquidity(_data(spark, base, *LIFECYCLES, *facts.CHANGES))


def share_supply_audit(spark: SparkSession, base: str) -> DataFrame:
    d = _data(spark, base, *facts.SETTLEMENTS, *facts.TRANSFERS)
    return accounts.share_supply_audit(d.settlements, d.transfers)


def settlement_wait_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.settlement_wait_quantiles(_data(spark, base, *LIFECYCLES))


def settlement_eta(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """When pending requests will probably be settled; also publishes how earlier predictions have come true."""
    d = _data(spark, base, *LIFECYCLES)
    requests = eta.all_requests(d.deposit_requests, d.redeem_requests)
    return publish_job(spark, base, "settlement_eta", settlement_eta=eta.settlement_eta(requests, as_of), settlement_eta_check=eta.check_eta(requests, as_of))


def claim_latency(spark: SparkSession, base: str) -> DataFrame:
    return analytics.claim_latency(_data(spark, base, *LIFECYCLES))


def approx_daily_active_wallets(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_daily_active_wallets(_data(spark, base, *facts.REQUESTS, *facts.CLAIMS, *facts.TRANSFERS))


def heavy_hitter_wallets(spark: SparkSession, base: str) -> DataFrame:
    return analytics.heavy_hitter_wallets(_data(spark, base, "deposit_request"))


def wallet_clusters(spark: SparkSession, base: str) -> DataFrame:
    return analytics.wallet_clusters(_data(spark, base, *facts.TRANSFERS))


def apy_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return analytics.apy_anomalies(_data(spark, base, *SNAPSHOTS))


def share_ledger_balances(spark: SparkSession, base: str) -> DataFrame:
    return analytics.share_ledger(_data(spark, base, *facts.TRANSFERS))


def holder_concentration(spark: SparkSession, base: str) -> DataFrame:
    return analytics.holder_concentration(_data(spark, base, *facts.TRANSFERS))


def daily_vault_metrics(spark: SparkSession, base: str) -> DataFrame:
    return analytics.daily_vault_metrics(_data(spark, base, *LIFECYCLES, *facts.CHANGES))


def chain_tvl_by_token(spark: SparkSession, base: str) -> DataFrame:
    return analytics.chain_tvl_by_token(_data(spark, base, *SNAPSHOTS))


def performance_fee_revenue_monthly(spark: SparkSession, base: str) -> DataFrame:
    return analytics.performance_fee_revenue_monthly(_data(spark, base, *SNAPSHOTS))


def vault_fee_accrual(spark: SparkSession, base: str) -> DataFrame:
    return analytics.vault_fee_accrual(_data(spark, base, *SNAPSHOTS))


def top_depositors(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_depositors(_data(spark, base, *LIFECYCLES))


def referral_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return analytics.referral_leaderboard(_data(spark, base, *LIFECYCLES))


def request_cancel_rates(spark: SparkSession, base: str) -> DataFrame:
    return analytics.request_cancel_rates(_data(spark, base, *LIFECYCLES))


def settlement_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return analytics.settlement_reconciliation(_data(spark, base, *facts.REQUESTS, *facts.SETTLEMENTS, *facts.SIGNALS))


def max_drawdown_by_vault(spark: SparkSession, base: str) -> DataFrame:
    return analytics.max_drawdown_by_vault(_data(spark, base, *SNAPSHOTS))


def user_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return analytics.user_cohort_retention(_data(spark, base, *facts.REQUESTS, *facts.CLAIMS))


def redeem_propensity(spark: SparkSession, base: str) -> DataFrame:
    return analytics.redeem_propensity(_data(spark, base))


def tvl_forecast(spark: SparkSession, base: str) -> DataFrame:
    return analytics.tvl_forecast(_data(spark, base, *SNAPSHOTS))


# streams and the full refresh ------------------------------------------------------

def stream_ingest_vault_logs(spark: SparkSession, base: str) -> DataFrame:
    from vaultflow.streaming.jobs import stream_ingest_vault_logs as run
    return run(spark, base)


def stream_request_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    from vaultflow.streaming.jobs import stream_request_lifecycle as run
    return run(spark, base)


def stream_vault_snapshots(spark: SparkSession, base: str) -> DataFrame:
    from vaultflow.streaming.jobs import stream_vault_snapshots as run
    return run(spark, base)


def stream_redeem_surges(spark: SparkSession, base: str) -> DataFrame:
    from vaultflow.streaming.jobs import stream_redeem_surges as run
    return run(spark, base)


def hourly_vault_flows_stream(spark: SparkSession, base: str) -> DataFrame:
    from vaultflow.streaming.jobs import hourly_vault_flows_stream as run
    return run(spark, base)


def stream_keeper_status(spark: SparkSession, base: str) -> DataFrame:
    from vaultflow.streaming.keeper_stream import stream_keeper_status as run
    return run(spark, base)


def refresh_vault_tables(spark: SparkSession, base: str) -> DataFrame:
    from vaultflow.plans.refresh import refresh_vault_tables as run
    return run(spark, base)


def publish_reports(spark: SparkSession, base: str) -> DataFrame:
    """Write every report from the latest refresh's tables; returns the rows per report and chain."""
    from vaultflow.plans.published import publish_reports as run
    return run(spark, base)
