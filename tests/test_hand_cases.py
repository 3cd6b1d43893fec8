"""Hand-made cases for request lifecycles, snapshots and deployments.

The inputs are decoded-log rows invented for the tests; addresses are
made-up placeholders.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vaultflow.operators import facts, lifecycle, snapshots
from vaultflow.operators.events import ARG_COLUMNS
from vaultflow.sources.deployments import discover_deployments
from vaultflow.sources.schemas import DEPLOYMENT_SETTINGS, TRACES

T0 = dt.datetime(2025, 3, 1)
VAULT = "0x" + "aa" * 20
ALICE = "0x" + "01" * 20
BOB = "0x" + "02" * 20
REFERRER = "0x" + "0f" * 20

DECODED_SCHEMA = ("chain_id int, vault_address string, block_number bigint, log_index int, "
                  "transaction_hash string, event_type string, event_timestamp timestamp_ntz, "
                  "reject_reason string, " + ", ".join(f"{c} {t}" for c, t in ARG_COLUMNS))


def decoded(spark, events):
    """events: (block, log, type, hours, args) -> decoded rows of one vault."""
    rows = []
    for block, log, etype, hours, args in events:
        row = {c: None for c, _ in ARG_COLUMNS}
        row.update(args)
        rows.append((1, VAULT, block, log, f"0xtx{block}{log}", etype, T0 + dt.timedelta(hours=hours), None,
                     *[row[c] for c, _ in ARG_COLUMNS]))
    return spark.createDataFrame(rows, DECODED_SCHEMA)


def dep(owner, assets=10, rid=1):
    return {"owner": owner, "controller": owner, "sender": owner, "assets": Decimal(assets),
            "request_id": Decimal(rid)}


def settle(assets=1000, shares=1000):
    return {"total_assets": Decimal(assets), "total_supply": Decimal(shares), "assets": Decimal(0),
            "shares": Decimal(0), "epoch_id": 1}


def claim(owner):
    return {"owner": owner, "assets": Decimal(5), "shares": Decimal(5)}


def statuses(spark, events):
    d = decoded(spark, events)
    reqs = lifecycle.request_rows(d)
    out = lifecycle.build_deposit_requests(reqs, facts.settlement_facts(d), facts.request_signal_facts(d),
                                           facts.claim_logs(d))
    return {(r.block_number, r.log_index): r for r in out.collect()}


def test_request_settle_claim_orders(spark):
    got = statuses(spark, [
        (1, 0, "deposit_request", 0, dep(ALICE)),
        (2, 0, "settle_deposit", 1, settle()),
        (3, 0, "deposit", 2, claim(ALICE)),
    ])
    assert got[(1, 0)].status == "completed"
    assert got[(1, 0)].settled_at == T0 + dt.timedelta(hours=1)
    got = statuses(spark, [
        (1, 0, "deposit_request", 0, dep(ALICE)),
        (2, 0, "deposit", 1, claim(ALICE)),
        (3, 0, "settle_deposit", 2, settle()),
    ])
    assert got[(1, 0)].status == "settled"
    got = statuses(spark, [
        (1, 0, "settle_deposit", 0, settle()),
        (1, 1, "deposit_request", 0, dep(ALICE)),
    ])
    assert got[(1, 1)].status == "pending"


def test_cancel_rules(spark):
    got = statuses(spark, [
        (1, 0, "deposit_request", 0, dep(ALICE, rid=4)),
        (2, 0, "deposit_canceled", 1, {"request_id": Decimal(4), "controller": ALICE}),
        (3, 0, "settle_deposit", 2, settle()),
    ])
    assert got[(1, 0)].status == "canceled" and got[(1, 0)].settled_at is None
    # two owners share a request id and one cancels: both are canceled
    got = statuses(spark, [
        (1, 0, "deposit_request", 0, dep(ALICE, rid=9)),
        (1, 1, "deposit_request", 0, dep(BOB, rid=9)),
        (2, 0, "deposit_canceled", 1, {"request_id": Decimal(9), "controller": BOB}),
    ])
    assert got[(1, 0)].status == got[(1, 1)].status == "canceled"


def test_referral_rewrites_earlier_requests_only(spark):
    got = statuses(spark, [
        (1, 0, "deposit_request", 0, dep(ALICE, rid=1)),
        (2, 0, "deposit_request", 1, dep(ALICE, rid=2)),
        (3, 0, "referral", 2, {"owner": ALICE, "referral": REFERRER, "request_id": Decimal(5),
                               "assets": Decimal(1)}),
        (4, 0, "deposit_request", 3, dep(ALICE, rid=3)),
    ])
    assert got[(1, 0)].referral_address == REFERRER
    assert got[(2, 0)].referral_address == REFERRER
    assert got[(4, 0)].referral_address is None


def test_hand_made_snapshots(spark):
    shares = 1_000_000_000
    events = [(1 + h, 0, "settle_deposit", h, settle(a, shares))
              for h, a in [(0, 1_000_000_000), (12, 1_001_000_000), (24, 1_002_000_000), (36, 1_001_500_000)]]
    d = decoded(spark, events)
    vaults = spark.createDataFrame([(1, VAULT, 200, 2000)],
                                   "chain_id int, vault_address string, management_rate int, performance_rate int")
    deps = spark.createDataFrame([(1, VAULT, None, None)],
                                 "chain_id int, vault_address string, entrance_rate int, exit_rate int")
    m = {r.block_number: r for r in snapshots.snapshot_model(
        facts.settlement_facts(d), facts.vault_change_facts(d), vaults, deps).collect()}
    assert m[1].apy is None and m[1].management_fee is None and m[1].high_water_mark == 0
    assert round(m[13].apy, 6) == 107.432385
    assert m[13].management_fee == Decimal("27424.657534")
    assert m[13].performance_fee == Decimal("200200000.000000")
    assert m[25].apy == 107.281316 and m[25].management_fee == Decimal("27452.054795")
    assert m[25].performance_fee == Decimal("200000.000000")
    assert m[37].apy == -30.536057 and m[37].management_fee == Decimal("27438.356164")
    assert m[37].performance_fee is None and m[37].high_water_mark == Decimal("1.002")


def test_same_block_settlements_and_zero_shares(spark):
    events = [(1, 0, "settle_deposit", 0, settle(1000, 1000)),
              (1, 1, "settle_deposit", 0, settle(1000, 1000)),
              (2, 0, "settle_deposit", 20, settle(0, 0)),
              (3, 0, "settle_deposit", 40, settle(1000, 1000))]
    d = decoded(spark, events)
    vaults = spark.createDataFrame([], "chain_id int, vault_address string, management_rate int, performance_rate int")
    deps = spark.createDataFrame([], "chain_id int, vault_address string, entrance_rate int, exit_rate int")
    m = {(r.block_number, r.log_index): r for r in snapshots.snapshot_model(
        facts.settlement_facts(d), facts.vault_change_facts(d), vaults, deps).collect()}
    assert not m[(1, 0)].eligible and not m[(1, 1)].eligible
    assert m[(2, 0)].share_price == 0
    assert not m[(3, 0)].eligible  # its nearest anchor has price 0


def test_trace_discovery(spark):
    # call tree: root CALL, then CREATE2 A (path 0), CREATE2 B (1), CREATE C (2), CREATE D (10)
    rows = [(1, "0xt", 50, "", "CALL", "0xf", "0xfactory"),
            (1, "0xt", 50, "10", "CREATE", "0xf", "0xD"),
            (1, "0xt", 50, "0", "CREATE2", "0xf", "0xA"),
            (1, "0xt", 50, "2", "CREATE", "0xf", "0xC"),
            (1, "0xt", 50, "1", "CREATE2", "0xf", "0xB"),
            (1, "0xt", 50, "1", "CREATE2", "0xf", "0xB")]
    out = discover_deployments(spark.createDataFrame(rows, TRACES),
                               spark.createDataFrame([], DEPLOYMENT_SETTINGS)).collect()
    assert [(r.vault_address, r.silo_address, r.genesis_block_number, r.continue_indexing) for r in out] == [
        ("0xb", "0xc", 50, True)]
    assert F is not None


def test_rule_options_narrow_cancels_and_referrals(spark):
    d = decoded(spark, [
        (1, 0, "deposit_request", 0, dep(ALICE, rid=9)),
        (1, 1, "deposit_request", 0, dep(BOB, rid=9)),
        (2, 0, "deposit_canceled", 1, {"request_id": Decimal(9), "controller": BOB}),
        (3, 0, "referral", 2, {"owner": ALICE, "referral": REFERRER, "request_id": Decimal(5),
                               "assets": Decimal(1)}),
    ])
    out = {(r.block_number, r.log_index): r for r in lifecycle.build_deposit_requests(
        lifecycle.request_rows(d), facts.settlement_facts(d), facts.request_signal_facts(d),
        facts.claim_logs(d), match_controller=True, match_request_id=True).collect()}
    assert out[(1, 0)].status == "pending" and out[(1, 1)].status == "canceled"
    assert out[(1, 0)].referral_address is None


def test_initial_mark(spark):
    events = [(1 + h, 0, "settle_deposit", h, settle(a, 1_000_000_000))
              for h, a in [(0, 1_000_000_000), (12, 1_001_000_000)]]
    d = decoded(spark, events)
    vaults = spark.createDataFrame([(1, VAULT, 200, 2000)],
                                   "chain_id int, vault_address string, management_rate int, performance_rate int")
    deps = spark.createDataFrame([], "chain_id int, vault_address string, entrance_rate int, exit_rate int")
    m = {r.block_number: r for r in snapshots.snapshot_model(
        facts.settlement_facts(d), facts.vault_change_facts(d), vaults, deps, initial_mark="1").collect()}
    assert m[13].mark_before == Decimal("1") and m[13].performance_fee == Decimal("200000.000000")


def test_append_events_is_idempotent(spark):
    from vaultflow.operators.ingest import append_events
    stored = spark.createDataFrame([(1, 10, 0, "a")], "chain_id int, block_number bigint, log_index int, v string")
    batch = spark.createDataFrame([(1, 10, 0, "a"), (1, 10, 1, "b"), (1, 10, 1, "b")],
                                  "chain_id int, block_number bigint, log_index int, v string")
    assert [tuple(r) for r in append_events(stored, batch).collect()] == [(1, 10, 1, "b")]
