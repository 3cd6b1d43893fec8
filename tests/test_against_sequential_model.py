"""Spark lifecycles and snapshots equal the naive sequential model."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from sequential_model import deposit_lifecycle, redeem_lifecycle, snapshots
from vaultflow.operators.ingest import accepted
from vaultflow.plans.context import VaultData

SCALES = ["sf0.001", "odd"]


def _events(d):
    cols = ["chain_id", "vault_address", "block_number", "log_index", "event_type", "event_timestamp",
            "owner", "referral", "assets", "shares", "total_assets", "total_supply",
            "rate_new_management", "rate_new_performance",
            F.when(F.col("request_id") <= F.lit("9223372036854775807").cast("decimal(38,0)"),
                   F.col("request_id").cast("bigint")).alias("request_id")]
    return [r.asDict() for r in accepted(d.decoded).select(*cols).collect()]


@pytest.fixture(scope="module", params=SCALES)
def model(request, spark):
    d = VaultData(spark, data_dir(request.param))
    return d, _events(d)


def test_deposit_requests_match(model):
    d, events = model
    expected = deposit_lifecycle(events)
    got = {(r.chain_id, r.block_number, r.log_index): r for r in d.deposit_requests.collect()}
    assert set(got) == set(expected)
    assert len(expected) > 0
    for key, exp in expected.items():
        row = got[key]
        assert row.status == exp["status"], key
        assert row.settled_at == exp["settled_at"], key
        assert row.updated_at == exp["updated_at"], key
        assert row.referral_address == exp["referral_address"], key


def test_redeem_requests_match(model):
    d, events = model
    expected = redeem_lifecycle(events)
    got = {(r.chain_id, r.block_number, r.log_index): r for r in d.redeem_requests.collect()}
    assert set(got) == set(expected)
    for key, exp in expected.items():
        row = got[key]
        assert (row.status, row.settled_at, row.updated_at) == (
            exp["status"], exp["settled_at"], exp["updated_at"]), key


def test_snapshots_match(model):
    d, events = model
    reg = {(r.chain_id, r.vault_address): (r.management_rate, r.performance_rate)
           for r in d.vaults.collect()}
    dep = {(r.chain_id, r.vault_address): (r.entrance_rate, r.exit_rate) for r in d.deployments.collect()}
    expected = snapshots(events, reg, dep)
    got = {(r.chain_id, r.block_number, r.log_index): r for r in d.snapshot_model.collect()}
    assert set(got) == set(expected)
    for key, exp in expected.items():
        row = got[key]
        assert row.share_price == exp["share_price"], key
        assert row.eligible == exp["eligible"], key
        anchor = (row.anchor_block_number, row.anchor_log_index) if row.anchor_block_number is not None else None
        assert anchor == exp["anchor"], key
        assert (row.management_rate, row.performance_rate) == (exp["management_rate"], exp["performance_rate"])
        assert row.mark_before == exp["mark_before"], key
        assert row.high_water_mark == exp["high_water_mark"], key
        assert row.management_fee == exp["management_fee"], key
        assert row.performance_fee == exp["performance_fee"], key
        assert (row.entrance_rate, row.exit_rate) == (exp["entrance_rate"], exp["exit_rate"]), key
        if exp["apy"] is None:
            assert row.apy is None, key
        else:
            assert math.isclose(row.apy, exp["apy"], rel_tol=1e-9, abs_tol=2e-6), key
        if exp["delta_hours"] is not None:
            assert math.isclose(row.delta_hours, exp["delta_hours"], abs_tol=1e-6)
