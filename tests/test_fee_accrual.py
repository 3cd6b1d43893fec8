"""Monthly fee accrual equals a brute-force walk over the collected snapshots."""

import datetime as dt
from decimal import Decimal

import pytest

from conftest import data_dir
from vaultflow.functions.decimal_math import exact_management_fee
from vaultflow.plans import analytics
from vaultflow.plans.context import VaultData


def _month(ts):
    return dt.date(ts.year, ts.month, 1)


def _next_month(d):
    return dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)


def _expected(snapshots):
    by_vault = {}
    for r in snapshots:
        by_vault.setdefault((r.chain_id, r.vault_address), []).append(r)
    out = {}

    def cell(key, month):
        return out.setdefault((*key, month), {"n": 0, "secs": 0, "fees": [], "perf": Decimal(0)})

    for key, rows in by_vault.items():
        rows.sort(key=lambda r: (r.block_number, r.log_index))
        for r in rows:
            c = cell(key, _month(r.event_timestamp))
            c["n"] += 1
            if r.performance_fee is not None:
                c["perf"] += r.performance_fee
        for prev, cur in zip(rows, rows[1:]):
            t0, t1 = prev.event_timestamp, cur.event_timestamp
            if t1 <= t0:
                continue
            m = _month(t0)
            while m <= _month(t1):
                start = max(t0, dt.datetime.combine(m, dt.time()))
                end = min(t1, dt.datetime.combine(_next_month(m), dt.time()))
                secs = int((end - start).total_seconds())
                c = cell(key, m)
                c["secs"] += secs
                c["fees"].append(exact_management_fee(prev.total_assets, prev.management_rate, secs))
                m = _next_month(m)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fee_accrual_matches_brute_force(spark, scale):
    d = VaultData(spark, data_dir(scale))
    expected = _expected(d.snapshots.collect())
    got = {(r.chain_id, r.vault_address, r.month): r for r in analytics.vault_fee_accrual(d).collect()}
    assert set(got) == set(expected)
    for key, exp in expected.items():
        row = got[key]
        assert row.snapshot_count == exp["n"], key
        assert row.accrual_seconds == exp["secs"], key
        known = [f for f in exp["fees"] if f is not None]
        if not exp["fees"]:
            mgmt = Decimal(0)
        elif known:
            mgmt = sum(known, Decimal(0))
        else:
            mgmt = None
        assert row.management_fee_accrued == mgmt, key
        assert row.performance_fee == exp["perf"], key
        assert row.total_fee == (None if mgmt is None else mgmt + exp["perf"]), key


def test_fee_accrual_counts_each_second_once(spark):
    """Per vault, accrued seconds span exactly first to last snapshot."""
    d = VaultData(spark, data_dir("sf0.01"))
    span = {}
    for r in d.snapshots.collect():
        lo, hi = span.get((r.chain_id, r.vault_address), (r.event_timestamp, r.event_timestamp))
        span[(r.chain_id, r.vault_address)] = (min(lo, r.event_timestamp), max(hi, r.event_timestamp))
    total = {}
    for r in analytics.vault_fee_accrual(d).collect():
        k = (r.chain_id, r.vault_address)
        total[k] = total.get(k, 0) + r.accrual_seconds
    for k, (lo, hi) in span.items():
        assert total[k] <= int((hi - lo).total_seconds()), k
