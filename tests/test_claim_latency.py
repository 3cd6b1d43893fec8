"""Claim latency equals a brute-force count over the collected lifecycle tables."""

import math

import pytest

from conftest import data_dir
from vaultflow.plans import analytics
from vaultflow.plans.context import VaultData


def _rank_quantile(values, p):
    """Smallest value with at least ``p`` of the values at or below it."""
    ordered = sorted(values)
    return ordered[max(math.ceil(p * len(ordered)), 1) - 1]


def _expected(d):
    groups = {}
    for side, table in (("deposit", d.deposit_requests), ("redeem", d.redeem_requests)):
        for r in table.collect():
            if r.status not in ("settled", "completed"):
                continue
            g = groups.setdefault((r.chain_id, r.vault_address, side), {"n": 0, "open": [], "lat": []})
            g["n"] += 1
            if r.status == "completed":
                g["lat"].append(int((r.updated_at - r.settled_at).total_seconds()))
            else:
                g["open"].append(r.settled_at)
    return groups


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_claim_latency_matches_brute_force(spark, scale):
    d = VaultData(spark, data_dir(scale))
    expected = _expected(d)
    got = {(r.chain_id, r.vault_address, r.side): r for r in analytics.claim_latency(d).collect()}
    assert set(got) == set(expected)
    for key, exp in expected.items():
        row = got[key]
        assert row.settled_requests == exp["n"], key
        assert row.claimed_requests == len(exp["lat"]), key
        assert row.open_claims == len(exp["open"]), key
        assert row.oldest_open_settled_at == (min(exp["open"]) if exp["open"] else None), key
        if exp["lat"]:
            assert row.max_latency_s == max(exp["lat"]), key
            assert row.mean_latency_s == pytest.approx(sum(exp["lat"]) / len(exp["lat"])), key
            # below 10,000 values per group the quantile summary is exact
            assert row.p50_latency_s == _rank_quantile(exp["lat"], 0.5), key
            assert row.p99_latency_s == _rank_quantile(exp["lat"], 0.99), key
            assert min(exp["lat"]) >= 0, key
        else:
            assert row.p50_latency_s is None and row.max_latency_s is None, key
