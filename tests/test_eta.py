"""Predicted settlement times against held-out requests whose waiting times the test draws."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from vaultflow.operators import eta

T0 = dt.datetime(2025, 3, 1)
AS_OF = dt.datetime(2025, 6, 1)
SCHEMA = ("side string, chain_id int, vault_address string, block_number bigint, log_index int, owner_address string, requested_at timestamp_ntz, "
          "amount decimal(38,0), status string, settled_at timestamp_ntz, left_at timestamp_ntz")


def drawn(seed, count, mean_hours):
    """Made-up requests; vault k waits ``mean_hours[k]`` on average, and what isn't settled by AS_OF is pending."""
    rng, rows = random.Random(seed), []
    for k in range(count):
        vault, asked = rng.randrange(len(mean_hours)), T0 + dt.timedelta(hours=rng.uniform(0, 24 * 92))
        settled = asked + dt.timedelta(hours=rng.expovariate(1 / mean_hours[vault]))
        done = settled < AS_OF
        rows.append((rng.choice(["deposit", "redeem"]), 1, f"0x{vault}", k, 0, "0xa", asked, Decimal(1), "settled" if done else "pending", settled if done else None, None))
    return rows


def test_half_and_nine_tenths_of_held_out_requests_are_settled_in_time(spark):
    requests = spark.createDataFrame(drawn(1, 8000, [10, 10, 40, 90]), SCHEMA)
    for r in eta.check_eta(requests, AS_OF).collect():
        assert r.requests > 500
        assert r.settled_by_likely / r.requests == pytest.approx(0.5, abs=0.07) and r.settled_by_latest / r.requests == pytest.approx(0.9, abs=0.04)


def test_open_requests_lengthen_the_prediction(spark):
    """Vault 0 settles quickly, vault 1 never has: its open requests alone tell that it is slow."""
    rows = [r if r[2] == "0x0" else (*r[:8], "pending", None, None) for r in drawn(2, 600, [10, 10])]
    new = [("deposit", 1, f"0x{v}", 10_000 + v, 0, "0xa", AS_OF - dt.timedelta(hours=1), Decimal(1), "pending", None, None) for v in range(3)]
    found = {r.block_number: r for r in eta.settlement_eta(spark.createDataFrame(rows + new, SCHEMA), AS_OF).collect()}
    assert len(found) == sum(r[8] == "pending" for r in rows + new)
    assert all(max(AS_OF, r.requested_at) < r.likely_by <= r.latest_by for r in found.values())
    quick, slow, unknown = (found[10_000 + v].likely_by - AS_OF for v in range(3))
    assert quick < unknown < slow and slow > 3 * quick


def test_without_any_settlement_there_is_a_prediction(spark):
    rows = [("redeem", 1, "0x0", 1, 0, "0xa", AS_OF + dt.timedelta(days=2), Decimal(1), "pending", None, None)]
    (r,) = eta.settlement_eta(spark.createDataFrame(rows, SCHEMA), AS_OF).collect()
    assert r.requested_at < r.likely_by < r.latest_by
    assert eta.settlement_eta(spark.createDataFrame([], SCHEMA), AS_OF).isEmpty()
