"""First-in-first-out gains against walking through every owner's history."""

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from vaultflow.operators import gains

T0 = dt.datetime(2025, 3, 1)
SCHEMA = ("chain_id int, vault_address string, owner_address string, block_number bigint, log_index int, event_timestamp timestamp_ntz, "
          "return_type string, assets decimal(38,0), shares decimal(38,0)")


def walked(rows):
    queues, found = defaultdict(deque), []
    for r in sorted(rows, key=lambda r: (r[3], r[4])):
        queue, (assets, shares) = queues[r[:3]], (int(r[7]), int(r[8]))
        if r[6] == "deposit":
            queue.append([r, shares])
            continue
        left = shares
        while left and queue:
            deposit, there = queue[0]
            taken = min(left, there)
            cost, proceeds = int(deposit[7]) * taken / int(deposit[8]), assets * taken / shares
            found.append((*r[:3], *r[3:5], *deposit[3:5], r[5], deposit[5], taken, cost, proceeds, proceeds - cost))
            left -= taken
            queue[0][1] -= taken
            if not queue[0][1]:
                queue.popleft()
        if left:
            found.append((*r[:3], *r[3:5], None, None, r[5], None, left, None, assets * left / shares, None))
    return found


def histories(seed, owners, events, largest):
    """Made-up claims of owners who often withdraw more than they have."""
    rng, rows = random.Random(seed), []
    for k in range(events):
        kind = "deposit" if rng.random() < 0.55 else "withdraw"
        block = 100 * k + rng.randrange(100)
        rows.append((1, f"0x{rng.randrange(2)}", f"0xowner{rng.randrange(owners)}", block, rng.randrange(5), T0 + dt.timedelta(seconds=block),
                     kind, Decimal(rng.randrange(1, largest)), Decimal(rng.randrange(1, largest))))
    return rows


def by_place(rows):
    return sorted(rows, key=lambda r: (r[:5], r[5] is None, r[5:7] if r[5] is not None else ()))


@pytest.mark.parametrize("range_rows", [20_000, 10])  # short lines whole; long ones cut into ranges
@pytest.mark.parametrize("owners, largest", [(6, 20), (1, 10**27)])
def test_gains_equal_the_walk(spark, monkeypatch, range_rows, owners, largest):
    monkeypatch.setattr(gains, "RANGE_ROWS", range_rows)
    rows = histories(owners, owners, 400, largest)
    got = by_place([tuple(r) for r in gains.realized_gains(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()])
    want = by_place(walked(rows))
    assert [r[:10] for r in got] == [r[:10] for r in want]
    for a, b in zip(got, want):
        assert [x is None for x in a[10:]] == [x is None for x in b[10:]]
        assert [x or 0 for x in a[10:12]] == pytest.approx([x or 0 for x in b[10:12]], rel=1e-12)


def test_shares_that_no_deposit_covered_are_never_made_up_for(spark):
    def row(block, kind, shares):
        return 1, "0xv", "0xa", block, 0, T0, kind, Decimal(10 * shares), Decimal(shares)

    rows = [row(1, "withdraw", 5), row(2, "deposit", 3), row(3, "withdraw", 4), row(4, "deposit", 2), row(5, "withdraw", 2)]
    got = sorted((r.withdraw_block_number, r.deposit_block_number or 0, int(r.shares)) for r in gains.realized_gains(
        spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 0, 5), (3, 0, 1), (3, 2, 3), (5, 4, 2)]
