"""Yearly returns that solve their equation, and yield indexes against going through every day."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from vaultflow import jobs
from vaultflow.plans.context import VaultData

FOLDER = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
AS_OF = dt.datetime(2025, 6, 1)
YEAR = dt.timedelta(days=365)


@pytest.fixture(scope="module")
def data(spark):
    return VaultData(spark, FOLDER)


def test_index_equals_going_through_every_day(data):
    tokens = {(r.chain_id, r.vault_address): r.asset_address for r in data.vaults.collect()}
    snapshots = defaultdict(list)
    for s in data.settlements.collect():
        if s.total_assets > 0 and s.total_shares > 0:
            snapshots[s.chain_id, s.vault_address].append(s)

    def state(vault, end):
        last = max((s for s in snapshots[vault] if s.event_timestamp < end), key=lambda s: (s.block_number, s.log_index), default=None)
        return last and (float(last.total_assets) / float(last.total_shares), last.total_assets)

    want, one = {}, dt.timedelta(days=1)
    for token in {(vault[0], address) for vault, address in tokens.items()}:
        members = [v for v in snapshots if (v[0], tokens.get(v)) == token]
        times = [s.event_timestamp for v in members for s in snapshots[v]]
        end = min(times).replace(hour=0, minute=0, second=0) + one if times else AS_OF + one
        index, before = 100.0, {}
        while end <= AS_OF:
            now = {v: s for v in members if (s := state(v, end))}
            if before:
                index *= sum(now[v][0] / price * float(assets) for v, (price, assets) in before.items()) / sum(float(a) for _, a in before.values())
            want[(*token, (end - one).date())] = len(now), sum(a for _, a in now.values()), pytest.approx(index, rel=1e-9)
            before, end = now, end + one
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.token_yield_index(data.spark, FOLDER).collect()}
    assert got == want and len(got) > 50
