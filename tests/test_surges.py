"""Redeem surges against adding up every request's window, in batch and streamed in any order."""

import datetime as dt
import glob
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from vaultflow.streaming.tables import read_table, replace_vaults

T0 = dt.datetime(2025, 3, 1)
BASE = "chain_id int, vault_address string, block_number bigint, log_index int, event_timestamp timestamp_ntz, "


def added_up(requests, settlements, window, threshold):
    found = []
    for r in requests:
        earlier = [s for s in settlements if s[:2] == r[:2] and s[2:4] < r[2:4]]
        supply = max(earlier, key=lambda s: s[2:4])[5] if earlier else 0
        inside = sum(q[6] for q in requests if q[:2] == r[:2] and q[2:4] <= r[2:4] and q[4] > r[4] - window)
        if supply > 0 and inside > Decimal(str(threshold)) * supply:
            found.append((*r[:6], inside, supply))
    return sorted(found)


def test_a_vault_whose_rows_all_go_has_none_left(spark, scratch):
    """What a late log withdraws, down to a vault's last row, is gone for readers too."""
    rows = spark.createDataFrame([(1, "0xa", 5), (1, "0xb", 6)], "chain_id int, vault_address string, n int")
    replace_vaults(rows, rows.select("chain_id", "vault_address"), f"{scratch}/t")
    replace_vaults(rows.filter("n > 5"), rows.filter("n = 5").select("chain_id", "vault_address"), f"{scratch}/t")
    assert [tuple(r) for r in read_table(spark, f"{scratch}/t", rows.schema).collect()] == [(1, "0xb", 6)]
