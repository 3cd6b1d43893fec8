"""Stored micro-batches: groups of a backlog, stops, and versions of many vaults."""

import glob

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vaultflow.streaming import tables

SCHEMA = "chain_id int, vault_address string, n int"


def test_many_vaults_take_few_files(spark, scratch, monkeypatch):
    """Vaults are replaced again and again, so that versions are also put together."""
    monkeypatch.setattr(tables, "MOST_VERSIONS", 2)
    want = {}
    for turn in range(5):
        new = {f"0x{k}": turn for k in range(turn, 200, turn + 1)}
        rows = spark.createDataFrame([(1, v, n) for v, n in new.items()], SCHEMA)
        tables.replace_vaults(rows, rows.select("chain_id", "vault_address"), f"{scratch}/t")
        want |= new
        assert {r.vault_address: r.n for r in tables.read_table(spark, f"{scratch}/t", rows.schema).collect()} == want
    assert len(glob.glob(f"{scratch}/t/*/*.parquet")) < 100
