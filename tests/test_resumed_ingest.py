"""Ingest in steps: every log is stored once, whatever runs, stops or repeats there are."""

import os

import pytest
from pyspark.sql import functions as F

from vaultflow.operators import ingest
from vaultflow.plans import resume
from vaultflow.plans.context import VaultData
from vaultflow.plans.event_store import EventStore, event_tables

FOLDER = f"{os.environ['TEST_DATA_DIR']}/odd"
VAULT = ["chain_id", "vault_address"]


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def data(spark):
    return VaultData(spark, FOLDER)


def halfway(data):
    """Cursors in the middle of each vault's range, as if an earlier run had stopped there."""
    return (ingest.ingest_ranges(data.deployments, data.heads)
            .select(*VAULT, ((F.col("from_block") + F.col("to_block")) / 2).cast("bigint").alias("last_processed_block")))


def assert_complete(store, data):
    for name, want in event_tables(data.decoded).items():
        assert rows(store.read(name)) == rows(want), name
    assert rows(store.read("rejected_logs")) == rows(ingest.rejected_logs(data.decoded))


def test_two_steps_store_the_same_as_one(spark, data, scratch):
    store, middle = EventStore(spark, scratch), halfway(data)
    first = VaultData(spark, FOLDER, overrides={"decoded_logs": data.decoded.join(middle, VAULT).filter("block_number <= last_processed_block")
                                                .drop("last_processed_block")})
    store.append(first.decoded, middle)
    before = store.read("ingest_vault_logs").count()
    result = resume.resume_vault_ingest(data, store, store.read("indexer_state"))
    new = result.agg(F.sum("new_logs"), F.sum("rejected_logs")).first()
    assert 0 < before < before + new[0] == data.headers.count()
    assert_complete(store, data)
    again = resume.resume_vault_ingest(data, store, store.read("indexer_state"))
    assert again.filter("new_logs <> 0 OR rejected_logs <> 0 OR from_block <= to_block").isEmpty()
    assert_complete(store, data)


def test_a_stop_before_the_commit_loses_and_repeats_nothing(spark, data, scratch, monkeypatch):
    store, cursors = EventStore(spark, scratch), halfway(data)
    store.append(data.decoded.limit(0), cursors)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(EventStore, "_commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            resume.resume_vault_ingest(data, store, store.read("indexer_state"))
    assert store.read("ingest_vault_logs").isEmpty() and rows(store.read("indexer_state")) == rows(cursors)
    result = resume.resume_vault_ingest(data, store, store.read("indexer_state"))
    assert result.agg(F.sum("new_logs")).first()[0] == store.read("ingest_vault_logs").count() > 0


def test_counts_follow_the_saved_cursors(data, spark, scratch):
    """Against the whole ingest's rows, vault by vault."""
    result = resume.resume_vault_ingest(data, EventStore(spark, scratch))
    saved = {}
    for r in data.indexer_cursors.collect():
        key = (r.chain_id, r.vault_address.lower())
        saved[key] = min((x for x in (r.last_processed_block, saved.get(key)) if x is not None), default=None)
    heads = {r.chain_id: r.head_block for r in data.heads.collect()}
    bots = {(r.chain_id, r.vault_address): r.last_processed_block for r in resume.keeper.apply_keeper_reports(data).collect()}
    logs = [(r.chain_id, r.vault_address, r.block_number, r.reject_reason) for r in data.decoded.collect()]
    want = []
    for v in data.deployments.filter("continue_indexing").collect():
        if v.chain_id not in heads:
            continue
        key, g = (v.chain_id, v.vault_address), v.genesis_block_number - 1
        cursor = saved.get(key)
        cursor, to = g if cursor is None else cursor, heads[v.chain_id] - 4
        inside = [x for x in logs if x[:2] == key and cursor < x[2] <= to]
        last, bot = max(cursor, to), bots.get(key)
        want.append((*key, cursor + 1, to, sum(x[3] is None for x in inside), sum(x[3] is not None for x in inside), last,
                     (g if bot is None else bot) <= last))
    assert sorted(map(tuple, result.collect())) == sorted(want)


def test_a_repaired_log_leaves_the_rejected_ones(spark, data, scratch):
    """Without block headers every log is rejected at first; the headers arrive later."""
    store = EventStore(spark, scratch)
    blind = VaultData(spark, FOLDER, overrides={"blocks": data.blocks.limit(0)})
    resume.append_vault_logs(blind, store)
    assert store.read("ingest_vault_logs").isEmpty() and store.read("rejected_logs").count() == data.decoded.count()
    for _ in range(2):
        resume.append_vault_logs(data, store)
        assert rows(store.read("ingest_vault_logs")) == rows(data.headers)
        assert store.read("rejected_logs").select("chain_id", "block_number", "log_index").distinct().count() == ingest.rejected_logs(data.decoded).count()
