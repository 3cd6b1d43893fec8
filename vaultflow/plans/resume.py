"""Batch ingest that appends to stored event tables and goes on where it stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.operators import ingest
from vaultflow.plans import keeper
from vaultflow.plans.context import VaultData
from vaultflow.plans.event_store import EventStore
from vaultflow.session import WorkFolder

VAULT = ["chain_id", "vault_address"]


def append_vault_logs(data: VaultData, store: EventStore) -> DataFrame:
    """Decode every log of the input, store those that are new, and return the headers of all."""
    store.append(data.decoded, ingest.vault_cursors(data.decoded, data.deployments, data.heads, data.headroom))
    return data.headers


def resume_vault_ingest(data: VaultData, store: EventStore, cursors: DataFrame | None = None) -> DataFrame:
    """Read every vault's logs after its cursor, store them, and move the cursors up to the confirmed head.

    ``cursors`` (chain_id, vault_address, last_processed_block) says how far earlier
    runs came; by default the input's saved cursors do. The new ones are stored with
    the logs, and ``store.read("indexer_state")`` gives them to the next run. No
    cursor moves back. Only logs after the cursors are decoded, and the scan skips
    blocks below the lowest of them.

    Returns one row per active vault on a chain with a known head: its range of
    blocks, how many new and rejected logs lie in it, the new cursor, and whether the
    keeper bot hasn't acted beyond that.
    """
    ranges = WorkFolder(data.spark, "resume").keep(
        ingest.ingest_ranges(data.deployments, data.heads, data.headroom, data.indexer_cursors if cursors is None else cursors), "ranges")
    lowest = ranges.filter("from_block <= to_block").agg(F.min("from_block")).first()[0]
    logs = data.raw_logs.filter(F.col("block_number") >= F.lit(lowest))
    resumed = VaultData(data.spark, data.inputs.base, data.headroom, overrides={"decoded_logs": ingest.dedup_decode(
        ingest.logs_in_ranges(logs, ranges), data.blocks)})
    moved = ranges.withColumn("last_processed_block", F.greatest("saved_block", "to_block"))
    found = resumed.decoded.groupBy(*VAULT).agg(F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("new_logs"),
                                                F.count("reject_reason").alias("rejected_logs"),
                                                F.max(F.when(F.col("reject_reason").isNull(), F.col("block_number"))).alias("last_event_block"))
    known = moved.join(found, VAULT, "left")
    store.append(resumed.decoded, known.select(*VAULT, "last_processed_block", "last_event_block"))
    bot = keeper.apply_keeper_reports(data).select(*VAULT, F.col("last_processed_block").alias("bot_block"))
    seen = F.coalesce("bot_block", F.col("genesis_block_number") - 1)
    return known.join(bot, VAULT, "left").select(
        *VAULT, "from_block", "to_block", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new_logs", "rejected_logs")],
        "last_processed_block", (seen <= F.col("last_processed_block")).alias("bot_in_sync"))
