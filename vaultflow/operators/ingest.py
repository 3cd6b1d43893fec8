"""Batch ingest of vault logs: select, confirm, de-duplicate, decode, time.

Plan shape: the topic filter reaches the Parquet scan; the small deployment
and head tables join without a shuffle of the logs (Spark broadcasts them
while their measured size stays under the broadcast threshold and falls
back to a shuffle join beyond it); logs are then hash-partitioned once by
(chain_id, block_number), which serves both the de-duplication on the full
log identity and the join with block headers, so the large side shuffles
exactly once. Nothing here is keyed by vault, so a hot vault does not skew
the ingest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.functions.ids import event_id_col, vault_id_col
from vaultflow.operators.asof import Scan, block_bucket, ordered_scan
from vaultflow.operators.events import TRACKED_TOPICS, with_decoded_args
from vaultflow.sources.logs import DEFAULT_HEADROOM, LOG_KEY, block_times

HEADER_COLUMNS = ("chain_id", "vault_address", "block_number", "log_index", "transaction_hash",
                  "event_type", "event_timestamp", "transaction_status")

UNDECODED = ("topic0", "topic1", "topic2", "topic3", "data")


def ingest_ranges(deployments: DataFrame, heads: DataFrame, headroom: int = DEFAULT_HEADROOM,
                  cursors: DataFrame | None = None) -> DataFrame:
    """(chain_id, vault_address, genesis_block_number, saved_block, from_block, to_block) of every active vault.

    A vault is read up to ``head - headroom``, from the block after its saved cursor
    on, or from its genesis if it has none. Chains without a head have no range.
    ``cursors`` may name a vault several times; the lowest of its blocks counts.
    """
    active = (deployments.filter(F.col("continue_indexing"))
              .select("chain_id", "vault_address", "genesis_block_number")
              .join(F.broadcast(heads.select("chain_id", "head_block")), "chain_id"))
    if cursors is None:
        active = active.withColumn("saved", F.lit(None).cast("bigint"))
    else:
        saved = (cursors.groupBy("chain_id", F.lower("vault_address").alias("vault_address"))
                 .agg(F.min("last_processed_block").alias("saved")))
        active = active.join(saved, ["chain_id", "vault_address"], "left")
    return (active.withColumn("saved_block", F.coalesce("saved", F.col("genesis_block_number") - 1))
            .select("chain_id", "vault_address", "genesis_block_number", "saved_block", (F.col("saved_block") + 1).alias("from_block"),
                    (F.col("head_block") - headroom).alias("to_block")))


def logs_in_ranges(raw_logs: DataFrame, ranges: DataFrame, topics: Iterable[str] = TRACKED_TOPICS) -> DataFrame:
    """Tracked-topic logs of the vaults inside their ranges, never before a vault's genesis.

    Repeated rows are still present; ``dedup_decode`` removes them.
    """
    own = ranges.select("chain_id", F.col("vault_address").alias("address"), F.greatest("from_block", "genesis_block_number").alias("__from"),
                        F.col("to_block").alias("__to"))
    return (raw_logs.filter(F.col("topic0").isin(list(topics)))
            .withColumn("address", F.lower("address"))
            .join(own, ["chain_id", "address"])
            .filter((F.col("block_number") >= F.col("__from")) & (F.col("block_number") <= F.col("__to")))
            .drop("__from", "__to"))


def vault_log_candidates(raw_logs: DataFrame, deployments: DataFrame, heads: DataFrame,
                         headroom: int = DEFAULT_HEADROOM, topics: Iterable[str] = TRACKED_TOPICS) -> DataFrame:
    """Tracked-topic logs of active vaults inside [genesis, head − headroom], repeated rows included."""
    return logs_in_ranges(raw_logs, ingest_ranges(deployments, heads, headroom), topics)


def dedup_decode(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    """De-duplicate by log identity, decode, attach block time, mark rejects.

    ``reject_reason`` is the decoder's status when not 'ok', else
    'missing_block' when the block header is absent, else null. Only rejected logs
    keep their undecoded topics and data.
    """
    unique = (candidates.repartition("chain_id", "block_number")
              .dropDuplicates(list(LOG_KEY)))
    decoded = with_decoded_args(unique)
    timed = decoded.join(block_times(blocks), ["chain_id", "block_number"], "left")
    reason = (F.when(F.col("status") != "ok", F.col("status"))
              .when(F.col("event_timestamp").isNull(), F.lit("missing_block")))
    return (timed.withColumnRenamed("address", "vault_address")
            .withColumn("reject_reason", reason)
            .withColumns({c: F.when(F.col("reject_reason").isNotNull(), F.col(c)) for c in UNDECODED})
            .withColumn("transaction_status", F.lit("confirmed")))


def decoded_vault_logs(raw_logs: DataFrame, blocks: DataFrame, heads: DataFrame,
                       deployments: DataFrame, headroom: int = DEFAULT_HEADROOM,
                       topics: Iterable[str] = TRACKED_TOPICS) -> DataFrame:
    """All kept vault logs with decoded arguments and their reject reason."""
    return dedup_decode(vault_log_candidates(raw_logs, deployments, heads, headroom, topics), blocks)


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reject_reason").isNull())


def ingest_vault_logs(decoded: DataFrame) -> DataFrame:
    """Event headers: one row per accepted vault log."""
    return accepted(decoded).select(*HEADER_COLUMNS)


def rejected_logs(decoded: DataFrame) -> DataFrame:
    """Quarantine: kept logs that failed decoding or lack a block header."""
    return (decoded.filter(F.col("reject_reason").isNotNull())
            .select("chain_id", "vault_address", "block_number", "log_index", "transaction_hash",
                    "topic0", "topic1", "topic2", "topic3", "data", "event_name", "reject_reason"))


def vault_cursors(decoded: DataFrame, deployments: DataFrame, heads: DataFrame,
                  headroom: int = DEFAULT_HEADROOM) -> DataFrame:
    """Per active vault: the highest block the ingest range covered.

    The range of a run ends at ``head − headroom``; every log at or below
    it has been read, so that is the cursor a later run resumes from.
    """
    h = heads.select("chain_id", (F.col("head_block") - headroom).alias("last_processed_block"))
    last = (accepted(decoded).groupBy("chain_id", "vault_address")
            .agg(F.max("block_number").alias("last_event_block")))
    return (deployments.filter(F.col("continue_indexing"))
            .select("chain_id", "vault_address", "genesis_block_number")
            .join(F.broadcast(h), "chain_id", "left")
            .join(last, ["chain_id", "vault_address"], "left")
            .select("chain_id", "vault_address",
                    F.greatest(F.col("last_processed_block"), F.col("genesis_block_number") - 1)
                    .alias("last_processed_block"), "last_event_block"))


def chain_order(headers: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """1-based position of every event within its vault in chain order.

    A running count computed by ``ordered_scan`` so that a hot vault is
    numbered by many tasks, each carrying the counts of earlier ranges.
    """
    bucket = block_bucket(bucket_width) if bucket_width else block_bucket()
    return ordered_scan(
        headers.select("chain_id", "vault_address", "block_number", "log_index"),
        ["chain_id", "vault_address"], ["block_number", "log_index"],
        [Scan("seq", F.lit(1).cast("bigint"), "sum", inclusive=True)], bucket)


def event_ids(headers: DataFrame) -> DataFrame:
    """Deterministic vault and event ids of each event."""
    vid = vault_id_col(F.col("chain_id"), F.col("vault_address"))
    return (headers.select("chain_id", "vault_address", "block_number", "log_index")
            .withColumn("vault_id", vid)
            .withColumn("event_id", event_id_col(F.col("vault_id"), F.col("block_number"),
                                                 F.col("log_index"))))


def append_events(existing: DataFrame, batch: DataFrame, key: tuple[str, ...] = LOG_KEY) -> DataFrame:
    """Rows of ``batch`` to append to ``existing``: replayed keys are not stored twice.

    The batch is de-duplicated on its key and anti-joined with the stored
    keys, so appending the result is idempotent.
    """
    fresh = batch.dropDuplicates(list(key))
    return fresh.join(existing.select(*key), list(key), "left_anti")
