"""Selection, de-duplication and confirmation of raw contract logs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.functions.timecols import epoch_seconds_to_ntz

LOG_KEY = ("chain_id", "block_number", "log_index")
RAW_COLUMNS = ("chain_id", "address", "block_number", "log_index", "transaction_hash",
               "topic0", "topic1", "topic2", "topic3", "data")
DEFAULT_HEADROOM = 4

# Reference SQL (DuckDB dialect, tables as views by name) stating what the
# jobs below return; tests compare the Spark results with it.
DEDUP_LOGS_SQL = """
SELECT chain_id, block_number, log_index, any_value(address) AS address,
       any_value(transaction_hash) AS transaction_hash, any_value(topic0) AS topic0,
       any_value(topic1) AS topic1, any_value(topic2) AS topic2, any_value(topic3) AS topic3,
       any_value(data) AS data, count(*) AS copies
FROM raw_logs GROUP BY chain_id, block_number, log_index
"""

CONFIRMED_LOGS_SQL = """
SELECT l.chain_id, l.block_number, l.log_index, l.address,
       coalesce(l.block_number > h.head_block - 4, true) AS held
FROM raw_logs l LEFT JOIN heads h ON l.chain_id = h.chain_id
"""

ATTACH_BLOCK_TIME_SQL = """
WITH logs AS (SELECT DISTINCT chain_id, block_number, log_index FROM raw_logs),
     b AS (SELECT chain_id, block_number, min(timestamp) AS ts FROM blocks GROUP BY 1, 2)
SELECT l.chain_id, l.block_number, l.log_index, make_timestamp(b.ts * 1000000) AS event_timestamp,
       b.ts IS NULL AS missing_block
FROM logs l LEFT JOIN b ON l.chain_id = b.chain_id AND l.block_number = b.block_number
"""


def scan_logs(raw_logs: DataFrame, contracts: DataFrame, topics: Iterable[str],
              from_block: int | None = None, to_block: int | None = None) -> DataFrame:
    """Logs of the given contracts in an inclusive block range and topic set.

    ``contracts`` holds (chain_id, address). Case is ignored for addresses;
    topics match exact lower-case hex. Topic-less logs never match. Repeated
    rows stay repeated. The topic and range filters reach the Parquet scan.
    """
    logs = raw_logs.filter(F.col("topic0").isin(list(topics)))
    if from_block is not None:
        logs = logs.filter(F.col("block_number") >= from_block)
    if to_block is not None:
        logs = logs.filter(F.col("block_number") <= to_block)
    keys = contracts.select("chain_id", F.lower("address").alias("address")).distinct()
    return (logs.withColumn("address", F.lower("address"))
            .join(keys, ["chain_id", "address"], "left_semi")
            .select(*RAW_COLUMNS))


def dedup_logs(raw_logs: DataFrame) -> DataFrame:
    """One row per log identity with the number of delivered copies.

    Copies of a log are identical, so any copy's columns represent it.
    """
    other = [c for c in RAW_COLUMNS if c not in LOG_KEY]
    return (raw_logs.groupBy(*LOG_KEY)
            .agg(*[F.first(c).alias(c) for c in other], F.count(F.lit(1)).alias("copies"))
            .select("chain_id", "block_number", "log_index", "address", "transaction_hash",
                    "topic0", "topic1", "topic2", "topic3", "data", "copies"))


def confirmed_logs(raw_logs: DataFrame, heads: DataFrame,
                   headroom: int = DEFAULT_HEADROOM) -> DataFrame:
    """Flag logs within ``headroom`` blocks of their chain head as held.

    A chain without a head holds all its logs. ``heads`` has one row per
    chain, so it is broadcast.
    """
    return (_with_held(raw_logs, heads, headroom)
            .select("chain_id", "block_number", "log_index", "address", "held"))


def held_logs(raw_logs: DataFrame, heads: DataFrame, headroom: int = DEFAULT_HEADROOM) -> DataFrame:
    """The raw logs that ``confirmed_logs`` holds back, whole, for a later run."""
    return _with_held(raw_logs, heads, headroom).filter("held").select(*raw_logs.columns)


def _with_held(raw_logs: DataFrame, heads: DataFrame, headroom: int) -> DataFrame:
    h = F.broadcast(heads.select("chain_id", "head_block"))
    return raw_logs.join(h, "chain_id", "left").withColumn(
        "held", F.coalesce(F.col("block_number") > F.col("head_block") - headroom, F.lit(True)))


def block_times(blocks: DataFrame) -> DataFrame:
    """One timestamp per (chain, block); repeated headers count once."""
    return (blocks.groupBy("chain_id", "block_number")
            .agg(F.min("timestamp").alias("block_ts"))
            .select("chain_id", "block_number",
                    epoch_seconds_to_ntz(F.col("block_ts")).alias("event_timestamp")))


def attach_block_time(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add each log's block time; flag logs whose header is missing."""
    return (logs.join(block_times(blocks), ["chain_id", "block_number"], "left")
            .withColumn("missing_block", F.col("event_timestamp").isNull()))
