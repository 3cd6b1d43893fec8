"""Explicit schemas of the raw input tables.

Reading with a fixed schema keeps types stable across files and lets Spark
skip schema inference on large log dumps.
"""

from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)

AMOUNT = DecimalType(38, 0)
PRICE = DecimalType(38, 18)
FEE = DecimalType(38, 6)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_LOGS = _schema(
    ("chain_id", IntegerType()), ("address", StringType()),
    ("block_number", LongType()), ("log_index", IntegerType()),
    ("transaction_hash", StringType()), ("topic0", StringType()),
    ("topic1", StringType()), ("topic2", StringType()),
    ("topic3", StringType()), ("data", StringType()))

BLOCKS = _schema(("chain_id", IntegerType()), ("block_number", LongType()),
                 ("timestamp", LongType()))

HEADS = _schema(("chain_id", IntegerType()), ("head_block", LongType()),
                ("observed_at", TimestampNTZType()))

TRACES = _schema(
    ("chain_id", IntegerType()), ("tx_hash", StringType()),
    ("block_number", LongType()), ("trace_address", StringType()),
    ("type", StringType()), ("from_address", StringType()),
    ("to_address", StringType()))

CHAIN_REGISTRY = _schema(
    ("chainId", IntegerType()), ("name", StringType()),
    ("shortName", StringType()), ("network", StringType()),
    ("testnet", BooleanType()), ("nativeCurrency_name", StringType()),
    ("nativeCurrency_symbol", StringType()),
    ("nativeCurrency_decimals", IntegerType()), ("explorers", StringType()))

TOKEN_READS = _schema(
    ("chain_id", IntegerType()), ("address", StringType()),
    ("symbol", StringType()), ("name", StringType()),
    ("decimals", IntegerType()), ("read_at", TimestampNTZType()))

VAULT_READS = _schema(
    ("chain_id", IntegerType()), ("address", StringType()),
    ("name", StringType()), ("asset", StringType()),
    ("management_rate", IntegerType()), ("performance_rate", IntegerType()),
    ("whitelist_manager", StringType()), ("fee_receiver", StringType()),
    ("safe", StringType()), ("fee_registry", StringType()),
    ("valuation_manager", StringType()), ("owner", StringType()),
    ("read_at", TimestampNTZType()))

DEPLOYMENT_SETTINGS = _schema(
    ("chain_id", IntegerType()), ("vault_address", StringType()),
    ("entrance_rate", IntegerType()), ("exit_rate", IntegerType()),
    ("continue_indexing", BooleanType()), ("keeper_bot_enabled", BooleanType()),
    ("updated_at", TimestampNTZType()))

SAFE_BALANCES = _schema(
    ("chain_id", IntegerType()), ("token_address", StringType()),
    ("holder_address", StringType()), ("balance", AMOUNT),
    ("block_number", LongType()))

KEEPER_REPORTS = _schema(
    ("chain_id", IntegerType()), ("vault_address", StringType()),
    ("last_processed_block", LongType()),
    ("last_processed_timestamp", TimestampNTZType()),
    ("received_at", TimestampNTZType()))

VAULT_METADATA = _schema(
    ("chain_id", IntegerType()), ("vault_address", StringType()),
    ("metadata", StringType()), ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()))

INDEXER_CURSORS = _schema(
    ("chain_id", IntegerType()), ("vault_address", StringType()),
    ("last_processed_block", LongType()),
    ("last_processed_timestamp", TimestampNTZType()),
    ("indexer_version", StringType()), ("is_syncing", BooleanType()),
    ("sync_started_at", TimestampNTZType()), ("updated_at", TimestampNTZType()))

INPUT_SCHEMAS: dict[str, StructType] = {
    "raw_logs": RAW_LOGS,
    "blocks": BLOCKS,
    "heads": HEADS,
    "traces": TRACES,
    "chain_registry": CHAIN_REGISTRY,
    "token_reads": TOKEN_READS,
    "vault_reads": VAULT_READS,
    "deployment_settings": DEPLOYMENT_SETTINGS,
    "safe_balances": SAFE_BALANCES,
    "keeper_reports": KEEPER_REPORTS,
    "vault_metadata": VAULT_METADATA,
    "indexer_cursors": INDEXER_CURSORS,
}
