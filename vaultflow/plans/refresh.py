"""One batch run from raw inputs to every derived table.

Tables are written under ``<root>/runs/<run id>/<table>``, where the root
defaults to a folder of the shared checkpoint directory fixed by the input
folder, partitioned by
chain where they carry one. The run publishes itself by writing
``<root>/CURRENT`` (the run id) only after every table is written, so a
failed or interrupted run never exposes a partial table: readers follow
CURRENT and keep seeing the previous complete run. A rerun recomputes
everything from the inputs and publishes a new run with identical tables.

Jobs that build one table publish it, with its rejects or cursors, in the same
way below ``<root>/jobs/<job>``.

Dimension tables are insert-if-absent across runs: rows whose key already
exists in the published run are kept as they were, new keys are added.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultflow.operators import ingest as ing
from vaultflow.plans import keeper
from vaultflow.plans.context import VaultData
from vaultflow.session import path_exists, read_text, replace_text
from vaultflow.sources.deployments import FACTORY_COLUMNS
from vaultflow.sources.registry import VAULT_COLUMNS, seed_indexer_cursors
from vaultflow.streaming.tables import published_root

# (table, key) of dimensions that only ever gain rows
INSERT_IF_ABSENT = {
    "register_chains": ["chain_id"],
    "discover_deployments": ["chain_id", "vault_address"],
    "register_tokens": ["chain_id", "address"],
    "register_vaults": ["chain_id", "vault_address"],
    "derive_users": ["chain_id", "address"],
    "indexer_seed": ["chain_id", "vault_address"],
}


def model_tables(d: VaultData) -> dict[str, DataFrame]:
    """The derived tables of one run, by producing query name, in dependency order."""
    return {
        "register_chains": d.chains,
        "discover_deployments": d.deployments.select(*FACTORY_COLUMNS),
        "register_tokens": d.tokens,
        "register_vaults": d.vaults.select(*VAULT_COLUMNS),
        "ingest_vault_logs": d.headers,
        "deposit_request_facts": d.deposit_facts,
        "redeem_request_facts": d.redeem_facts,
        "settlement_facts": d.settlements,
        "transfer_facts": d.transfers,
        "return_facts": d.returns,
        "vault_change_facts": d.changes,
        "request_signal_facts": d.signals,
        "derive_users": d.users,
        "build_deposit_requests": d.deposit_requests,
        "build_redeem_requests": d.redeem_requests,
        "build_vault_snapshots": d.snapshots,
        "build_vault_state": d.vault_state,
        "apply_keeper_reports": keeper.apply_keeper_reports(d),
    }


def side_tables(d: VaultData) -> dict[str, DataFrame]:
    """Quarantine and bookkeeping tables written with each run."""
    return {
        "rejected_logs": ing.rejected_logs(d.decoded),
        "rejected_keeper_reports": keeper.rejected_keeper_reports(d),
        "indexer_state": ing.vault_cursors(d.decoded, d.deployments, d.heads, d.headroom),
        "indexer_seed": seed_indexer_cursors(d.vaults),
        "vault_assets": d.vaults.select("chain_id", "vault_address", "asset_address"),
    }


SIDE_TABLES = ("rejected_logs", "rejected_keeper_reports", "indexer_state", "indexer_seed", "vault_assets")


def _write(df: DataFrame, path: str) -> None:
    """Write a table, and its columns beside it: a partitioned table without rows has no file that names them."""
    writer = df.write.mode("errorifexists")
    if "chain_id" in df.columns:
        writer = writer.partitionBy("chain_id")
    writer.parquet(path)
    replace_text(df.sparkSession, f"{path}.columns", df.schema.json())


def _read(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[df[c].cast(like.schema[c].dataType).alias(c) for c in like.columns])


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], counted: bool = False) -> str:
    """Write tables as a new run below ``root``, make it the current one, and return its folder.

    With ``counted``, the run also gets a table ``_counts`` of (table_name, rows)
    without the quarantine and bookkeeping tables.
    """
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    run_dir = f"{root}/runs/{run_id}"
    previous = read_text(spark, f"{root}/CURRENT")
    counts = []
    for name, df in tables.items():
        key = INSERT_IF_ABSENT.get(name)
        if key and previous:
            old_path = f"{root}/runs/{previous}/{name}"
            if path_exists(spark, old_path):
                old = _read(spark, old_path, df)
                df = old.unionByName(df.join(old.select(*key), key, "left_anti"))
        path = f"{run_dir}/{name}"
        _write(df, path)
        if counted and name not in SIDE_TABLES:
            counts.append((name, spark.read.parquet(path).count()))
    if counted:
        spark.createDataFrame(counts, "table_name string, rows long").write.mode("errorifexists").parquet(f"{run_dir}/_counts")
    replace_text(spark, f"{root}/CURRENT", run_id)
    return run_dir


def job_root(spark: SparkSession, base: str, job: str) -> str:
    """Where a job over the folder ``base`` publishes its own tables."""
    return f"{published_root(spark, base)}/jobs/{job}"


def publish_job(spark: SparkSession, base: str, job: str, **tables: DataFrame) -> DataFrame:
    """Publish the tables of one job and return the first of them as written."""
    run_dir = publish(spark, job_root(spark, base, job), tables)
    name, df = next(iter(tables.items()))
    return _read(spark, f"{run_dir}/{name}", df)


def run_table(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    """A table of one run, with the columns it was written with."""
    schema = StructType.fromJson(json.loads(read_text(spark, f"{run_dir}/{name}.columns")))
    return spark.read.schema(schema).parquet(f"{run_dir}/{name}").select(*schema.fieldNames())


def current_run(spark: SparkSession, root: str) -> str | None:
    """The folder of the run that is published below ``root`` now."""
    run_id = read_text(spark, f"{root}/CURRENT")
    return run_id and f"{root}/runs/{run_id}"


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the run that is published below ``root``."""
    return run_table(spark, current_run(spark, root), name)


def refresh_vault_tables(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Run the whole batch model and return (table_name, rows) per written table."""
    d = VaultData(spark, base)
    run_dir = publish(spark, (root or published_root(spark, base)).rstrip("/"), {**model_tables(d), **side_tables(d)}, counted=True)
    return spark.read.parquet(f"{run_dir}/_counts").select("table_name", F.col("rows").cast("bigint"))
