"""Spark jobs equal their reference SQL, run by DuckDB over the same Parquet."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from conftest import data_dir
from vaultflow import jobs
from vaultflow.sources import deployments, logs, registry

CASES = {
    "dedup_logs": (jobs.dedup_logs, logs.DEDUP_LOGS_SQL),
    "confirmed_logs": (jobs.confirmed_logs, logs.CONFIRMED_LOGS_SQL),
    "attach_block_time": (jobs.attach_block_time, logs.ATTACH_BLOCK_TIME_SQL),
    "register_chains": (jobs.register_chains, registry.REGISTER_CHAINS_SQL),
    "discover_deployments": (jobs.discover_deployments, deployments.DISCOVER_DEPLOYMENTS_SQL),
}


def _norm(v):
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scale, name):
    job, sql = CASES[name]
    folder = data_dir(scale)
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, folder).collect()), key=repr)
    want = sorted(_duck(folder, sql), key=repr)
    assert len(got) == len(want) and got == want
