"""Plan shape: pushed filters, no cartesian products, no row-at-a-time Python."""

import pytest

from conftest import data_dir
from vaultflow import jobs
from vaultflow.plans.context import VaultData


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_pushes_topic_filter_to_the_scan(spark):
    d = VaultData(spark, data_dir("sf0.001"), materialize=False)
    plan = _plan(d.headers)
    assert "PushedFilters: [In(topic0" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["integrated_position", "user_activity", "build_deposit_requests",
                                  "build_vault_snapshots", "keeper_actions", "holder_concentration",
                                  "settlement_reconciliation", "redeem_propensity"])
def test_reports_have_no_cartesian_product_or_row_udf(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_as_of_matches_window_by_bucket_not_by_vault_alone(spark):
    d = VaultData(spark, data_dir("sf0.001"))
    from vaultflow.operators.lifecycle import settle_requests
    plan = _plan(settle_requests(d.requests, d.settlements))
    assert "__bk" in plan  # the fact-sized window is partitioned by (group, range bucket)


def test_a_model_reads_only_its_events_and_chain(spark):
    d = VaultData(spark, data_dir("sf0.001"), materialize=False, events=["deposit_request"], chain_id=7707)
    pushed = [line for line in d.deposit_facts._jdf.queryExecution().executedPlan().toString().splitlines() if "topic0" in line and "PushedFilters" in line]
    assert pushed and all("EqualTo(chain_id,7707)" in line and "EqualTo(topic0," in line for line in pushed)
    with pytest.raises(ValueError, match="transfer"):
        d.transfers


def test_one_chain_alone_gives_the_rows_of_that_chain(spark):
    folder = data_dir("odd")
    every = [r for r in jobs.integrated_position(spark, folder).collect() if r.chain_id == 7707]
    assert every and sorted(map(repr, jobs.integrated_position(spark, folder, chain_id=7707).collect())) == sorted(map(repr, every))


def test_only_rejected_logs_keep_their_undecoded_data(spark):
    """Accepted logs would carry it through every later step; rejected ones are quarantined whole."""
    logs = VaultData(spark, data_dir("sf0.001")).decoded.select("reject_reason", "topic0", "data").collect()
    assert any(r.reject_reason is None for r in logs)
    assert all((r.topic0 is None) == (r.reject_reason is None) for r in logs)
    assert all(r.data is None for r in logs if r.reject_reason is None)


def test_generated_code_stays_small_enough_to_be_compiled(spark):
    """Java only interprets methods of more than 8000 bytes, and decoding has far more expressions than fit."""
    own = spark.newSession()
    VaultData(own, data_dir("sf0.001"))
    assert int(own.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
