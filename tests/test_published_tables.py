"""Tables that single jobs publish, after a first and a second run."""

import os

import pytest

from vaultflow import jobs
from vaultflow.plans.refresh import current_table, job_root

FOLDER = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
# job -> its own table (None: only the rows below are written) and the tables beside it
WRITTEN = {
    "register_vaults": ("register_vaults", ["indexer_seed"]),
    "derive_users": ("derive_users", []),
    "apply_keeper_reports": ("bot_status", ["rejected_keeper_reports"]),
    "decode_logs": (None, ["rejected_logs"]),
    "confirmed_logs": (None, ["held_logs"]),
}


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("job", WRITTEN)
def test_a_second_run_publishes_the_same_rows(spark, job):
    own, beside = WRITTEN[job]
    root, runs = job_root(spark, FOLDER, job), []
    for _ in range(2):
        result = rows(getattr(jobs, job)(spark, FOLDER))
        runs.append([result, *(rows(current_table(spark, root, t)) for t in beside)])
        assert own is None or rows(current_table(spark, root, own)) == result
    assert runs[0] == runs[1] and runs[0][0]


def test_held_and_rejected_logs_are_those_the_jobs_flag(spark):
    held = jobs.confirmed_logs(spark, FOLDER).filter("held").count()
    assert current_table(spark, job_root(spark, FOLDER, "confirmed_logs"), "held_logs").count() == held
    bad = jobs.decode_logs(spark, FOLDER).filter("status <> 'ok'").count()
    assert current_table(spark, job_root(spark, FOLDER, "decode_logs"), "rejected_logs").count() == bad
