"""The command-line entry point lists the jobs and runs one."""

import tempfile

from razao import cli


def test_every_registered_job_is_available():
    names = set(cli.available_jobs())
    assert {"warehouse_refresh", "silver_ledger", "trial_balance", "stream_entry_dedup"} <= names
    assert len(names) >= 60


def test_runs_a_job_and_writes_its_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-") + "/lag"
    assert cli.main(["posting_lag_profile", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
