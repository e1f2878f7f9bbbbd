"""The star schema and its key checks against independent DuckDB statements at scale 0.01."""

import pytest

from razao import jobs
from razao.plans import checks, star
from tests.oracle import compare

CASES = [
    (jobs.dim_calendar, star.DIM_CALENDAR_SQL),
    (jobs.dim_cost_center, star.DIM_COST_CENTER_SQL),
    (jobs.dim_account, star.DIM_ACCOUNT_SQL),
    (jobs.dim_branch, star.DIM_BRANCH_SQL),
    (jobs.dim_entry, star.DIM_ENTRY_SQL),
    (jobs.dim_batch, star.DIM_BATCH_SQL),
    (jobs.dim_allocation, star.DIM_ALLOCATION_SQL),
    (jobs.fact_ledger, star.FACT_LEDGER_SQL),
    (jobs.star_report, star.STAR_REPORT_SQL),
    (jobs.check_unique, checks.CHECK_UNIQUE_SQL),
    (jobs.check_primary_key, checks.CHECK_PRIMARY_KEY_SQL),
    (jobs.check_foreign_key, checks.CHECK_FOREIGN_KEY_SQL),
    (jobs.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (jobs.star_integrity_report, checks.STAR_INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    compare(job(spark, sf001), sql, sf001)
