"""The ledger's keys against independent DuckDB statements at scale 0.01."""

import pytest

from razao import jobs
from razao.plans import ledger
from tests.oracle import compare

CASES = [
    (jobs.silver_ledger, ledger.SILVER_LEDGER_SQL),
    (jobs.sk_entry, ledger.SK_ENTRY_SQL),
    (jobs.sk_branch, ledger.SK_BRANCH_SQL),
    (jobs.sk_batch, ledger.SK_BATCH_SQL),
    (jobs.sk_cost_center, ledger.SK_COST_CENTER_SQL),
    (jobs.sk_account, ledger.SK_ACCOUNT_SQL),
    (jobs.sk_allocation, ledger.SK_ALLOCATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf001, job, sql):
    compare(job(spark, sf001), sql, sf001)
