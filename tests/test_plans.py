"""Plan properties: no Python UDF, no cartesian product, no single-partition step over ledger rows."""

import re

from razao import jobs
from razao.plans import ledger, star
from razao.plans.warehouse import build_silver
from razao.sources.tables import Bronze


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_distributed(plan: str):
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_silver_and_key_maps_are_distributed(spark, sf0001):
    b = Bronze(spark, sf0001)
    keys = ledger.ledger_keys(b.entries, b.allocations, b.batches)
    silver = ledger.silver_ledger(b.entries, b.allocations, b.batches, b.memos, b.cost_centers, b.accounts, keys)
    _assert_distributed(_plan(silver))
    _assert_distributed(_plan(keys.entry))


def test_masters_above_the_size_threshold_do_not_shuffle_the_ledger(spark, sf0001):
    b = Bronze(spark, sf0001)
    keys = ledger.ledger_keys(b.entries, b.allocations, b.batches)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(ledger.silver_ledger(b.entries, b.allocations, b.batches, b.memos, b.cost_centers, b.accounts, keys))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(" in plan
    assert not re.search(r"hashpartitioning\([^\n]*(CODCCU|CTARED|FILRAT)", plan)


def test_texts_of_entries_are_shuffled_once(spark, sf0001, capsys):
    b = Bronze(spark, sf0001)
    keys = ledger.ledger_keys(b.entries, b.allocations, b.batches)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.debug.maxToStringFields": "100"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        ledger.silver_ledger(b.entries, b.allocations, b.batches, b.memos, b.cost_centers, b.accounts, keys).explain("formatted")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    shuffled = re.findall(r"\) Exchange *\nInput [^\n]*", capsys.readouterr().out)
    assert sum("CPLLCT#" in columns for columns in shuffled) == 1


def test_fact_in_order_is_moved_once(spark, sf0001):
    silver = build_silver(Bronze(spark, sf0001)).silver
    fact = star.fact_ledger(silver, ["DATLCT", "SK_LCT"])
    plan = _plan(fact)
    assert "rangepartitioning(DATLCT" in plan and "hashpartitioning(" not in plan
    assert fact.exceptAll(star.fact_ledger(silver)).isEmpty() and fact.count() == star.fact_ledger(silver).count()


def test_fact_reports_are_distributed(spark, sf0001):
    for job in (jobs.fact_ledger, jobs.star_report, jobs.trial_balance, jobs.account_running_balance):
        _assert_distributed(_plan(job(spark, sf0001)))


def test_queries_that_read_the_fact_several_times_build_it_once(spark, sf0001):
    for job in (jobs.check_foreign_key, jobs.cost_center_year_over_year):
        assert "PERRAT" not in _plan(job(spark, sf0001))  # which only removing repeated facts reads
