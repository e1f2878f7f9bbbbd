"""Properties of the reports that have no exact SQL: hierarchy cycles, sketches, samples, models, text."""

import math

from pyspark.sql import functions as F

from razao import jobs
from razao.functions.text import repair_mojibake
from razao.plans import audit, cost_centers
from razao.sources.tables import Bronze


def _py_repair(v):
    if v is None:
        return None
    try:
        fixed = v.encode("cp1252").decode("utf-8")
    except (UnicodeEncodeError, UnicodeDecodeError):
        return v
    return fixed


def test_mojibake_repair_matches_python_codecs(spark, sf001):
    # Made-up strings for the test: mis-decoded, correct, outside the code page, doubly mis-decoded.
    samples = ["aÃ§Ã£o", "ação", "日本", "aÃƒÂ§", "€ 5", "Ã", None, "plain"]
    e = Bronze(spark, sf001).entries.select("CPLLCT", "OBSCPL")
    texts = [r[0] for r in e.select("CPLLCT").collect()] + [r[0] for r in e.select("OBSCPL").collect()] + samples
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", repair_mojibake("s").alias("r")).collect():
        assert r.r == _py_repair(r.s), r.s


def test_hierarchy_with_cycle_and_missing_parent(spark):
    # Made-up hierarchy: A->B->A is a cycle, C->D->(root), E names a parent that does not exist.
    nodes = spark.createDataFrame(
        [(1, "A", "B"), (1, "B", "A"), (1, "C", "D"), (1, "D", None), (1, "E", "X"), (2, "D", "C")],
        "CODEMP int, CODCCU string, CCUPAI string",
    ).withColumn("DATALT", F.lit(None).cast("timestamp_ntz"))
    got = {(r.CODEMP, r.CODCCU): (r.RAIZ, r.PROFUNDIDADE, r.CAMINHO, r.CICLO)
           for r in cost_centers.cost_center_hierarchy_paths(nodes).collect()}
    assert got == {
        (1, "A"): ("B", 1, "B/A", True),
        (1, "B"): ("A", 1, "A/B", True),
        (1, "C"): ("D", 1, "D/C", False),
        (1, "D"): ("D", 0, "D", False),
        (1, "E"): ("E", 0, "E", False),
        (2, "D"): ("D", 0, "D", False),
    }
    alloc = spark.createDataFrame(
        [(1, 1, "A", "C", 10.0), (1, 2, "B", "D", 3.0), (1, 3, "C", "C", 1.0), (1, 4, "D", "C", 5.0)],
        "CODEMP int, NUMLCT bigint, CODCCU string, DEBCRE string, VLRRAT double",
    ).withColumn("VLRRAT", F.col("VLRRAT").cast("decimal(18,2)"))
    roll = {r.CODCCU: (float(r.PROPRIO), float(r.TOTAL))
            for r in cost_centers.cost_center_hierarchy_rollup(nodes, alloc).where("CODEMP = 1").collect()}
    assert roll == {"A": (10.0, 7.0), "B": (-3.0, 7.0), "C": (1.0, 1.0), "D": (5.0, 6.0), "E": (0.0, 0.0)}


def test_sketches_stay_within_their_bounds(spark, sf001):
    a = Bronze(spark, sf001).allocations.withColumn("CODCCU", F.col("CODCCU").cast("int"))
    exact = {(r.CODEMP, r.CODCCU): r.n for r in a.groupBy("CODEMP", "CODCCU").agg(F.countDistinct("CTARED").alias("n")).collect()}
    approx_counts = {(r.CODEMP, r.CODCCU): r.CONTAS for r in jobs.approx_distinct_accounts(spark, sf001).collect()}
    assert set(exact) == set(approx_counts)
    for k, n in exact.items():
        assert abs(approx_counts[k] - n) <= 0.05 * n, k
    q = jobs.approx_amount_quantiles(spark, sf001).collect()
    values = a.where("VLRRAT IS NOT NULL AND DATLCT IS NOT NULL").select("CODEMP", F.year("DATLCT").alias("ANO"), F.col("VLRRAT").cast("double").alias("v"))
    groups = {}
    for r in values.collect():
        groups.setdefault((r.CODEMP, r.ANO), []).append(r.v)
    for r in q:
        vals = sorted(groups[(r.CODEMP, r.ANO)])
        for p, est in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            share = sum(1 for v in vals if v <= est) / len(vals)
            assert abs(share - p) <= 0.01 + 1 / len(vals), (r.CODEMP, r.ANO, p)
    n = a.count()
    heavy = {(r.CODEMP, r.CODCCU): r.LINHAS for r in jobs.approx_heavy_cost_centers(spark, sf001).collect()}
    counts = {(r.CODEMP, r.CODCCU): r["count"] for r in a.groupBy("CODEMP", "CODCCU").count().collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in heavy and abs(heavy[k] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert k not in heavy


def test_cost_center_suggestion_beats_the_majority_guess_on_held_out_rows(spark, sf001):
    b = Bronze(spark, sf001)
    known = b.allocations.join(b.cost_centers.select("CODEMP", "CODCCU").distinct(), ["CODEMP", "CODCCU"], "left_semi")
    known = known.withColumn("CODCCU", F.col("CODCCU").cast("int")).withColumn(
        "_h", F.xxhash64("CODEMP", "NUMLCT", "CTARED", "VLRRAT") % 5
    )
    train, test = known.where("_h != 0"), known.where("_h = 0")
    model = audit.fit_cost_center_model(train)
    scored = audit.apply_cost_center_model(test.select("CODEMP", "NUMLCT", "CTARED", "FILRAT", "CODCCU"), model)
    hits = scored.where(F.col("SUGESTAO") == F.col("CODCCU")).count()
    total = scored.count()
    majority = train.groupBy("CODCCU").count().orderBy(F.desc("count")).first()["CODCCU"]
    baseline = test.where(F.col("CODCCU") == majority).count()
    assert hits > baseline
    assert total == test.count()


def test_forecast_recovers_a_linear_trend(spark):
    rows = [(1, 7, f"2023-{m:02d}-01", 100.0 + 10 * m) for m in range(1, 13)]
    hist = spark.createDataFrame(rows, "CODEMP int, CODCCU int, MES string, VALOR double").withColumn(
        "MES", F.col("MES").cast("date")
    )
    got = audit.forecast_series(hist, ["CODEMP", "CODCCU"], horizon=2).orderBy("MES").collect()
    assert [(r.MES.isoformat(), float(r.PREVISAO)) for r in got] == [("2024-01-01", 230.0), ("2024-02-01", 240.0)]


def test_repairing_twice_equals_repairing_once(spark, sf001):
    e = Bronze(spark, sf001).entries
    for col in ("CPLLCT", "OBSCPL"):
        once = e.select(repair_mojibake(col).alias("v"))
        twice = once.select(repair_mojibake("v").alias("v"))
        assert once.exceptAll(twice).count() == 0
