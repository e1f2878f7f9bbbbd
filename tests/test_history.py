"""Master rows as they were, months that changed after they were reported, and columns that share values. All rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from razao.plans import audit, masters, profile
from razao.sources.layers import current_paths

CENTERS = "CODEMP int, CODCCU string, GRUCCU int"


def test_each_posting_keeps_the_group_of_its_date(spark, tmp_path):
    def land(year, *rows):
        return masters.record_landing(spark, str(tmp_path), "e044ccu", spark.createDataFrame(rows, CENTERS), dt.date(year, 1, 1))

    land(2021, (1, "10", 7), (1, "10", 7), (1, "11", None))
    history = land(2022, (1, "10", 8), (1, "11", None), (1, "12", 5))
    folders = current_paths(spark, str(tmp_path), "history", "e044ccu")
    land(2023, (1, "10", 8), (1, "11", None), (1, "12", 5))
    assert current_paths(spark, str(tmp_path), "history", "e044ccu") == folders
    day = dt.date(2022, 1, 1)
    assert sorted(map(tuple, history.collect()), key=str) == sorted(
        [(1, "10", 7, None, day), (1, "10", 8, day, None), (1, "11", None, None, None), (1, "12", 5, day, None)], key=str
    )
    dates = [dt.datetime(2020, 5, 1), dt.datetime(2021, 12, 31, 23), dt.datetime(2022, 1, 1), None]
    rows = [(1, code, date, "D", Decimal(1)) for code in ("10", "12", " 10") for date in dates] + [(1, "10", dates[2], "D", Decimal(1))]
    posted = spark.createDataFrame(rows, "CODEMP int, CODCCU string, DATLCT timestamp_ntz, DEBCRE string, VLRRAT decimal(18,2)")
    got = {(r.ANO, r.GRUCCU): (str(r.VALOR), r.LINHAS) for r in masters.group_results_as_posted(posted, history).collect()}
    assert got == {
        (2020, 7): ("-1.00", 1), (2021, 7): ("-1.00", 1), (2022, 8): ("-1.00", 1), (2022, 5): ("-1.00", 1), (None, None): ("-3.00", 3),
        (2020, None): ("-2.00", 2), (2021, None): ("-2.00", 2), (2022, None): ("-1.00", 1),
    }


def test_columns_that_share_values(spark):
    long = "x" * 5000
    a = spark.createDataFrame([(3, "3", Decimal("3.00")), (3, " ", Decimal("-0.50")), (100, long, None)], "N int, T string, V decimal(18,2)")
    b = spark.createDataFrame([("-0.5", dt.datetime(2024, 1, 2)), ("2024-01-02 00:00:00", None), (long, None), ("100", None)], "T string, D timestamp_ntz")
    found = {tuple(r) for r in profile.column_relationships({"a": a, "b": b}).collect()}
    assert found == {
        ("a.N", "a.T", 2, 2, 1), ("a.N", "a.V", 2, 2, 1), ("a.T", "a.V", 2, 2, 1), ("a.N", "b.T", 2, 4, 1),
        ("a.V", "b.T", 2, 4, 1), ("a.T", "b.T", 2, 4, 1), ("b.D", "b.T", 1, 4, 1),
    }
    assert profile.column_relationships({"a": a.where(F.lit(False))}).isEmpty()


def test_planted_anomalies_score_highest(spark):
    entries = spark.createDataFrame([(1, n) for n in range(400)], "CODEMP int, NUMLCT bigint")
    rows = [(1, n, Decimal(500 + n % 2), "10" if n % 2 else "11", dt.datetime(2024, 1, 1), Decimal(90 + n % 20), "D") for n in range(398)]
    rows += [(1, 398, Decimal(500), "11", None, Decimal(900_000), "D"), (1, 399, Decimal(501), "77", None, Decimal(95), "D"), (1, 999, Decimal(501), "78", None, Decimal(1), "D")]
    schema = "CODEMP int, NUMLCT bigint, CTARED decimal(18,0), CODCCU string, DATLCT timestamp_ntz, VLRRAT decimal(18,2), DEBCRE string"
    scored = audit.allocation_anomaly_score(entries, spark.createDataFrame(rows, schema)).orderBy(F.desc("SCORE")).collect()
    assert len(scored) == 400 and {r.NUMLCT for r in scored[:2]} == {398, 399}
    assert scored[0].Z_VALOR > 10 and scored[1].RARIDADE > 0.99 and scored[2].SCORE < 3
