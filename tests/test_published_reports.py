"""Reports over the published star, the history of movements and the column profile."""

import datetime as dt
import tempfile
from decimal import Decimal

from razao import jobs
from razao.plans import bank, journal, profile
from razao.sources import schemas
from tests.oracle import compare


def test_double_postings_are_unchanged_by_leaving_out_single_amounts(spark, sf001):
    compare(jobs.suspected_double_postings(spark, sf001), journal.SUSPECTED_DOUBLE_POSTINGS_SQL, sf001)


def test_double_postings_count_an_entry_without_number(spark):
    # Made up for the test.
    day = dt.datetime(2024, 1, 5)
    rows = [(None, 1, day, Decimal(5), "a"), (None, None, day, Decimal(5), "A "), (1, 3, day, Decimal(5), "a")]
    entries = spark.createDataFrame(rows, "CODEMP int, NUMLCT bigint, DATLCT timestamp_ntz, VLRLCT decimal(18,2), CPLLCT string")
    assert [(r.CODEMP, r.LANCAMENTOS, r.MENOR) for r in journal.suspected_double_postings(entries).collect()] == [(None, 2, 1)]


def test_movement_history_matches_sql(spark, sf001):
    compare(jobs.movement_change_history(spark, sf001).drop("MUDOU"), bank.MOVEMENT_CHANGE_HISTORY_SQL, sf001)


def test_movement_history_names_what_changed(spark):
    def version(day, **values):
        # Made up for the test.
        row = dict.fromkeys(schemas.MOVEMENTS.fieldNames()) | {"CODEMP": 1, "NUMCCO": "7", "DATGER": dt.datetime(2024, 1, day)}
        return tuple((row | values).values())

    rows = [version(3, VLRMOV=Decimal(12), DEBCRE="D"), version(1, VLRMOV=Decimal(10)), version(1, VLRMOV=Decimal(10)), version(4, DEBCRE="d")]
    found = bank.movement_change_history(spark.createDataFrame(rows, schemas.MOVEMENTS)).orderBy("VERSAO").collect()
    assert [(r.VERSAO, r.DIFERENCA, r.MUDOU) for r in found] == [
        (1, None, []), (2, Decimal(2), ["DEBCRE", "VLRMOV"]), (3, None, ["DEBCRE", "VLRMOV"])
    ]
    assert [r.VALIDO_ATE and r.VALIDO_ATE.day for r in found] == [3, 4, None]


def test_column_profile(spark):
    # Made up for the test.
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 120000)
    rows = [(9, "b", Decimal("-3.50"), at), (10, " \t", Decimal("12.50"), None), (9, "é", None, None), (None, "", None, None)]
    schema = "N int, T string, V decimal(18,2), D timestamp_ntz"
    tables = {"full": spark.createDataFrame(rows, schema), "empty": spark.createDataFrame([], schema)}
    found = {(r.TABELA, r.COLUNA): tuple(r)[2:] for r in profile.column_profile(tables).collect()}
    assert found["full", "N"] == (4, 1, None, 2, "9", "10")
    assert found["full", "T"] == (4, 0, 2, 4, "", "é")
    assert found["full", "V"] == (4, 2, None, 2, "-3.50", "12.50")
    assert found["full", "D"] == (4, 3, None, 1, "2024-01-02 03:04:05.12", "2024-01-02 03:04:05.12")
    assert found["empty", "T"] == (0, 0, 0, 0, None, None) and len(found) == 8


def test_column_profile_of_the_landed_tables(spark, sf001):
    rows = {(r.TABELA, r.COLUNA): r for r in jobs.column_profile(spark, sf001).collect()}
    assert len({t for t, _ in rows}) == 10
    assert rows["e640lct", "NUMLCT"].LINHAS == spark.read.parquet(f"{sf001}/e640lct.parquet").count()
