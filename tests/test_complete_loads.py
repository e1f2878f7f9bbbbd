"""Nothing is lost between a source and what is made of it."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from razao.functions.text import repair_mojibake
from razao.plans.audit import forecast_series
from razao.plans.bank import bank_to_ledger_reconciliation, pair_days
from razao.sources.layers import current_paths
from razao.sources.replication import SPECS_BY_NAME, land_table, reload_tables
from razao.sources.schemas import ALLOCATIONS, ENTRIES, MOVEMENTS
from razao.sources.tables import read_table, stream_path


def rows_of(spark, schema, rows):
    """Made-up rows with NULL in every column that isn't given."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def entry(number, day):
    return {"CODEMP": 1, "NUMLCT": number, "DATLCT": day and dt.datetime.fromisoformat(day)}


def test_rows_far_behind_the_bookmark_land(spark, tmp_path):
    spec, first = SPECS_BY_NAME["e640lct"], [entry(1, "2024-12-31"), entry(2, "2024-01-01")]
    later = first + [entry(3, "2023-05-01"), entry(4, None), entry(5, "2025-01-01")]
    land_table(spark, lambda _: rows_of(spark, ENTRIES, first), str(tmp_path), spec)
    landed = land_table(spark, lambda _: rows_of(spark, ENTRIES, later), str(tmp_path), spec)
    assert sorted(r["NUMLCT"] for r in landed.collect()) == [1, 2, 3, 4, 5]


def test_old_allocation_of_a_known_entry_lands(spark, tmp_path):
    spec, row = SPECS_BY_NAME["e640rat"], entry(1, "2020-01-01") | {"CODCCU": "1"}
    first = [row, entry(2, "2024-12-31")]
    land_table(spark, lambda _: rows_of(spark, ALLOCATIONS, first), str(tmp_path), spec)
    landed = land_table(spark, lambda _: rows_of(spark, ALLOCATIONS, [*first, row]), str(tmp_path), spec)
    assert landed.where("NUMLCT = 1").count() == 2


def test_only_changed_months_are_written(spark, tmp_path):
    spec = SPECS_BY_NAME["e640lct"]
    first = [entry(1, "2024-12-31"), entry(2, "2024-11-01"), entry(3, "2024-10-01"), entry(4, None)]

    def land(rows):
        landed = land_table(spark, lambda _: rows_of(spark, ENTRIES, rows), str(tmp_path), spec)
        folders = {f.rsplit("=", 1)[1]: f for f in current_paths(spark, str(tmp_path), "bronze", "e640lct")}
        return sorted(map(repr, landed.collect())), folders

    _, before = land(first)
    assert sorted(before) == ["m-", "m2024-10", "m2024-11", "m2024-12"]
    assert land(first)[1] == before
    # Entry 2 moves from November to December.
    moved = [first[0], entry(2, "2024-12-05"), first[2], first[3]]
    rows, after = land(moved)
    assert rows == sorted(map(repr, rows_of(spark, ENTRIES, moved).collect()))
    assert sorted(after) == ["m-", "m2024-10", "m2024-12"]
    assert {m for m in after if after[m] != before[m]} == {"m2024-12"}


def test_reload_drops_deleted_rows(spark, tmp_path):
    spec, rows = SPECS_BY_NAME["e640lct"], [entry(1, "2024-12-31"), entry(2, "2024-01-01")]
    land_table(spark, lambda _: rows_of(spark, ENTRIES, rows), str(tmp_path), spec)
    report = reload_tables(spark, lambda _: rows_of(spark, ENTRIES, rows[1:]), str(tmp_path), [spec]).collect()
    assert [tuple(r) for r in report] == [("e640lct", 2, 1, 1)]


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_each_row_once(spark, tmp_path, files):
    table = rows_of(spark, ENTRIES, [entry(i, "2024-01-01") for i in range(9)])
    table.repartition(files).write.parquet(str(tmp_path / "e640lct.parquet"))
    if files == 1:  # a table stored as one file instead of a folder
        part = next((tmp_path / "e640lct.parquet").glob("part-*"))
        (tmp_path / "one").mkdir()
        (tmp_path / "one" / "e640lct.parquet").write_bytes(part.read_bytes())
        tmp_path = tmp_path / "one"
    stream = spark.readStream.schema(ENTRIES).parquet(stream_path(spark, str(tmp_path), "e640lct"))
    name = f"read_once_{files}"
    stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
    assert spark.table(name).count() == 9


def test_missing_column_is_an_error(spark, tmp_path):
    rows_of(spark, ALLOCATIONS, [entry(1, "2024-01-01")]).drop("VLRRAT").write.parquet(str(tmp_path / "e640rat.parquet"))
    with pytest.raises(ValueError, match="VLRRAT"):
        read_table(spark, str(tmp_path), "e640rat")


def test_text_repair_leaves_a_final_line_separator(spark):
    text = "aÃ§Ã£o "
    assert spark.createDataFrame([(text,)], "t string").select(repair_mojibake("t")).first()[0] == text


def test_forecast_starts_after_the_last_month_of_all_series(spark):
    rows = [(1, "2020-01-01", 10.0), (1, "2020-02-01", 10.0), (2, "2024-06-01", 5.0)]
    history = spark.createDataFrame(rows, "K int, MES string, VALOR double").withColumn("MES", F.to_date("MES"))
    got = forecast_series(history, ["K"], horizon=1).collect()
    assert {(r["K"], str(r["MES"]), r["MESES_HISTORICO"]) for r in got} == {(1, "2024-07-01", 54), (2, "2024-07-01", 1)}


def test_reconciliation_skips_items_without_a_partner():
    def days(*rows):
        types = [pa.int32(), pa.decimal128(38, 0), pa.decimal128(38, 2), pa.date32(), pa.int64()]
        columns = zip(*[(1, Decimal(7), Decimal(amount), dt.date(2024, month, day), n) for amount, month, day, n in rows])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list("abcde"))

    batches = [days((5, 1, 1, 1), (5, 3, 1, 3)), days((5, 3, 2, -2), (5, 3, 9, -2), (6, 3, 9, 1))]
    got = [r for b in pair_days(iter(batches), 30) for r in zip(*[c.to_pylist() for c in b.columns[2:]])]
    first, second, third, last = (dt.date(2024, m, d) for m, d in ((1, 1), (3, 1), (3, 2), (3, 9)))
    assert got == [(5, first, None, 1), (5, second, third, 2), (5, second, last, 1), (5, None, last, 1), (6, last, None, 1)]


def test_reconciliation_accounts_for_every_item(spark):
    def item(number, day, amount, side, center=None):
        date = dt.datetime.fromisoformat(day)
        same = {"CODEMP": 1, "CTARED": 7, "DEBCRE": side, "CODCCU": center}
        bank = same | {"NUMCCO": "1", "DATMOV": date, "SEQMOV": number, "DATGER": date, "VLRMOV": amount}
        return bank, same | {"NUMLCT": number, "DATLCT": date, "VLRRAT": amount}

    D = Decimal
    bank = [item(1, "2024-01-01", D(10), "C"), item(2, "2024-01-05", D(20), "D"), item(3, "2024-01-01", D(30), "C"), item(4, "2024-01-01", D(1), "X")]
    ledger = [item(1, "2024-01-01", D(4), "C", "1"), item(1, "2024-01-01", D(6), "C", "2"), item(2, "2024-01-08", D(20), "D"), item(5, "2024-01-01", D(9), "C")]
    movements = rows_of(spark, MOVEMENTS, [b for b, _ in bank])
    postings = rows_of(spark, ALLOCATIONS, [p for _, p in ledger])
    got = bank_to_ledger_reconciliation(movements, postings).collect()
    assert sorted(r["STATUS"] for r in got) == ["conciliado", "outro_dia", "sem_valor", "so_banco", "so_razao"]

    rents = [item(1, "2024-01-01", D(5), "C"), item(2, "2024-03-01", D(5), "C"), item(3, "2024-03-02", D(5), "C")]
    movements, postings = rows_of(spark, MOVEMENTS, [b for b, _ in rents[:2]]), rows_of(spark, ALLOCATIONS, [rents[2][1]])
    got = bank_to_ledger_reconciliation(movements, postings).collect()
    assert sorted((r["STATUS"], str(r["DATA_BANCO"])) for r in got) == [("outro_dia", "2024-03-01"), ("so_banco", "2024-01-01")]
