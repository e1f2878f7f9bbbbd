"""The hand-built ledger: silver rows, gold counts, totals and the planted failures."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from razao.plans import checks, ledger, star
from razao.plans.warehouse import build_silver, build_star
from tests.golden import ALLOCATION_ROWS, ENTRY_ROWS, golden_bronze

EXPECTED_SILVER = [
    # SK_LCT SK_CCU SK_CTA SK_RAT SK_FIL SK_LOT VLRRAT DEBCRE SMEFIL TEMRAT HORENT
    (1, 2, 1, 1, 1, 1, Decimal("-25.00"), "DÉBITO", True, True, "01:30:00"),
    (1, 2, 1, 1, 1, 1, Decimal("-25.00"), "DÉBITO", True, True, "01:30:00"),
    (1, 1, 2, 3, 1, 1, Decimal("-50.00"), "DÉBITO", False, True, "01:30:00"),
    (2, 3, 3, 4, 2, 1, None, None, False, False, "23:59:00"),
    (3, 4, 4, 2, 3, 2, Decimal("70.10"), "CRÉDITO", True, None, None),
]
COLS = ["SK_LCT", "SK_CCU", "SK_CTA", "SK_RAT", "SK_FIL", "SK_LOT", "VLRRAT", "DEBCRE", "SMEFIL", "TEMRAT", "HORENT"]


def _star(spark, **kw):
    b = golden_bronze(spark, **kw)
    return build_star(build_silver(b), b)


def test_silver_rows(spark):
    s = _star(spark)
    got = [tuple(r) for r in s.silver.silver.select(*COLS).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED_SILVER, key=str)
    assert s.silver.silver.columns == ledger.LEDGER_COLUMNS


def test_repeated_entries_find_their_batch_once(spark):
    """Entries that come twice, with and without a batch, double their ledger rows and no more."""
    b = golden_bronze(spark, entries=[*ENTRY_ROWS.values()] * 2)
    got = [tuple(r) for r in build_silver(b).silver.select(*COLS).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED_SILVER * 2, key=str)


def _filled(row):
    """The columns of a row that hold a value, dates as text."""
    return {c: str(v) if isinstance(v, dt.date) else v for c, v in row.asDict().items() if v is not None}


def test_enriched_entries(spark):
    b = golden_bronze(spark)
    rows = ledger.entries_enriched(b.entries, b.batches, b.memos)
    assert rows.columns == ledger.ENTRY_COLUMNS
    same = {"TIPLCT": 1, "ORILCT": "CTB", "SITLCT": 1, "VLRLCT": Decimal("100.00")}
    paid = {"CODHPD": 1, "DESHPD": "PAGAMENTO"}
    batch = {"NUMLOT": 10, "DESLOT": "PROVISÃO", "SITLOT": 2}
    assert sorted(map(_filled, rows.collect()), key=lambda r: r["DATLCT"]) == [
        same | paid | batch | {"CODEMP": 1, "CODFIL": 1, "NUMLCT": 100, "DATLCT": "2023-12-31", "HORENT": "01:30:00", "TEMRAT": True},
        same | batch | {"CODEMP": 1, "CODFIL": 2, "NUMLCT": 101, "DATLCT": "2024-01-01", "HORENT": "23:59:00", "CODHPD": 9, "TEMRAT": False},
        same | paid | {"CODEMP": 2, "CODFIL": 1, "NUMLCT": 100, "DATLCT": "2024-02-29", "NUMLOT": 11},
    ]


def test_enriched_allocations(spark):
    b = golden_bronze(spark)
    rows = ledger.allocations_enriched(b.allocations, b.cost_centers, b.accounts)
    assert rows.columns[:3] == ["CODEMP", "NUMLCT", "CODCCU"] and len(rows.columns) == 24
    D = Decimal
    debit, credit = {"SITRAT": 2, "DEBCRE": "DÉBITO"}, {"FILRAT": 1, "PERRAT": D("100.0000"), "DEBCRE": "CRÉDITO"}
    sales = {"CODEMP": 1, "NUMLCT": 100, "CODCCU": 10, "DESCCU": "VENDAS", "CTARED": D(500), "DESCTA": "CAIXA", "FILRAT": 1, "PERRAT": D("25.0000"), "VLRRAT": D("-25.00")}
    expected = [
        sales | debit,
        sales | debit,
        debit | {"CODEMP": 1, "NUMLCT": 100, "CODCCU": 9, "DESCCU": "OFICINA", "CTARED": D(501), "FILRAT": 2, "PERRAT": D("50.0000"), "VLRRAT": D("-50.00")},
        credit | {"CODEMP": 2, "NUMLCT": 100, "CODCCU": 10, "CTARED": D(500), "DESCTA": "BANCOS", "VLRRAT": D("70.10"), "SITRAT": 2},
        credit | {"CODEMP": 1, "NUMLCT": 999, "CODCCU": 1, "CTARED": D(400), "VLRRAT": D("5.00"), "SITRAT": 1},
    ]
    found = [sorted(_filled(r).items()) for r in rows.collect()]
    assert sorted(found) == sorted(sorted(r.items()) for r in expected)


def test_gold_counts_and_totals(spark):
    s = _star(spark)
    counts = {name: df.count() for name, df in s.dims.items()}
    assert counts == {
        "dim_calendario": 61, "dim_centro_custo": 4, "dim_conta": 4, "dim_filial": 3,
        "dim_lancamentos": 3, "dim_lote": 2, "dim_rateio": 4,
    }
    assert s.fact.count() == 4
    assert s.silver.silver.agg(F.sum("VLRRAT")).first()[0] == Decimal("-29.90")
    assert s.fact.agg(F.sum("VLRRAT")).first()[0] == Decimal("-4.90")
    report = checks.star_integrity_report(s.fact, s.dims, strict=True).collect()
    assert all(r.VIOLACOES == 0 for r in report)


def test_debit_and_credit_on_one_entry_break_the_entry_key(spark):
    rows = dict(ALLOCATION_ROWS)
    a3 = list(rows["a3"])
    a3[9] = "C"
    rows["a3"] = tuple(a3)
    s = _star(spark, allocations=list(rows.values()))
    dup = checks.check_unique(s.dims).where(F.col("TABELA") == "dim_lancamentos").collect()
    assert [(r.CHAVE, r.N) for r in dup] == [("1", 2)]
    with pytest.raises(checks.IntegrityError):
        checks.star_integrity_report(s.fact, s.dims, strict=True)


def test_missing_branch_breaks_the_foreign_key(spark):
    s = _star(spark, branches=[(1, 1), (1, 2), (1, 3)])
    fk = checks.check_foreign_key(s.fact, s.dims).collect()
    assert [(r.COLUNA, r.VALOR) for r in fk] == [("SK_FIL", "3")]


def test_zero_padded_code_shares_a_key_with_other_attributes(spark):
    rows = dict(ALLOCATION_ROWS)
    a2 = list(rows["a2"])
    a2[3] = "010"
    rows["a2"] = tuple(a2)
    s = _star(spark, allocations=list(rows.values()))
    dup = checks.check_unique(s.dims).where(F.col("TABELA") == "dim_centro_custo").collect()
    assert [(r.CHAVE, r.N) for r in dup] == [("2", 2)]


def test_non_integer_cost_center_fails(spark):
    rows = dict(ALLOCATION_ROWS)
    a1 = list(rows["a1"])
    a1[3] = "A1"
    rows["a1"] = tuple(a1)
    b = golden_bronze(spark, allocations=list(rows.values()))
    with pytest.raises(Exception, match="CAST|cast|A1"):
        ledger.allocations_enriched(b.allocations, b.cost_centers, b.accounts).collect()


def test_lower_case_side_gives_null_amount_and_label(spark):
    rows = dict(ALLOCATION_ROWS)
    a4 = list(rows["a4"])
    a4[9] = "c"
    rows["a4"] = tuple(a4)
    b = golden_bronze(spark, allocations=list(rows.values()))
    a = ledger.allocations_enriched(b.allocations, b.cost_centers, b.accounts).where(F.col("CODEMP") == 2).first()
    assert a.VLRRAT is None and a.DEBCRE is None


def test_no_entries_gives_empty_tables(spark):
    s = _star(spark, entries=[])
    assert s.silver.silver.count() == 0
    assert all(df.count() == 0 for df in s.tables.values())


def test_repeated_entry_rows_multiply_silver_but_not_the_fact(spark):
    entries = list(ENTRY_ROWS.values()) + [ENTRY_ROWS["e3"]]
    s = _star(spark, entries=entries)
    assert s.silver.silver.count() == 6
    assert s.fact.count() == 4


def test_calendar_golden_rows(spark):
    from tests.golden import ts

    days = spark.createDataFrame([(ts(2023, 1, 1),), (ts(2024, 12, 31),)], "DATLCT timestamp_ntz")
    cal = {r.DATA.isoformat(): tuple(r) for r in star.dim_calendar(days).collect()}
    assert len(cal) == 731
    expected = {
        "2023-01-01": ("2023-01-01", "2023-01-31", 2023, 1, 1, "1T23", 1, "JAN-23", "JANEIRO", 52, 1, 1, 1, 0, "DOMINGO"),
        "2024-02-29": ("2024-02-01", "2024-02-29", 2024, 1, 1, "1T24", 2, "FEV-24", "FEVEREIRO", 9, 5, 29, 60, 4, "QUINTA"),
        "2024-03-09": ("2024-03-01", "2024-03-31", 2024, 1, 1, "1T24", 3, "MAR-24", "MARCO", 10, 2, 9, 69, 6, "SABADO"),
        "2024-07-01": ("2024-07-01", "2024-07-31", 2024, 2, 3, "3T24", 7, "JUL-24", "JULHO", 27, 1, 1, 183, 1, "SEGUNDA"),
        "2024-12-31": ("2024-12-01", "2024-12-31", 2024, 2, 4, "4T24", 12, "DEZ-24", "DEZEMBRO", 1, 5, 31, 366, 2, "TERCA"),
    }
    for day, values in expected.items():
        row = cal[day]
        got = (row[1].isoformat(), row[2].isoformat()) + tuple(row[3:])
        assert got == values, day


def test_partitioned_export_reads_one_month_from_its_folder(spark):
    import tempfile

    from razao.sources import layers

    s = _star(spark)
    root = tempfile.mkdtemp(prefix="run-")
    out = s.fact.withColumn("ANO", F.year("DATLCT")).withColumn("MES", F.month("DATLCT"))
    back = layers.publish_table(out, root, "export", "fato_lancamentos", ["ANO", "MES"])
    assert back.count() == 4
    feb = back.where((F.col("ANO") == 2024) & (F.col("MES") == 2))
    assert feb.count() == s.fact.where(F.month("DATLCT") == 2).count() == 1
    plan = feb._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(ANO" in plan
