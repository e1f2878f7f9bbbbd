"""A small hand-built ledger whose expected outputs were derived by hand.

All rows here are made up for the tests; codes and names are invented.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from razao.sources import schemas
from razao.sources.tables import Bronze

D = Decimal


def _entry(codemp, codfil, numlct, datlct, horent, numlot, codhpd, temrat, vlrlct="100.00"):
    row = {f.name: None for f in schemas.ENTRIES.fields}
    row.update(
        CODEMP=codemp, CODFIL=codfil, NUMLCT=numlct, DATLCT=datlct, HORENT=horent, NUMLOT=numlot,
        CODHPD=codhpd, TEMRAT=temrat, VLRLCT=D(vlrlct), TIPLCT=1, ORILCT="CTB", SITLCT=1,
    )
    return tuple(row[f.name] for f in schemas.ENTRIES.fields)


def _alloc(codemp, numlct, codccu, ctared, filrat, perrat, vlrrat, sitrat, debcre):
    row = {f.name: None for f in schemas.ALLOCATIONS.fields}
    row.update(
        CODEMP=codemp, NUMLCT=numlct, CODCCU=codccu, CTARED=ctared, FILRAT=filrat, PERRAT=D(perrat),
        VLRRAT=D(vlrrat), SITRAT=sitrat, DEBCRE=debcre,
    )
    return tuple(row[f.name] for f in schemas.ALLOCATIONS.fields)


def _master(schema, **values):
    row = {f.name: None for f in schema.fields}
    row.update(values)
    return tuple(row[f.name] for f in schema.fields)


def ts(y, m, d):
    return dt.datetime(y, m, d)


ENTRY_ROWS = {
    "e1": _entry(1, 1, 100, ts(2023, 12, 31), 90, 10, 1, 1),
    "e2": _entry(1, 2, 101, ts(2024, 1, 1), 1439, 10, 9, 0),
    "e3": _entry(2, 1, 100, ts(2024, 2, 29), None, 11, 1, 2),
}

ALLOCATION_ROWS = {
    "a1": _alloc(1, 100, "10", 500, 1, "25", "25.00", 2, "D"),
    "a2": _alloc(1, 100, "10", 500, 1, "25", "25.00", 2, "D"),
    "a3": _alloc(1, 100, "9", 501, 2, "50", "50.00", 2, "D"),
    "a4": _alloc(2, 100, "10", 500, 1, "100", "70.10", 2, "C"),
    "a5": _alloc(1, 999, "1", 400, 1, "100", "5.00", 1, "C"),
}

BRANCH_KEYS = [(1, 1), (1, 2), (1, 3), (2, 1)]


def golden_tables(spark: SparkSession, entries=None, allocations=None, branches=None) -> dict[str, DataFrame]:
    entries = list(ENTRY_ROWS.values()) if entries is None else entries
    allocations = list(ALLOCATION_ROWS.values()) if allocations is None else allocations
    branches = BRANCH_KEYS if branches is None else branches
    return {
        "e640lct": spark.createDataFrame(entries, schemas.ENTRIES),
        "e640rat": spark.createDataFrame(allocations, schemas.ALLOCATIONS),
        "e640lot": spark.createDataFrame(
            [_master(schemas.BATCHES, CODEMP=1, NUMLOT=10, DESLOT="provisão", SITLOT=2)], schemas.BATCHES
        ),
        "e046hpd": spark.createDataFrame([_master(schemas.MEMOS, CODHPD=1, DESHPD="pagamento")], schemas.MEMOS),
        "e044ccu": spark.createDataFrame(
            [
                _master(schemas.COST_CENTERS, CODEMP=1, CODCCU="9", DESCCU="oficina"),
                _master(schemas.COST_CENTERS, CODEMP=1, CODCCU="10", DESCCU="vendas"),
            ],
            schemas.COST_CENTERS,
        ),
        "e045pla": spark.createDataFrame(
            [
                _master(schemas.ACCOUNTS, CODEMP="1", CTARED="0500", DESCTA="caixa"),
                _master(schemas.ACCOUNTS, CODEMP="2", CTARED="500", DESCTA="bancos"),
            ],
            schemas.ACCOUNTS,
        ),
        "e070fil": spark.createDataFrame(
            [_master(schemas.BRANCHES, CODEMP=e, CODFIL=f, NOMFIL=f"filial {e}-{f}") for e, f in branches],
            schemas.BRANCHES,
        ),
        "e070emp": spark.createDataFrame(
            [_master(schemas.COMPANIES, CODEMP=1, NOMEMP="empresa um", SIGEMP="E1")], schemas.COMPANIES
        ),
    }


def golden_bronze(spark: SparkSession, **kw) -> Bronze:
    tables = golden_tables(spark, **kw)
    return Bronze(spark, resolver=lambda name: tables[name])
