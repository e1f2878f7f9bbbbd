"""The nightly refresh on the hand-built ledger: report mode, strict mode, reruns; JDBC and quarantine."""

import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from razao.plans import quality
from razao.plans.checks import IntegrityError
from tests.golden import golden_tables


def _source(spark, **kw):
    tables = golden_tables(spark, **kw)
    return lambda name: tables[name]


def test_quarantine_takes_only_rows_that_break_a_cast(spark):
    # Made-up codes for the test: one good, one padded, one not a number, one out of range.
    rat = spark.createDataFrame(
        [(1, 1, "10"), (1, 2, " 11 "), (1, 3, "1A"), (1, 4, "99999999999"), (1, 5, None)],
        "CODEMP int, NUMLCT bigint, CODCCU string",
    )
    pla = spark.createDataFrame([("1", "0500"), ("01", "x9")], "CODEMP string, CTARED string")
    bad = {(r.TABELA, r.REGRA) for r in quality.quarantine_rows(rat, pla).collect()}
    assert bad == {("e640rat", "ccu_not_integer"), ("e045pla", "key_not_numeric")}
    assert quality.quarantine_rows(rat, pla).count() == 3
    assert sorted(r.NUMLCT for r in quality.passing_allocations(rat).collect()) == [1, 2, 5]
    assert quality.passing_accounts(pla).where(F.col("CTARED") == "0500").count() == 1
