"""Journals for digital bookkeeping, and the numbering of their lines."""

import datetime as dt
from decimal import Decimal

from razao import jobs
from razao.operators.numbering import number_rows
from razao.plans.bookkeeping import DIGITAL_JOURNAL_SQL, journal_lines
from razao.sources.schemas import ALLOCATIONS, ENTRIES
from tests.oracle import compare


def rows_of(spark, schema, rows):
    """Made-up rows with NULL in every column that isn't given."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_files_hold_the_numbered_lines(spark, sf0001, tmp_path):
    lines = jobs.digital_journal_export(spark, sf0001, str(tmp_path))
    compare(lines, DIGITAL_JOURNAL_SQL, sf0001)
    expected = {}
    for r in lines.orderBy("CODEMP", "ANO", "LINHA").collect():
        expected.setdefault((r["CODEMP"], r["ANO"]), []).append(r["TEXTO"])
    files = list(tmp_path.glob("*/CODEMP=*/ANO=*/*.txt"))
    assert len(files) == len(expected)
    for file in files:
        key = tuple(int(part.split("=")[1]) for part in file.parts[-3:-1])
        assert file.read_bytes().decode() == "".join(f"{line}\n" for line in expected[key])


def test_lines_of_a_small_journal(spark):
    day, amount = dt.datetime(2024, 3, 1, 14, 30), Decimal("1234.50")
    first = {"CODEMP": 1, "NUMLCT": 7, "DATLCT": day, "VLRLCT": amount, "CTADEB": 11, "CTACRE": 12, "CODHPD": 3, "CPLLCT": " a |\r\n b\t"}
    entries = [first, first, first | {"NUMLCT": 2, "CTACRE": None, "CPLLCT": None}, first | {"NUMLCT": 1, "DATLCT": None}]
    part = {"CODEMP": 1, "NUMLCT": 7, "CTARED": 20, "CODCCU": " 1101", "VLRRAT": -amount, "DEBCRE": "D", "SITRAT": 1}
    # Two rows that differ only in a column the journal doesn't show, a repeated one, and one without a side.
    allocations = [part, part, part | {"SITRAT": 2}, part | {"DEBCRE": "d"}, part | {"CTARED": None, "DEBCRE": "C"}]
    found = journal_lines(rows_of(spark, ENTRIES, entries), rows_of(spark, ALLOCATIONS, allocations))
    assert [r["TEXTO"] for r in found.orderBy("LINHA").collect()] == [
        "|I200|2|01032024|1234,50|N||",
        "|I250|11||1234,50|D||3|||",
        "|I200|7|01032024|1234,50|N||",
        "|I250|20|1101|-1234,50|D||3|a b||",
        "|I250|20|1101|-1234,50|D||3|a b||",
        "|I250||1101|-1234,50|C||3|a b||",
        "|9999|7|",
    ]
    assert journal_lines(rows_of(spark, ENTRIES, []), rows_of(spark, ALLOCATIONS, [])).count() == 0


def test_numbers_follow_the_order_in_every_group(spark):
    # Group 0 holds most rows and is spread over several tasks.
    rows = [(0 if i % 10 else i % 3, (i * 7919) % 5000) for i in range(5000)]
    numbered = number_rows(spark.createDataFrame(rows, "g int, x int").repartition(5), ["g"], ["x"], "n").collect()
    for group in {g for g, _ in rows}:
        assert sorted((r["n"], r["x"]) for r in numbered if r["g"] == group) == list(enumerate(sorted(x for g, x in rows if g == group), 1))
