"""The journal as text files for digital bookkeeping, one for each company and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao.operators.keys import pin
from razao.operators.numbering import number_rows

#: Columns that name a file.
FILE = ["CODEMP", "ANO"]


def _text(column: str) -> Column:
    """A text that can't be taken for several fields or lines."""
    return F.btrim(F.regexp_replace(column, r"[| \t\r\n]+", " "), F.lit(" "))


def _amount(column: str) -> Column:
    return F.replace(F.col(column).cast("string"), F.lit("."), F.lit(","))


def _record(*fields: Column | str) -> Column:
    """The fields between bars, NULL as an empty field."""
    values = [F.lit(f) if isinstance(f, str) else F.coalesce(f.cast("string"), F.lit("")) for f in fields]
    return F.concat(F.lit("|"), F.concat_ws("|", *values), F.lit("|"))


def journal_lines(entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Every line of the journals: ``CODEMP``, ``ANO``, ``LINHA`` (from 1 in each file) and ``TEXTO``.

    An entry (``I200``) is followed by its allocations (``I250``), or by its own debit and
    credit account if it has none with an amount and a side. Entries without a date or an
    amount are left out, repeated rows count once. The last line of a file (``9999``) holds
    the file's number of lines.
    """
    kept = entries.where("DATLCT is not null and VLRLCT is not null").select(
        "CODEMP",
        F.year("DATLCT").alias("ANO"),
        F.col("DATLCT").cast("date").alias("DIA"),
        "NUMLCT",
        _amount("VLRLCT").alias("VALOR"),
        "CTADEB",
        "CTACRE",
        "CODHPD",
        _text("CPLLCT").alias("CPLLCT"),
    )
    kept = pin(kept.distinct(), "journal-entries")
    sides = allocations.where("VLRRAT is not null and DEBCRE in ('D', 'C')")
    entry = ["CODEMP", "NUMLCT"]

    def lines(rows: DataFrame, kind: int, text: Column) -> DataFrame:
        return rows.select(*FILE, "DIA", "NUMLCT", F.lit(kind).alias("TIPO"), text.alias("TEXTO"))

    def item(account: Column, center: Column, amount: Column, side: Column) -> Column:
        return _record("I250", account, center, amount, side, "", F.col("CODHPD"), F.col("CPLLCT"), "")

    allocated = sides.distinct().select(*entry, "CTARED", _text("CODCCU").alias("CODCCU"), _amount("VLRRAT").alias("RATEIO"), "DEBCRE")
    own = F.inline(F.array(*[F.struct(F.col(c).alias("CONTA"), F.lit(side).alias("LADO")) for c, side in (("CTADEB", "D"), ("CTACRE", "C"))]))
    alone = kept.join(sides.select(*entry).distinct(), entry, "left_anti").select("*", own).where("CONTA is not null")
    written = (
        lines(kept, 0, _record("I200", F.col("NUMLCT"), F.date_format("DIA", "ddMMyyyy"), F.col("VALOR"), "N", ""))
        .unionByName(lines(kept.join(allocated, entry), 1, item(*map(F.col, ("CTARED", "CODCCU", "RATEIO", "DEBCRE")))))
        .unionByName(lines(alone, 1, item(F.col("CONTA"), F.lit(""), F.col("VALOR"), F.col("LADO"))))
    )
    numbered = number_rows(written, FILE, ["DIA", "NUMLCT", "TIPO", "TEXTO"], "LINHA").select(*FILE, "LINHA", "TEXTO")
    last = numbered.groupBy(*FILE).agg((F.count(F.lit(1)) + 1).alias("LINHA"))
    return numbered.unionByName(last.select("*", _record("9999", F.col("LINHA")).alias("TEXTO")))


def write_journals(lines: DataFrame, path: str) -> None:
    """Write the lines to one UTF-8 text file for each company and year, in a new folder ``path``.

    A file has one writer. It gets finished lines and sorts them by number, on disk if they
    don't fit in memory, so its memory doesn't grow with the file.
    """
    files = lines.repartition(*FILE).sortWithinPartitions(*FILE, "LINHA").select(*FILE, "TEXTO")
    files.write.partitionBy(*FILE).text(path)


#: The same lines, computed in one window per file.
DIGITAL_JOURNAL_SQL = r"""
WITH lancamento AS (
    SELECT DISTINCT CODEMP, NUMLCT, CAST(DATLCT AS DATE) AS dia, VLRLCT, CTADEB, CTACRE,
           concat(CODHPD, '|', trim(regexp_replace(CPLLCT, '[| \t\r\n]+', ' ', 'g')), '||') AS historico
    FROM e640lct WHERE DATLCT IS NOT NULL AND VLRLCT IS NOT NULL
), rateio AS (
    SELECT DISTINCT * FROM e640rat WHERE VLRRAT IS NOT NULL AND DEBCRE IN ('D', 'C')
), item AS (
    SELECT CODEMP, NUMLCT, CTARED AS conta, trim(regexp_replace(CODCCU, '[| \t\r\n]+', ' ', 'g')) AS centro, VLRRAT AS valor, DEBCRE AS lado
    FROM rateio
    UNION ALL
    SELECT CODEMP, NUMLCT, conta, '', VLRLCT, lado
    FROM (SELECT *, CTADEB AS conta, 'D' AS lado FROM lancamento UNION ALL SELECT *, CTACRE, 'C' FROM lancamento)
    WHERE conta IS NOT NULL AND (CODEMP, NUMLCT) NOT IN (SELECT (CODEMP, NUMLCT) FROM rateio)
), linha AS (
    SELECT CODEMP, dia, NUMLCT, 0 AS tipo,
           concat('|I200|', NUMLCT, '|', strftime(dia, '%d%m%Y'), '|', replace(CAST(VLRLCT AS VARCHAR), '.', ','), '|N||') AS texto
    FROM lancamento
    UNION ALL
    SELECT CODEMP, dia, NUMLCT, 1, concat('|I250|', conta, '|', centro, '|', replace(CAST(valor AS VARCHAR), '.', ','), '|', lado, '||', historico)
    FROM lancamento JOIN item USING (CODEMP, NUMLCT)
    UNION ALL
    SELECT CODEMP, make_date(year(dia), 12, 31), NULL, 2, concat('|9999|', count(*) + 1, '|')
    FROM (
        SELECT CODEMP, dia FROM lancamento
        UNION ALL
        SELECT CODEMP, dia FROM lancamento JOIN item USING (CODEMP, NUMLCT)
    ) GROUP BY CODEMP, year(dia), make_date(year(dia), 12, 31)
)
SELECT CODEMP, CAST(year(dia) AS INTEGER) AS ANO,
       row_number() OVER (PARTITION BY CODEMP, year(dia) ORDER BY tipo = 2, dia, NUMLCT, tipo, texto) AS LINHA, texto AS TEXTO
FROM linha
"""
