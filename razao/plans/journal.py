"""Journal-entry analytics over the landed entries (before the ledger join).

Each report starts from the distinct entry rows (an extract may carry the
same entry twice) and is a grouped aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions.columns import cast_integer_key, cast_numeric_key, month_start, to_date
from razao.functions.text import normalize_text
from razao.operators.keys import join_null_safe

MONEY_SUM = "decimal(28,2)"


def _lag_rows(entries: DataFrame) -> DataFrame:
    e = entries.select("CODEMP", "NUMLCT", "DATLCT", "DATENT").distinct()
    e = e.where(F.col("DATLCT").isNotNull() & F.col("DATENT").isNotNull())
    return e.select(
        "CODEMP", "NUMLCT",
        to_date("DATLCT").alias("DATLCT"),
        to_date("DATENT").alias("DATENT"),
        F.datediff(to_date("DATENT"), to_date("DATLCT")).alias("ATRASO"),
    )


def backdated_entries(entries: DataFrame, days: int = 30) -> DataFrame:
    """Entries keyed in more than ``days`` days after their posting date.

    These are the rows an incremental load on posting date can miss, and they
    size the look-back such a load needs.
    """
    return _lag_rows(entries).where(F.col("ATRASO") > days).select("CODEMP", "NUMLCT", "DATLCT", "DATENT", "ATRASO")


def posting_lag_profile(entries: DataFrame) -> DataFrame:
    """Entry counts per delay bucket (input date minus posting date) per company and month."""
    lag = F.col("ATRASO")
    rows = _lag_rows(entries)
    return rows.groupBy("CODEMP", month_start("DATLCT").alias("MES")).agg(
        F.count_if(lag < 0).alias("ANTECIPADO"),
        F.count_if(lag == 0).alias("MESMO_DIA"),
        F.count_if(lag.between(1, 3)).alias("ATE_3"),
        F.count_if(lag.between(4, 30)).alias("ATE_30"),
        F.count_if(lag.between(31, 90)).alias("ATE_90"),
        F.count_if(lag > 90).alias("MAIS_90"),
        F.max(lag).alias("MAX_ATRASO"),
    )


def suspected_double_postings(entries: DataFrame) -> DataFrame:
    """Groups of different entries sharing company, date, amount and complement text.

    The text is compared in canonical form (NFC, upper case, trimmed, white
    space collapsed). Only entries that share company, date and amount with another
    one are normalized. They are reduced to distinct (group, NUMLCT) pairs before
    counting, so each group is counted by partial aggregation.
    """
    e = entries.select("CODEMP", "NUMLCT", "DATLCT", "VLRLCT", "CPLLCT").distinct()
    e = e.where(F.col("DATLCT").isNotNull() & F.col("VLRLCT").isNotNull() & F.col("CPLLCT").isNotNull())
    e = e.withColumn("DATLCT", to_date("DATLCT"))
    amount = ["CODEMP", "DATLCT", "VLRLCT"]
    number, numbered = F.col("NUMLCT"), F.count("NUMLCT")
    several = (F.min(number) != F.max(number)) | numbered.between(1, F.count(F.lit(1)) - 1)
    shared = e.groupBy(*amount).agg(several.alias("several")).where("several").drop("several")
    keyed = join_null_safe(e, shared, amount, "left_semi").select(*amount, normalize_text("CPLLCT").alias("TEXTO"), "NUMLCT").distinct()
    return (
        keyed.groupBy("CODEMP", "DATLCT", "VLRLCT", "TEXTO")
        .agg(F.count(F.lit(1)).alias("LANCAMENTOS"), F.min("NUMLCT").alias("MENOR"), F.max("NUMLCT").alias("MAIOR"))
        .where(F.col("LANCAMENTOS") >= 2)
    )


def batch_activity_summary(entries: DataFrame, batches: DataFrame) -> DataFrame:
    """Per posting batch: entries, first and last posting date, amount, batch text and status."""
    e = entries.distinct()
    agg = e.groupBy("CODEMP", "NUMLOT").agg(
        F.count(F.lit(1)).alias("LANCAMENTOS"),
        F.min(to_date("DATLCT")).alias("PRIMEIRA"),
        F.max(to_date("DATLCT")).alias("ULTIMA"),
        F.sum("VLRLCT").cast(MONEY_SUM).alias("VALOR"),
    )
    lot = batches.select("CODEMP", "NUMLOT", "DESLOT", "SITLOT").distinct()
    return agg.join(lot, ["CODEMP", "NUMLOT"], "left").select(
        "CODEMP", "NUMLOT", "LANCAMENTOS", "PRIMEIRA", "ULTIMA", "VALOR", "DESLOT", "SITLOT"
    )


def entry_volume_by_user_origin(entries: DataFrame) -> DataFrame:
    """Entry counts and amounts by company, user, origin module and input month."""
    return (
        entries.distinct()
        .groupBy("CODEMP", "CODUSU", "ORILCT", month_start("DATENT").alias("MES"))
        .agg(F.count(F.lit(1)).alias("LANCAMENTOS"), F.sum("VLRLCT").cast(MONEY_SUM).alias("VALOR"))
    )


def dormant_accounts(accounts: DataFrame, allocations: DataFrame, days: int = 365) -> DataFrame:
    """Last use of every chart account and whether it went unused for ``days`` days.

    The reference date is the latest allocation date overall, read once as a
    scalar; the last use per account is a grouped maximum.
    """
    chart = accounts.select(
        cast_integer_key("CODEMP").alias("CODEMP"), cast_numeric_key("CTARED").alias("CTARED")
    ).distinct()
    used = allocations.groupBy(
        cast_integer_key("CODEMP").alias("CODEMP"), cast_numeric_key("CTARED").alias("CTARED")
    ).agg(F.max(to_date("DATLCT")).alias("ULTIMO_USO"))
    ref = allocations.agg(F.max(to_date("DATLCT"))).first()[0]
    last = chart.join(used, ["CODEMP", "CTARED"], "left")
    dormant = F.col("ULTIMO_USO").isNull()
    if ref is not None:
        dormant = dormant | (F.datediff(F.lit(ref), F.col("ULTIMO_USO")) > days)
    return last.select("CODEMP", "CTARED", "ULTIMO_USO", dormant.alias("DORMENTE"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables stating what the reports return.

_LAG = """
lag AS (
  SELECT CODEMP, NUMLCT, CAST(DATLCT AS DATE) AS DATLCT, CAST(DATENT AS DATE) AS DATENT,
    CAST(date_diff('day', CAST(DATLCT AS DATE), CAST(DATENT AS DATE)) AS INTEGER) AS ATRASO
  FROM (SELECT DISTINCT CODEMP, NUMLCT, DATLCT, DATENT FROM e640lct)
  WHERE DATLCT IS NOT NULL AND DATENT IS NOT NULL
)"""

BACKDATED_ENTRIES_SQL = "WITH" + _LAG + "\nSELECT CODEMP, NUMLCT, DATLCT, DATENT, ATRASO FROM lag WHERE ATRASO > 30"

POSTING_LAG_PROFILE_SQL = "WITH" + _LAG + """
SELECT CODEMP, CAST(date_trunc('month', DATLCT) AS DATE) AS MES,
  COUNT(*) FILTER (WHERE ATRASO < 0) AS ANTECIPADO, COUNT(*) FILTER (WHERE ATRASO = 0) AS MESMO_DIA,
  COUNT(*) FILTER (WHERE ATRASO BETWEEN 1 AND 3) AS ATE_3, COUNT(*) FILTER (WHERE ATRASO BETWEEN 4 AND 30) AS ATE_30,
  COUNT(*) FILTER (WHERE ATRASO BETWEEN 31 AND 90) AS ATE_90, COUNT(*) FILTER (WHERE ATRASO > 90) AS MAIS_90,
  MAX(ATRASO) AS MAX_ATRASO
FROM lag GROUP BY ALL"""

SUSPECTED_DOUBLE_POSTINGS_SQL = """
WITH e AS (
  SELECT DISTINCT CODEMP, CAST(DATLCT AS DATE) AS DATLCT, VLRLCT,
    regexp_replace(regexp_replace(upper(nfc_normalize(CPLLCT)), '[ \\t\\r\\n]+', ' ', 'g'), '^ | $', '', 'g') AS TEXTO,
    NUMLCT
  FROM (SELECT DISTINCT CODEMP, NUMLCT, DATLCT, VLRLCT, CPLLCT FROM e640lct)
  WHERE DATLCT IS NOT NULL AND VLRLCT IS NOT NULL AND CPLLCT IS NOT NULL
)
SELECT CODEMP, DATLCT, VLRLCT, TEXTO, COUNT(*) AS LANCAMENTOS, MIN(NUMLCT) AS MENOR, MAX(NUMLCT) AS MAIOR
FROM e GROUP BY ALL HAVING COUNT(*) >= 2"""

BATCH_ACTIVITY_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM e640lct),
a AS (
  SELECT CODEMP, NUMLOT, COUNT(*) AS LANCAMENTOS, MIN(CAST(DATLCT AS DATE)) AS PRIMEIRA,
    MAX(CAST(DATLCT AS DATE)) AS ULTIMA, CAST(SUM(VLRLCT) AS DECIMAL(28,2)) AS VALOR
  FROM e GROUP BY ALL
)
SELECT a.*, l.DESLOT, l.SITLOT
FROM a LEFT JOIN (SELECT DISTINCT CODEMP, NUMLOT, DESLOT, SITLOT FROM e640lot) l
  ON a.CODEMP = l.CODEMP AND a.NUMLOT = l.NUMLOT"""

ENTRY_VOLUME_BY_USER_ORIGIN_SQL = """
SELECT CODEMP, CODUSU, ORILCT, CAST(date_trunc('month', DATENT) AS DATE) AS MES, COUNT(*) AS LANCAMENTOS,
  CAST(SUM(VLRLCT) AS DECIMAL(28,2)) AS VALOR
FROM (SELECT DISTINCT * FROM e640lct) GROUP BY ALL"""

DORMANT_ACCOUNTS_SQL = """
WITH chart AS (
  SELECT DISTINCT CAST(trim(CODEMP) AS INTEGER) AS CODEMP, CAST(trim(CTARED) AS DECIMAL(38,0)) AS CTARED FROM e045pla
),
used AS (
  SELECT CODEMP, CAST(CTARED AS DECIMAL(38,0)) AS CTARED, MAX(CAST(DATLCT AS DATE)) AS ULTIMO_USO
  FROM e640rat GROUP BY ALL
),
ref AS (SELECT MAX(CAST(DATLCT AS DATE)) AS r FROM e640rat)
SELECT c.CODEMP, c.CTARED, u.ULTIMO_USO,
  (u.ULTIMO_USO IS NULL OR date_diff('day', u.ULTIMO_USO, ref.r) > 365) AS DORMENTE
FROM chart c LEFT JOIN used u ON c.CODEMP = u.CODEMP AND c.CTARED = u.CTARED, ref"""
