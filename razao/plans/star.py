"""Gold layer: the star schema derived from the written silver ledger.

Seven dimensions and one fact, each a whole-row DISTINCT over a projection of
silver (NULLs count as equal), plus the daily calendar. Every DISTINCT is a
hash aggregate with a map-side partial step, so repeated tuples are combined
before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions.columns import month_start
from razao.functions.dates import MONTH_ABBREVIATIONS as _ABBR
from razao.functions.dates import MONTH_NAMES as _MONTHS
from razao.functions.dates import WEEKDAY_NAMES as _DAYS
from razao.functions.dates import calendar_columns, date_spine
from razao.plans.ledger import SILVER_LEDGER_CTE

CALENDAR_COLUMNS = [
    "DATA", "PRIMEIRO_DIA_DO_MES", "ULTIMO_DIA_DO_MES", "ANO", "SEMESTRE", "TRIMESTRE", "TRIMESTRE_ANO",
    "MES", "MES_ANO", "MES_DESCRICAO", "SEMANA", "SEMANA_DO_MES", "DIA", "DIA_DO_ANO", "DIA_DA_SEMANA",
    "DIA_DA_SEMANA_DESCRICAO",
]
COST_CENTER_COLUMNS = [
    "SK_CCU", "CODCCU", "DESCCU", "ABRCCU", "TIPCCU", "MSKCCU", "CCUPAI", "GRUCCU", "NIVCCU", "POSCCU", "ANASIN",
]
ACCOUNT_COLUMNS = ["SK_CTA", "CTARED", "DESCTA", "ABRCTA", "CLACTA"]
BRANCH_COLUMNS = [
    "SK_FIL", "CODEMP", "NOMEMP", "SIGEMP", "CODFIL", "NOMFIL", "SIGFIL", "INSEST", "NUMCGC", "ENDFIL", "CPLEND",
    "CEPFIL", "BAIFIL", "CIDFIL",
]
ENTRY_DIM_COLUMNS = ["SK_LCT", "NUMLCT", "NUMFTC", "TIPLCT", "ORILCT", "SITLCT", "DEBCRE"]
BATCH_COLUMNS = ["SK_LOT", "NUMLOT", "DESLOT", "SITLOT"]
ALLOCATION_DIM_COLUMNS = ["SK_RAT", "SITRAT", "FILRAT", "TEMRAT"]
FACT_COLUMNS = ["SK_LCT", "SK_CCU", "SK_CTA", "SK_RAT", "SK_FIL", "SK_LOT", "DATLCT", "CODHPD", "PERRAT", "VLRRAT"]

# Gold table name -> (key column of its primary key, builder output columns).
DIMENSION_KEYS = {
    "dim_calendario": "DATA",
    "dim_centro_custo": "SK_CCU",
    "dim_conta": "SK_CTA",
    "dim_lancamentos": "SK_LCT",
    "dim_rateio": "SK_RAT",
    "dim_filial": "SK_FIL",
    "dim_lote": "SK_LOT",
}

# Fact column -> (dimension, dimension key) for the foreign-key constraints.
FACT_REFERENCES = {
    "DATLCT": ("dim_calendario", "DATA"),
    "SK_CCU": ("dim_centro_custo", "SK_CCU"),
    "SK_CTA": ("dim_conta", "SK_CTA"),
    "SK_LCT": ("dim_lancamentos", "SK_LCT"),
    "SK_RAT": ("dim_rateio", "SK_RAT"),
    "SK_FIL": ("dim_filial", "SK_FIL"),
    "SK_LOT": ("dim_lote", "SK_LOT"),
}


def date_bounds(df: DataFrame, col: str = "DATLCT") -> DataFrame:
    """One row: least and greatest value of a date column, NULLs ignored."""
    d = F.col(col).cast("date")
    return df.agg(F.min(d).alias("start_date"), F.max(d).alias("end_date"))


def dim_calendar(ledger: DataFrame, col: str = "DATLCT") -> DataFrame:
    """Every day from the first to the last posting date, both inclusive."""
    return date_spine(date_bounds(ledger, col)).select(*calendar_columns("DATA"))


def dim_cost_center(silver: DataFrame) -> DataFrame:
    return silver.select(*COST_CENTER_COLUMNS).distinct()


def dim_account(silver: DataFrame) -> DataFrame:
    return silver.select(*ACCOUNT_COLUMNS).distinct()


def dim_entry(silver: DataFrame) -> DataFrame:
    """Entry attributes with the allocation's debit/credit label.

    The label is allocation-level, so an entry with debit and credit
    allocations has two rows for one SK_LCT; the key checks report it.
    """
    return silver.select(*ENTRY_DIM_COLUMNS).distinct()


def dim_batch(silver: DataFrame) -> DataFrame:
    return silver.select(*BATCH_COLUMNS).distinct()


def dim_allocation(silver: DataFrame) -> DataFrame:
    return silver.select(*ALLOCATION_DIM_COLUMNS).distinct()


def dim_branch(silver: DataFrame, branches: DataFrame, companies: DataFrame) -> DataFrame:
    """Master branches used by the ledger, with company name and address.

    The ledger side is reduced to its distinct (CODEMP, CODFIL, SK_FIL) before
    the join, so the join is between two master-sized tables.
    """
    used = silver.select("CODEMP", "CODFIL", "SK_FIL").where(F.col("CODFIL").isNotNull()).distinct()
    fil = branches.where(F.col("CODFIL").isNotNull())
    emp = companies.select("CODEMP", "NOMEMP", "SIGEMP")
    return fil.join(emp, "CODEMP", "left").join(used, ["CODEMP", "CODFIL"], "inner").select(*BRANCH_COLUMNS).distinct()


def fact_ledger(silver: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Six keys, date, memo code, percent and signed amount; identical rows collapse.

    With ``order``, each task holds one range of these columns. Identical rows meet
    there, so that a fact to be stored by them is moved only once.
    """
    rows = silver.select(*FACT_COLUMNS)
    return (rows.repartitionByRange(*order) if order else rows).distinct()


def star_report(fact: DataFrame, cost_center_keys: DataFrame) -> DataFrame:
    """Net allocated amount and row count per month and cost-center key.

    The fact is aggregated first, then the small result is joined to the key
    map (one row per SK_CCU), so no fact row is counted twice even when the
    cost-center dimension holds two rows for one key.
    """
    agg = fact.groupBy(month_start("DATLCT").alias("MES"), "SK_CCU").agg(
        F.sum("VLRRAT").cast("decimal(28,2)").alias("VLRRAT"),
        F.count(F.lit(1)).alias("LINHAS"),
    )
    keys = cost_center_keys.select("SK_CCU", "CODEMP", "CODCCU")
    return agg.join(keys, "SK_CCU", "left").select("MES", "SK_CCU", "CODEMP", "CODCCU", "VLRRAT", "LINHAS")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables stating what the gold tables hold.

def _sql_list(values: list[str]) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


DIM_CALENDAR_CTE = f"""
bounds AS (SELECT MIN(CAST(DATLCT AS DATE)) AS lo, MAX(CAST(DATLCT AS DATE)) AS hi FROM e640lct),
days AS (SELECT CAST(g.d AS DATE) AS d FROM bounds, generate_series(CAST(bounds.lo AS TIMESTAMP), CAST(bounds.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d) WHERE bounds.lo IS NOT NULL),
dim_calendario AS (
  SELECT d AS DATA, CAST(date_trunc('month', d) AS DATE) AS PRIMEIRO_DIA_DO_MES, last_day(d) AS ULTIMO_DIA_DO_MES,
    CAST(year(d) AS INTEGER) AS ANO, CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS SEMESTRE,
    CAST(quarter(d) AS INTEGER) AS TRIMESTRE, quarter(d) || 'T' || strftime(d, '%y') AS TRIMESTRE_ANO,
    CAST(month(d) AS INTEGER) AS MES, {_sql_list(_ABBR)}[month(d)] || '-' || strftime(d, '%y') AS MES_ANO,
    {_sql_list(_MONTHS)}[month(d)] AS MES_DESCRICAO, CAST(weekofyear(d) AS INTEGER) AS SEMANA,
    CAST((day(d) - 1) // 7 + 1 AS INTEGER) AS SEMANA_DO_MES, CAST(day(d) AS INTEGER) AS DIA,
    CAST(dayofyear(d) AS INTEGER) AS DIA_DO_ANO, CAST(dayofweek(d) AS INTEGER) AS DIA_DA_SEMANA,
    {_sql_list(_DAYS)}[dayofweek(d) + 1] AS DIA_DA_SEMANA_DESCRICAO
  FROM days
)"""

STAR_CTE = SILVER_LEDGER_CTE + "," + DIM_CALENDAR_CTE + """,
dim_centro_custo AS (SELECT DISTINCT SK_CCU, CODCCU, DESCCU, ABRCCU, TIPCCU, MSKCCU, CCUPAI, GRUCCU, NIVCCU, POSCCU, ANASIN FROM silver),
dim_conta AS (SELECT DISTINCT SK_CTA, CTARED, DESCTA, ABRCTA, CLACTA FROM silver),
dim_lancamentos AS (SELECT DISTINCT SK_LCT, NUMLCT, NUMFTC, TIPLCT, ORILCT, SITLCT, DEBCRE FROM silver),
dim_lote AS (SELECT DISTINCT SK_LOT, NUMLOT, DESLOT, SITLOT FROM silver),
dim_rateio AS (SELECT DISTINCT SK_RAT, SITRAT, FILRAT, TEMRAT FROM silver),
dim_filial AS (
  SELECT DISTINCT s.SK_FIL, f.CODEMP, e.NOMEMP, e.SIGEMP, f.CODFIL, f.NOMFIL, f.SIGFIL, f.INSEST, f.NUMCGC,
    f.ENDFIL, f.CPLEND, f.CEPFIL, f.BAIFIL, f.CIDFIL
  FROM e070fil f LEFT JOIN e070emp e ON f.CODEMP = e.CODEMP
  JOIN (SELECT DISTINCT CODEMP, CODFIL, SK_FIL FROM silver) s ON s.CODEMP = f.CODEMP AND s.CODFIL = f.CODFIL
  WHERE f.CODFIL IS NOT NULL
),
fato_lancamentos AS (SELECT DISTINCT SK_LCT, SK_CCU, SK_CTA, SK_RAT, SK_FIL, SK_LOT, DATLCT, CODHPD, PERRAT, VLRRAT FROM silver),
ccu_keys AS (SELECT DISTINCT SK_CCU, CODEMP, CODCCU FROM silver),
cta_keys AS (SELECT DISTINCT SK_CTA, CODEMP, CTARED FROM silver),
fil_keys AS (SELECT DISTINCT SK_FIL, CODEMP, CODFIL FROM silver),
rat_keys AS (SELECT DISTINCT SK_RAT, FILRAT FROM silver)"""

DIM_CALENDAR_SQL = "WITH" + DIM_CALENDAR_CTE + "\nSELECT * FROM dim_calendario"
DIM_COST_CENTER_SQL = "WITH" + STAR_CTE + "\nSELECT * FROM dim_centro_custo"
DIM_ACCOUNT_SQL = "WITH" + STAR_CTE + "\nSELECT * FROM dim_conta"
DIM_BRANCH_SQL = "WITH" + STAR_CTE + "\nSELECT * FROM dim_filial"
DIM_ENTRY_SQL = "WITH" + STAR_CTE + "\nSELECT * FROM dim_lancamentos"
DIM_BATCH_SQL = "WITH" + STAR_CTE + "\nSELECT * FROM dim_lote"
DIM_ALLOCATION_SQL = "WITH" + STAR_CTE + "\nSELECT * FROM dim_rateio"
FACT_LEDGER_SQL = "WITH" + STAR_CTE + "\nSELECT * FROM fato_lancamentos"

STAR_REPORT_SQL = "WITH" + STAR_CTE + """
SELECT CAST(date_trunc('month', f.DATLCT) AS DATE) AS MES, f.SK_CCU, k.CODEMP, k.CODCCU,
  CAST(SUM(f.VLRRAT) AS DECIMAL(28,2)) AS VLRRAT, COUNT(*) AS LINHAS
FROM fato_lancamentos f LEFT JOIN ccu_keys k ON f.SK_CCU = k.SK_CCU
GROUP BY 1, 2, 3, 4"""

PARTITIONED_FACT_EXPORT_SQL = "WITH" + STAR_CTE + """
SELECT *, CAST(year(DATLCT) AS INTEGER) AS ANO, CAST(month(DATLCT) AS INTEGER) AS MES FROM fato_lancamentos"""
