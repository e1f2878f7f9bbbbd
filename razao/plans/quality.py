"""Data-quality checks on the landed extracts, before the ledger build.

They find the rows the ledger build would drop, multiply, mis-key or fail on:
orphan allocations, repeated rows, percentages that do not close, flags that
contradict the stored allocations, master codes that merge once cast, and the
per-rule validation with a quarantine of rows that would break a cast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.functions.columns import cast_integer_key, cast_numeric_key

ENTRY_KEY = ["CODEMP", "NUMLCT"]


def orphan_allocations(entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Allocation rows (repeats kept) whose entry (CODEMP, NUMLCT) does not exist."""
    keys = entries.select(*ENTRY_KEY).distinct()
    return allocations.join(keys, ENTRY_KEY, "left_anti")


def duplicate_counts(df: DataFrame, table: str) -> DataFrame:
    """All rows, distinct rows (NULLs equal, every column) and repeats of one table.

    Grouping on every column with partial aggregation combines the copies of
    a row before the shuffle, however many there are.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("LINHAS"),
        F.count(F.lit(1)).alias("DISTINTAS"),
    ).select(
        F.lit(table).alias("TABELA"), "LINHAS", "DISTINTAS", (F.col("LINHAS") - F.col("DISTINTAS")).alias("REPETIDAS")
    )


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [duplicate_counts(df, name) for name, df in tables.items()])


def _allocation_counts(allocations: DataFrame) -> DataFrame:
    return allocations.groupBy(*ENTRY_KEY).agg(
        F.count(F.lit(1)).alias("RATEIOS"), F.sum("PERRAT").alias("SOMA_PERRAT")
    )


def allocation_percent_check(entries: DataFrame, allocations: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Entries with allocations whose percentages do not total 100 (or are all NULL)."""
    counts = _allocation_counts(allocations)
    keys = entries.select(*ENTRY_KEY).distinct()
    s = F.col("SOMA_PERRAT")
    return (
        counts.join(keys, ENTRY_KEY, "left_semi")
        .where(s.isNull() | (F.abs(s - F.lit(100)) > F.lit(tolerance)))
        .select(*ENTRY_KEY, s.cast("decimal(17,4)").alias("SOMA_PERRAT"), "RATEIOS")
    )


def allocation_flag_mismatch(entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Entries whose has-allocation flag disagrees with their stored allocations."""
    flags = entries.select("CODEMP", "NUMLCT", "TEMRAT").distinct()
    counts = allocations.groupBy(*ENTRY_KEY).agg(F.count(F.lit(1)).alias("_n"))
    j = flags.join(counts, ENTRY_KEY, "left").withColumn("RATEIOS", F.coalesce("_n", F.lit(0)).cast("bigint"))
    t, n = F.col("TEMRAT"), F.col("RATEIOS")
    reason = (
        F.when(t.isNull() | ~t.isin(0, 1), F.lit("invalid_flag"))
        .when((t == 1) & (n == 0), F.lit("flag_without_allocations"))
        .when((t == 0) & (n > 0), F.lit("allocations_without_flag"))
    )
    return j.select("CODEMP", "NUMLCT", "TEMRAT", "RATEIOS", reason.alias("MOTIVO")).where(F.col("MOTIVO").isNotNull())


def master_key_collisions(cost_centers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Master codes that merge into one key once cast the way the ledger casts them."""
    ccu = (
        cost_centers.distinct()
        .groupBy("CODEMP", cast_integer_key(F.trim("CODCCU")).cast("decimal(38,0)").alias("CODIGO"))
        .agg(F.count(F.lit(1)).alias("VARIANTES"))
        .select(F.lit("e044ccu").alias("TABELA"), "CODEMP", "CODIGO", "VARIANTES")
    )
    pla = (
        accounts.distinct()
        .groupBy(cast_integer_key("CODEMP").alias("CODEMP"), cast_numeric_key("CTARED").alias("CODIGO"))
        .agg(F.count(F.lit(1)).alias("VARIANTES"))
        .select(F.lit("e045pla").alias("TABELA"), "CODEMP", "CODIGO", "VARIANTES")
    )
    return ccu.unionByName(pla).where(F.col("VARIANTES") > 1)


# ------------------------------------------------------------ validation rules

_INT32_DIGITS = r"^[+-]?[0-9]+$"


def ccu_not_integer(col: str = "CODCCU"):
    """Not NULL and not, after trimming spaces, an optionally signed 32-bit integer."""
    t = F.trim(F.col(col))
    return F.col(col).isNotNull() & (~t.rlike(_INT32_DIGITS) | t.try_cast("int").isNull())


def key_not_numeric():
    """Account company or code that is not, after trimming spaces, all digits."""
    digits = r"^[0-9]+$"
    return ~F.coalesce(F.trim("CODEMP").rlike(digits), F.lit(False)) | ~F.coalesce(
        F.trim("CTARED").rlike(digits), F.lit(False)
    )


def _count_rules(df: DataFrame, table: str, rules: dict) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (REGRA, LINHAS)").select(
        F.lit(table).alias("TABELA"), "REGRA", F.col("LINHAS").cast("bigint").alias("LINHAS")
    )


def _repeated(df: DataFrame, table: str) -> DataFrame:
    return duplicate_counts(df, table).select(
        "TABELA", F.lit("repeated_row").alias("REGRA"), F.col("REPETIDAS").alias("LINHAS")
    )


def bronze_validation_counts(
    entries: DataFrame, allocations: DataFrame, cost_centers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """One row per rule and table with the number of failing rows (zeros included)."""
    h, tr, ta = F.col("HORENT"), F.col("TEMRAT"), F.col("TEMAUX")
    lct = _count_rules(
        entries,
        "e640lct",
        {
            "horent_range": h.isNotNull() & ((h < 0) | (h > 1439)),
            "flag_code": (tr.isNotNull() & ~tr.isin(0, 1)) | (ta.isNotNull() & ~ta.isin(0, 1)),
            "date_null": F.col("DATLCT").isNull(),
        },
    )
    d = F.col("DEBCRE")
    rat = _count_rules(
        allocations,
        "e640rat",
        {"debcre_code": d.isNull() | ~d.isin("C", "D"), "ccu_not_integer": ccu_not_integer()},
    )
    orphans = orphan_allocations(entries, allocations).agg(F.count(F.lit(1)).alias("LINHAS")).select(
        F.lit("e640rat").alias("TABELA"), F.lit("orphan").alias("REGRA"), "LINHAS"
    )
    pla = _count_rules(accounts, "e045pla", {"key_not_numeric": key_not_numeric()})
    parts = [
        lct, _repeated(entries, "e640lct"), rat, orphans, _repeated(allocations, "e640rat"),
        _repeated(cost_centers, "e044ccu"), pla,
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def quarantine_rows(allocations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows a ledger cast would fail on, tagged with the rule, as JSON text per row."""
    bad_rat = allocations.where(ccu_not_integer()).select(
        F.lit("e640rat").alias("TABELA"), F.lit("ccu_not_integer").alias("REGRA"), F.to_json(F.struct("*")).alias("LINHA")
    )
    bad_pla = accounts.where(key_not_numeric()).select(
        F.lit("e045pla").alias("TABELA"), F.lit("key_not_numeric").alias("REGRA"), F.to_json(F.struct("*")).alias("LINHA")
    )
    return bad_rat.unionByName(bad_pla)


def passing_allocations(allocations: DataFrame) -> DataFrame:
    """Allocations that pass the cast rules, unchanged."""
    return allocations.where(~ccu_not_integer())


def passing_accounts(accounts: DataFrame) -> DataFrame:
    """Chart rows that pass the cast rules, unchanged."""
    return accounts.where(~key_not_numeric())


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables stating what the checks return.

ORPHAN_ALLOCATIONS_SQL = """
SELECT r.* FROM e640rat r
WHERE NOT EXISTS (SELECT 1 FROM e640lct l WHERE l.CODEMP = r.CODEMP AND l.NUMLCT = r.NUMLCT)"""

LANDED_TABLES = ["e640lct", "e640rat", "e640lot", "e046hpd", "e044ccu", "e045pla", "e070fil", "e070emp", "e600mcc"]

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABELA, (SELECT COUNT(*) FROM {t}) AS LINHAS, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS DISTINTAS, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS REPETIDAS"
    for t in LANDED_TABLES
)

ALLOCATION_PERCENT_CHECK_SQL = """
SELECT r.CODEMP, r.NUMLCT, CAST(SUM(r.PERRAT) AS DECIMAL(17,4)) AS SOMA_PERRAT, COUNT(*) AS RATEIOS
FROM e640rat r
WHERE EXISTS (SELECT 1 FROM e640lct l WHERE l.CODEMP = r.CODEMP AND l.NUMLCT = r.NUMLCT)
GROUP BY r.CODEMP, r.NUMLCT
HAVING SUM(r.PERRAT) IS NULL OR abs(SUM(r.PERRAT) - 100) > 0.01"""

ALLOCATION_FLAG_MISMATCH_SQL = """
WITH f AS (SELECT DISTINCT CODEMP, NUMLCT, TEMRAT FROM e640lct),
n AS (SELECT CODEMP, NUMLCT, COUNT(*) AS c FROM e640rat GROUP BY ALL),
j AS (
  SELECT f.CODEMP, f.NUMLCT, f.TEMRAT, COALESCE(n.c, 0) AS RATEIOS,
    CASE WHEN f.TEMRAT IS NULL OR f.TEMRAT NOT IN (0, 1) THEN 'invalid_flag'
         WHEN f.TEMRAT = 1 AND COALESCE(n.c, 0) = 0 THEN 'flag_without_allocations'
         WHEN f.TEMRAT = 0 AND COALESCE(n.c, 0) > 0 THEN 'allocations_without_flag' END AS MOTIVO
  FROM f LEFT JOIN n ON f.CODEMP = n.CODEMP AND f.NUMLCT = n.NUMLCT
)
SELECT * FROM j WHERE MOTIVO IS NOT NULL"""

MASTER_KEY_COLLISIONS_SQL = """
SELECT 'e044ccu' AS TABELA, CODEMP, CAST(CAST(trim(CODCCU) AS INTEGER) AS DECIMAL(38,0)) AS CODIGO, COUNT(*) AS VARIANTES
FROM (SELECT DISTINCT * FROM e044ccu) GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'e045pla', CAST(trim(CODEMP) AS INTEGER), CAST(trim(CTARED) AS DECIMAL(38,0)), COUNT(*)
FROM (SELECT DISTINCT * FROM e045pla) GROUP BY 1, 2, 3 HAVING COUNT(*) > 1"""

_CCU_BAD = "(CODCCU IS NOT NULL AND (NOT regexp_full_match(trim(CODCCU), '[+-]?[0-9]+') OR TRY_CAST(trim(CODCCU) AS INTEGER) IS NULL))"

BRONZE_VALIDATION_SQL = f"""
SELECT 'e640lct' AS TABELA, 'horent_range' AS REGRA, COUNT(*) FILTER (WHERE HORENT IS NOT NULL AND (HORENT < 0 OR HORENT > 1439)) AS LINHAS FROM e640lct
UNION ALL SELECT 'e640lct', 'flag_code', COUNT(*) FILTER (WHERE (TEMRAT IS NOT NULL AND TEMRAT NOT IN (0, 1)) OR (TEMAUX IS NOT NULL AND TEMAUX NOT IN (0, 1))) FROM e640lct
UNION ALL SELECT 'e640lct', 'date_null', COUNT(*) FILTER (WHERE DATLCT IS NULL) FROM e640lct
UNION ALL SELECT 'e640lct', 'repeated_row', (SELECT COUNT(*) FROM e640lct) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM e640lct))
UNION ALL SELECT 'e640rat', 'debcre_code', COUNT(*) FILTER (WHERE DEBCRE IS NULL OR DEBCRE NOT IN ('C', 'D')) FROM e640rat
UNION ALL SELECT 'e640rat', 'ccu_not_integer', COUNT(*) FILTER (WHERE {_CCU_BAD}) FROM e640rat
UNION ALL SELECT 'e640rat', 'orphan', COUNT(*) FROM e640rat r WHERE NOT EXISTS (SELECT 1 FROM e640lct l WHERE l.CODEMP = r.CODEMP AND l.NUMLCT = r.NUMLCT)
UNION ALL SELECT 'e640rat', 'repeated_row', (SELECT COUNT(*) FROM e640rat) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM e640rat))
UNION ALL SELECT 'e044ccu', 'repeated_row', (SELECT COUNT(*) FROM e044ccu) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM e044ccu))
UNION ALL SELECT 'e045pla', 'key_not_numeric', COUNT(*) FILTER (WHERE NOT regexp_full_match(trim(CODEMP), '[0-9]+') OR NOT regexp_full_match(trim(CTARED), '[0-9]+')) FROM e045pla"""
