"""Key-integrity checks over the star schema.

Parquet tables cannot carry constraints, so each constraint is a query that
returns its violations; empty output means the constraint holds. Every check
is an aggregate or an anti join, so it runs distributed and never pulls rows
to the driver. ``star_integrity_report`` summarizes all of them and can fail
the run in strict mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from razao.plans.star import CALENDAR_COLUMNS, DIM_CALENDAR_CTE, DIMENSION_KEYS, FACT_REFERENCES, STAR_CTE


class IntegrityError(RuntimeError):
    """Raised in strict mode when a key check finds violations."""


def key_text(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """A key value as text; dates as yyyy-MM-dd."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_violations(df: DataFrame, key: str, table: str) -> DataFrame:
    """Non-NULL key values found on more than one row: TABELA, CHAVE, N."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("N"))
        .where(F.col("N") > 1)
        .select(F.lit(table).alias("TABELA"), key_text(key, df.schema[key].dataType).alias("CHAVE"), "N")
    )


def primary_key_violations(df: DataFrame, key: str, table: str) -> DataFrame:
    """Key values that are NULL or repeated: TABELA, CHAVE, N, MOTIVO."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("N"))
        .where(F.col(key).isNull() | (F.col("N") > 1))
        .select(
            F.lit(table).alias("TABELA"),
            key_text(key, df.schema[key].dataType).alias("CHAVE"),
            "N",
            F.when(F.col(key).isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("MOTIVO"),
        )
    )


def foreign_key_violations(fact: DataFrame, col: str, dim: DataFrame, key: str) -> DataFrame:
    """Non-NULL fact values absent from the dimension: COLUNA, VALOR, N.

    The fact is aggregated to its distinct values with counts before the anti
    join, so the join sees one row per value rather than one per fact row.
    """
    values = fact.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("N"))
    present = dim.select(F.col(key).alias("_dim_key")).distinct()
    missing = values.join(present, values[col] == present["_dim_key"], "left_anti")
    return missing.select(
        F.lit(col).alias("COLUNA"), key_text(col, fact.schema[col].dataType).alias("VALOR"), "N"
    )


def not_null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL count of each column, one row per column: COLUNA, NULOS (one pass)."""
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (COLUNA, NULOS)").select(
        "COLUNA", F.col("NULOS").cast("bigint").alias("NULOS")
    )


def check_unique(dims: Mapping[str, DataFrame]) -> DataFrame:
    return _union_all([unique_violations(dims[t], k, t) for t, k in DIMENSION_KEYS.items()])


def check_primary_key(dims: Mapping[str, DataFrame]) -> DataFrame:
    return _union_all([primary_key_violations(dims[t], k, t) for t, k in DIMENSION_KEYS.items()])


def check_foreign_key(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    return _union_all(
        [foreign_key_violations(fact, col, dims[dim], key) for col, (dim, key) in FACT_REFERENCES.items()]
    )


def check_not_null(calendar: DataFrame) -> DataFrame:
    return not_null_counts(calendar)


def star_integrity_report(fact: DataFrame, dims: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """One row per table and check with its violation count.

    unique: repeated non-NULL key values; primary_key: violating key values,
    the NULL group counting one; foreign_key: fact rows whose value is missing,
    per referencing column; not_null: NULL cells of the calendar. In strict
    mode the report is computed and the run fails when any count is above 0.
    """
    parts = []
    for table, key in DIMENSION_KEYS.items():
        u = unique_violations(dims[table], key, table).agg(F.count(F.lit(1)).alias("VIOLACOES"))
        parts.append(u.select(F.lit(table).alias("TABELA"), F.lit("unique").alias("VERIFICACAO"), "VIOLACOES"))
        p = primary_key_violations(dims[table], key, table).agg(F.count(F.lit(1)).alias("VIOLACOES"))
        parts.append(p.select(F.lit(table).alias("TABELA"), F.lit("primary_key").alias("VERIFICACAO"), "VIOLACOES"))
    for col, (dim, key) in FACT_REFERENCES.items():
        f = foreign_key_violations(fact, col, dims[dim], key).agg(
            F.coalesce(F.sum("N"), F.lit(0)).cast("bigint").alias("VIOLACOES")
        )
        parts.append(
            f.select(
                F.lit(f"fato_lancamentos.{col}").alias("TABELA"), F.lit("foreign_key").alias("VERIFICACAO"), "VIOLACOES"
            )
        )
    n = not_null_counts(dims["dim_calendario"]).agg(F.coalesce(F.sum("NULOS"), F.lit(0)).cast("bigint").alias("VIOLACOES"))
    parts.append(n.select(F.lit("dim_calendario").alias("TABELA"), F.lit("not_null").alias("VERIFICACAO"), "VIOLACOES"))
    report = _union_all(parts).select("TABELA", "VERIFICACAO", F.col("VIOLACOES").cast("bigint").alias("VIOLACOES"))
    if strict:
        # At most one row per check reaches the driver.
        failing = report.where(F.col("VIOLACOES") > 0).collect()
        if failing:
            detail = ", ".join(f"{r.TABELA}/{r.VERIFICACAO}={r.VIOLACOES}" for r in failing)
            raise IntegrityError(f"key checks failed: {detail}")
    return report


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables stating what the checks report.

def _key_sql(table: str, key: str) -> str:
    return f"strftime({key}, '%Y-%m-%d')" if table == "dim_calendario" else f"CAST({key} AS VARCHAR)"


CHECK_UNIQUE_SQL = "WITH" + STAR_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABELA, {_key_sql(t, k)} AS CHAVE, COUNT(*) AS N FROM {t} WHERE {k} IS NOT NULL "
    f"GROUP BY {k} HAVING COUNT(*) > 1"
    for t, k in DIMENSION_KEYS.items()
)

CHECK_PRIMARY_KEY_SQL = "WITH" + STAR_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABELA, {_key_sql(t, k)} AS CHAVE, COUNT(*) AS N, "
    f"CASE WHEN {k} IS NULL THEN 'null' ELSE 'duplicate' END AS MOTIVO FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in DIMENSION_KEYS.items()
)

CHECK_FOREIGN_KEY_SQL = "WITH" + STAR_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS COLUNA, {_key_sql('dim_calendario' if c == 'DATLCT' else '', c)} AS VALOR, COUNT(*) AS N "
    f"FROM fato_lancamentos f WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{c}) "
    f"GROUP BY {c}"
    for c, (d, k) in FACT_REFERENCES.items()
)

CHECK_NOT_NULL_SQL = "WITH" + DIM_CALENDAR_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS COLUNA, COUNT(*) FILTER (WHERE {c} IS NULL) AS NULOS FROM dim_calendario"
    for c in CALENDAR_COLUMNS
)


def _violations(table: str, check: str, body: str) -> str:
    return f"SELECT '{table}' AS TABELA, '{check}' AS VERIFICACAO, CAST(({body}) AS BIGINT) AS VIOLACOES"


STAR_INTEGRITY_REPORT_SQL = "WITH" + STAR_CTE + "\n" + "\nUNION ALL\n".join(
    [
        part
        for t, k in DIMENSION_KEYS.items()
        for part in (
            _violations(t, "unique", f"SELECT COUNT(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1)"),
            _violations(t, "primary_key", f"SELECT COUNT(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1)"),
        )
    ]
    + [
        _violations(
            f"fato_lancamentos.{c}", "foreign_key",
            f"SELECT COUNT(*) FROM fato_lancamentos f WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{c})",
        )
        for c, (d, k) in FACT_REFERENCES.items()
    ]
    + [
        _violations(
            "dim_calendario", "not_null",
            "SELECT " + " + ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL)" for c in CALENDAR_COLUMNS) + " FROM dim_calendario",
        )
    ]
)
