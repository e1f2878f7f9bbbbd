"""A profile of every column of a set of tables, for the data catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from razao.operators.keys import pin


def _short(text: Column) -> Column:
    """Long texts by their SHA-256, which tells different ones apart and is cheaper to move."""
    return F.when(F.octet_length(text) > 64, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)


def _profile(name: str, table: DataFrame) -> DataFrame:
    """One row per column of one table.

    Counts and ranges take one pass without a shuffle of rows. For the distinct
    values, each column's values are reduced on the executors before they move.
    """
    metrics, rows = [], F.count(F.lit(1))
    for field in table.schema:
        c = F.col(f"`{field.name}`")
        blank = F.count_if(F.btrim(c, F.lit(" \t\r\n")) == "") if isinstance(field.dataType, T.StringType) else F.lit(None)
        metrics.append(
            F.struct(
                F.lit(field.name).alias("COLUNA"),
                rows.alias("LINHAS"),
                (rows - F.count(c)).alias("NULOS"),
                blank.cast("long").alias("BRANCOS"),
                F.min(c).cast("string").alias("MENOR"),
                F.max(c).cast("string").alias("MAIOR"),
            )
        )
    values = F.array(*[F.struct(F.lit(f.name).alias("name"), _short(F.col(f"`{f.name}`").cast("string")).alias("value")) for f in table.schema])
    different = (
        table.select(F.inline(values)).where("value is not null").distinct().groupBy("name").agg(F.count("*").alias("different"))
    )
    columns = table.agg(F.array(*metrics).alias("columns")).select(F.inline("columns"))
    return columns.join(different, F.col("COLUNA") == F.col("name"), "left").select(
        F.lit(name).alias("TABELA"),
        "COLUNA",
        "LINHAS",
        "NULOS",
        "BRANCOS",
        F.coalesce("different", F.lit(0)).cast("long").alias("DISTINTOS"),
        "MENOR",
        "MAIOR",
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank texts, distinct values and range of every column.

    Values are compared exactly and the range is written as text. ``BRANCOS``, texts
    that are empty or hold white space only, is NULL for columns of other types.
    """
    return reduce(DataFrame.unionByName, [_profile(name, table) for name, table in tables.items()])


def _values(name: str, table: DataFrame) -> DataFrame:
    """Every value of a table as text beside the column it stands in; no NULLs and blank texts."""
    found = []
    for field in table.schema:
        text = F.col(f"`{field.name}`").cast("string")
        if isinstance(field.dataType, T.DecimalType) and field.dataType.scale:
            text = F.regexp_replace(text, r"\.?0+$", "")
        if isinstance(field.dataType, T.StringType):
            text = F.when(F.btrim(text, F.lit(" \t\r\n")) != "", text)
        found.append(F.struct(F.lit(f"{name}.{field.name}").alias("column"), _short(text).alias("value")))
    return table.select(F.inline(F.array(*found))).where("value is not null").distinct()


def column_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of columns that share values: COLUNA_A, COLUNA_B, VALORES_A, VALORES_B and COMUNS.

    Numbers are written without trailing decimal zeros, so that a code matches whether it is
    stored as a number or as text. Each different value is grouped once with the columns it
    stands in. Values of the same set of columns are counted together before pairs are
    formed, so the work grows with the values and not with the pairs.
    """
    values = reduce(DataFrame.unionByName, [_values(name, table) for name, table in tables.items()])
    columns = values.groupBy("value").agg(F.array_sort(F.collect_list("column")).alias("columns"))
    sets = pin(columns.groupBy("columns").agg(F.count("*").alias("n")), "column-sets")
    totals = sets.select(F.explode("columns").alias("column"), "n").groupBy("column").agg(F.sum("n").alias("total"))

    def with_later(first: Column, at: Column) -> Column:
        later = F.slice("columns", at + 2, F.size("columns"))
        return F.transform(later, lambda second: F.struct(first.alias("COLUNA_A"), second.alias("COLUNA_B")))

    pairs = sets.select(F.inline(F.flatten(F.transform("columns", with_later))), "n").groupBy("COLUNA_A", "COLUNA_B")
    return (
        pairs.agg(F.sum("n").alias("COMUNS"))
        .join(totals.toDF("COLUNA_A", "VALORES_A"), "COLUNA_A")
        .join(totals.toDF("COLUNA_B", "VALORES_B"), "COLUNA_B")
        .select("COLUNA_A", "COLUNA_B", "VALORES_A", "VALORES_B", "COMUNS")
    )
