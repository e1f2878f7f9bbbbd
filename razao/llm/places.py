"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, spread_by: Sequence[str], name: str, cells: int) -> DataFrame:
    """Add ``name``, a bigint that counts 0, 1, 2, ... within each value of ``group``.

    A window over a whole group would sort it in one task. Each group is therefore
    dealt into ``cells`` cells by a hash of the columns ``spread_by``, rows are
    numbered within their cell, and the sizes of the group's earlier cells, at most
    ``cells`` small rows, are added. Rows equal in ``spread_by`` get different numbers.
    """
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*spread_by), F.lit(cells)).cast("int"))
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(F.col(group).alias("_group"), F.col("_cell").alias("_at"))
        .agg(F.count("*").alias("_size"))
        .withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
        .drop("_size")
    )
    within = Window.partitionBy(group, "_cell").orderBy(*spread_by)
    return (
        dealt.join(offsets, (F.col(group) == F.col("_group")) & (F.col("_cell") == F.col("_at")))
        .withColumn(name, F.col("_before") + F.row_number().over(within) - 1)
        .drop("_cell", "_group", "_at", "_before")
    )
