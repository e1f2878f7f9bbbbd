"""Number the rows of each group in order, without sorting a group in one task.

``row_number()`` over a window sends each group to one task, and a group can hold a
large share of all rows. Here the rows are sorted across all tasks, whatever group they
belong to. A row's number is its position in its task plus the rows of its group in
earlier tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from razao.operators.keys import pin

_ROW_MASK = (1 << 33) - 1


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``df`` with ``name``, which counts each group's rows from 1 in ascending ``order``.

    The columns of ``groups`` must not be NULL. In ``order`` NULLs come first; rows that
    are equal there are numbered in any order.
    """
    by = [*groups, *order]
    placed = pin(
        df.repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK)).alias("_pos")),
        "numbered",
    )
    # A group lies in neighbouring tasks, so there are at most as many rows here as groups and tasks.
    held = placed.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1
    # Written, the table has a known size, and Spark broadcasts it if it is small.
    shifts = pin(held.select(*groups, "_part", shift.alias("_shift")), "row-shifts")
    numbered = placed.join(shifts, [*groups, "_part"])
    return numbered.select(*df.columns, (F.col("_pos") + F.col("_shift")).cast("bigint").alias(name))
