"""Master data as it was: every version of a master row with its period of validity.

Masters are replaced at each landing, so an old posting would show today's name or group of
its cost center. The history keeps each version from the day of the landing that brought it
until the day of the one that changed it. The first landing's versions also hold before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.functions.columns import signed_amount
from razao.operators.keys import join_null_safe
from razao.sources.layers import publish_table, read_layer_table_if_any

HISTORY = "history"
VALIDITY = ["VALIDO_DE", "VALIDO_ATE"]


def with_landing(history: DataFrame, master: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after ``master`` was landed on ``day``.

    Rows that did not change keep their version. VALIDO_ATE, the first day on which a version
    no longer holds, is NULL for current ones. Landings must come in the order of their days.
    """
    columns, today = master.columns, F.lit(day)
    ended, current = history.where("VALIDO_ATE is not null"), history.where("VALIDO_ATE is null")
    same = join_null_safe(current, master, columns, "left_semi")
    replaced = join_null_safe(current, master, columns, "left_anti").withColumn("VALIDO_ATE", today)
    # A version that another landing of the same day replaces never held.
    replaced = replaced.where(F.col("VALIDO_DE").isNull() | (F.col("VALIDO_DE") < today))
    new = join_null_safe(master.distinct(), current.select(*columns), columns, "left_anti")
    new = new.withColumn("VALIDO_DE", today).withColumn("VALIDO_ATE", F.lit(None).cast("date"))
    return ended.unionByName(same).unionByName(replaced).unionByName(new)


def record_landing(spark: SparkSession, root: str, name: str, master: DataFrame, day: dt.date) -> DataFrame:
    """Add a landing of the master table ``name`` to its stored history, which is returned.

    Nothing is written if the master did not change.
    """
    history = read_layer_table_if_any(spark, root, HISTORY, name)
    if history is None:
        no_date = F.lit(None).cast("date")
        return publish_table(master.distinct().select("*", *[no_date.alias(c) for c in VALIDITY]), root, HISTORY, name)
    current = history.where("VALIDO_ATE is null").select(*master.columns)
    if current.exceptAll(master.distinct()).isEmpty() and master.distinct().exceptAll(current).isEmpty():
        return history
    return publish_table(with_landing(history, master, day), root, HISTORY, name)


def as_posted(rows: DataFrame, history: DataFrame, keys: Sequence[str], date: str, columns: Mapping[str, str]) -> DataFrame:
    """``rows`` with columns of the master version valid on their ``date``; NULL without a date or version.

    ``columns`` maps master columns to their names in the result.
    """
    versions = history.select(
        *[F.col(k).alias(f"_m_{k}") for k in keys], *VALIDITY, *[F.col(c).alias(name) for c, name in columns.items()]
    )
    day = F.col(date).cast("date")
    valid = day.isNotNull() & F.coalesce(day >= F.col("VALIDO_DE"), F.lit(True)) & F.coalesce(day < F.col("VALIDO_ATE"), F.lit(True))
    for key in keys:
        valid &= F.col(key) == F.col(f"_m_{key}")
    return rows.join(versions, valid, "left").drop(*VALIDITY, *[f"_m_{k}" for k in keys])


def group_results_as_posted(allocations: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Yearly result of each cost-center group, by the group that the center belonged to on the posting date.

    ``cost_centers`` is the history of the master. Repeated allocations count once. Returns
    CODEMP, ANO, GRUCCU, VALOR (credits less debits) and LINHAS.
    """
    rows = allocations.distinct()
    grouped = as_posted(rows, cost_centers, ["CODEMP", "CODCCU"], "DATLCT", {"GRUCCU": "GRUCCU"})
    return grouped.groupBy("CODEMP", F.year("DATLCT").alias("ANO"), "GRUCCU").agg(
        F.coalesce(F.sum(signed_amount("DEBCRE", "VLRRAT")), F.lit(0)).cast("decimal(28,2)").alias("VALOR"),
        F.count(F.lit(1)).alias("LINHAS"),
    )
