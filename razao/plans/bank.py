"""Bank current-account movements: current versions, daily balances, reconciliation.

The movement extract is a change feed: the same movement key reappears with a
later generation time (DATGER) when it is updated. The current version of a
movement is its row with the greatest DATGER.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from razao.functions.columns import signed_amount, to_date
from razao.operators.keys import pin

MOVEMENT_KEY = ["CODEMP", "NUMCCO", "DATMOV", "SEQMOV"]


def latest_versions(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` per key; exact repeated rows count once.

    Ties on the version between different rows are broken by the full row so
    the result is deterministic. The window is partitioned by the row key, so
    a partition holds the versions of one key only.
    """
    d = df.distinct()
    others = [F.col(c).asc_nulls_last() for c in d.columns if c not in keys and c != version]
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last(), *others)
    return d.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_movements(movements: DataFrame) -> DataFrame:
    return latest_versions(movements, MOVEMENT_KEY, "DATGER")


def movement_change_history(movements: DataFrame) -> DataFrame:
    """Every version of every movement, its period of validity and what it changed.

    The last version of a movement, the one without ``VALIDO_ATE``, is the row that
    ``current_movements`` returns, also where versions share a generation time.
    ``MUDOU`` names the columns that differ from the version before.
    """
    others = sorted(c for c in movements.columns if c not in MOVEMENT_KEY and c != "DATGER")
    versions = Window.partitionBy(*MOVEMENT_KEY).orderBy(
        F.col("DATGER").asc_nulls_first(), *[F.col(c).desc_nulls_first() for c in movements.columns if c in others]
    )
    d = movements.distinct().select(
        "*",
        F.row_number().over(versions).alias("VERSAO"),
        F.lead("DATGER").over(versions).alias("VALIDO_ATE"),
        F.lag(F.struct(*others)).over(versions).alias("_before"),
    )
    changed = [F.when((F.col("VERSAO") > 1) & ~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in others]
    return d.select(
        *MOVEMENT_KEY,
        "VERSAO",
        F.col("DATGER").alias("VALIDO_DE"),
        "VALIDO_ATE",
        "VLRMOV",
        (F.col("VLRMOV") - F.col("_before")["VLRMOV"]).cast("decimal(19,2)").alias("DIFERENCA"),
        F.array_compact(F.array(*changed)).alias("MUDOU"),
    )


def bank_account_daily_balance(movements: DataFrame) -> DataFrame:
    """Daily credits, debits, net and running balance per bank account.

    The running-sum window is partitioned by account over daily totals, so a
    partition holds one row per day of that account.
    """
    cur = current_movements(movements)
    v, side = F.col("VLRMOV"), F.col("DEBCRE")
    daily = cur.groupBy("CODEMP", "NUMCCO", to_date("DATMOV").alias("DATA")).agg(
        F.coalesce(F.sum(F.when(side == "C", v)), F.lit(0)).cast("decimal(28,2)").alias("CREDITOS"),
        F.coalesce(F.sum(F.when(side == "D", v)), F.lit(0)).cast("decimal(28,2)").alias("DEBITOS"),
    )
    daily = daily.withColumn("SALDO_DIA", (F.col("CREDITOS") - F.col("DEBITOS")).cast("decimal(29,2)"))
    w = Window.partitionBy("CODEMP", "NUMCCO").orderBy("DATA").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("SALDO", F.sum("SALDO_DIA").over(w).cast("decimal(38,2)"))


def bank_to_ledger_reconciliation(movements: DataFrame, postings: DataFrame, max_days: int = 30) -> DataFrame:
    """Match bank movements to ledger postings and report what does not reconcile.

    Bank side: current movement versions, dated by accounting date or else by
    movement date. Ledger side: the allocations of one entry, account, day and side
    added up, since one movement may be split over cost centers. Amounts are signed
    (credit positive). Items are paired one to one, first with equal company, account,
    amount and day; what is left is paired in the order of days, each item with the earliest
    free one of the other side that is at most ``max_days`` apart.

    One row per pair or single item with both dates and STATUS: 'conciliado',
    'outro_dia', 'so_banco', 'so_razao', or 'sem_valor' for an item without a usable
    side or amount. Every movement and posting is in exactly one row.
    """
    bank = current_movements(movements).select(
        "CODEMP",
        F.col("CTARED").cast("decimal(38,0)").alias("CTARED"),
        F.coalesce(to_date("DATCTB"), to_date("DATMOV")).alias("DATA"),
        signed_amount("DEBCRE", "VLRMOV").cast("decimal(38,2)").alias("VALOR"),
    )
    ledger = (
        postings.groupBy(
            "CODEMP", "NUMLCT", F.col("CTARED").cast("decimal(38,0)").alias("CTARED"), to_date("DATLCT").alias("DATA"), "DEBCRE"
        )
        .agg(F.sum(signed_amount("DEBCRE", "VLRRAT")).cast("decimal(38,2)").alias("VALOR"))
        .select("CODEMP", "CTARED", "DATA", "VALOR")
    )
    key = ["CODEMP", "CTARED", "VALOR"]
    sides = [side.select("*", F.lit(n).alias("_banco"), F.lit(1 - n).alias("_razao")) for side, n in ((bank, 1), (ledger, 0))]
    # Items of equal key and day are alike, so their numbers are enough, also for very common amounts.
    days = sides[0].unionByName(sides[1]).groupBy(*key, "DATA").agg(F.sum("_banco").alias("_banco"), F.sum("_razao").alias("_razao"))
    days = pin(days, "days")
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*key, "DATA"]])
    both = F.least("_banco", "_razao")
    open_ = days.where(usable).select(*key, "DATA", (F.col("_banco") - F.col("_razao")).alias("_open")).where("_open != 0")
    paired = open_.repartition(*key).sortWithinPartitions(*key, "DATA").mapInArrow(
        partial(pair_days, max_days=max_days),
        "CODEMP int, CTARED decimal(38,0), VALOR decimal(38,2), DATA_BANCO date, DATA_RAZAO date, _n long",
    )
    none = F.lit(None).cast("date")
    alone = F.when(F.col("VALOR").isNull(), "sem_valor")
    parts = [
        days.where(usable).select(*key, F.col("DATA").alias("DATA_BANCO"), F.col("DATA").alias("DATA_RAZAO"), both.alias("_n"), F.lit("conciliado").alias("STATUS")),
        paired.withColumn(
            "STATUS", F.when(F.col("DATA_RAZAO").isNull(), "so_banco").when(F.col("DATA_BANCO").isNull(), "so_razao").otherwise("outro_dia")
        ),
        days.where(~usable).select(*key, F.col("DATA").alias("DATA_BANCO"), none.alias("DATA_RAZAO"), F.col("_banco").alias("_n"), alone.otherwise("so_banco").alias("STATUS")),
        days.where(~usable).select(*key, none.alias("DATA_BANCO"), F.col("DATA").alias("DATA_RAZAO"), F.col("_razao").alias("_n"), alone.otherwise("so_razao").alias("STATUS")),
    ]
    found = reduce(lambda a, b: a.unionByName(b), parts).where("_n > 0")
    return found.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), "_n"))).drop("_i", "_n")


def pair_days(batches: Iterator[pa.RecordBatch], max_days: int) -> Iterator[pa.RecordBatch]:
    """Pair open items of equal key, each with the earliest free one of the other side within ``max_days``.

    Rows hold the key, a day and the number of open items, positive for the bank and
    negative for the ledger, in the order of keys and days. Items that find no partner
    come out with one date.
    """
    current, waiting = None, deque()  # [day, number] of one side only

    def row(key: tuple, day: date, other: date | None, number: int) -> tuple:
        """``day`` is on the side of the number's sign."""
        return (*key, *((day, other) if number > 0 else (other, day)), abs(number))

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    names = ["CODEMP", "CTARED", "VALOR", "DATA_BANCO", "DATA_RAZAO", "_n"]
    types = [pa.int32(), pa.decimal128(38, 0), pa.decimal128(38, 2), pa.date32(), pa.date32(), pa.int64()]
    for batch in batches:
        out = []
        for *key, day, number in zip(*[column.to_pylist() for column in batch.columns]):
            if key != current:
                out += [row(current, d, None, n) for d, n in waiting]
                current = key
                waiting.clear()
            while number and waiting and (waiting[0][1] > 0) != (number > 0):
                earlier, free = waiting[0]
                if (day - earlier).days > max_days:
                    out.append(row(key, earlier, None, free))
                    waiting.popleft()
                    continue
                pairs = min(abs(free), abs(number)) * (1 if free > 0 else -1)
                out.append(row(key, earlier, day, pairs))
                number += pairs
                waiting[0][1] -= pairs
                if not waiting[0][1]:
                    waiting.popleft()
            if number:
                waiting.append([day, number])
        yield table(out)
    yield table([row(current, d, None, n) for d, n in waiting])


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables stating what the bank reports return.

CURRENT_MOVEMENTS_CTE = """
cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM e600mcc)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY CODEMP, NUMCCO, DATMOV, SEQMOV ORDER BY DATGER DESC) = 1
)"""

BANK_ACCOUNT_DAILY_BALANCE_SQL = "WITH" + CURRENT_MOVEMENTS_CTE + """,
d AS (
  SELECT CODEMP, NUMCCO, CAST(DATMOV AS DATE) AS DATA,
    CAST(COALESCE(SUM(VLRMOV) FILTER (WHERE DEBCRE = 'C'), 0) AS DECIMAL(28,2)) AS CREDITOS,
    CAST(COALESCE(SUM(VLRMOV) FILTER (WHERE DEBCRE = 'D'), 0) AS DECIMAL(28,2)) AS DEBITOS
  FROM cur GROUP BY ALL
)
SELECT *, CAST(CREDITOS - DEBITOS AS DECIMAL(29,2)) AS SALDO_DIA,
  CAST(SUM(CREDITOS - DEBITOS) OVER (PARTITION BY CODEMP, NUMCCO ORDER BY DATA ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS SALDO
FROM d"""

MOVEMENT_CHANGE_HISTORY_SQL = """
WITH v AS (SELECT *, ROW_NUMBER() OVER w AS VERSAO, LEAD(DATGER) OVER w AS VALIDO_ATE, VLRMOV - LAG(VLRMOV) OVER w AS DIFERENCA
  FROM (SELECT DISTINCT * FROM e600mcc) WINDOW w AS (PARTITION BY CODEMP, NUMCCO, DATMOV, SEQMOV ORDER BY DATGER))
SELECT CODEMP, NUMCCO, DATMOV, SEQMOV, VERSAO, DATGER AS VALIDO_DE, VALIDO_ATE, VLRMOV, DIFERENCA FROM v"""
