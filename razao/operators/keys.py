"""Gap-free surrogate keys computed across the cluster.

A surrogate key here is the dense rank of a natural-key tuple among all
distinct tuples: ascending, column by column, NULLs last, keys 1..n without
gaps, and a tuple containing NULL gets a real key.

The literal form, ``dense_rank() over (order by ...)`` with no partition,
sorts every row in one task. Instead:

1. take the distinct tuples (partial aggregation, so a hot tuple is combined
   before the shuffle);
2. range-partition and sort them, and number each row within its partition
   (the low 33 bits of ``monotonically_increasing_id()``); write the tuples
   with partition number and position to a table in the shared checkpoint
   folder, so the sampled range bounds are used exactly once;
3. count tuples per partition of the written table and take the exclusive
   running sum (one small row per partition, a bound fixed by configuration);
4. key = partition offset + position within the partition + 1.

Several key spaces share one such pass (``key_maps``). A key map is attached
to rows with null-safe equality on every column, so NULL members keep their
key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.session import scratch_path

_ROW_MASK = (1 << 33) - 1
#: Tables of at most this many rows fit into every executor's memory.
SMALL_TABLE_ROWS = 2_000_000


def broadcast_small(df: DataFrame, rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """``df``, to be sent to every executor when joined if it has at most ``rows`` rows.

    Spark decides by an estimated size, and shuffles the other side of the join where that
    is above a threshold. That costs more than it saves if the other side is much larger.
    """
    return F.broadcast(df) if df.count() <= rows else df


def pin(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    This cuts the lineage and fixes the result: every later use reads the same
    rows, even if the plan that produced them holds sampled or nondeterministic
    steps, and a lost executor does not force a recomputation.
    """
    path = scratch_path(df.sparkSession, label)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_maps(
    specs: Mapping[str, tuple[DataFrame, Sequence[str]]], partitions: int | None = None
) -> dict[str, DataFrame]:
    """Several key maps computed in one sorted pass.

    ``specs`` maps a key name to (rows, tuple columns). The distinct tuples of
    every key space are stacked into one table (each space in its own columns,
    the others NULL), range-sorted by (space, columns...) and written once with
    partition number and position, in one folder per key space. A key is the
    count of the space's tuples in earlier range partitions plus the position
    after the space's first row in the partition.

    Each key map then reads only its own folder, so Spark sees its true size
    and can broadcast the small ones, and the offsets are applied as a literal
    lookup on the range partition (one entry per partition), not a join.
    """
    if not specs:
        return {}
    spark = next(iter(specs.values()))[0].sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(specs)
    # Key spaces drawn from the same DataFrame share one pass over it: each row
    # is fanned out to its spaces with one explode, then de-duplicated together.
    groups: dict[int, tuple[DataFrame, list[tuple[int, list[str]]]]] = {}
    for i, name in enumerate(names):
        df, cols = specs[name]
        groups.setdefault(id(df), (df, []))[1].append((i, list(cols)))
    spaces = []
    for df, members in groups.values():
        if len(members) == 1:
            i, cols = members[0]
            fanned = df.select(F.lit(i).alias("_space"), *[F.col(c).alias(f"_{i}_{c}") for c in cols])
        else:
            used = sorted({c for _, cols in members for c in cols})
            wide = df.select(F.explode(F.array(*[F.lit(i) for i, _ in members])).alias("_space"), *used)
            fanned = wide.select(
                "_space",
                *[F.when(F.col("_space") == i, F.col(c)).alias(f"_{i}_{c}") for i, cols in members for c in cols],
            )
        spaces.append(fanned.distinct())
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), spaces)
    order = [F.col("_space").asc()] + [
        F.col(f"_{i}_{c}").asc_nulls_last() for i, name in enumerate(names) for c in specs[name][1]
    ]
    numbered = pin(
        stacked.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_part"),
            (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK))).alias("_pos"),
        ),
        "keys",
        ["_space"],
    )
    # One row per key space and range partition: at most len(specs) * n rows,
    # a bound fixed by the configuration, so it is read on the driver once.
    stats = (
        numbered.groupBy("_space", "_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .orderBy("_space", "_part")
        .collect()
    )
    shift: dict[int, dict[int, int]] = {}
    running: dict[int, int] = {}
    for r in stats:
        done = running.get(r["_space"], 0)
        shift.setdefault(r["_space"], {})[r["_part"]] = done - r["_first"]
        running[r["_space"]] = done + r["_n"]
    out = {}
    for i, name in enumerate(names):
        cols = specs[name][1]
        table = shift.get(i, {})
        # An array is read by position; a map would be searched for every row.
        offsets = F.array(*[F.lit(table.get(p, 0)).cast("bigint") for p in range(max(table, default=0) + 1)])
        offset = offsets[F.col("_part")]
        out[name] = numbered.where(F.col("_space") == i).select(
            *[F.col(f"_{i}_{c}").alias(c) for c in cols],
            (F.col("_pos") + offset + 1).cast("bigint").alias(name),
        )
    return out


def key_map(df: DataFrame, cols: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Distinct tuples of ``cols`` in ``df`` with their dense key ``name`` (bigint)."""
    return key_maps({name: (df, list(cols))}, partitions)[name]


def attach_key(df: DataFrame, keys: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Add the key column(s) of ``keys`` to ``df`` by null-safe equality on ``cols``.

    ``keys`` must hold one row per tuple. With ``how='inner'`` every row of
    ``df`` must find its tuple, which holds when ``keys`` was built from ``df``.
    """
    cols = list(cols)
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols], *[c for c in keys.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in cols])
    return df.join(k, cond, how).drop(*[f"_k_{c}" for c in cols])


def dense_key(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """``df`` with a dense surrogate key over ``cols`` appended as ``name``."""
    return attach_key(df, key_map(df, cols, name), cols)


def extend_key_map(existing: DataFrame, tuples: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Persistent key map: keep every existing key, append new tuples after the maximum.

    New tuples (those of ``tuples`` absent from ``existing``, NULLs compared as
    equal) get keys max+1, max+2, ... in ascending order, NULLs last. Existing
    keys are never rewritten, so rerunning with no new tuples changes nothing.
    """
    cols = list(cols)
    fresh = _anti_null_safe(tuples.select(*cols).distinct(), existing.select(*cols), cols)
    # One scalar, the current maximum key, read on the driver.
    top = existing.agg(F.max(name)).first()[0] or 0
    appended = key_map(fresh, cols, "_rank").select(*cols, (F.lit(top) + F.col("_rank")).cast("bigint").alias(name))
    return existing.select(*cols, name).unionByName(appended)


def _anti_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).distinct()
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    return left.join(r, cond, "left_anti")


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL, keeping one copy of each key column.

    Spark plans null-safe equality as an ordinary hash or sort-merge join key,
    so this costs the same as a plain equi-join.
    """
    cols = list(cols)
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols])
    j = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        keys = [F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) for c in cols]
        rest = [c for c in j.columns if c not in cols and not c.startswith("_r_")]
        return j.select(*keys, *rest)
    return j.drop(*[f"_r_{c}" for c in cols])
