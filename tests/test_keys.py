"""Surrogate keys: dense 1..n, NULLs last, equal to a global dense rank at any partition count."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from razao.operators.keys import attach_key, extend_key_map, key_map, key_maps


def _tuples(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        a = rnd.choice([None, 1, 2, 3])
        b = rnd.choice([None] + list(range(40)))
        c = rnd.choice([None, "x", "y", "Ação", "acao", ""])
        rows.append((a, b, c))
    return spark.createDataFrame(rows, "a int, b bigint, c string")


def _global_rank(df, cols, name):
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    return df.select(*cols).distinct().withColumn(name, F.dense_rank().over(w).cast("bigint"))


@pytest.mark.parametrize("partitions", [1, 4, 64])
def test_key_map_equals_global_dense_rank(spark, partitions):
    df = _tuples(spark)
    cols = ["a", "b", "c"]
    got = key_map(df, cols, "k", partitions=partitions)
    want = _global_rank(df, cols, "k")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    ks = [r.k for r in got.select("k").collect()]
    assert sorted(ks) == list(range(1, len(ks) + 1))


def test_several_key_spaces_in_one_pass(spark):
    df = _tuples(spark)
    maps = key_maps({"K1": (df, ["a"]), "K2": (df, ["c", "b"]), "K3": (df.where("a = 99"), ["a"])}, partitions=5)
    for name, cols in (("K1", ["a"]), ("K2", ["c", "b"])):
        want = _global_rank(df, cols, name)
        assert maps[name].exceptAll(want).count() == 0 and want.exceptAll(maps[name]).count() == 0
    assert maps["K3"].count() == 0


def test_null_tuples_keep_their_key_when_attached(spark):
    df = _tuples(spark, n=500)
    cols = ["a", "b", "c"]
    keyed = attach_key(df, key_map(df, cols, "k"), cols)
    assert keyed.count() == 500
    assert keyed.where(F.col("k").isNull()).count() == 0


def test_extend_key_map_keeps_old_keys_and_appends(spark):
    first = spark.createDataFrame([(1,), (3,), (None,)], "a int")
    old = key_map(first, ["a"], "k")
    more = spark.createDataFrame([(2,), (3,), (None,), (0,)], "a int")
    new = extend_key_map(old, more, ["a"], "k")
    got = {r.a: r.k for r in new.collect()}
    assert got == {1: 1, 3: 2, None: 3, 0: 4, 2: 5}
    again = extend_key_map(new, more, ["a"], "k")
    assert {r.a: r.k for r in again.collect()} == got


def test_stored_key_map_keeps_keys_across_runs(spark):
    import tempfile

    from razao.plans.stable_keys import update_key_map

    root = tempfile.mkdtemp(prefix="run-")
    first = spark.createDataFrame([(2, "b"), (1, "a"), (1, "a"), (None, "z")], "x int, y string")
    run1 = {(r.x, r.y): r.k for r in update_key_map(spark, root, "m", first, ["x", "y"], "k").collect()}
    assert run1 == {(1, "a"): 1, (2, "b"): 2, (None, "z"): 3}
    more = spark.createDataFrame([(0, "q"), (2, "b"), (None, None)], "x int, y string")
    run2 = {(r.x, r.y): r.k for r in update_key_map(spark, root, "m", more, ["x", "y"], "k").collect()}
    assert run2 == {**run1, (0, "q"): 4, (None, None): 5}
    run3 = {(r.x, r.y): r.k for r in update_key_map(spark, root, "m", more, ["x", "y"], "k").collect()}
    assert run3 == run2
