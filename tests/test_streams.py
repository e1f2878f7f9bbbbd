"""Streams over files arriving in a landing folder, stopped and restarted part-way."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from razao.plans.bank import current_movements
from razao.sources import layers
from razao.sources.tables import read_table
from razao.streaming import landing


def _drop_files(df, folder, parts, start):
    """Write ``df`` as ``parts`` files named in arrival order into ``folder``."""
    n = df.count()
    numbered = df.withColumn("_rn", F.row_number().over(Window.orderBy("_order")))
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        chunk = numbered.where((F.col("_rn") > lo) & (F.col("_rn") <= hi)).drop("_rn", "_order")
        tmp = tempfile.mkdtemp(prefix="run-")
        chunk.coalesce(1).write.mode("overwrite").parquet(tmp + "/x")
        part = [f for f in os.listdir(tmp + "/x") if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, "x", part), os.path.join(folder, f"batch-{start + i:03d}.parquet"))


def test_movement_upsert_survives_a_restart(spark, sf0001):
    movements = read_table(spark, sf0001, "e600mcc").withColumn("_order", F.col("DATGER"))
    landing_dir, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    ckpt = os.path.join(root, "ckpt")
    first = movements.where(F.col("DATGER") < F.lit("2023-01-01").cast("timestamp_ntz"))
    rest = movements.where(F.col("DATGER") >= F.lit("2023-01-01").cast("timestamp_ntz"))
    _drop_files(first, landing_dir, 3, 0)
    q = landing.movement_upsert(spark, landing_dir, root, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    _drop_files(rest, landing_dir, 3, 3)
    q = landing.movement_upsert(spark, landing_dir, root, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = layers.read_layer_table(spark, root, "bronze", "e600mcc")
    want = current_movements(read_table(spark, sf0001, "e600mcc"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_entry_dedup_emits_each_entry_once_across_restarts(spark, sf0001):
    entries = read_table(spark, sf0001, "e640lct")
    landing_dir, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    ckpt, sink = os.path.join(root, "ckpt"), os.path.join(root, "sink")
    # The same extract arrives twice: every entry is repeated across files.
    _drop_files(entries.withColumn("_order", F.col("NUMLCT")), landing_dir, 2, 0)
    landing.entry_dedup(spark, landing_dir, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    _drop_files(entries.withColumn("_order", F.col("NUMLCT")), landing_dir, 2, 2)
    landing.entry_dedup(spark, landing_dir, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    got = landing.read_sink(spark, sink)
    assert got.count() == entries.distinct().count()
    assert got.exceptAll(entries.distinct()).count() == 0


def test_allocation_totals_count_late_rows_once(spark, sf0001):
    allocations = read_table(spark, sf0001, "e640rat")
    landing_dir, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    ckpt = os.path.join(root, "ckpt")
    # Newest rows first, oldest last: the old months arrive late.
    _drop_files(allocations.withColumn("_order", -F.unix_micros(F.col("DATLCT").cast("timestamp"))), landing_dir, 2, 0)
    landing.allocation_totals(spark, landing_dir, root, ckpt, max_files_per_trigger=1).awaitTermination()
    landing.allocation_totals(spark, landing_dir, root, ckpt, max_files_per_trigger=1).awaitTermination()
    got = layers.read_layer_table(spark, root, landing.RESULTS, "allocation_totals")
    want = landing.allocation_totals_stream(allocations)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
