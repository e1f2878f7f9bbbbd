"""Landing: full copies, incremental runs, bookmarks, delete+insert and versioned publishing."""

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from razao.sources import layers, replication
from razao.sources.replication import TableSpec, delete_insert, land_table
from razao.sources.schemas import MOVEMENTS
from razao.sources.tables import read_table


def _root():
    return tempfile.mkdtemp(prefix="run-")


def _source(tables):
    return lambda name: tables[name]


def _movements(spark, rows):
    full = []
    for codemp, seq, datger, value in rows:
        r = {f.name: None for f in MOVEMENTS.fields}
        r.update(CODEMP=codemp, NUMCCO="001", DATMOV=dt.datetime(2024, 1, 1), SEQMOV=seq,
                 DATGER=datger, VLRMOV=Decimal(value), DEBCRE="C")
        full.append(tuple(r[f.name] for f in MOVEMENTS.fields))
    return spark.createDataFrame(full, MOVEMENTS)


def test_incremental_latest_version_is_independent_of_run_split(spark):
    def day(d):
        return dt.datetime(2024, 1, d)

    rows = [(1, 1, day(1), "10.00"), (1, 2, day(2), "20.00"), (1, 1, day(5), "11.00"), (1, 3, day(6), "30.00"),
            (1, 3, day(6), "30.00")]
    spec = replication.MOVEMENT_SPEC
    all_rows = _movements(spark, rows)
    root = _root()
    for cut in (day(3), day(10)):
        land_table(spark, _source({"e600mcc": all_rows.where(F.col("DATGER") < F.lit(cut))}), root, spec)
    split = layers.read_layer_table(spark, root, "bronze", "e600mcc")
    one = _root()
    land_table(spark, _source({"e600mcc": all_rows}), one, spec)
    land_table(spark, _source({"e600mcc": all_rows}), one, spec)
    whole = layers.read_layer_table(spark, one, "bronze", "e600mcc")
    got = sorted((r.SEQMOV, str(r.VLRMOV)) for r in split.collect())
    assert got == [(1, "11.00"), (2, "20.00"), (3, "30.00")]
    assert got == sorted((r.SEQMOV, str(r.VLRMOV)) for r in whole.collect())
    marks = replication.read_bookmarks(spark, root).collect()
    assert [(m.TABELA, m.MARCA) for m in marks] == [("e600mcc", day(6))]


def test_group_replacement_rereads_whole_entries(spark):
    schema = "CODEMP int, NUMLCT bigint, DATLCT timestamp_ntz, VLRRAT decimal(18,2)"
    def d(x):
        return dt.datetime(2024, 1, x)

    v1 = spark.createDataFrame([(1, 1, d(1), Decimal("1")), (1, 1, d(1), Decimal("1")), (1, 2, d(2), Decimal("2"))], schema)
    spec = TableSpec("rat", "incremental", "DATLCT", ("CODEMP", "NUMLCT"), "group")
    root = _root()
    land_table(spark, _source({"rat": v1}), root, spec)
    # Entry 2 is re-allocated: its old row goes, its new rows (one dated earlier) all land.
    v2 = spark.createDataFrame(
        [(1, 1, d(1), Decimal("1")), (1, 1, d(1), Decimal("1")), (1, 2, d(1), Decimal("5")), (1, 2, d(3), Decimal("6"))],
        schema,
    )
    got = land_table(spark, _source({"rat": v2}), root, spec)
    assert sorted((r.NUMLCT, str(r.VLRRAT)) for r in got.collect()) == [(1, "1.00"), (1, "1.00"), (2, "5.00"), (2, "6.00")]


def test_full_copy_replaces_target(spark):
    root = _root()
    spec = TableSpec("lot")
    a = spark.createDataFrame([(1, 1), (1, 1), (2, 2)], "CODEMP int, NUMLOT bigint")
    b = spark.createDataFrame([(3, 3)], "CODEMP int, NUMLOT bigint")
    land_table(spark, _source({"lot": a}), root, spec)
    assert land_table(spark, _source({"lot": a}), root, spec).count() == 3
    assert [tuple(r) for r in land_table(spark, _source({"lot": b}), root, spec).collect()] == [(3, 3)]


def test_delete_insert_keeps_every_batch_row(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(2, "c"), (2, "d"), (3, "e")], "k int, v string")
    got = sorted(tuple(r) for r in delete_insert(t, b, ["k"]).collect())
    assert got == [(1, "a"), (2, "c"), (2, "d"), (3, "e")]


def test_readers_see_the_previous_version_until_commit(spark):
    root = _root()
    first = spark.createDataFrame([(1,)], "x int")
    layers.publish_table(first, root, "gold", "t")
    version, paths, _ = layers.stage_tables({"t": spark.createDataFrame([(2,), (3,)], "x int")}, root, "gold")
    assert [r.x for r in layers.read_layer_table(spark, root, "gold", "t").collect()] == [1]
    layers.commit_tables(spark, root, "gold", version, paths, {"t": first.schema.json()})
    assert sorted(r.x for r in layers.read_layer_table(spark, root, "gold", "t").collect()) == [2, 3]


def test_lookup_reads_as_many_manifests_however_long_the_log(spark, monkeypatch):
    monkeypatch.setattr(layers, "GENERATION", 3)
    root, schema = _root(), spark.createDataFrame([], "x int").schema.json()
    layers.commit_tables(spark, root, "gold", "v000", {"a": "a0", "b": "b0"}, {"a": schema, "b": schema})
    read = []
    for i in range(1, 21):
        layers.commit_tables(spark, root, "gold", f"v{i:03d}", {"c": f"c{i}"}, {"c": schema})
        generations = layers._folder_names(spark, f"{root}/gold/_manifests/*")
        read.append(len(layers._manifest_rows(spark, root, "gold", generations)))
    assert max(read[-6:]) == max(read[-12:-6]) <= 14 and len(generations) > 4
    assert layers.current_paths(spark, root, "gold", "c") == ["c20"] and layers.current_paths(spark, root, "gold", "a") == ["a0"]
    layers.commit_tables(spark, root, "gold", "v100", {"a": "a1"}, {"a": schema})
    rows = layers._manifest_rows(spark, root, "gold", layers._folder_names(spark, f"{root}/gold/_manifests/*"))
    assert {(r["version"], r["table"]) for r in rows} >= {("v000", "a"), ("v000", "b"), ("v100", "a")}


def test_merge_reads_only_folders_that_can_hold_its_keys(spark):
    """The stored rows of other months are destroyed; merging into one month still works."""
    def movement(month, seq, day, value):
        r = {f.name: None for f in MOVEMENTS.fields}
        r.update(CODEMP=1, NUMCCO="1", DATMOV=dt.datetime(2024, month, 1), SEQMOV=seq, DATGER=dt.datetime(2024, 12, day), VLRMOV=Decimal(value))
        return tuple(r.values())

    root, spec = _root(), replication.MOVEMENT_SPEC
    first = spark.createDataFrame([movement(m, 1, 1, "1.00") for m in (1, 2, 3)], MOVEMENTS)
    replication.merge_batch(spark, first, first, root, spec)
    before = layers.current_folders(spark, root, "bronze", spec.name)
    for folder in before:
        if not folder.endswith("m2024-02"):
            for file in Path(folder.removeprefix("file:")).glob("*.parquet"):
                file.write_bytes(b"unreadable")
                file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    batch = spark.createDataFrame([movement(2, 1, 5, "2.00"), movement(2, 2, 5, "3.00"), movement(2, 1, 3, "9.00")], MOVEMENTS)
    replication.merge_batch(spark, batch, batch, root, spec)
    after = layers.current_folders(spark, root, "bronze", spec.name)
    assert {f for f in after if f in before} == {f for f in before if not f.endswith("m2024-02")}
    changed = spark.read.schema(MOVEMENTS).parquet(*[f for f in after if f not in before])
    assert sorted((r.SEQMOV, str(r.VLRMOV)) for r in changed.collect()) == [(1, "2.00"), (2, "3.00")]


def test_unchanged_files_are_not_read_and_late_rows_land(spark, sf0001):
    folder, root, spec = _root(), _root(), replication.SPECS_BY_NAME["e640lct"]
    rows = read_table(spark, sf0001, "e640lct").distinct()
    rows.where("NUMLCT % 50 <> 3").write.parquet(f"{folder}/e640lct.parquet")
    source = replication.parquet_source(spark, folder)
    first = land_table(spark, source, root, spec).count()

    class Unread(replication.ParquetSource):
        def __call__(self, name):
            return super().__call__(name).withColumn("CPLLCT", F.raise_error(F.lit("read again")).cast("string"))

    assert land_table(spark, Unread(spark, folder), root, spec).count() == first
    rows.where("NUMLCT % 50 = 3").write.mode("append").parquet(f"{folder}/e640lct.parquet")
    landed = land_table(spark, source, root, spec)
    assert landed.count() == rows.count() > first and landed.exceptAll(rows).isEmpty()


def test_months_become_few_date_ranges(spark):
    days = [dt.datetime(2023, 11, 30), dt.datetime(2023, 12, 31, 23), dt.datetime(2024, 1, 31), dt.datetime(2024, 3, 1), None]
    frame = spark.createDataFrame([(d,) for d in days], "D timestamp_ntz")
    condition = replication.in_months("D", ["m2023-12", "m2024-01", "m2024-03", "m-"])
    assert {r.D for r in frame.where(condition).collect()} == set(days[1:])
    assert frame.where(replication.in_months("D", [])).count() == 0


def test_first_load_moves_each_row_once(spark, sf0001, monkeypatch):
    plans, stage = {}, layers.stage_tables

    def noting_plans(tables, *args, **kwargs):
        plans.update({name: df._jdf.queryExecution().executedPlan().toString() for name, df in tables.items()})
        return stage(tables, *args, **kwargs)

    monkeypatch.setattr(layers, "stage_tables", noting_plans)
    for name in ("e640lct", "e640rat"):
        rows = read_table(spark, sf0001, name)
        twice = rows.unionByName(rows)
        landed = land_table(spark, _source({name: twice}), _root(), replication.SPECS_BY_NAME[name])
        expected = rows.distinct() if name == "e640lct" else twice  # allocations may repeat, entries may not
        assert plans[name].count("Exchange ") == 1
        assert landed.count() == expected.count() and landed.exceptAll(expected).isEmpty()
