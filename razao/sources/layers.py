"""Versioned layer tables (bronze/silver/gold) on plain Parquet.

Parquet has no transactions, so a table is published as a new version folder
and readers are switched by a manifest written after the data:

1. write every table of the run to ``<root>/<layer>/<name>/_v/<version>``
   (a new folder; a path being read is never overwritten);
2. check each written table: its read-back row count equals the count observed
   while writing, and its schema is the one that was written;
3. write one manifest ``<root>/<layer>/_manifests/<generation>/<version>`` naming
   every table of the run.

A table may be kept in one folder per part, such as a month. Its new version then
writes the changed parts only, and the manifest names the folders of all of them,
with the range of keys that each holds.

Manifests are never removed. So that a look-up need not read them all, they are kept in
generations: once one holds ``GENERATION`` manifests, the next begins with a summary of
what is still current. Readers take the last two, so a manifest that was under way
while the summary was written is seen as well.

A reader resolves a table through the newest manifest that names it, so it
sees either the previous version or the new one, never a partial or mixed
table; tables published in one call switch together.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor, wait
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class PublishError(RuntimeError):
    """A written version failed its completeness check; readers were not switched."""


def new_version() -> str:
    """A sortable, unique version id: nanoseconds since the epoch, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:10]}"


def _table_root(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def _manifest_root(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{layer}/_manifests"


#: Manifests after which a new generation begins.
GENERATION = 32


def write_version(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    version: str,
    partition_by: list[str] | None = None,
    observe: Mapping[str, Column] | None = None,
) -> tuple[str, dict]:
    """Write ``df`` as a new version folder and verify it.

    Returns the folder and the metrics observed while writing: ``rows`` and
    any extra aggregate in ``observe`` (computed in the same pass as the write).
    """
    path = f"{_table_root(root, layer, name)}/_v/{version}"
    obs = Observation(f"publish_{name}_{version}")
    metrics = [F.count(F.lit(1)).alias("rows")] + [c.alias(k) for k, c in (observe or {}).items()]
    writer = df.observe(obs, *metrics).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    observed = dict(obs.get)
    back = df.sparkSession.read.parquet(path)
    got = back.count()
    if got != observed["rows"]:
        raise PublishError(f"{layer}.{name} version {version}: wrote {observed['rows']} rows, read back {got}")
    folders = set(partition_by or [])  # their types are guessed from folder names
    stored, expected = ({f.name: f.name in folders or f.dataType for f in x.schema} for x in (back, df))
    if got and stored != expected:
        raise PublishError(f"{layer}.{name} version {version}: stored columns {stored} differ from {expected}")
    return path, observed


def stage_tables(
    tables: Mapping[str, DataFrame],
    root: str,
    layer: str,
    partition_by: Mapping[str, list[str]] | None = None,
    observe: Mapping[str, Mapping[str, Column]] | None = None,
    parallelism: int = 4,
) -> tuple[str, dict[str, str], dict[str, dict]]:
    """Write and verify a new version of each table; readers do not see it yet.

    Returns the version, each table's folder and each table's observed metrics.
    """
    if not tables:
        raise ValueError("nothing to publish")
    version = new_version()
    # The tables are written concurrently (their Spark jobs share the cluster),
    # so small tables do not wait behind a large one.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        futures = {
            name: pool.submit(
                write_version, df, root, layer, name, version, (partition_by or {}).get(name), (observe or {}).get(name)
            )
            for name, df in tables.items()
        }
        wait(list(futures.values()))
    paths, metrics = {}, {}
    for name, fut in futures.items():
        paths[name], metrics[name] = fut.result()
    return version, paths, metrics


_MANIFEST_SCHEMA = "version string, table string, path string, schema string, ranges map<string, array<double>>"


def _folder_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that match a pattern, in order; none if there is no such place."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    return sorted(s.getPath().getName() for s in path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path) or [])


def _manifest_rows(spark: SparkSession, root: str, layer: str, generations: list[str]) -> list[Row]:
    """The tables named by the last two generations, at most as many manifests as these hold."""
    if not generations:
        return []
    return spark.read.schema(_MANIFEST_SCHEMA).json([f"{_manifest_root(root, layer)}/{g}/*" for g in generations[-2:]]).collect()


def _still_current(rows: list[Row]) -> list[Row]:
    """The newest publication of each set of tables that were published together."""
    together: dict[str, set[str]] = {}
    for r in rows:
        together.setdefault(r["version"], set()).add(r["table"])
    newest = {frozenset(together[v]): v for v in sorted(together)}
    return list({(r["version"], r["table"]): r for r in rows if newest[frozenset(together[r["version"]])] == r["version"]}.values())


def commit_tables(
    spark: SparkSession,
    root: str,
    layer: str,
    version: str,
    paths: Mapping[str, str],
    schemas: Mapping[str, str],
    ranges: Mapping[str, dict] | None = None,
) -> str:
    """Switch readers to staged tables: one manifest names all of them.

    ``ranges`` may give, for each table, the least and greatest key of each of its folders.
    """
    base = _manifest_root(root, layer)
    generations = _folder_names(spark, f"{base}/*")
    if not generations or len(_folder_names(spark, f"{base}/{generations[-1]}/*")) > GENERATION:
        summary = _still_current(_manifest_rows(spark, root, layer, generations))
        generations.append(f"{len(generations):08d}")
        if summary:
            table = spark.createDataFrame(summary, _MANIFEST_SCHEMA).coalesce(1)
            table.write.mode("errorifexists").json(f"{base}/{generations[-1]}/summary-{new_version()}")
    rows = [(version, name, path, schemas[name], (ranges or {}).get(name)) for name, path in paths.items()]
    manifest = spark.createDataFrame(rows, _MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{base}/{generations[-1]}/{version}")
    return version


def publish_tables(
    tables: Mapping[str, DataFrame],
    root: str,
    layer: str,
    partition_by: Mapping[str, list[str]] | None = None,
) -> str:
    """Publish several tables as one version; readers switch only after all are checked."""
    spark = next(iter(tables.values())).sparkSession
    version, paths, _ = stage_tables(tables, root, layer, partition_by)
    return commit_tables(spark, root, layer, version, paths, {n: df.schema.json() for n, df in tables.items()})


def publish_table_stats(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    partition_by: list[str] | None = None,
    observe: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, dict]:
    """Publish one table; return it read back from the new version and the observed metrics."""
    spark = df.sparkSession
    version, paths, metrics = stage_tables(
        {name: df}, root, layer, {name: partition_by} if partition_by else None, {name: observe} if observe else None
    )
    commit_tables(spark, root, layer, version, paths, {name: df.schema.json()})
    return spark.read.schema(df.schema).parquet(paths[name]), metrics[name]


def publish_table(df: DataFrame, root: str, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish one table as a new version and return the published table read back."""
    return publish_table_stats(df, root, layer, name, partition_by)[0]


#: Folder name of the parts of a table that is kept in parts.
PART = "PARTE"


def publish_parts(
    df: DataFrame,
    part: Column,
    root: str,
    layer: str,
    name: str,
    kept: Mapping[str, list[float] | None] | None = None,
    observe: Mapping[str, Column] | None = None,
    key: str | None = None,
    copies_by: Sequence[str] = (),
) -> tuple[DataFrame, dict]:
    """Publish a table in one folder per value of ``part``, a text column.

    ``df`` holds the rows of the parts to write; the folders ``kept`` stay part of the
    table as they are. With ``key`` the range of that column is noted for each folder.
    With ``copies_by``, the row key, copies of a row are left out.
    Returns the table and the metrics of the write.
    """
    spark = df.sparkSession
    rows = df.withColumn(PART, part)
    # Copies meet where their part is put together, so leaving them out moves no row a second time.
    rows = rows.repartitionByRange(PART, *copies_by).distinct() if copies_by else rows.hint("rebalance", PART)
    version, paths, metrics = stage_tables({name: rows}, root, layer, {name: [PART]}, {name: observe or {}})
    folders = dict(kept or {})
    if metrics[name]["rows"]:
        written = spark.read.schema(rows.schema).parquet(paths[name])
        folders |= {f"{paths[name]}/{PART}={p}": r for p, r in sorted(part_ranges(written, F.col(PART), key).items())}
    listed = list(folders) or [paths[name]]
    commit_tables(spark, root, layer, version, {name: "\n".join(listed)}, {name: df.schema.json()}, {name: folders} if folders else None)
    return spark.read.schema(df.schema).parquet(*listed), metrics[name]


def part_ranges(df: DataFrame, part: Column, key: str | None) -> dict[str, list[float] | None]:
    """For each part the least and greatest ``key``, a number or a date in days; None without ``key`` or if one is NULL."""
    bounds = F.lit(None)
    if key:
        is_time = df.schema[key].dataType.typeName() in ("date", "timestamp", "timestamp_ntz")
        # Rounding to a double keeps the order, so a range never leaves out a key.
        number = (F.unix_date(F.col(key).cast("date")) if is_time else F.col(key)).cast("double")
        bounds = F.when(F.count(key) == F.count(F.lit(1)), F.array(F.min(number), F.max(number)))
    return {r[0]: r[1] for r in df.groupBy(part).agg(bounds).collect()}


def overlapping(folders: Mapping[str, list[float] | None], ranges: Iterable[list[float] | None]) -> list[str]:
    """Folders whose keys can lie in one of the ranges; an unknown range can hold any key."""
    ranges = list(ranges)
    return [f for f, r in folders.items() if any(r is None or w is None or (r[0] <= w[1] and w[0] <= r[1]) for w in ranges)]


def _current(spark: SparkSession, root: str, layer: str, name: str) -> Row | None:
    generations = _folder_names(spark, f"{_manifest_root(root, layer)}/*")
    rows = [r for r in _manifest_rows(spark, root, layer, generations) if r["table"] == name]
    return max(rows, key=lambda r: r["version"], default=None)


def current_folders(spark: SparkSession, root: str, layer: str, name: str) -> dict[str, list[float] | None]:
    """Folders of the newest published version of a table with their key ranges; none if it was never published."""
    cur = _current(spark, root, layer, name)
    return {f: (cur["ranges"] or {}).get(f) for f in cur["path"].split("\n")} if cur else {}


def current_paths(spark: SparkSession, root: str, layer: str, name: str) -> list[str]:
    """Folders of the newest published version of a table; none if it was never published."""
    return list(current_folders(spark, root, layer, name))


def read_published_together(spark: SparkSession, root: str, layer: str, names: list[str]) -> dict[str, DataFrame] | None:
    """The named tables as the newest publication that holds all of them left them; None if there is none."""
    versions: dict[str, dict[str, Row]] = {}
    for r in _manifest_rows(spark, root, layer, _folder_names(spark, f"{_manifest_root(root, layer)}/*")):
        versions.setdefault(r["version"], {})[r["table"]] = r
    whole = [v for v, tables in versions.items() if tables.keys() >= set(names)]
    return {name: _read(spark, versions[max(whole)][name]) for name in names} if whole else None


def _read(spark: SparkSession, row: Row) -> DataFrame:
    return spark.read.schema(T.StructType.fromJson(json.loads(row["schema"]))).parquet(*row["path"].split("\n"))


def read_layer_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Read the current version of a layer table, with the schema it was written with."""
    table = read_layer_table_if_any(spark, root, layer, name)
    if table is None:
        raise FileNotFoundError(f"{layer}.{name} has never been published under {root}")
    return table


def read_layer_table_if_any(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame | None:
    """The current version of a layer table, or None if it was never published."""
    cur = _current(spark, root, layer, name)
    return None if cur is None else _read(spark, cur)
