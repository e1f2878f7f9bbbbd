"""Landing ERP tables into bronze: full copies and incremental loads with bookmarks.

A table spec names the table, its mode and, for incremental tables, the
replication column, the row key and how a batch replaces target rows:

* ``row``: rows whose key appears in the batch are replaced (delete+insert);
  rows sharing a key are copies, so the batch is taken as distinct rows;
* ``group``: the key names a group (an entry's allocations); every source row
  of each touched group is re-read and the group replaced as a whole, so no
  older row of the group survives and repeats stay as often as the source
  holds them;
* ``latest``: the key identifies a versioned row; per key the row with the
  greatest replication value wins, whatever order batches arrive in.

An incremental run reads the months of the replication column that differ from what the
last run saw, however old they are. It knows them without moving rows: an unchanged list
of files needs no reading at all, and otherwise each month's number of rows and sum of
hashes are compared with those noted then (a database computes its own summaries, see
``razao.sources.erp``). The months are plain date ranges, so Spark pushes them into the
Parquet or JDBC scan. Tables without row keys get their changed months replaced as a whole.

Every changed table is published as a new version (see ``razao.sources.layers``). Only stored
folders whose range of keys meets the batch's are read for the merge, and only the months
that hold a changed row are written; a run without changes writes no table. The bookmark,
the greatest replication value landed, and the summaries are stored only after that write
succeeded, so a run that stops half-way is simply repeated: replacing by key makes it idempotent.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor, wait
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.operators.keys import join_null_safe, pin
from razao.plans.bank import latest_versions
from razao.sources.layers import (
    PART,
    current_folders,
    overlapping,
    part_ranges,
    publish_parts,
    publish_table,
    publish_table_stats,
    read_layer_table,
    read_layer_table_if_any,
)
from razao.sources.schemas import ROW_KEYS
from razao.sources.tables import Bronze, read_table, table_path

STATE_LAYER = "state"
BOOKMARKS = "bookmarks"
BRONZE = "bronze"


@dataclass(frozen=True)
class TableSpec:
    """How one source table is landed."""

    name: str
    mode: str = "full"  # "full" or "incremental"
    replication_key: str | None = None
    row_keys: tuple[str, ...] = ()
    replace: str = "row"  # "row", "group" or "latest"
    stored_by: str | None = None  # date column of which each month is stored in a folder of its own
    range_key: str | None = None  # key column whose range is noted for each folder

    def __post_init__(self):
        if self.mode not in ("full", "incremental"):
            raise ValueError(f"{self.name}: unknown mode {self.mode!r}")
        if self.mode == "incremental" and not self.replication_key:
            raise ValueError(f"{self.name}: incremental needs a replication key")
        if self.mode == "incremental" and not self.row_keys and self.stored_by != self.replication_key:
            raise ValueError(f"{self.name}: without row keys it must be stored by its replication key")
        if self.replace not in ("row", "group", "latest"):
            raise ValueError(f"{self.name}: unknown replace strategy {self.replace!r}")


# The ERP tables the ledger uses, plus the bank movements, with their landing modes.
LEDGER_SPECS: tuple[TableSpec, ...] = (
    TableSpec("e640lct", "incremental", "DATLCT", ROW_KEYS["e640lct"], "row", "DATLCT", "NUMLCT"),
    TableSpec("e640rat", "incremental", "DATLCT", ROW_KEYS["e640rat"], "group", "DATLCT", "NUMLCT"),
    TableSpec("e640lot", "full"),
    TableSpec("e046hpd", "full"),
    TableSpec("e044ccu", "incremental", "DATALT", ROW_KEYS["e044ccu"], "row"),
    TableSpec("e045pla", "incremental", "DATALT", ROW_KEYS["e045pla"], "row"),
    TableSpec("e070fil", "full"),
    TableSpec("e070emp", "full"),
)
MOVEMENT_SPEC = TableSpec("e600mcc", "incremental", "DATGER", ROW_KEYS["e600mcc"], "latest", "DATMOV", "DATMOV")
CATALOG_SPECS: tuple[TableSpec, ...] = LEDGER_SPECS + (MOVEMENT_SPEC,)

SPECS_BY_NAME = {s.name: s for s in CATALOG_SPECS}


# ------------------------------------------------------------------ bookmarks


def read_bookmarks(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed incremental table: TABELA, COLUNA (its replication column) and MARCA."""
    state = read_layer_table_if_any(spark, root, STATE_LAYER, BOOKMARKS)
    state = spark.createDataFrame([], STATE_SCHEMA) if state is None else state
    return state.where("COLUNA is not null and MARCA is not null").select("TABELA", "COLUNA", "MARCA")


# ARQUIVOS and MESES tell what the source held: its list of files and each month's rows.
STATE_SCHEMA = "TABELA string, COLUNA string, MARCA timestamp_ntz, ARQUIVOS string, MESES map<string, string>"


def _states(spark: SparkSession, root: str) -> dict[str, dict]:
    """What is noted of each landed table; as many rows as there are tables."""
    state = read_layer_table_if_any(spark, root, STATE_LAYER, BOOKMARKS)
    return {} if state is None else {r["TABELA"]: r.asDict() for r in state.collect()}


_STATE_LOCK = threading.Lock()


def _note(spark: SparkSession, root: str, table: str, column: str | None, mark, files: str | None, months: dict, anew: bool) -> None:
    """Note what was landed of a table. The mark decreases only if set ``anew``.

    The state is read, changed and published as a new version under a lock,
    so tables landing concurrently in this application never lose each
    other's marks.
    """
    with _STATE_LOCK:
        states = _states(spark, root)
        old = states.get(table)
        if old and not anew:
            mark = max((m for m in (old["MARCA"], mark) if m is not None), default=None)
            months = (old["MESES"] or {}) | months
        states[table] = {"TABELA": table, "COLUNA": column, "MARCA": mark, "ARQUIVOS": files, "MESES": months}
        if states[table] != old:
            rows = [tuple(r.values()) for _, r in sorted(states.items())]
            publish_table(spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1), root, STATE_LAYER, BOOKMARKS)


# ------------------------------------------------------------------ finding changes


def month_of(column: str) -> Column:
    """The month of a date as text, such as m2024-10; m- without a date."""
    return F.concat(F.lit("m"), F.coalesce(F.substring(F.col(column).cast("string"), 1, 7), F.lit("-")))


def _content(rows: DataFrame) -> list[Column]:
    """Aggregates that differ if the rows do: their number and the sums of two hashes."""
    columns = sorted(rows.columns)
    # Hashes pass over NULLs, so which columns are NULL is hashed as well.
    values = [*columns, F.array(*[F.col(c).isNull() for c in columns])]
    return [F.count(F.lit(1)), *[F.sum(h(*values).cast("decimal(28,0)")) for h in (F.xxhash64, F.hash)]]


def month_summaries(rows: DataFrame, column: str) -> dict[str, str]:
    """For each month of a date column a summary of its rows, which only partial sums are shuffled for."""
    summary = F.concat_ws(" ", *[c.cast("string") for c in _content(rows)])
    return {r[0]: r[1] for r in rows.groupBy(month_of(column)).agg(summary).collect()}


def in_months(column: str, months: Iterable[str]) -> Column:
    """Rows of these months, as few plain date ranges that a source can apply itself."""
    months, found = set(months), F.lit(False)
    if "m-" in months:
        found = F.col(column).isNull()

    def next_month(month: str) -> str:
        year, number = int(month[1:5]), int(month[6:8])
        return f"m{year + number // 12:04d}-{number % 12 + 1:02d}"

    follows = {next_month(m) for m in months - {"m-"}}
    for start in sorted(months - follows - {"m-"}):
        end = next_month(start)
        while end in months:
            end = next_month(end)
        low, high = (F.lit(f"{m[1:]}-01").cast("timestamp_ntz") for m in (start, end))
        found |= (F.col(column) >= low) & (F.col(column) < high)
    return found


# ------------------------------------------------------------------ replacing rows


def delete_insert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key occurs nowhere in the batch, plus every batch row as is."""
    keys = list(keys)
    batch_keys = batch.select(*keys).distinct()
    kept = join_null_safe(target, batch_keys, keys, "left_anti")
    return kept.unionByName(batch)


def _as_landed(target: DataFrame | None, batch: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows that bronze must hold for the keys of the batch."""
    keys = list(spec.row_keys)
    if not keys:
        return batch
    batch_keys = batch.select(*keys).distinct()
    if spec.replace == "group":
        # A batch of the whole source holds every group already.
        return batch if batch is source else join_null_safe(source, batch_keys, keys, "left_semi")
    if spec.replace == "latest":
        stored = batch if target is None else batch.unionByName(join_null_safe(target, batch_keys, keys, "left_semi"))
        return latest_versions(stored, keys, spec.replication_key)
    return batch.distinct()


def _changed_keys(fresh: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose rows differ, by the number of rows and the sum of two hashes of each."""

    def summed(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.struct(*_content(rows)).alias(name))

    both = join_null_safe(summed(fresh, "_fresh"), summed(target, "_stored"), keys, "left")
    return both.where(~F.col("_fresh").eqNullSafe(F.col("_stored"))).select(*keys)


def merge_batch(
    spark: SparkSession, batch: DataFrame, source: DataFrame, root: str, spec: TableSpec, anew: bool = False
) -> tuple[DataFrame, object]:
    """Bring bronze up to date with a batch; return the table and the greatest replication value written.

    Only the parts of the table whose keys the batch can hold are read, only those with a
    changed row are written, and nothing is written if there is none. With ``anew`` the
    batch is the whole table. Without row keys it holds all rows of its months.
    """
    keys, observe = list(spec.row_keys), {"mark": F.max(spec.replication_key)}
    part = month_of(spec.stored_by) if spec.stored_by else F.lit("all")
    folders = {} if anew else current_folders(spark, root, BRONZE, spec.name)
    copies_by: list[str] = []
    if not folders:
        rows, kept = _as_landed(None, batch, source, spec), {}
        if batch.isEmpty():
            landed, metrics = publish_table_stats(rows, root, BRONZE, spec.name, observe=observe)
            return landed, metrics["mark"]
        if keys and spec.replace == "row":
            rows, copies_by = batch, keys  # copies are left out as the months are put together
    else:
        # Written once, since the source may change between two readings.
        batch = pin(batch, "batch")
        ranges = part_ranges(batch, part, spec.range_key)
        if keys:
            near = overlapping(folders, ranges.values())
            target = spark.read.schema(source.schema).parquet(*near) if near else spark.createDataFrame([], source.schema)
            fresh = _as_landed(target, batch, source, spec)
            fresh = pin(join_null_safe(fresh, _changed_keys(fresh, target, keys), keys, "left_semi"), "changed")
            replaced = join_null_safe(target, fresh.select(*keys).distinct(), keys, "left_semi")
            # As many values as there are months at most.
            touched = {r[0] for r in fresh.select(part).union(replaced.select(part)).distinct().collect()}
        else:
            fresh, touched = batch, set(ranges)
        if not touched:
            return spark.read.schema(source.schema).parquet(*folders), None

        def stays(folder: str) -> bool:
            name, _, value = folder.rsplit("/", 1)[1].partition("=")
            return name == PART and value not in touched

        kept = {f: r for f, r in folders.items() if stays(f)}
        reread, rows = [f for f in folders if f not in kept], fresh
        if keys and reread:
            rows = delete_insert(spark.read.schema(source.schema).parquet(*reread), fresh, keys)
    landed, metrics = publish_parts(rows, part, root, BRONZE, spec.name, kept, observe, spec.range_key, copies_by)
    return landed, metrics["mark"]


# ------------------------------------------------------------------ landing


def land_table(
    spark: SparkSession,
    source: Callable[[str], DataFrame],
    root: str,
    spec: TableSpec,
) -> DataFrame:
    """Land one table into ``root``'s bronze layer and return the published table.

    ``source(name)`` returns the source table as a DataFrame with its pinned
    schema (Parquet files, a JDBC table, ...).
    """
    return land_table_stats(spark, source, root, spec)[0]


def land_table_stats(
    spark: SparkSession,
    source: Callable[[str], DataFrame],
    root: str,
    spec: TableSpec,
    reload: bool = False,
) -> tuple[DataFrame, int]:
    """``land_table`` plus the number of rows in the landed table.

    With ``reload`` an incremental table is landed as if for the first time: rows
    deleted at the source disappear, and the bookmark is set anew, even if lower.
    """
    src = source(spec.name)
    known = {} if reload else _states(spark, root).get(spec.name, {})
    files = source.files(spec.name) if hasattr(source, "files") else None
    landed = None if reload else read_layer_table_if_any(spark, root, BRONZE, spec.name)
    if landed is not None and files and files == known.get("ARQUIVOS"):
        return landed, landed.count()
    if spec.mode == "full":
        landed, metrics = publish_table_stats(src, root, BRONZE, spec.name)
        if files:
            _note(spark, root, spec.name, None, None, files, {}, anew=True)
        return landed, metrics["rows"]

    # Summaries come before the rows: what changes in between is found by the next run.
    column = spec.replication_key
    months = source.months(spec) if hasattr(source, "months") else month_summaries(src, column)
    anew = landed is None or known.get("MARCA") is None
    changed = {m for m, summary in months.items() if (known.get("MESES") or {}).get(m) != summary}
    mark = None
    if anew or changed:
        landed, mark = merge_batch(spark, src if anew else src.where(in_months(column, changed)), src, root, spec, anew)
    _note(spark, root, spec.name, column, mark, files, months, anew=reload)
    return landed, landed.count()


def reload_tables(
    spark: SparkSession, source: Callable[[str], DataFrame], root: str, specs: Sequence[TableSpec] = CATALOG_SPECS
) -> DataFrame:
    """Land every incremental table in full and report TABELA, ANTES, DEPOIS and REMOVIDAS rows."""
    report = []
    for spec in specs:
        if spec.mode == "incremental":
            before = read_layer_table_if_any(spark, root, BRONZE, spec.name)
            n = before.count() if before is not None else 0
            _, after = land_table_stats(spark, source, root, spec, reload=True)
            report.append((spec.name, n, after, n - after))
    return spark.createDataFrame(report, "TABELA string, ANTES bigint, DEPOIS bigint, REMOVIDAS bigint")


class ParquetSource:
    """The extracts of one folder as a source, by table name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def files(self, name: str) -> str:
        """A summary of the table's files, by path, size and time; their content is not read."""
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(self.folder, name))
        hashes = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
        return listed.agg(F.concat_ws(" ", F.count("path").cast("string"), hashes.cast("string"))).first()[0]


def parquet_source(spark: SparkSession, folder: str) -> ParquetSource:
    return ParquetSource(spark, folder)


def catalog_ingest(
    spark: SparkSession,
    source: Callable[[str], DataFrame],
    root: str,
    specs: Sequence[TableSpec] = CATALOG_SPECS,
    parallelism: int = 4,
) -> DataFrame:
    """Land every spec and report TABELA, MODO and LINHAS (landed rows).

    Up to ``parallelism`` tables land at once (their Spark jobs share the
    cluster), so small master tables do not queue behind the large ledger
    tables. A failing table fails the run once the others have finished;
    tables landed before it keep their new versions and bookmarks, so a
    restart resumes from them.
    """
    specs = list(specs)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(land_table_stats, spark, source, root, spec) for spec in specs]
        wait(futures)
    report = []
    for spec, fut in zip(specs, futures):
        _, rows = fut.result()
        report.append((spec.name, spec.mode, rows))
    return spark.createDataFrame(report, "TABELA string, MODO string, LINHAS bigint")


def landed_bronze(spark: SparkSession, root: str):
    """A ``Bronze`` view over the landed tables, each resolved once to its current version.

    Resolving once pins the view to the versions current when each table is
    first read, so every build step of one run sees the same landed data.
    """
    resolved: dict[str, DataFrame] = {}

    def resolve(name: str) -> DataFrame:
        if name not in resolved:
            resolved[name] = read_layer_table(spark, root, BRONZE, name)
        return resolved[name]

    return Bronze(spark, resolver=resolve)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the source tables stating what landing leaves in bronze.

REPLICATE_FULL_SQL = "SELECT * FROM e640lot"
REPLICATE_INCREMENTAL_ENTRIES_SQL = "SELECT DISTINCT * FROM e640lct"
REPLICATE_INCREMENTAL_ALLOCATIONS_SQL = "SELECT * FROM e640rat"
REPLICATE_INCREMENTAL_COST_CENTERS_SQL = "SELECT DISTINCT * FROM e044ccu"
REPLICATE_INCREMENTAL_ACCOUNTS_SQL = "SELECT DISTINCT * FROM e045pla"
REPLICATE_INCREMENTAL_MOVEMENTS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM e600mcc)
QUALIFY ROW_NUMBER() OVER (PARTITION BY CODEMP, NUMCCO, DATMOV, SEQMOV ORDER BY DATGER DESC) = 1"""

REPLICATION_BOOKMARK_SQL = """
SELECT 'e640lct' AS TABELA, 'DATLCT' AS COLUNA, MAX(DATLCT) AS MARCA FROM e640lct
UNION ALL SELECT 'e640rat', 'DATLCT', MAX(DATLCT) FROM e640rat
UNION ALL SELECT 'e044ccu', 'DATALT', MAX(DATALT) FROM e044ccu
UNION ALL SELECT 'e045pla', 'DATALT', MAX(DATALT) FROM e045pla
UNION ALL SELECT 'e600mcc', 'DATGER', MAX(DATGER) FROM e600mcc"""

CATALOG_INGEST_SQL = """
SELECT 'e640lct' AS TABELA, 'incremental' AS MODO, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM e640lct)) AS LINHAS
UNION ALL SELECT 'e640rat', 'incremental', (SELECT COUNT(*) FROM e640rat)
UNION ALL SELECT 'e640lot', 'full', (SELECT COUNT(*) FROM e640lot)
UNION ALL SELECT 'e046hpd', 'full', (SELECT COUNT(*) FROM e046hpd)
UNION ALL SELECT 'e044ccu', 'incremental', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM e044ccu))
UNION ALL SELECT 'e045pla', 'incremental', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM e045pla))
UNION ALL SELECT 'e070fil', 'full', (SELECT COUNT(*) FROM e070fil)
UNION ALL SELECT 'e070emp', 'full', (SELECT COUNT(*) FROM e070emp)
UNION ALL SELECT 'e600mcc', 'incremental', (SELECT COUNT(*) FROM (""" + REPLICATE_INCREMENTAL_MOVEMENTS_SQL + "))"
