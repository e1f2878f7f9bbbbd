"""Runnable jobs: each takes a session and the folder of landed ERP tables.

Every job reads the landed tables (``<folder>/<table>.parquet``) and returns a
DataFrame; jobs that publish or land tables write under the session's shared
checkpoint folder. The DataFrame-level logic lives in ``razao.plans``; these
functions only wire inputs to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.functions.text import repair_mojibake
from razao.operators.keys import pin
from razao.plans import analytics, approx, audit, bank, bookkeeping, checks, cost_centers, journal, ledger, profile, quality, refresh, star
from razao.plans.warehouse import build_silver, build_star
from razao.session import scratch_path
from razao.sources import jdbc, layers, replication
from razao.sources.erp import DERBY, DatabaseSource, Dialect
from razao.sources.replication import parquet_source
from razao.sources.schemas import SCHEMAS
from razao.sources.tables import Bronze, stream_path, table_path
from razao.streaming import landing

# ---------------------------------------------------------------- silver


def entries_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Typed journal entries with batch and memo text."""
    b = Bronze(spark, folder)
    return ledger.entries_enriched(b.entries, b.batches, b.memos)


def allocations_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Signed allocations with cost-center and account attributes."""
    b = Bronze(spark, folder)
    return ledger.allocations_enriched(b.allocations, b.cost_centers, b.accounts)


def silver_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The wide general ledger, written once and read back."""
    return build_silver(Bronze(spark, folder)).silver


# ---------------------------------------------------------------- surrogate keys


def sk_entry(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.entry_key_map(Bronze(spark, folder).entries)


def sk_branch(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.branch_key_map(Bronze(spark, folder).entries)


def sk_batch(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return ledger.batch_key_map(b.entries, b.batches)


def sk_cost_center(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return ledger.cost_center_key_map(ledger.allocation_tuples(b.entries, b.allocations))


def sk_account(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return ledger.account_key_map(ledger.allocation_tuples(b.entries, b.allocations))


def sk_allocation(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return ledger.allocation_key_map(ledger.allocation_tuples(b.entries, b.allocations))


# ---------------------------------------------------------------- gold


def _star(spark: SparkSession, folder: str):
    b = Bronze(spark, folder)
    return build_star(build_silver(b), b)


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry lies in silver, so the posting-date range comes straight from the entries."""
    return star.dim_calendar(Bronze(spark, folder).entries)


def dim_cost_center(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dims["dim_centro_custo"]


def dim_account(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dims["dim_conta"]


def dim_branch(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dims["dim_filial"]


def dim_entry(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dims["dim_lancamentos"]


def dim_batch(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dims["dim_lote"]


def dim_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dims["dim_rateio"]


def fact_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact


def _fact_and_keys(spark: SparkSession, folder: str, root: str | None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The fact and its key maps: as published under ``root``, or built from the landed tables without one.

    If nothing has been published there yet, a refresh runs first.
    """
    if root is None:
        s = _star(spark, folder)
        return s.fact, vars(s.silver.keys)
    gold = _published(spark, folder, root)
    return gold[refresh.FACT_TABLE], {key: gold[table] for key, table in refresh.KEY_TABLES.items()}


def _published(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    gold = refresh.published_star(spark, root)
    if gold is None:
        warehouse_refresh(spark, folder, root)
        gold = refresh.published_star(spark, root)
    return gold


def star_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Net allocated amount by month and cost center."""
    fact, keys = _fact_and_keys(spark, folder, root)
    return star.star_report(fact, keys["cost_center"])


# ---------------------------------------------------------------- checks


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(_star(spark, folder).dims)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_primary_key(_star(spark, folder).dims)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    # Each column's check would otherwise remove the repeated rows of the ledger anew.
    return checks.check_foreign_key(pin(s.fact, "fact"), s.dims)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(star.dim_calendar(Bronze(spark, folder).entries))


def star_integrity_report(spark: SparkSession, folder: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """All key checks of the star, which is published; in strict mode any violation is an error and nothing is."""
    report, _ = refresh.publish_star(spark, _star(spark, folder), root or _landing_root(spark), strict)
    return spark.createDataFrame(report, "TABELA string, VERIFICACAO string, VIOLACOES bigint")


# ---------------------------------------------------------------- landing and publishing


def _landing_root(spark: SparkSession) -> str:
    return scratch_path(spark, "warehouse")


def warehouse_refresh(
    spark: SparkSession, folder: str, root: str | None = None, strict: bool = False, connection: dict[str, str] | None = None
) -> DataFrame:
    """Nightly run into ``root`` (a fresh folder under the shared folder by default).

    ``folder`` holds the extracts, or is the URL (``jdbc:...``) of the ERP's database, which
    ``connection`` has the settings for, such as user and password.
    """
    if folder.startswith("jdbc:"):
        dialect = DERBY if folder.startswith("jdbc:derby:") else Dialect()
        source = DatabaseSource(spark, folder, connection, dialect=dialect)
    else:
        source = parquet_source(spark, folder)
    return refresh.warehouse_refresh(spark, source, root or _landing_root(spark), strict)


def catalog_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the nine ERP tables of the catalog, each in its own mode."""
    return replication.catalog_ingest(spark, parquet_source(spark, folder), root or _landing_root(spark))


def replicate_full(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Full copy of the batch table; the published copy read back."""
    return replication.land_table(spark, parquet_source(spark, folder), root or _landing_root(spark), replication.SPECS_BY_NAME["e640lot"])


def _incremental(spark: SparkSession, folder: str, name: str, root: str | None) -> DataFrame:
    """A first (full) run and a second incremental run over the same source; the landed table."""
    root = root or _landing_root(spark)
    source = parquet_source(spark, folder)
    spec = replication.SPECS_BY_NAME[name]
    replication.land_table(spark, source, root, spec)
    return replication.land_table(spark, source, root, spec)


def replicate_incremental_entries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _incremental(spark, folder, "e640lct", root)


def replicate_incremental_allocations(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _incremental(spark, folder, "e640rat", root)


def replicate_incremental_movements(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _incremental(spark, folder, "e600mcc", root)


def replicate_incremental_cost_centers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _incremental(spark, folder, "e044ccu", root)


def replicate_incremental_accounts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return _incremental(spark, folder, "e045pla", root)


def replication_bookmark(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bookmarks after landing every incremental table."""
    root = root or _landing_root(spark)
    specs = [s for s in replication.CATALOG_SPECS if s.mode == "incremental"]
    replication.catalog_ingest(spark, parquet_source(spark, folder), root, specs)
    return replication.read_bookmarks(spark, root)


def materialize_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the fact as a new gold version and read it back."""
    return layers.publish_table(_star(spark, folder).fact, root or _landing_root(spark), "gold", "fato_lancamentos")


def partitioned_fact_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The fact written partitioned by posting year and month, read back."""
    # A task holds neighbouring dates; otherwise every task would write a file for every month.
    fact = star.fact_ledger(silver_ledger(spark, folder), ["DATLCT", "SK_LCT"])
    out = fact.withColumn("ANO", F.year("DATLCT")).withColumn("MES", F.month("DATLCT"))
    return layers.publish_table(out, root or _landing_root(spark), "export", "fato_lancamentos", ["ANO", "MES"])


def digital_journal_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each company's yearly journal as one text file for digital bookkeeping; the lines written.

    The files go to a new folder for each run, under ``root``.
    """
    b = Bronze(spark, folder)
    lines = pin(bookkeeping.journal_lines(b.entries, b.allocations), "journal-lines")
    bookkeeping.write_journals(lines, f"{root.rstrip('/')}/{uuid.uuid4().hex}" if root else scratch_path(spark, "journals"))
    return lines


def jdbc_sink(spark: SparkSession, folder: str, url: str | None = None, table: str = "FATO_LANCAMENTOS") -> DataFrame:
    """Write the fact to a database table in batches and read it back.

    Without ``url`` the database is an embedded in-memory one inside this
    application's JVM.
    """
    url = url or jdbc.in_process_database(f"razao_{uuid.uuid4().hex[:8]}")
    jdbc.jdbc_sink(_star(spark, folder).fact, url, table)
    return jdbc.jdbc_scan(spark, url, table, "SK_LCT", 4, schema=_star_fact_schema())


def publish_gold_database(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    schema: str = "APP",
    rename: str = "RENAME TABLE {old} TO {new}",
) -> DataFrame:
    """Replace the star in a database, all eight tables together; rows and columns of each table there.

    Without ``url`` the database is an embedded in-memory one inside this application's
    JVM, which the defaults of ``schema`` and ``rename`` suit.
    """
    url = url or jdbc.in_process_database(f"gold_{uuid.uuid4().hex[:8]}")
    jdbc.replace_tables(_star(spark, folder).tables, url, schema, rename=rename)
    report = []
    for name in [*star.DIMENSION_KEYS, refresh.FACT_TABLE]:
        stored = spark.read.jdbc(url, name)
        report.append((name, stored.count(), len(stored.columns)))
    return spark.createDataFrame(report, "TABELA string, LINHAS bigint, COLUNAS int")


def _star_fact_schema():
    from pyspark.sql import types as T

    dec = T.DecimalType
    return T.StructType(
        [T.StructField(c, T.LongType()) for c in ["SK_LCT", "SK_CCU", "SK_CTA", "SK_RAT", "SK_FIL", "SK_LOT"]]
        + [
            T.StructField("DATLCT", T.DateType()),
            T.StructField("CODHPD", T.IntegerType()),
            T.StructField("PERRAT", dec(7, 4)),
            T.StructField("VLRRAT", dec(18, 2)),
        ]
    )


# ---------------------------------------------------------------- data quality


def transcode_text(spark: SparkSession, folder: str) -> DataFrame:
    """Entry texts with Windows-1252 mojibake repaired."""
    e = Bronze(spark, folder).entries
    return e.select("CODEMP", "NUMLCT", repair_mojibake("CPLLCT").alias("CPLLCT"), repair_mojibake("OBSCPL").alias("OBSCPL"))


def bronze_validation(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rule counts over the landed extracts.

    Into a new folder for each run, under ``root``, go the rows that fail a cast rule
    (``quarantine``) and all others unchanged (``e640rat.parquet``, ``e045pla.parquet``).
    """
    b = Bronze(spark, folder)
    out = f"{root.rstrip('/')}/{uuid.uuid4().hex}" if root else scratch_path(spark, "validated")
    quality.quarantine_rows(b.allocations, b.accounts).write.parquet(f"{out}/quarantine")
    quality.passing_allocations(b.allocations).write.parquet(f"{out}/e640rat.parquet")
    quality.passing_accounts(b.accounts).write.parquet(f"{out}/e045pla.parquet")
    return quality.bronze_validation_counts(b.entries, b.allocations, b.cost_centers, b.accounts)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, distinct values and range of every column of the landed tables."""
    return profile.column_profile(_every_table(spark, folder))


def column_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the landed tables share values, and how many."""
    return profile.column_relationships(_every_table(spark, folder))


def _every_table(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(table_path(folder, name)) for name in [*SCHEMAS, "rateio_integrado"]}


def orphan_allocations(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return quality.orphan_allocations(b.entries, b.allocations)


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    names = ["e640lct", "e640rat", "e640lot", "e046hpd", "e044ccu", "e045pla", "e070fil", "e070emp", "e600mcc"]
    return quality.exact_duplicate_rows({n: b[n] for n in names})


def allocation_percent_check(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return quality.allocation_percent_check(b.entries, b.allocations)


def allocation_flag_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return quality.allocation_flag_mismatch(b.entries, b.allocations)


def master_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return quality.master_key_collisions(b.cost_centers, b.accounts)


# ---------------------------------------------------------------- reports


def branch_results(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Monthly result of each branch, read from the star published under ``root``."""
    gold = _published(spark, folder, root or _landing_root(spark))
    return analytics.branch_results(gold[refresh.FACT_TABLE], gold["dim_filial"])


def trial_balance(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    fact, keys = _fact_and_keys(spark, folder, root)
    return analytics.trial_balance(fact, keys["account"])


def account_running_balance(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    fact, keys = _fact_and_keys(spark, folder, root)
    return analytics.account_running_balance(fact, keys["account"])


def cost_center_month_pivot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    fact, keys = _fact_and_keys(spark, folder, root)
    return analytics.cost_center_month_pivot(fact, keys["cost_center"])


def account_class_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.account_class_rollup(build_silver(Bronze(spark, folder)).silver)


def interbranch_allocation_matrix(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    fact, keys = _fact_and_keys(spark, folder, root)
    return analytics.interbranch_allocation_matrix(fact, keys["branch"], keys["allocation"])


def top_cost_centers_by_month(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    fact, keys = _fact_and_keys(spark, folder, root)
    return analytics.top_cost_centers_by_month(fact, keys["cost_center"])


def cost_center_year_over_year(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    fact, keys = _fact_and_keys(spark, folder, root)
    return analytics.cost_center_year_over_year(fact, keys["cost_center"])


def fact_silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return analytics.fact_silver_reconciliation(s.silver.silver, s.fact)


def batch_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return journal.batch_activity_summary(b.entries, b.batches)


def entry_volume_by_user_origin(spark: SparkSession, folder: str) -> DataFrame:
    return journal.entry_volume_by_user_origin(Bronze(spark, folder).entries)


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return journal.dormant_accounts(b.accounts, b.allocations)


def backdated_entries(spark: SparkSession, folder: str) -> DataFrame:
    return journal.backdated_entries(Bronze(spark, folder).entries)


def posting_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return journal.posting_lag_profile(Bronze(spark, folder).entries)


def suspected_double_postings(spark: SparkSession, folder: str) -> DataFrame:
    return journal.suspected_double_postings(Bronze(spark, folder).entries)


def bank_account_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    return bank.bank_account_daily_balance(Bronze(spark, folder).movements)


def movement_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return bank.movement_change_history(Bronze(spark, folder).movements)


def bank_to_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    known = b.allocations.join(b.entries.select("CODEMP", "NUMLCT").distinct(), ["CODEMP", "NUMLCT"], "left_semi")
    # Treasury postings are landed in an extract of their own.
    return bank.bank_to_ledger_reconciliation(b.movements, known.unionByName(b["rateio_integrado"]))


def cost_center_hierarchy_paths(spark: SparkSession, folder: str) -> DataFrame:
    return cost_centers.cost_center_hierarchy_paths(Bronze(spark, folder).cost_centers)


def cost_center_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return cost_centers.cost_center_hierarchy_rollup(b.cost_centers, b.allocations)


def approx_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_accounts(Bronze(spark, folder).allocations)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_amount_quantiles(Bronze(spark, folder).allocations)


def approx_heavy_cost_centers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_cost_centers(Bronze(spark, folder).allocations)


def stratified_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.stratified_audit_sample(Bronze(spark, folder).entries)


def cost_center_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return audit.cost_center_suggestion(b.entries, b.allocations, b.cost_centers)


def expense_forecast(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return audit.expense_forecast(b.entries, b.allocations)


def allocation_anomaly_score(spark: SparkSession, folder: str) -> DataFrame:
    b = Bronze(spark, folder)
    return audit.allocation_anomaly_score(b.entries, b.allocations)


# ---------------------------------------------------------------- streams


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_movement_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the movement files into bronze, latest version per movement; the landed table."""
    root = root or _landing_root(spark)
    _run_stream(landing.movement_upsert(spark, stream_path(spark, folder, "e600mcc"), root, f"{root}/_checkpoints/e600mcc"))
    return layers.read_layer_table(spark, root, replication.BRONZE, "e600mcc")


def stream_allocation_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream allocations into running totals per company, cost center and month."""
    root = root or _landing_root(spark)
    _run_stream(landing.allocation_totals(spark, stream_path(spark, folder, "e640rat"), root, f"{root}/_checkpoints/totals"))
    return layers.read_layer_table(spark, root, landing.RESULTS, "allocation_totals")


def stream_entry_dedup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream entries into a file sink, each entry once."""
    root = root or _landing_root(spark)
    sink = f"{root}/entries"
    _run_stream(landing.entry_dedup(spark, stream_path(spark, folder, "e640lct"), sink, f"{root}/_checkpoints/entries"))
    return landing.read_sink(spark, sink)
