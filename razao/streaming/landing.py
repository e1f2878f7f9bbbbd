"""Continuous landing of ERP extracts with Structured Streaming.

Each stream reads new files from a landing folder (the file source lists the
folder and remembers, in its checkpoint, which files it has read) and keeps
its progress and state in a checkpoint folder, so a restart after a stop
neither loses nor repeats a file.

* ``movement_upsert``: each micro-batch is merged into the bronze movement
  table, keeping the version with the greatest generation time per movement;
  the merge is idempotent, so a micro-batch replayed after a failure changes
  nothing more.
* ``allocation_totals``: a stateful aggregation (running signed totals per
  company, cost center and month) without a watermark, so late rows are
  never dropped; updated groups replace their rows in the result table.
* ``entry_dedup``: streaming ``dropDuplicates`` on the entry key keeps the seen
  keys in checkpointed state and appends each entry once to a file sink,
  which commits exactly once per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from razao.functions.columns import cast_integer_key, month_start, signed_amount
from razao.sources.layers import current_paths, publish_table, read_layer_table
from razao.sources.replication import MOVEMENT_SPEC, delete_insert, merge_batch
from razao.sources.schemas import ALLOCATIONS, ENTRIES, MOVEMENTS

RESULTS = "streams"


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def movement_upsert(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Land movement files into ``root``'s bronze ``e600mcc``, latest version per key."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(spark, batch, batch, root, MOVEMENT_SPEC)

    stream = _source(spark, landing, MOVEMENTS, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


ALLOCATION_TOTAL_KEY = ["CODEMP", "CODCCU", "MES"]


def allocation_totals_stream(allocations: DataFrame) -> DataFrame:
    """Running signed totals and row counts per company, integer cost center and month."""
    return allocations.groupBy(
        "CODEMP", cast_integer_key("CODCCU").alias("CODCCU"), month_start("DATLCT").alias("MES")
    ).agg(
        F.coalesce(F.sum(signed_amount("DEBCRE", "VLRRAT")), F.lit(0)).cast("decimal(28,2)").alias("VALOR"),
        F.count(F.lit(1)).alias("LINHAS"),
    )


def allocation_totals(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``root``'s ``allocation_totals`` table equal to the running totals."""

    def upsert(updated: DataFrame, epoch_id: int) -> None:
        name = "allocation_totals"
        if not current_paths(spark, root, RESULTS, name):
            publish_table(updated, root, RESULTS, name)
        else:
            current = read_layer_table(spark, root, RESULTS, name)
            publish_table(delete_insert(current, updated, ALLOCATION_TOTAL_KEY), root, RESULTS, name)

    totals = allocation_totals_stream(_source(spark, landing, ALLOCATIONS, max_files_per_trigger))
    writer = (
        totals.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def entry_dedup(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each entry (CODEMP, NUMLCT) once to the Parquet folder ``sink``."""
    stream = _source(spark, landing, ENTRIES, max_files_per_trigger).dropDuplicates(["CODEMP", "NUMLCT"])
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), available_now).start()


def read_sink(spark: SparkSession, sink: str, schema=ENTRIES) -> DataFrame:
    """Rows committed to a file sink (only files of committed micro-batches)."""
    return spark.read.schema(schema).parquet(sink)


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the allocation table stating the streamed totals.

ALLOCATION_TOTALS_SQL = """
SELECT CODEMP, CAST(trim(CODCCU) AS INTEGER) AS CODCCU, CAST(date_trunc('month', DATLCT) AS DATE) AS MES,
  CAST(COALESCE(SUM(CASE WHEN DEBCRE = 'C' THEN VLRRAT WHEN DEBCRE = 'D' THEN -VLRRAT END), 0) AS DECIMAL(28,2)) AS VALOR,
  COUNT(*) AS LINHAS
FROM e640rat GROUP BY ALL"""
