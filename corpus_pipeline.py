"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
before the next stage reads it. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from razao.llm import decontamination, importance, linededup, packing, simhash
from razao.llm.jobs import tokenizer_path
from razao.operators.keys import pin


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that resemble those labelled as good."""
    return importance.keep_important(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of several lines that occur earlier in the corpus."""
    return linededup.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first_of_similar(docs, shingle_words=3, distance=3)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold text of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and place every document; ``ids`` holds the tokens of each piece."""
    return packing.pack_documents(docs, tokenizer_path(), capacity=2048, with_ids=True)


STAGES = [
    ("quality", select_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = pin(stage(spark, docs, folder), name)
    return docs
