"""Runnable jobs: each takes a session and the folder of the corpus tables.

``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding, label) are read from
``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm import (
    decontamination,
    embeddings,
    importance,
    licences,
    linededup,
    packing,
    pieces,
    sharding,
    simhash,
    substrings,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep, by their likeness to those labelled as good."""
    return importance.importance_resampling(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of several lines that an earlier one holds."""
    return linededup.remove_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text")


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings with the same label."""
    return embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.98)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text of the benchmark."""
    found = decontamination.find_benchmark_texts(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near").cast("long").alias("n_near"),
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return simhash.simhash_duplicates(_table(spark, folder, "documents"), shingle_words=3, distance=3)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat 50 words of an earlier one, and a hash of the rest."""
    removed = substrings.remove_repeated_passages(_table(spark, folder, "documents"), window=50)
    return removed.select("doc_id", "n_words", "n_removed", "kept_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure it."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.toxicity_scores(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal size, equal texts together."""
    return sharding.shard_documents(_table(spark, folder, "documents"), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """A place for every document in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path(), capacity=2048)


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, one row for each, and how exact they are.

    ``deviation`` is NULL where the exact sum is too large for a bigint.
    """
    whitened, fit = whitening.whiten_vectors(_table(spark, folder, "embeddings"), components=32, scale=64)
    shares = F.array(*[F.lit(float(v / fit.total)) for v in fit.values]).cast("array<double>")
    return whitened.select(
        "vec_id", F.expr("try_cast(deviation AS BIGINT)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """How many SentencePiece ids every document has, and hashes of the ids and of the text decoded from them."""
    encoded = pieces.encode_texts(_table(spark, folder, "documents"), piece_model_path())
    return pieces.decode_ids(encoded, piece_model_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
