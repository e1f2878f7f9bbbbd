"""Importance resampling: keep the documents that look most like a target set.

Two bag-of-n-grams models with hashed features are compared: one fitted to the
target documents, one to the whole raw corpus. A document's importance weight is
the ratio of its likelihoods under the two, and a sample without replacement in
proportion to the weights is drawn with the Gumbel top-k method: add independent
Gumbel noise to each log weight and keep the k largest sums.

The features are words, pairs of neighbouring words (a word repeated at once is
one event of its own, whatever the word) and runs of punctuation.

The models are small arrays of fixed length. Counting and scoring are one pass
each over all documents, without moving their texts between executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao.llm.text import LOWER_WORDS, WORD_BYTES, runs, text_column
from razao.operators.keys import pin

#: Buckets of each of the three kinds of feature.
BUCKETS = 10_007
_REPEAT = 2 * BUCKETS
_MARKS = 2 * BUCKETS + 1
FEATURES = 3 * BUCKETS + 1


@dataclass(frozen=True)
class ImportanceModel:
    """Per-feature log ratios, and what the Gumbel noise depends on."""

    weight: np.ndarray  # log p(feature | target) - log p(feature | raw corpus)
    odds: np.ndarray  # log p(feature | target) - log p(feature | labelled but not target)
    prior: float  # log odds of the target among labelled documents
    seed: int


def _hashes(tokens: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """CRC32 of every token of every document, and the document each belongs to."""
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    flat = np.fromiter(map(crc32, chain.from_iterable(tokens)), np.int64, int(sizes.sum()))
    return flat, np.repeat(np.arange(len(tokens)), sizes)


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the texts, and the position of the text each belongs to."""
    word, doc = _hashes([t.translate(LOWER_WORDS).split() for t in texts])
    mark, mark_doc = _hashes([t.translate(None, WORD_BYTES).split() for t in texts])
    pair = (word[:-1] * 31 + word[1:]) % BUCKETS + BUCKETS
    pair[word[:-1] == word[1:]] = _REPEAT
    inside = doc[:-1] == doc[1:]
    features = np.concatenate([word % BUCKETS, pair[inside], mark % BUCKETS + _MARKS])
    return features, np.concatenate([doc, doc[:-1][inside], mark_doc])


def _log_share(counts: np.ndarray) -> np.ndarray:
    """Smoothed log probabilities within each kind of feature."""
    parts = np.split(counts + 1.0, [BUCKETS, _MARKS])
    return np.concatenate([np.log(p / p.sum()) for p in parts])


def fit_importance_model(
    docs: DataFrame, labels: DataFrame, target: str = "quality", sample_rows: int = 20_000, seed: int = 17
) -> ImportanceModel | None:
    """Fit the target and raw models.

    ``labels`` holds ``doc_id`` and a 0/1 column ``target``. At most ``sample_rows``
    labelled documents, chosen by a hash of their id, teach the target model; the
    raw model counts every document. Without any labelled target document, or with
    nothing else labelled, there is nothing to compare and the result is None.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull())
        .groupBy(F.col("doc_id").alias("_labelled"))
        .agg(F.max(F.col(target).cast("int")).alias("_target"))
        .orderBy(F.xxhash64("_labelled", F.lit(seed)), "_labelled")
        .limit(sample_rows)
    )
    source = docs.select(F.col("doc_id").alias("_doc"), "text")
    # The chosen labels are at most sample_rows pairs of numbers.
    labelled = source.join(F.broadcast(chosen), F.col("_doc") == F.col("_labelled"), "left").select("text", "_target")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, FEATURES), np.int64)  # not target, target, every document
        seen = np.zeros(3, np.int64)
        for batch in batches:
            texts = text_column(batch)
            group = np.array([2 if g is None else min(max(g, 0), 1) for g in batch.column("_target").to_pylist()])
            for run in runs(texts):
                features, doc = _features(texts[run])
                totals[2] += np.bincount(features, minlength=FEATURES)
                for g in (0, 1):
                    totals[g] += np.bincount(features[group[run][doc] == g], minlength=FEATURES)
            seen += np.bincount(group, minlength=3)
        g, feature = np.nonzero(totals)
        n = totals[g, feature]
        for i in (0, 1):
            g, feature, n = np.append(g, i), np.append(feature, -1), np.append(n, seen[i])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (g, feature, n)], ["g", "feature", "n"])

    rows = (
        labelled.mapInArrow(count, "g long, feature long, n long").groupBy("g", "feature").agg(F.sum("n").alias("n"))
    ).toPandas()
    counts, n_docs = np.zeros((3, FEATURES)), np.zeros(3)
    whole = rows["feature"] < 0
    n_docs[rows["g"][whole]] = rows["n"][whole]
    counts[rows["g"][~whole], rows["feature"][~whole]] = rows["n"][~whole]
    if not n_docs[0] or not n_docs[1]:
        return None
    other, wanted, raw = (_log_share(c) for c in counts)
    return ImportanceModel(wanted - raw, wanted - other, float(np.log(n_docs[1] / n_docs[0])), seed)


def _gumbel(ids: np.ndarray, seed: int) -> np.ndarray:
    """Standard Gumbel noise that depends on the id and the seed alone."""
    with np.errstate(over="ignore"):
        x = ids.astype(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        x ^= x >> np.uint64(31)
    return -np.log(-np.log(((x >> np.uint64(11)).astype(float) + 0.5) / 2.0**53))


def _scores(ids: np.ndarray, texts: list[bytes], model: ImportanceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log weight, log weight with noise, and log odds of belonging to the target."""
    weight, odds = np.zeros(len(texts)), np.zeros(len(texts))
    for run in runs(texts):
        features, doc = _features(texts[run])
        n = run.stop - run.start
        weight[run] = np.bincount(doc, weights=model.weight[features], minlength=n)
        odds[run] = np.bincount(doc, weights=model.odds[features], minlength=n)
    return weight, weight + _gumbel(ids, model.seed), odds + model.prior


def importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """``doc_id``, ``log_weight``, ``noisy_weight`` and ``log_odds`` of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            columns = _scores(ids.fill_null(-1).to_numpy(zero_copy_only=False), text_column(batch), model)
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, columns)], ["doc_id", "log_weight", "noisy_weight", "log_odds"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, log_weight double, noisy_weight double, log_odds double"
    )


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096, few: int = 10_000) -> float:
    """The k-th largest value of a column, found exactly by counting in ever narrower ranges.

    Each step brings ``bins`` counts to the driver, the last one at most ``few`` values.
    """
    x = F.col(column)
    low, high, n = values.agg(F.min(x), F.max(x), F.count(x)).first()
    if not n or k > n:
        return -float("inf")
    above = 0
    while n > few and low < high and (step := (high - low) / bins) > 0:
        inside = values.where(x.between(low, high)).groupBy(
            F.least(F.floor((x - F.lit(low)) / F.lit(step)), F.lit(bins - 1)).alias("bin")
        )
        rows = inside.agg(F.count("*").alias("n"), F.min(x).alias("low"), F.max(x).alias("high")).collect()
        for r in sorted(rows, key=lambda r: -r["bin"]):
            if above + r["n"] >= k:
                low, high, n = r["low"], r["high"], r["n"]
                break
            above += r["n"]
    if low == high:
        return low
    last = values.where(x.between(low, high)).select(x).toPandas()[column].to_numpy()
    return float(np.sort(last)[::-1][k - above - 1])


def _cut(docs: DataFrame, model: ImportanceModel, keep: int | None) -> tuple[DataFrame, float]:
    scored = pin(importance_weights(docs, model), "importance")
    k = scored.where(F.col("log_odds") >= 0).count() if keep is None else keep
    return scored, kth_largest(scored, "noisy_weight", k) if k else float("inf")


def importance_resampling(docs: DataFrame, labels: DataFrame, keep: int | None = None, **fit) -> DataFrame:
    """Draw ``keep`` documents in proportion to their importance weights.

    Returns ``doc_id``, ``log_weight`` and ``kept`` for every row of ``docs``. By
    default ``keep`` is the number of documents more likely to come from the target
    than from the other labelled documents, counted over the whole corpus. A NULL
    text counts as empty and has weight 0; repeated rows get the same weight and
    noise and are kept or left together; without usable labels every row is kept.
    """
    model = fit_importance_model(docs, labels, **fit)
    if model is None:
        return docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("log_weight"), F.lit(True).alias("kept")
        )
    scored, cut = _cut(docs, model, keep)
    return scored.select("doc_id", "log_weight", (F.col("noisy_weight") >= F.lit(cut)).alias("kept"))


def keep_important(docs: DataFrame, labels: DataFrame, keep: int | None = None, **fit) -> DataFrame:
    """The rows of ``docs`` that ``importance_resampling`` keeps, with their own columns.

    The weights are computed again beside each row, which costs less than moving
    every text to meet its weight.
    """
    model = fit_importance_model(docs, labels, **fit)
    if model is None:
        return docs
    _, cut = _cut(docs, model, keep)

    @F.pandas_udf("double")
    def noisy_weight(ids: pd.Series, texts: pd.Series) -> pd.Series:
        values = [t.encode() if t else b"" for t in texts]
        return pd.Series(_scores(ids.to_numpy(), values, model)[1])

    # Without NULLs the ids reach pandas as whole numbers, which keeps all of their digits.
    weight: Column = noisy_weight(F.coalesce(docs["doc_id"].cast("long"), F.lit(-1)), docs["text"])
    return docs.where(weight >= F.lit(cut))
