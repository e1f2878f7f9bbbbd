"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds one weight for each term. The factorization machine also
gives every term a short vector, and adds the dot product of the vectors of each
two terms that a text contains, so that an insult beside the mention of a group
can count for more than the two apart. The sum over all pairs costs no more than
the sum over all terms: half of the squared sum of the vectors less the sum of
their squares.

Terms are the different words of a text and the beginnings of words, which carry
over to inflected forms. The model is fitted to a bounded sample of labelled
documents; scoring is one pass over all texts, which stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.llm.text import text_column, words

#: Lengths in bytes of the word beginnings that count as terms.
PREFIXES = (4, 5, 6)
#: A term whose texts have label 1 this often decides it alone.
DECIDED = 0.95


@dataclass(frozen=True)
class FactorizationMachine:
    terms: np.ndarray  # hashes of the terms in use, ascending
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # one row for each term

    def score(self, hashes: np.ndarray) -> float:
        """Probability of label 1 for a text with these terms."""
        at = np.searchsorted(self.terms, hashes)
        at[at == len(self.terms)] = 0
        at = at[self.terms[at] == hashes] if len(self.terms) else at[:0]
        v = self.factors[at]
        x = self.bias + self.weights[at].sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v**2).sum())
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _terms(text: bytes) -> np.ndarray:
    """Hashes of the different terms of a text."""
    different = set(words(text))
    starts = {w[:n] + b"*" for n in PREFIXES for w in different if len(w) > n}
    hashes = np.fromiter(map(crc32, [*different, *starts]), np.uint32, len(different) + len(starts))
    return np.unique(hashes)


def _deviations(row: np.ndarray, column: np.ndarray, labels: np.ndarray, terms: int) -> np.ndarray:
    """How far each term's share of label 1 among these occurrences' texts is from the texts' average, in standard deviations."""
    texts = np.unique(row)
    share = (labels[texts].sum() + 0.5) / (len(texts) + 1)
    seen = np.bincount(column, minlength=terms)
    hits = np.bincount(column, weights=labels[row], minlength=terms)
    return np.abs(hits - seen * share) / np.sqrt(seen * share * (1 - share) + 1)


def _useful_terms(row: np.ndarray, column: np.ndarray, labels: np.ndarray, terms: int, significance: float, partners: int) -> np.ndarray:
    """Terms linked to the label by themselves, and the partners that decide what these mean.

    A word may say nothing alone, but make another one toxic. It is found within the texts
    that hold the other one, if that speaks for label 1 but leaves it open.
    """
    alone = np.flatnonzero(_deviations(row, column, labels, terms) >= significance)
    found = set(alone.tolist())
    starts = np.searchsorted(row, np.arange(len(labels) + 1))
    seen = np.isin(column, alone)
    holding = {t: [] for t in alone.tolist()}
    for text, term in zip(row[seen].tolist(), column[seen].tolist()):
        holding[term].append(text)
    average = labels.mean() if len(labels) else 0.0
    for texts in holding.values():
        if average < labels[texts].mean() < DECIDED:
            inside = np.concatenate([column[starts[t] : starts[t + 1]] for t in texts])
            of_text = np.repeat(texts, starts[np.array(texts) + 1] - starts[texts])
            different, at = np.unique(inside, return_inverse=True)
            linked = _deviations(of_text, at, labels, len(different))
            strongest = np.argsort(-linked, kind="stable")[:partners]
            found.update(different[strongest[linked[strongest] >= significance]].tolist())
    return np.array(sorted(found), int)


def fit_machine(
    texts: list[np.ndarray],
    labels: np.ndarray,
    factors: int = 4,
    epochs: int = 200,
    significance: float = 5.0,
    partners: int = 8,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit to the term hashes of labelled texts by gradient descent with Adam.

    Only terms take part whose share of label 1 differs from the average by ``significance``
    standard deviations, and for each of these up to ``partners`` terms of which the same is
    true within the texts that hold it. With one label only, every text scores that label's share.
    """
    n, share = len(labels), (labels.sum() + 0.5) / (len(labels) + 1)
    row = np.repeat(np.arange(n), [len(t) for t in texts])
    terms, column = np.unique(np.concatenate([*texts, np.zeros(0, np.uint32)]), return_inverse=True)
    used = _useful_terms(row, column, labels, len(terms), significance, partners)
    place = np.full(len(terms), -1)
    place[used] = np.arange(len(used))
    row, column = row[place[column] >= 0], place[column][place[column] >= 0]
    m = len(used)
    bias, w, v = np.log(share / (1 - share)), np.zeros(m), np.random.default_rng(seed).normal(0, 0.05, (m, factors))
    if m:
        moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (w, v)]
        for step in range(1, epochs + 1):
            total = np.stack([np.bincount(row, weights=v[column, f], minlength=n) for f in range(factors)], 1)
            own = np.bincount(row, weights=(v[column] ** 2).sum(1), minlength=n)
            x = bias + np.bincount(row, weights=w[column], minlength=n) + 0.5 * ((total**2).sum(1) - own)
            error = 1 / (1 + np.exp(-np.clip(x, -30, 30))) - labels
            bias -= 2 * error.mean()
            slope = error[row]
            g_w = np.bincount(column, weights=slope, minlength=m) / n
            pull = slope[:, None] * (total[row] - v[column])
            g_v = np.stack([np.bincount(column, weights=pull[:, f], minlength=m) for f in range(factors)], 1) / n
            for x, g, (mean, square), rate in ((w, g_w, moments[0], 0.1), (v, g_v, moments[1], 0.02)):
                g = g + 1e-6 * x
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(terms[used], float(bias), w, v)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, **fit) -> FactorizationMachine:
    """Fit to at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic``; rows without either teach nothing.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy(F.col("doc_id").alias("_labelled"))
        .agg(F.max(F.col("toxic").cast("int")).alias("_toxic"))
        .orderBy(F.xxhash64("_labelled"), "_labelled")
        .limit(sample_rows)
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [_terms(t).tobytes() for t in text_column(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_doc"), pa.array(terms, pa.binary()), batch.column("_toxic")], ["doc", "terms", "toxic"]
            )

    source = docs.select(F.col("doc_id").alias("_doc"), "text")
    # The chosen labels are at most sample_rows pairs of numbers.
    sample = source.join(F.broadcast(chosen), F.col("_doc") == F.col("_labelled")).select(
        F.col("_doc").cast("long").alias("_doc"), "text", "_toxic"
    )
    rows = sample.mapInArrow(hashed, "doc long, terms binary, toxic int").toPandas().sort_values(["doc", "terms"])
    texts = [np.frombuffer(t, np.uint32) for t in rows["terms"]]
    return fit_machine(texts, rows["toxic"].clip(0, 1).to_numpy(float), **fit)


def toxicity_scores(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row; higher means label 1 is likelier.

    Only the text counts. NULL and empty texts get the score of a text without any
    known term; repeated rows are scored like any other.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [machine.score(_terms(t)) for t in text_column(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
