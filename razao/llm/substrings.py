"""Remove long word sequences that stand in an earlier document already.

Texts are searched in full-text indexes of bounded size, the shards. A shard holds
what can match at all, found with content-defined marks:

1. Of the short word sequences in every window, the one with the smallest hash marks
   the window. Equal windows have equal marks wherever they stand. Documents with
   equal word sequences take part once.
2. A mark found in several documents sends the stretch around it to a shard named
   by the first of them, so that all stretches that could share a window meet.
3. Each shard indexes its stretches. Every stretch is then read against the index,
   and each window that also stands in an earlier document is reported.

Stretches of one first document that exceed a shard are dealt into several, such
that each two of them still meet in one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from razao.llm.fmindex import FMIndex
from razao.llm.text import runs, text_column
from razao.operators.keys import pin

#: Words of the sequences whose smallest hash marks a window.
MARK_WORDS = 20
#: Windows that are read in one go; longer stretches are read in overlapping parts.
PART = 256
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _sliding(x: np.ndarray, width: int, best) -> np.ndarray:
    """The best value of each run of ``width`` neighbours."""
    have = 1
    while 2 * have <= width:
        x, have = best(x[:-have], x[have:]), 2 * have
    return best(x[: len(x) - (width - have)], x[width - have :]) if width > have else x


def window_marks(hashes: np.ndarray, ends: np.ndarray, window: int, mark: int = MARK_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the marks of all windows in texts that stand one after another.

    ``hashes`` are those of the words, ``ends`` the end of each word's text.
    """
    n = len(hashes)
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(mark - 1, _ODD)]))
        mixed = hashes * _ODD
        mixed ^= mixed >> np.uint64(29)
        sequence = np.zeros(n - mark + 1, np.uint64)
        for i, power in enumerate(powers):
            sequence += mixed[i : n - mark + 1 + i] * power
        sequence = (sequence ^ sequence >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        sequence ^= sequence >> np.uint64(32)
    across = window - mark + 1
    smallest = _sliding(sequence, across, np.minimum)
    smallest[np.arange(len(smallest)) + window > ends[: len(smallest)]] = 0  # the window would leave its text
    edge = np.zeros(across - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, smallest, edge]), across, np.maximum) == sequence)
    return chosen, sequence[chosen]


def _marked(docs: DataFrame, window: int) -> DataFrame:
    """For every text its number of words, hashes of all its words and of what it keeps whole, and its marks."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), text_column(batch)
            for run in runs(texts):
                words = [t.split() for t in texts[run]]
                joined = [b" ".join(w) for w in words]
                sizes = np.array([len(w) for w in words])
                end = np.cumsum(sizes)
                hashes = np.fromiter(map(crc32, chain.from_iterable(words)), np.uint64, int(sizes.sum()))
                at, value = window_marks(hashes, np.repeat(end, sizes), window)
                doc = np.searchsorted(end, at, "right")
                offsets = pa.array(np.searchsorted(doc, np.arange(len(sizes) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        ids[run.start : run.stop],
                        pa.array(sizes, pa.int64()),
                        pa.array(map(xxh3_128_digest, joined), pa.binary()),
                        pa.array([sha256(j).hexdigest() for j in joined]),
                        pa.ListArray.from_arrays(offsets, pa.array(value.view(np.int64))),
                        pa.ListArray.from_arrays(offsets, pa.array((at - (end - sizes)[doc]).astype(np.int32))),
                    ],
                    ["doc_id", "n_words", "digest", "sha256", "marks", "places"],
                )

    schema = "doc_id long, n_words long, digest binary, sha256 string, marks array<long>, places array<int>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(mark, schema)


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    """Cut out of each text the stretches around its marks, one row for each ``first`` document they lead to."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, hits in zip(batch.column("doc").to_pylist(), text_column(batch), batch.column("hits").to_pylist()):
                words, spans = text.split(), {}
                for hit in sorted(hits, key=lambda h: h["place"]):
                    begin, end = max(hit["place"] + MARK_WORDS - window, 0), min(hit["place"] + window, len(words))
                    own = spans.setdefault(hit["first"], [])
                    if own and begin <= own[-1][1]:
                        own[-1][1] = end
                    else:
                        own.append([begin, end])
                rows += [(first, doc, a, b - a, b" ".join(words[a:b])) for first, own in spans.items() for a, b in own]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["first", "doc", "at", "n", "words"])

    return docs.mapInArrow(cut, "first long, doc long, at long, n long, words binary")


def search_shard(rows: list[dict], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and window positions that also stand in an indexed row of an earlier document."""
    symbols: dict[bytes, int] = {}
    texts = [[symbols.setdefault(w, len(symbols) + 1) for w in r["words"].split()] for r in rows]
    doc = np.array([r["doc"] for r in rows])
    sizes = np.array([len(t) for t in texts])
    text = np.fromiter(chain.from_iterable(t + [0] for t in texts), np.int64, int(sizes.sum()) + len(rows))
    owner = np.repeat(np.arange(len(rows)), sizes + 1)
    indexed = np.array([r["indexed"] for r in rows])[owner]
    if not indexed.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    index = FMIndex(text[indexed], doc[owner[indexed]], window)
    begin = np.cumsum(sizes + 1) - sizes - 1
    # Read in parts of PART windows, so that one long text doesn't hold up all others.
    parts = [
        (begin[i] + min(a + PART + window - 1, sizes[i]), min(a + PART + window - 1, sizes[i]) - a)
        for i, r in enumerate(rows)
        if r["read"]
        for a in range(0, int(sizes[i]) - window + 1, PART)
    ]
    ends, lengths = np.array(parts, np.int64).reshape(-1, 2).T
    at, earliest = index.full_matches(text, ends, lengths)
    row = owner[at]
    earlier = earliest < doc[row]
    return row[earlier], at[earlier] - begin[row[earlier]]


def covered_words(stretches: DataFrame, window: int, shard_words: int) -> DataFrame:
    """``doc`` and word spans (``begin``, ``end``) of windows that also stand in an earlier document."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard(rows: list[dict]) -> pa.RecordBatch:
            row, at = search_shard(rows, window)
            order = np.lexsort((at, row))
            row, at = row[order], at[order]
            apart = np.flatnonzero(np.diff(row).astype(bool) | (np.diff(at) > window)) + 1 if len(row) else np.zeros(0, np.int64)
            first, last = np.concatenate([[0], apart])[: len(row)], np.concatenate([apart - 1, [len(row) - 1]])[: len(row)]
            doc, start = (np.array([r[c] for r in rows]) for c in ("doc", "at"))
            spans = doc[row[first]], start[row[first]] + at[first], start[row[last]] + at[last] + window
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in spans], ["doc", "begin", "end"])

        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= shard_words and row["cell"] != held[-1]["cell"]:
                    yield shard(held)
                    held, size = [], 0
                held.append(row)
                size += row["n"]
        if held:
            yield shard(held)

    large = stretches.groupBy(F.col("first").alias("_first")).agg(F.ceil(F.sum("n") / shard_words).cast("int").alias("deals"))
    large = pin(large.where("deals > 1"), "large-groups")
    deals, own = F.coalesce("deals", F.lit(1)), F.pmod(F.xxhash64("doc"), F.coalesce("deals", F.lit(1))).cast("int")
    others = F.sequence(F.lit(0), deals - 1)

    def meeting(i, j, indexed, read):
        return F.struct(F.xxhash64("first", i, j).alias("cell"), indexed.alias("indexed"), read.alias("read"))

    # Deal i is indexed wherever deal j is read; on the diagonal one row serves for both.
    cells = F.concat(
        F.transform(others, lambda j: meeting(own, j, F.lit(True), j == own)),
        F.transform(F.array_remove(others, own), lambda i: meeting(i, own, F.lit(False), F.lit(True))),
    )
    dealt = stretches.join(large, F.col("first") == F.col("_first"), "left").select(
        "doc", "at", "n", "words", F.explode(cells).alias("meeting")
    )
    dealt = dealt.select("meeting.*", "doc", "at", "n", "words")
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "doc long, begin long, end long")


def remove_repeated_passages(docs: DataFrame, window: int = 50, shard_words: int = 200_000) -> DataFrame:
    """Take out of every text each word of a window that also starts in an earlier document.

    Words are separated by ASCII white space; a window is ``window`` consecutive words;
    earlier means a smaller ``doc_id``. Returns ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the kept words, joined by one space) and ``kept``, the kept
    words themselves where some but not all were removed. NULL texts have no words.
    Rows without ``doc_id`` lose nothing; rows that repeat a ``doc_id`` are taken to
    repeat its text.
    """
    if window <= MARK_WORDS:
        raise ValueError(f"a window needs more than {MARK_WORDS} words")
    facts = pin(_marked(docs, window), "marked-texts")
    firsts = facts.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("original"))
    firsts = pin(firsts.withColumnRenamed("digest", "_digest"), "originals")
    originals = facts.join(firsts, F.col("doc_id") == F.col("original"), "left_semi")
    marks = originals.select(F.col("doc_id").alias("doc"), F.explode(F.arrays_zip("marks", "places")).alias("m"))
    marks = marks.select("doc", F.col("m.marks").alias("mark"), F.col("m.places").alias("place"))
    shared = marks.groupBy(F.col("mark").alias("_mark")).agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    shared = pin(shared.where("first < last").select("_mark", "first"), "shared-marks")
    hits = marks.join(shared, F.col("mark") == F.col("_mark")).groupBy("doc").agg(F.collect_set(F.struct("place", "first")).alias("hits"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(hits, F.col("id") == F.col("doc"))
    texts = pin(texts.select("doc", "text", "hits").dropDuplicates(["doc"]), "candidates")
    spans = covered_words(pin(_stretches(texts, window), "stretches"), window, shard_words)
    spans = spans.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, left = [], []
            for text, found in zip(text_column(batch), batch.column("spans").to_pylist()):
                words = np.array(text.split(), object)
                keep = np.ones(len(words), bool)
                for span in found:
                    keep[span["begin"] : span["end"]] = False
                removed.append(int((~keep).sum()))
                left.append(b" ".join(words[keep]))
            columns = [batch.column("doc"), pa.array(removed, pa.int64()), pa.array([sha256(k).hexdigest() for k in left])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(left, pa.binary()).cast(pa.string())], ["doc", "gone", "hash", "kept"])

    cut = texts.select("doc", "text").join(spans, F.col("doc") == F.col("_doc")).select("doc", "text", "spans")
    cut = pin(cut.mapInArrow(remove, "doc long, gone long, hash string, kept string"), "cut-texts")
    copy = (F.col("doc_id") > F.col("original")) & (F.col("n_words") >= window)
    return (
        facts.select("doc_id", "n_words", "digest", "sha256")
        .join(firsts, F.col("digest") == F.col("_digest"), "left")
        .select("doc_id", "n_words", "sha256", F.coalesce(copy, F.lit(False)).alias("copy"))
        .join(cut, F.col("doc_id") == F.col("doc"), "left")
        .select(
            "doc_id",
            "n_words",
            F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("gone", F.lit(0))).alias("n_removed"),
            F.when(F.col("copy"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("hash", "sha256")).alias("kept_sha256"),
            "kept",
        )
    )
