"""Find benchmark texts inside training documents with a positional inverted index.

The index is stored in segments of a few million words. A segment holds, for each
word of the benchmark's vocabulary that occurs in its documents, the ascending places
where it stands. A phrase is looked up by its rarest word: the places of each
next word, moved by its distance in the phrase, are intersected with what is left.
Most phrases fall away after one or two short lists.

Documents stay where they are. A segment is searched only for the benchmark texts
whose rarest words it holds, so texts that are nowhere near it cost it nothing.
Large benchmarks are searched in blocks against the same stored index. All blocks
share one vocabulary, which holds at most 5,000,000 different words; a benchmark
with more raises an error and has to be searched in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.llm.text import runs, text_column, words
from razao.operators.keys import pin

INDEX = "segment string, doc_ids array<long>, sizes array<int>, terms binary, counts binary, places binary"
MATCHES = (
    "segment string, row int, doc_id long, n_words long, spans array<struct<first: int, last: int>>,"
    " items array<string>, near array<string>"
)


def vocabulary(items: DataFrame, most: int = 5_000_000) -> dict[bytes, int]:
    """Number the different words of the benchmark texts."""

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array({w for t in text_column(batch) for w in words(t)}, pa.binary())], ["word"])

    found = items.select("text").mapInArrow(different, "word binary").distinct().limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"the benchmark has more than {most} different words; search it in parts")
    return {bytes(r["word"]): i for i, r in enumerate(found)}


def positional_index(docs: DataFrame, terms: dict[bytes, int], gap: int, segment_bytes: int = 12_000_000) -> DataFrame:
    """Store where each of the ``terms`` stands in ``docs``.

    Places count the words of a segment's documents in a row, with ``gap`` unused
    places after each document, so that no match reaches into the next one.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), text_column(batch)
            for run in runs(texts, segment_bytes):
                sizes, numbers = [], []
                for text in texts[run]:
                    found = words(text)
                    sizes.append(len(found))
                    numbers.append(np.fromiter(map(terms.get, found, repeat(-1)), np.int32, len(found)))
                    numbers.append(np.full(gap, -1, np.int32))
                number = np.concatenate(numbers)
                place = np.flatnonzero(number >= 0).astype(np.int32)
                number = number[place]
                place = place[np.argsort(number, kind="stable")]
                present, counts = np.unique(number, return_counts=True)
                columns = [[ids[run]], [sizes], *([x.astype(np.int32).tobytes()] for x in (present, counts, place))]
                types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_ids", "sizes", "terms", "counts", "places"]
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    stored = source.mapInArrow(index, INDEX.partition(", ")[2])
    # The name is fixed when the table is written, so later reads agree on it.
    return pin(stored.select(F.expr("uuid()").alias("segment"), *names), "postings")


class Segment:
    """The stored places of one segment. Its methods take terms by their numbers in the segment."""

    def __init__(self, terms: bytes, counts: bytes, places: bytes):
        self.terms, self.places = np.frombuffer(terms, np.int32), np.frombuffer(places, np.int32)
        # All terms that don't occur share the last number.
        self.counts = np.append(np.frombuffer(counts, np.int32), np.int32(0))
        self.ends = np.cumsum(self.counts, dtype=np.int64)

    def numbers(self, terms: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.terms, terms)
        known = np.append(self.terms, np.int32(-1))[at] == terms
        return np.where(known, at, len(self.terms))

    def of(self, term: int) -> np.ndarray:
        return self.places[self.ends[term] - self.counts[term] : self.ends[term]]

    def phrase(self, terms: np.ndarray) -> np.ndarray:
        """Places where the phrase begins."""
        order = np.argsort(self.counts[terms], kind="stable").tolist()
        begins = self.of(terms[order[0]]) - order[0]
        for i in order[1:]:
            if not len(begins):
                break
            places = self.of(terms[i])
            at = np.searchsorted(places, begins + i)
            inside = at < len(places)
            begins = begins[inside][places[at[inside]] == begins[inside] + i]
        return begins

    def near(self, words: list[tuple[int, int]], need: int, slack: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Documents in which ``need`` of the words, given as (place in the item, term), stand near their places.

        Places are taken from one of the words; of the first ones, one must be among any ``need``.
        """
        found = [np.zeros(0, np.int64)]
        if sum(self.counts[term] > 0 for _, term in words) < need:
            return found[0]
        for own, anchor in words[: len(words) - need + 1]:
            places = self.of(anchor).astype(np.int64)
            doc = np.searchsorted(starts, places, "right") - 1
            hits = np.zeros(len(places), np.int64)
            for other, term in words:
                there = self.of(term)
                first = np.maximum(places + (other - own - slack), starts[doc])
                last = np.minimum(places + (other - own + slack), ends[doc])
                hits += np.searchsorted(there, last, "right") > np.searchsorted(there, first)
            found.append(doc[hits >= need])
        return np.unique(np.concatenate(found))

    def windows(self, terms: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
        """The window's length, and where it begins, for each of an item's windows that occurs."""
        width = min(width, len(terms))
        absent = np.concatenate([[0], np.cumsum(self.counts[terms] == 0)])
        for at in np.flatnonzero(absent[width:] == absent[: len(absent) - width]).tolist():
            if len(begins := self.phrase(terms[at : at + width])):
                yield width, begins


def total_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """How often each term stands in all segments together."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms, counts in zip(batch.column("terms"), batch.column("counts")):
                total[np.frombuffer(terms.as_py(), np.int32)] += np.frombuffer(counts.as_py(), np.int32)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int64()), pa.array(total[term], pa.int64())], ["term", "n"])

    # At most one row for each word of the benchmark, which the driver holds anyway.
    found = index.select("terms", "counts").mapInArrow(add, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(n_terms, np.int64)
    totals[found["term"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return totals


def _rarest(totals: np.ndarray, terms: np.ndarray, n: int) -> tuple[list[tuple[int, int]], int]:
    """The item's n rarest words that occur at all, as (place, term), and how many are most of them."""
    first = np.sort(np.unique(terms, return_index=True)[1])
    need = min(n, len(first)) // 2 + 1
    first = first[totals[terms[first]] > 0]
    chosen = first[np.argsort(totals[terms[first]], kind="stable")[:n]]
    return [(int(i), int(terms[i])) for i in chosen], need


class Directory:
    """Which items to look up in a segment, by the terms that occur there.

    An item is listed under the rarest term of each of its windows, without which the
    window can't occur, and under those of its rarest terms of which a proximity match
    needs one. Items are (id, terms, rarest terms, how many of these are needed).
    """

    def __init__(self, items: list[tuple], totals: np.ndarray, width: int):
        listed = [np.zeros((2, 0), np.int64)]
        for number, (_, terms, rare, need) in enumerate(items):
            windows = sliding_window_view(terms, min(width, len(terms)))
            rarest = windows[np.arange(len(windows)), np.argmin(totals[windows], axis=1)]
            keys = np.union1d(rarest[totals[rarest] > 0], [term for _, term in rare[: max(len(rare) - need + 1, 0)]])
            listed.append(np.stack([keys.astype(np.int64), np.full(len(keys), number)]))
        terms, numbers = np.concatenate(listed, axis=1)
        order = np.argsort(terms, kind="stable")
        self.terms, self.items = terms[order].astype(np.int32), numbers[order].astype(np.int32)

    def of(self, terms: np.ndarray) -> list[int]:
        first, last = (np.searchsorted(self.terms, terms, side) for side in ("left", "right"))
        n = last - first
        return np.unique(self.items[np.repeat(last - np.cumsum(n), n) + np.arange(n.sum())]).tolist()


def search(index: DataFrame, items: list[tuple[str | None, np.ndarray]], n_terms: int, width: int, near_words: int, slack: int) -> DataFrame:
    """Look up benchmark texts, given as (id, term numbers), in all segments.

    One row for each document with the word spans that any of their windows of
    ``width`` words cover, the ids of the items with such a window, and the ids of
    those of whose ``near_words`` rarest words most stand within ``slack`` words of
    their places in the item. Words are rare by their count in the whole index, so
    the result does not depend on which documents share a segment.
    """
    totals = total_counts(index, n_terms)
    items = [(item, terms, *_rarest(totals, terms, near_words)) for item, terms in items]
    directory = Directory(items, totals, width)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                segment, sizes = Segment(row["terms"], row["counts"], row["places"]), np.array(row["sizes"], np.int64)
                starts = np.cumsum(sizes + gap) - sizes - gap
                spans, exact, near = ([set() for _ in sizes] for _ in range(3))
                for item, terms, rare, need in map(items.__getitem__, directory.of(segment.terms)):
                    for length, begins in segment.windows(segment.numbers(terms), width):
                        for doc, begin in zip(np.searchsorted(starts, begins, "right") - 1, begins):
                            first = int(begin - starts[doc])
                            spans[doc].add((first, first + length - 1))
                            exact[doc].add(item)
                    rare = [(place, int(segment.numbers(term))) for place, term in rare]
                    for doc in segment.near(rare, need, slack, starts, starts + sizes - 1):
                        near[doc].add(item)
                columns = [[row["segment"]] * len(sizes), range(len(sizes)), row["doc_ids"], sizes]
                columns += [[joined(s) for s in spans], [list(x - {None}) for x in exact], [list(x - {None}) for x in near]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def joined(spans: set[tuple[int, int]]) -> list[dict[str, int]]:
        out: list[dict[str, int]] = []
        for first, last in sorted(spans):
            if out and first <= out[-1]["last"] + 1:
                out[-1]["last"] = max(last, out[-1]["last"])
            else:
                out.append({"first": first, "last": last})
        return out

    gap = width + 2 * slack
    span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.list_(span), pa.list_(pa.string()), pa.list_(pa.string())]
    names = ["segment", "row", "doc_id", "n_words", "spans", "items", "near"]
    return index.mapInArrow(match, MATCHES)


def find_benchmark_texts(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, near_words: int = 5, slack: int = 5, block_bytes: int = 50_000_000
) -> DataFrame:
    """Report for every document which benchmark texts it holds, and where.

    ``benchmark`` has ``item_id`` and ``text``. A document word is hit if it belongs
    to ``width`` consecutive words of an item, or to a whole item that is shorter.
    Returns ``doc_id``, ``n_words``, ``spans`` (first and last word of each hit
    stretch, from 0), ``n_hit``, ``items`` and ``near`` (sorted ids of items with
    exact and with proximity matches). NULL and empty texts have no words; items
    without words match nothing, and items without an id are searched but not
    named. Repeated rows are reported as often as they occur.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    terms = vocabulary(items)
    index = positional_index(docs, terms, width + 2 * slack)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = None
    for block in range(blocks):  # one pass over the stored index for each
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        numbered = [(r["item_id"], np.array([terms[w] for w in words(r["text"].encode())], np.int64)) for r in rows]
        matches = search(index, [(i, t) for i, t in numbered if len(t)], len(terms), width, near_words, slack)
        found = matches if found is None else found.unionByName(matches)
    if blocks > 1:
        lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near")]
        found = found.groupBy("segment", "row", "doc_id", "n_words").agg(*lists)
    hit = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    return found.select(
        "doc_id",
        "n_words",
        "spans",
        F.size(F.array_distinct(hit)).cast("long").alias("n_hit"),
        *[F.array_sort(F.array_distinct(c)).alias(c) for c in ("items", "near")],
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` without any exact match; rows without ``doc_id`` all stay."""
    found = find_benchmark_texts(docs, benchmark, width).where("n_hit > 0").select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(found, docs["doc_id"] == found["_hit"], "left_anti")
