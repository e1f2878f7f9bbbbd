"""Near-duplicate documents by SimHash fingerprints, found through a covering code.

Every bit of a 64-bit fingerprint holds the majority of that bit over the hashes
of the text's shingles, so that similar texts differ in few bits. All pairs that
differ in at most three bits are found without comparing everything:

* The 64 bits are three blocks. Where at most three bits differ, two of the blocks
  differ in at most one bit each.
* The codewords of the binary Golay code cover the values of a block: each value
  lies within three bits of exactly one codeword, its own anchor. A value one bit
  away lies within four bits of that codeword.
* So each fingerprint is sent, for each two blocks, to every pair of anchors within
  four bits. Both fingerprints of a pair then meet at the own anchors of either.

Documents with equal fingerprints are compared once. An anchor receives only
different 64-bit numbers; they are compared in arrays, and only as many links leave
a group as it takes to connect it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from razao.llm.components import components, spanning_links
from razao.llm.text import text_column
from razao.operators.keys import pin

MAX_DISTANCE = 3
#: First bit and width of the blocks.
BLOCKS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
#: Anchors that a block's value can be within four bits of: its own, and five more at most.
NEAR = 6


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text's lower-cased word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    set_bits, n = np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, n, 50_000):  # bounds the memory that a long text takes
        spans = zip(starts[at : min(at + 50_000, n)], ends[at + width - 1 :])
        hashes = np.array([xxh64_intdigest(line[a:b], seed) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def _remainder(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit values by the generator polynomial; 0 for codewords."""
    for bit in range(22, 10, -1):
        values = np.where(values >> bit & 1, values ^ (GOLAY << bit - 11), values)
    return values


def _corrections() -> np.ndarray:
    """For each remainder the at most three bits that lead to the codeword."""
    flips = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)]
    table = np.zeros(2048, np.int64)
    table[_remainder(np.array(flips))] = flips
    return table


def near_anchors(values: np.ndarray, width: int) -> np.ndarray:
    """The own anchors of all values within one bit of each value, its own first.

    A row for each value with ``NEAR`` columns; -1 where there are no more.
    """
    table = _corrections()
    around = values[:, None] ^ np.array([0, *(1 << b for b in range(width))])
    anchors = around ^ table[_remainder(around)]
    own = anchors[:, :1].copy()
    anchors.sort(axis=1)
    again = np.zeros(anchors.shape, bool)
    again[:, 1:] = anchors[:, 1:] == anchors[:, :-1]
    anchors[again | (anchors == own)] = -1
    anchors = -np.sort(-anchors, axis=1)[:, : NEAR - 1]
    return np.concatenate([own, anchors], axis=1)


def anchored(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors to visit, the visiting fingerprint, and whether the anchor is its own."""
    near = [near_anchors((fingerprints >> np.uint64(first)).astype(np.int64) & (1 << width) - 1, width) for first, width in BLOCKS]
    parts = []
    for number, (i, j) in enumerate(combinations(range(3), 2)):
        a, b = near[i][:, :, None], near[j][:, None, :]
        visit = ((a >= 0) & (b >= 0)).reshape(len(fingerprints), -1)
        row, column = np.nonzero(visit)
        anchor = (number << 46 | a << 23 | b).reshape(len(fingerprints), -1)[row, column]
        parts.append((anchor, fingerprints[row], column == 0))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _linked(anchor: np.ndarray, value: np.ndarray, own: np.ndarray, distance: int):
    """Pairs of rows at one anchor within the distance; rows are sorted by anchor."""
    first, step = np.arange(len(anchor)), 1
    while len(first := first[first < len(anchor) - step]):
        first = first[anchor[first] == anchor[first + step]]
        second = first + step
        near = (own[first] | own[second]) & (np.bitwise_count(value[first] ^ value[second]) <= distance)
        yield first[near], second[near]
        step += 1


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``x``, ``y`` that connect all different fingerprints at most ``distance`` bits apart."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, value, own = anchored(batch.column("fp").to_numpy().view(np.uint64))
            for at in range(0, len(anchor), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[part]), pa.array(value[part].view(np.int64)), pa.array(own[part])], ["anchor", "fp", "own"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(anchor: np.ndarray, value: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
            a, b = spanning_links(len(anchor), _linked(anchor, value.view(np.uint64), own, distance))
            return pa.RecordBatch.from_arrays([pa.array(value[a]), pa.array(value[b])], ["x", "y"])

        held = None
        for batch in batches:
            rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "fp", "own")]
            held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
            last = np.searchsorted(held[0], held[0][-1])  # the last anchor may go on in the next batch
            if last:
                yield links(*(x[:last] for x in held))
                held = [x[last:] for x in held]
        if held is not None:
            yield links(*held)

    visits = fingerprints.select("fp").mapInArrow(visit, "anchor long, fp long, own boolean")
    met = visits.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(compare, "x long, y long").distinct()


def simhash_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id that links lead to, for every row. NULL and empty texts have
    fingerprint 0 and are linked like any other. A row without ``doc_id`` gets the
    component of its fingerprint, NULL if only such rows have it.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be between 0 and {MAX_DISTANCE}")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in text_column(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = pin(source.mapInArrow(hashed, "doc_id long, fp long"), "fingerprints")
    firsts = pin(prints.groupBy("fp").agg(F.min("doc_id").alias("first")).where("first is not null"), "first-documents")
    links = linked_fingerprints(firsts, distance)
    ids = links.join(firsts.select(F.col("fp").alias("x"), F.col("first").alias("a")), "x").join(
        firsts.select(F.col("fp").alias("y"), F.col("first").alias("b")), "y"
    )
    found = components(ids.select("a", "b"))
    named = firsts.join(found, F.col("first") == F.col("id"), "left").select(
        F.col("fp").alias("_fp"), F.coalesce("component", "first").alias("component_id")
    )
    named = pin(named, "components")
    return prints.join(named, F.col("fp") == F.col("_fp"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_similar(docs: DataFrame, shingle_words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their group, one for each group.

    Of rows with the same ``doc_id`` one stays; rows without ``doc_id`` all stay.
    """
    groups = simhash_duplicates(docs, shingle_words, distance)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, docs["doc_id"] == first["_first"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))
