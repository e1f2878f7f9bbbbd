"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces and one shorter first
piece; all others stay whole. How well pieces fit together depends on their
lengths alone, and there are only ``capacity`` different lengths. So the packing
is decided on the number of pieces of each length:

1. Pieces longer than a third of a sequence: at most two of them fit together.
   From the longest down, each is matched with the longest partner that fits.
2. Shorter pieces, from the longest down, go where they leave the smallest gap;
   new sequences are opened only when no gap is large enough.

Pieces of one length are interchangeable. They are numbered across the cluster,
and a piece's number selects its place in the plan. The plan is as small for a
billion documents as for a thousand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.llm.places import number_within
from razao.llm.text import runs
from razao.llm.tokens import encoder
from razao.operators.keys import pin


def cut_points(length: int, capacity: int) -> list[int]:
    """Starts of the pieces of a document: the first takes what full pieces leave over."""
    return [0, *range(length % capacity or capacity, length, capacity)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    One row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids_crc32`` and, if asked for, ``ids``: little-endian unsigned 32-bit
    numbers. A NULL text counts as empty and gives the end id alone.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
            for run in runs(texts):
                rows = []
                for doc_id, text in zip(ids[run], texts[run]):
                    tokens = encode(text) + end
                    starts = cut_points(len(tokens) // 4, capacity)
                    for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(tokens) // 4])):
                        piece = tokens[4 * a : 4 * b]
                        rows.append((doc_id, i, a, b - a, crc32(piece), *[piece] * with_ids))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 5 + with_ids]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


@dataclass
class PackingPlan:
    """Places for pieces by length.

    Each stretch covers ``count`` pieces of one length, ``each`` of them in every
    sequence from ``sequence`` on, the first of them at ``offset``.
    """

    capacity: int
    sequences: int = 0
    stretches: list[tuple[int, int, int, int, int]] = field(default_factory=list)  # length, count, each, sequence, offset
    gaps: dict[int, list[tuple[int, int]]] = field(default_factory=dict)  # gap: (first sequence, how many)
    sizes: list[int] = field(default_factory=list)  # heap of the gaps

    def open(self, count: int) -> tuple[int, int, int]:
        """New empty sequences: their gap, the first and how many."""
        self.sequences += count
        return self.capacity, self.sequences - count, count

    def place(self, length: int, count: int, each: int, gap: int, first: int) -> int:
        """Put ``count`` pieces into sequences with a gap, ``each`` per sequence; returns how many sequences that takes."""
        self.stretches.append((length, count, each, first, self.capacity - gap))
        return -(-count // each)

    def leave(self, gap: int, first: int, count: int) -> None:
        """Note sequences with room for more."""
        if gap and count:
            if gap not in self.gaps:
                self.gaps[gap] = []
            self.gaps[gap].append((first, count))


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Decide the places of ``counts[length]`` pieces of each length."""
    plan, left = PackingPlan(capacity), np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    third = capacity // 3
    for length in range(capacity, third, -1):
        while left[length]:
            left[length] -= 1
            fitting = np.flatnonzero(left[third + 1 : min(length, capacity - length) + 1])
            left[length] += 1
            if not len(fitting):
                gap, first, n = plan.open(int(left[length]))
                plan.place(length, n, 1, gap, first)
                plan.leave(gap - length, first, n)
                left[length] = 0
                break
            partner = third + 1 + int(fitting[-1])
            n = int(left[length] // 2 if partner == length else min(left[length], left[partner]))
            gap, first, _ = plan.open(n)
            plan.place(length, n, 1, gap, first)
            plan.place(partner, n, 1, gap - length, first)
            plan.leave(gap - length - partner, first, n)
            left[length] -= n
            left[partner] -= n
    for length in range(third, 0, -1):
        n = int(left[length])
        # Gaps from the smallest that fits up; what a gap keeps is smaller than this length.
        fitting = [g for g in plan.gaps if g >= length]
        heapq.heapify(fitting)
        while n:
            if fitting:
                gap = fitting[0]
                first, bins = plan.gaps[gap].pop()
                if not plan.gaps[gap]:
                    del plan.gaps[heapq.heappop(fitting)]
            else:
                gap, first, bins = plan.open(-(-n // (capacity // length)))
            each = gap // length
            full = min(bins, n // each)
            if full:
                plan.place(length, full * each, each, gap, first)
                plan.leave(gap - each * length, first, full)
                n -= full * each
            if n and full < bins:
                plan.place(length, n, n, gap, first + full)
                plan.leave(gap - n * length, first + full, 1)
                n, full = 0, full + 1
            plan.leave(gap, first + full, bins - full)
    return plan


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """Give every piece of every document a place in a training sequence.

    Returns the rows of ``token_pieces`` with ``sequence_id`` and ``offset``, the
    piece's first position there; within a sequence the pieces follow each other
    without gaps from 0. Repeated rows are packed as often as they occur.
    """
    pieces = pin(token_pieces(docs, tokenizer, capacity, end_id, with_ids), "pieces")
    counts = pieces.groupBy("length").count().collect()  # at most one row for each possible length
    plan = plan_packing({r["length"]: r["count"] for r in counts}, capacity)
    # For each length its stretches in order, addressed by length * span + pieces before.
    span = 1 + max((r["count"] for r in counts), default=0)
    stretch = np.array(sorted(plan.stretches, key=lambda s: s[0]), np.int64).reshape(-1, 5)
    length, count, each, sequence, offset = stretch.T
    before = np.cumsum(count) - count
    before -= before[np.searchsorted(length, length)] if len(length) else 0
    begin = length * span + before

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(begin, size * span + number, "right") - 1
            nth = number - before[at]
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "number"]
            places = [sequence[at] + nth // each[at], offset[at] + nth % each[at] * size]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, places)], names)

    names = [*pieces.columns, "sequence_id", "offset"]
    numbered = number_within(pieces, "length", ["doc_id", "piece"], "number", cells=256)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")
