"""Hard negatives for contrastive training, scored with tables of subset sums (four Russians).

Vectors are scaled to whole numbers. A candidate is stored as bit planes: for each
bit of its components, one byte holds that bit of eight dimensions. An anchor has, for
each eight dimensions, a table of the sums of all 256 subsets of its components. A
byte of a plane is a place in that table, so the exact inner product takes one look-up
and one addition for every eight dimensions and bit, with the planes shifted by their bit.

All anchors meet all rows, block by block. A first pass finds each anchor's positives,
and only rows of its own label are scored for it. A second pass finds, for each
positive, the best rows of other labels whose score lies in a band below the positive's.

Most rows can't be among the best. So a block is first scored by its highest planes
only. What the other planes can add is limited by the length of the part left out,
and only pairs that may still reach the anchor's best scores so far are scored in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from razao.llm.vectors import finite_vectors
from razao.operators.keys import pin

#: Larger scaled components could make a score that 64 bits do not hold.
LARGEST = 1 << 26
#: Anchors whose tables are held at a time.
TABLES = 128
#: Highest planes, with the sign's, that all rows are scored by.
TOP_PLANES = 6
#: Rows of a block that are searched first, so that fewer of the others have to be scored in full.
FIRST_ROWS = 512
#: Below every score.
LOWEST = -(1 << 62)


def bit_planes(x: np.ndarray) -> np.ndarray:
    """Bytes by bit, group of eight dimensions and row; the last bit is the sign."""
    bits = max(int(np.abs(x).max()).bit_length(), 1) + 1
    return np.stack([np.packbits((x >> b & 1).astype(np.uint8), axis=1).T for b in range(bits)])


def inner_products(anchors: np.ndarray, planes: np.ndarray, largest: float | None = None) -> np.ndarray:
    """Exact inner products of a few anchors (rows) with all rows of the planes (columns).

    ``largest`` is a number that none of them exceeds, if one is known.
    """
    bits, groups, rows = planes.shape
    if largest is None:
        largest = int(np.abs(anchors).sum(1).max()) << bits
    # Sums on the way may overflow; that cancels out as long as the result fits.
    kind = np.int16 if largest < 2**15 else np.int32 if largest < 2**31 else np.int64
    padded = np.pad(anchors, ((0, 0), (0, 8 * groups - anchors.shape[1]))).astype(kind).T.reshape(groups, 8, -1)
    tables = np.zeros((groups, 256, len(anchors)), kind)
    for j in range(8):  # subsets with one more dimension: those before it, plus its component
        tables[:, 1 << j : 2 << j] = tables[:, : 1 << j] + padded[:, 7 - j, None]
    out = np.zeros((rows, len(anchors)), kind)
    for a in range(0, rows, 1024):  # small enough to stay in the processor's cache
        part, total = planes[:, :, a : a + 1024].astype(np.intp), out[a : a + 1024]
        found = np.empty_like(total)
        for b in reversed(range(bits)):
            total <<= 1
            for table, at in zip(tables, part[b]):
                np.take(table, at, axis=0, out=found, mode="clip")
                total += found
            if b == bits - 1:
                np.negative(total, out=total)
    return out.T


def _length(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x.astype(float) ** 2).sum(1))


class Candidates:
    """Rows that anchors are compared with."""

    def __init__(self, x: np.ndarray):
        self.x = x
        self.dropped = max(int(np.abs(x).max()).bit_length() + 1 - TOP_PLANES, 0)
        top = x >> self.dropped
        self.planes, self.top_length = bit_planes(top), _length(top).max()
        # The part left out lies around the middle of its range.
        self.middle = ((1 << self.dropped) - 1) / 2
        self.left_out = _length(x - (top << self.dropped) - self.middle).max()

    def reaching(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of anchor and row, and the exact score, of all pairs that score at least the anchor's ``least``."""
        lengths = _length(anchors)
        top = inner_products(anchors, self.planes, lengths.max() * self.top_length + 1).T
        needed = (least - self.middle * anchors.sum(1) - self.left_out * lengths) / (1 << self.dropped) - 1
        limit = np.iinfo(top.dtype).max // 2 if top.dtype == np.int64 else np.iinfo(top.dtype).max
        needed = np.clip(np.floor(needed), -limit, limit).astype(top.dtype)
        at, i = np.divmod(np.flatnonzero(top >= needed), len(anchors))
        if 8 * len(at) > top.size:
            scores = inner_products(anchors, bit_planes(self.x))[i, at].astype(np.int64)
        else:
            scores = np.einsum("ij,ij->i", anchors[i], self.x[at])
        fit = scores >= least[i]
        return i[fit], at[fit], scores[fit]


def _best(group: np.ndarray, at: np.ndarray, scores: np.ndarray, k: int, floors: np.ndarray) -> np.ndarray:
    """Which are the ``k`` highest scores of their group, the earlier of equal ones; raises ``floors`` to each group's k-th."""
    order = np.lexsort((at, -scores, group))
    sorted_group = group[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_group, sorted_group)
    last = order[rank == k - 1]
    floors[group[last]] = np.maximum(floors[group[last]], scores[last])
    return order[rank < k]


def _scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows with their scaled vector and a number of their own, those of a label together."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in finite_vectors(batch.column("embedding")):
                scaled = np.floor(scale * x)
                fit = np.abs(scaled).max(1) < LARGEST
                whole = scaled[fit].astype(np.int32)
                kept = batch.select(["vec_id", "label"]).take(pa.array(at[fit]))
                data = pa.array([w.tobytes() for w in whole], pa.binary())
                yield pa.RecordBatch.from_arrays([*kept.columns, data], ["vec_id", "label", "x"])

    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    source = known.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    scaled = source.mapInArrow(rows, "vec_id long, label long, x binary")
    scaled = scaled.repartitionByRange("label", "vec_id").sortWithinPartitions("label", "vec_id")
    return pin(scaled.select(F.monotonically_increasing_id().alias("row"), "*"), "scaled-vectors")


def _blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Rows of equal vector length in blocks, each a table in Arrow's stream format sorted by vec_id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}

        def block(size: int) -> pa.RecordBatch:
            table = pa.Table.from_batches(held.pop(size)).sort_by([("vec_id", "ascending"), ("row", "ascending")])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_table(table.combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([sink.getvalue().to_pybytes()])], ["size", "data"])

        for batch in batches:
            sizes = pa.compute.binary_length(batch.column("x")).to_numpy()
            for size in np.unique(sizes).tolist():
                same = batch.filter(pa.array(sizes == size))
                for a in range(0, len(same), block_rows):
                    held.setdefault(size, []).append(same[a : a + block_rows])
                    if sum(map(len, held[size])) >= block_rows:
                        yield block(size)
        for size in list(held):
            yield block(size)

    return rows.mapInArrow(cut, "size int, data binary")


def _opened(data: bytes) -> tuple[pa.Table, np.ndarray]:
    """A block's rows and their vectors."""
    table = pa.ipc.open_stream(data).read_all().combine_chunks()
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.int32).reshape(len(table), -1)
    return table, x.astype(np.int64)


#: Finds anchor, part, row and score of the best pairs of two blocks, given each anchor and part's k-th best score so far.
Search = Callable[[pa.Table, np.ndarray, pa.Table, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, ...]]]


def _search(anchors: DataFrame, blocks: DataFrame, search: Search, parts: int) -> DataFrame:
    """What ``search`` finds in each block for each block of anchors: ``row`` of the anchor, ``part``, ``vec_id`` and ``score``.

    Anchors are dealt to all places, blocks to one each. A place has several blocks, since
    the best scores of earlier ones spare work in later ones. Spark sends the anchors to all
    tasks instead where they are few.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, np.ndarray] = {}
        for batch in batches:
            for asked, data in zip(batch.column("anchors"), batch.column("data")):
                (mine, a), (others, x) = _opened(asked.as_py()), _opened(data.as_py())
                so_far = floors.setdefault(mine["row"][0].as_py(), np.full(len(a) * parts, LOWEST))
                rows, found = mine["row"].to_numpy(), [(np.zeros(0, np.int64),) * 4]
                for piece in (slice(0, FIRST_ROWS), slice(FIRST_ROWS, len(x))):
                    if len(x[piece]):
                        some = others[piece]
                        ids = some["vec_id"].to_numpy()
                        found += [(rows[i], part, ids[at], scores) for i, part, at, scores in search(mine, a, some, x[piece], so_far)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["row", "part", "vec_id", "score"])

    most = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = max(min(most, blocks.count() // 4), 1)
    dealt = blocks.withColumn("place", F.pmod(F.xxhash64("data"), F.lit(places)).cast("int"))
    asked = anchors.select("size", F.col("data").alias("anchors"), F.explode(F.sequence(F.lit(0), F.lit(places - 1))).alias("place"))
    return dealt.join(asked, ["place", "size"]).select("anchors", "data").mapInArrow(compare, "row long, part long, vec_id long, score long")


def _ranked(found: DataFrame, group: list[str], k: int) -> DataFrame:
    """The first ``k`` of each group by falling score, then vec_id, with their ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_rows: int = 4096,
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition
    on ``vec_id`` and ``label``. Vectors are multiplied by ``scale`` and rounded down, and a
    score is the inner product with the anchor. An anchor's positives are the first
    ``positives`` other rows of its label by falling score, then vec_id. For each of them,
    the first ``negatives`` rows of other labels with a score between the two
    percentages ``band`` of the positive's are returned, if there are any: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows without vec_id or label take no part, nor do vectors that are NULL, empty, hold
    NULL or non-finite components or one that reaches 2^26 when scaled. Only vectors
    of equal length are compared. A repeated row is another row with the same vec_id.
    """
    rows = _scaled(vectors, scale)
    blocks = pin(_blocks(rows, block_rows), "candidate-blocks")
    anchors = rows.where(is_anchor)

    def same_label(mine: pa.Table, a: np.ndarray, others: pa.Table, x: np.ndarray, floors: np.ndarray):
        labels, other_labels = mine["label"].to_numpy(), others["label"].to_numpy()
        numbers, other_numbers = mine["row"].to_numpy(), others["row"].to_numpy()
        for label in np.intersect1d(labels, other_labels):
            of_label, chosen = np.flatnonzero(other_labels == label), np.flatnonzero(labels == label)
            candidates = Candidates(x[of_label])
            for start in range(0, len(chosen), TABLES):
                few = chosen[start : start + TABLES]
                i, at, scores = candidates.reaching(a[few], floors[few])
                i, at = few[i], of_label[at]
                other = np.flatnonzero(numbers[i] != other_numbers[at])
                best = other[_best(i[other], at[other], scores[other], positives, floors)]
                yield i[best], np.zeros(len(best), np.int64), at[best], scores[best]

    found = _search(_blocks(anchors.hint("rebalance"), block_rows), blocks, same_label, 1)
    chosen = pin(_ranked(found, ["row"], positives).select("row", F.col("rank").alias("part"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = band

    def below_positive(mine: pa.Table, a: np.ndarray, others: pa.Table, x: np.ndarray, floors: np.ndarray):
        labels, other_labels, candidates = mine["label"].to_numpy(), others["label"].to_numpy(), Candidates(x)
        targets = mine["targets"].combine_chunks()
        wanted, (part, score) = pa.compute.list_parent_indices(targets).to_numpy(), targets.flatten().flatten()
        scores_of = np.full((len(a), positives), -1)
        scores_of[wanted, part.to_numpy() - 1] = score.to_numpy()
        # No score lies in the band below a negative one.
        lowest = np.where(scores_of < 0, -LOWEST, -(-low * scores_of // 100))
        for start in range(0, len(a), TABLES):
            few = slice(start, start + TABLES)
            if len(np.union1d(labels[few], other_labels)) == 1:
                continue
            least = np.maximum(lowest, floors.reshape(-1, positives))[few].min(1)
            i, at, scores = candidates.reaching(a[few], least)
            other = labels[few][i] != other_labels[at]
            i, at, scores = i[other] + start, at[other], scores[other]
            inside = (scores[:, None] >= lowest[i]) & (100 * scores[:, None] <= high * scores_of[i])
            pair, part = np.nonzero(inside & (scores[:, None] >= floors.reshape(-1, positives)[i]))
            i, at, scores = i[pair], at[pair], scores[pair]
            best = _best(i * positives + part, at, scores, negatives, floors)
            yield i[best], part[best] + 1, at[best], scores[best]

    targets = chosen.groupBy("row").agg(F.collect_list(F.struct("part", "positive_score")).alias("targets"))
    asked = _blocks(anchors.join(targets, "row").hint("rebalance"), block_rows)
    ranked = _ranked(_search(asked, blocks, below_positive, positives), ["row", "part"], negatives)
    ranked = ranked.select("row", "part", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    names = anchors.select("row", F.col("vec_id").alias("anchor_id"))
    return (
        ranked.join(chosen, ["row", "part"])
        .join(names, "row")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
