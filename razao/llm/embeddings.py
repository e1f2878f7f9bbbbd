"""Near-duplicate embeddings with an epsilon grid order join.

Unit vectors with cosine of at least t are at most ``sqrt(2 - 2 t)``, epsilon,
apart. The vectors are projected on their leading principal directions, which
brings no two of them further apart, and sorted by their cells in a grid of that
width. Neighbours in this order are close in space, so the sorted sequence is
stored in blocks with the box that each covers:

* Two blocks meet only if their boxes are at most epsilon apart.
* Within a pair of blocks, the longer interval is halved again and again; intervals
  whose boxes are too far apart are left out, small ones are compared in full.

Equal vectors are joined once and counted as often as they occur. The pairs of a
dense group are counted where they are found; only as many links as it takes to
connect the group leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.llm.components import components, spanning_links
from razao.operators.keys import pin

#: Leading principal directions that make up the grid.
DIRECTIONS = 4
#: Rounding of distances; the cosine itself decides.
ROUNDING = 1e-9


def unit_vector(values) -> bytes | None:
    """The vector scaled to length 1 in double precision; None if that is impossible."""
    x = np.array(values if values is not None and None not in values else [], float)
    if not len(x) or not np.isfinite(x).all() or not x.any():
        return None
    x = x / np.abs(x).max()
    return (x / np.sqrt(x @ x) + 0.0).tobytes()


def principal_directions(vectors: DataFrame, sample_rows: int = 5_000) -> dict[int, np.ndarray]:
    """Leading principal directions by vector length, from a sample of at most ``sample_rows`` vectors.

    They decide the order only. Any directions give the same links.
    """
    rows = vectors.orderBy(F.xxhash64("vector"), "vector").limit(sample_rows).select("vector").collect()
    by_size: dict[int, list[np.ndarray]] = {}
    for r in rows:
        x = np.frombuffer(r["vector"])
        by_size.setdefault(len(x), []).append(x)
    out = {}
    for size, found in by_size.items():
        x = np.stack(found)
        x = x - x.mean(0)
        out[size] = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :DIRECTIONS]
    return out


def _projected(x: np.ndarray, directions: dict[int, np.ndarray]) -> np.ndarray:
    """Grid coordinates; vectors of a length that the sample lacks use their first components."""
    p = x @ directions[x.shape[1]] if x.shape[1] in directions else x[:, :DIRECTIONS]
    return np.pad(p, ((0, 0), (0, DIRECTIONS - p.shape[1])))


def _apart(p: np.ndarray, q: np.ndarray) -> float:
    """Distance between the boxes around two sets of points."""
    gap = np.maximum(np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)), 0)
    return float(np.sqrt(gap @ gap))


def close_intervals(p: np.ndarray, q: np.ndarray, epsilon: float, same: bool, small: int = 256) -> Iterator[tuple[slice, slice]]:
    """Pairs of intervals of two sequences that can hold points within epsilon.

    With ``same`` both are one sequence, and each pair of intervals comes once.
    """
    todo = [(0, len(p), 0, len(q))]
    while todo:
        a, b, c, d = todo.pop()
        if same and d <= a or _apart(p[a:b], q[c:d]) > epsilon + ROUNDING:
            continue
        if max(b - a, d - c) <= small:
            yield slice(a, b), slice(c, d)
        elif b - a >= d - c:
            todo += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            todo += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def _blocks(vectors: DataFrame, directions: dict[int, np.ndarray], epsilon: float, block_bytes: int) -> DataFrame:
    """The vectors in epsilon grid order, in blocks with the boxes that they cover."""
    cells = [f"c{i}" for i in range(DIRECTIONS)]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.zeros((batch.num_rows, DIRECTIONS), np.int32)
            for i, v in enumerate(batch.column("vector").to_pylist()):
                cell[i] = np.floor(_projected(np.frombuffer(v)[None], directions)[0] / epsilon)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cell.T)], [*batch.schema.names, *cells])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[dict]) -> pa.RecordBatch:
            x = np.stack([np.frombuffer(r["vector"]) for r in rows])
            p = _projected(x, directions)
            columns = [[[r["id"] for r in rows]], [[r["copies"] for r in rows]], [x.tobytes()], [p.min(0)], [p.max(0)]]
            types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
            arrays = [pa.array([rows[0]["label"]], pa.int64()), pa.array([x.shape[1]], pa.int32())]
            arrays += [pa.array(c, t) for c, t in zip(columns, types)]
            return pa.RecordBatch.from_arrays(arrays, ["label", "size", "ids", "copies", "vectors", "low", "high"])

        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                group = row["label"], len(row["vector"])
                if held and (group != (held[0]["label"], len(held[0]["vector"])) or len(held) * group[1] >= block_bytes):
                    yield block(held)
                    held = []
                held.append(row)
        if held:
            yield block(held)

    order = ["label", F.length("vector"), *cells, "id"]
    located = vectors.mapInArrow(locate, "label long, vector binary, id long, copies long, " + ", ".join(f"{c} int" for c in cells))
    schema = "label long, size int, ids array<long>, copies array<long>, vectors binary, low array<double>, high array<double>"
    stored = located.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, schema)
    return pin(stored.select(F.expr("uuid()").alias("block"), "*"), "vector-blocks")


def _compare(pairs: DataFrame, directions: dict[int, np.ndarray], threshold: float, epsilon: float) -> DataFrame:
    """For each pair of blocks, counts of links by vector (``b`` NULL) and links that connect them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                same = row["block"] == row["other"]
                sides = [(np.array(row[i + "ids"]), np.array(row[i + "copies"])) for i in ("", "o_")]
                x, y = (np.frombuffer(row[i + "vectors"]).reshape(-1, row["size"]) for i in ("", "o_"))
                (ids, copies), (o_ids, o_copies) = sides
                n, o_n, shift = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64), 0 if same else len(x)

                def links():
                    nonlocal n, o_n
                    for a, b in close_intervals(_projected(x, directions), _projected(y, directions), epsilon, same):
                        near = x[a] @ y[b].T >= threshold
                        if same:
                            near &= np.arange(a.start, a.stop)[:, None] < np.arange(b.start, b.stop)
                        n[a] += near @ o_copies[b]
                        o_n[b] += copies[a] @ near
                        i, j = np.nonzero(near)
                        yield i + a.start, j + b.start + shift

                every = ids if same else np.concatenate([ids, o_ids])
                i, j = spanning_links(len(every), links())
                total = n + o_n if same else np.concatenate([n, o_n])
                some = np.flatnonzero(total)
                a, b = np.concatenate([every[some], every[i]]), pa.array([*[None] * len(some), *every[j].tolist()], pa.int64())
                count = np.concatenate([total[some], np.zeros(len(i), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), b, pa.array(count)], ["a", "b", "n"])

    return pairs.mapInArrow(compare, "a long, b long, n long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, block_bytes: int = 500_000) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    vec_id that links lead to, its own included) and ``kept``, whether the two ids
    are equal, for every row. Rows without label or vec_id, and vectors that are
    NULL, empty, zero or hold NULL or non-finite components, link with nothing;
    neither do vectors of different length. Repeated rows are copies and link.
    """
    epsilon = float(np.sqrt(max(2 - 2 * threshold, 0.0))) or ROUNDING

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = pa.array([unit_vector(v) for v in batch.column("embedding").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), scaled], ["vec_id", "label", "vector"])

    source = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    units = pin(source.mapInArrow(scale, "vec_id long, label long, vector binary"), "unit-vectors")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    different = pin(
        units.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    directions = principal_directions(different)
    blocks = _blocks(different, directions, epsilon, block_bytes)
    box = blocks.select("block", "label", "size", "low", "high")
    other = box.toDF("other", "o_label", "o_size", "o_low", "o_high")
    near = (F.col("label") == F.col("o_label")) & (F.col("size") == F.col("o_size")) & (F.col("block") <= F.col("other"))
    for i in range(DIRECTIONS):
        near &= (F.col("low")[i] - epsilon - ROUNDING <= F.col("o_high")[i]) & (F.col("o_low")[i] - epsilon - ROUNDING <= F.col("high")[i])
    content = blocks.select("block", "ids", "copies", "vectors")
    pairs = (
        box.join(other, near)
        .select("block", "other", "size")
        .join(content, "block")
        .join(content.toDF("other", "o_ids", "o_copies", "o_vectors"), "other")
    )
    found = pin(_compare(pairs, directions, threshold, epsilon), "vector-links")
    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = components(found.where("b is not null").select("a", "b")).withColumnRenamed("id", "member")
    known = (
        different.join(counts, "id", "left")
        .join(groups, F.col("id") == F.col("member"), "left")
        .select(
            F.col("label").alias("_label"),
            F.col("vector").alias("_vector"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    known = pin(known, "vector-groups")
    joined = units.join(known, usable & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
