"""Whiten embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without ever forming it: all
that leaves the data are products of the covariance with a few dozen vectors, each
one pass over the centred rows.

1. A block of vectors, some more than are wanted, is multiplied with the covariance.
   Its best approximations to eigenvectors are taken from the small matrix that the
   block and its image form (Rayleigh-Ritz).
2. If the images of the wanted ones are their multiples to within rounding, they are
   certified and the search ends.
3. Otherwise a Chebyshev polynomial of the covariance is applied to the block, one pass
   for each degree. It stays small on the unwanted part of the spectrum and grows
   steeply above it. The block is made orthonormal again, and the search goes on.

Vectors are scaled to whole numbers, so that their sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.llm.vectors import finite_vectors
from razao.operators.keys import pin

#: Vectors are stored in blocks of about this size.
BLOCK_BYTES = 4_000_000
#: Directions whose variance is a smaller share than this of the largest one are rounding errors.
LEAST_VARIANCE = 1e-10


@dataclass(frozen=True)
class Whitening:
    """What the vectors are centred on, projected on and scaled by."""

    rows: int
    sums: np.ndarray  # exact sums of the scaled vectors
    values: np.ndarray  # leading eigenvalues of their covariance, falling
    directions: np.ndarray  # one unit eigenvector for each column
    total: float  # sum of all eigenvalues
    identity_error: float  # largest difference between the whitened vectors' covariance and the identity


def _scaled_blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable vectors times ``scale``, rounded down, as 64-bit integers in blocks of equal vector length."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in finite_vectors(batch.column("embedding")):
                step = max(1, BLOCK_BYTES // (8 * x.shape[1]))
                for a in range(0, len(x), step):
                    ids = batch.column("vec_id").take(pa.array(rows[a : a + step]))
                    whole = np.floor(scale * x[a : a + step]).astype(np.int64)
                    columns = [
                        pa.array([x.shape[1]], pa.int32()),
                        pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                        pa.array([whole.tobytes()], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["size", "ids", "x"])

    source = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return pin(source.mapInArrow(blocks, "size int, ids array<long>, x binary"), "scaled-vectors")


def _sum_over(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part``, a matrix with a row for each dimension, over all blocks of vectors.

    Each task adds up its own blocks; Spark adds up the tasks' matrices.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column("x"):
                found = part(np.frombuffer(data.as_buffer(), np.int64).reshape(-1, size))
                total = found if total is None else total + found
        if total is not None:
            values = pa.array(total.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), values], ["cell", "value"])

    kind = "long" if part(np.zeros((1, size), np.int64)).dtype == np.int64 else "double"
    cells = blocks.select("x").mapInArrow(partial, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toArrow()
    out = np.zeros(found.num_rows, np.int64 if kind == "long" else float)
    out[found["cell"].to_numpy()] = found["value"].to_numpy()
    return out.reshape(size, -1)


def leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray],
    size: int,
    wanted: int,
    guards: int = 24,
    growth: float = 1e8,
    tolerance: float = 1e-12,
    rounds: int = 100,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest eigenvalues, their eigenvectors and the eigenvectors' images under a symmetric matrix.

    The matrix has no negative eigenvalues and is known by ``multiply`` alone. ``guards``
    more vectors than wanted make the last wanted ones converge, and ``growth`` bounds what
    one polynomial does to the largest eigenvalue. An eigenvector is
    certified when its image differs from its multiple by no more than ``tolerance``
    times the largest eigenvalue.
    """
    wanted = min(wanted, size)
    start = np.random.default_rng(0).normal(size=(size, min(size, wanted + guards)))
    block, lowest = np.linalg.qr(start)[0], np.inf
    for _ in range(rounds):
        image = multiply(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        error = np.linalg.norm(image - block * values, axis=0)
        if error[:wanted].max() <= tolerance * values[0]:
            return values[:wanted], block[:, :wanted], image[:, :wanted]
        # The unwanted part of the spectrum reaches from the lowest value seen to the block's last one.
        lowest = max(0.0, min(lowest, values[-1] - error[-1]))
        middle, half = (values[-1] + lowest) / 2, max((values[-1] - lowest) / 2, 1e-3 * values[0])
        # The largest eigenvalue grows by cosh(degree x steepness); beyond 1e16 rounding would drown the others.
        steepness = np.arccosh(max((values[0] - middle) / half, 1.01))
        before, now = block, (image - middle * block) / half
        for _ in range(int(np.arccosh(growth) / steepness) - 1):
            before, now = now, 2 / half * (multiply(now) - middle * now) - before
            largest = np.abs(now).max()
            before, now = before / largest, now / largest
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"no eigenvectors of the wanted precision within {rounds} rounds")


def _fit(blocks: DataFrame, size: int, components: int) -> Whitening:
    counted = _sum_over(blocks, size, lambda x: np.column_stack([x.sum(0), np.full(size, len(x))]))
    n, sums = int(counted[0, 1]), counted[:, 0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    total = _sum_over(blocks, size, lambda x: (centred(x) ** 2).sum(0)).sum() / n
    if not total:  # equal vectors have no direction to whiten
        return Whitening(n, sums, np.zeros(0), np.zeros((size, 0)), 0.0, 0.0)

    def multiply(q: np.ndarray) -> np.ndarray:
        return _sum_over(blocks, size, lambda x: (c := centred(x)).T @ (c @ q)) / n

    values, directions, image = leading_eigenvectors(multiply, size, components)
    some = values > LEAST_VARIANCE * values[0]
    values, directions, image = values[some], directions[:, some], image[:, some]
    covariance = directions.T @ image / np.sqrt(np.outer(values, values))
    return Whitening(n, sums, values, directions, float(total), float(np.abs(covariance - np.eye(len(values))).max()))


def _squared_deviations(x: np.ndarray, fit: Whitening) -> list[int]:
    """Exact sums over the dimensions of (n x - S)^2."""
    apart = fit.rows * x - fit.sums
    if float(np.abs(apart).max()) ** 2 * x.shape[1] >= 2.0**62:
        apart = apart.astype(object)
    return (apart**2).sum(1).tolist()


def whiten_vectors(vectors: DataFrame, components: int = 32, scale: int = 64) -> tuple[DataFrame, Whitening]:
    """Whitened vectors and the transformation that they come from.

    ``vectors`` has ``vec_id`` and ``embedding``. Each component is multiplied by
    ``scale`` and rounded down first. The result has a row for each usable vector:
    ``vec_id``, ``deviation`` (decimal(38,0), the exact sum of squares of n times the
    scaled vector less the sum of all n) and ``whitened``, an array of doubles with unit
    variance and no correlation. It is shorter than ``components`` where the vectors
    have fewer dimensions or do not vary in so many directions.

    Vectors that are NULL, empty or hold NULL or non-finite components are left out, and
    so are those of another length than most. Repeated rows count as often as they
    occur. Without usable vectors the result is empty.
    """
    blocks = _scaled_blocks(vectors, scale)
    lengths = blocks.groupBy("size").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("size"))
    size = (lengths.first() or {"size": 0})["size"]
    blocks = blocks.where(F.col("size") == size)
    fit = _fit(blocks, size, components) if size else Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_unit = fit.directions / np.sqrt(fit.values)
        for batch in batches:
            for ids, data in zip(batch.column("ids"), batch.column("x")):
                x = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, size)
                found = (fit.rows * x - fit.sums) / fit.rows @ to_unit
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1])
                columns = [
                    ids.values,
                    pa.array(map(Decimal, _squared_deviations(x, fit)), pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(ends, pa.array(found.ravel())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    return blocks.select("ids", "x").mapInArrow(project, schema), fit
