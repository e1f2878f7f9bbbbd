"""Reading embeddings in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def finite_vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and components, in double precision, of the vectors of each length.

    Vectors that are NULL, empty or hold a NULL or non-finite component are left out.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        x = flat[starts[rows][:, None] + np.arange(size)]
        fine = np.isfinite(x).all(1)
        if fine.any():
            yield rows[fine], x[fine]
