"""Convert batches of numeric rows between Spark, Arrow and NumPy."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def vector(columns: Iterable[Column | str]) -> Column:
    """Combine the columns into an array of doubles."""
    return F.array(*columns).cast("array<double>")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, num_cols: int) -> np.ndarray:
    """Convert an Arrow list array to a writable NumPy matrix, replacing null elements with NaN."""
    return np.array(
        pc.list_flatten(vectors).to_numpy(zero_copy_only=False), dtype=float
    ).reshape(-1, num_cols)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def group_batches(batches: Iterable[Batch], min_rows: int) -> Iterator[list[Batch]]:
    """Group consecutive batches until they reach ``min_rows`` or the input ends, to amortise per-call overhead."""
    group, row_count = [], 0
    for batch in batches:
        group.append(batch)
        if (row_count := row_count + len(batch)) >= min_rows:
            yield group
            group, row_count = [], 0
    if row_count:
        yield group
