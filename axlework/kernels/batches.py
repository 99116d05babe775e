"""Conversions between Arrow batches and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield a partition as consecutive tables of ``chunk_size`` rows. Only the last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        while buffered_rows >= chunk_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, chunk_size)
            buffer = table.slice(chunk_size).to_batches()
            buffered_rows = buffered_rows - chunk_size
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(list_array).to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_training_arrays(examples: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``features``, ``label`` and ``weight`` columns as NumPy arrays."""
    return (
        to_matrix(examples["features"]),
        examples["label"].to_numpy(),
        examples["weight"].to_numpy(),
    )


def to_design_arrays(examples: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``features`` with an intercept column appended, ``label`` as integer class ids, and ``weight``."""
    features, label, weight = to_training_arrays(examples)
    return np.column_stack([features, np.ones(len(label))]), label.astype(int), weight
