"""Helpers for Python code that runs inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from axlework.errors import MissingPathError

T = TypeVar("T")

SLICE_BYTES = 2 << 20


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes`` bytes of ``text``, exceeded by at most one document."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(lengths) - lengths) // slice_bytes, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingPathError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


def make_worker_loader(
    spark: SparkSession, path: str, factory: Callable[[bytes], T]
) -> Callable[[], T]:
    """Return a lazy loader that applies ``factory`` to a vocabulary file and caches the result per Python worker.

    The file is broadcast, so it only needs to exist on the driver. Its size does not depend on the input data.
    """
    if not os.path.isfile(path):
        raise MissingPathError(f"Vocabulary not found: {path}")
    broadcast_file = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_instance() -> T:
        cache = broadcast_file.value
        if "built" not in cache:
            cache["built"] = factory(cache["file"])
        return cache["built"]

    return get_instance
