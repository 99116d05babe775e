"""Decode images from a binary ``content`` column into tensors and feature descriptors.

Images are decoded in small batches in the task that reads them, so no shuffle is needed. Unreadable files
produce nulls instead of failing the job.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from axlework.execution import ensure_parallelism, limit_arrow_batch_size
from axlework.functions.hashing import SEED, uniform
from axlework.kernels.batches import to_list_array
from axlework.kernels.pictures import (
    IMAGE_SIZE,
    decode_ppm,
    extract_features,
    encode_ppm,
    to_tensor,
    affine_transform,
)

# Augmentation limits: rotation as a fraction of a full turn, shift as a fraction of the image size, and zoom.
# Flips are excluded because mirroring a sign changes its meaning.
MAX_ROTATION = 0.06
MAX_SHIFT = 0.06
MAX_ZOOM = 0.08

# Number of images processed and emitted per batch; small enough to fit in the CPU cache.
STACK_BATCH_SIZE = 32


def filter_image_files(files: DataFrame) -> DataFrame:
    return ensure_parallelism(files.where(F.col("path").endswith(".ppm")), "file_id")


def random_affine_params(key: Column, seed: int = SEED) -> Column:
    """Return a struct of ``rotation``, ``shift_x``, ``shift_y`` and ``zoom``, deterministic in ``key`` and ``seed``."""

    def symmetric_uniform(param_name: str, limit: float) -> Column:
        return (2 * uniform(key, param_name, seed) - 1) * limit

    return F.struct(
        symmetric_uniform("rotation", MAX_ROTATION).alias("rotation"),
        symmetric_uniform("shift_x", MAX_SHIFT).alias("shift_x"),
        symmetric_uniform("shift_y", MAX_SHIFT).alias("shift_y"),
        (1 + symmetric_uniform("zoom", MAX_ZOOM)).alias("zoom"),
    )


def _decode_images(
    files: DataFrame,
    affine_params: Column | None,
    field_ddl: str,
    convert: Callable[[np.ndarray], pa.Array],
) -> DataFrame:
    """Replace ``content`` with a ``_picture`` struct of width, height and the tensor mapped through ``convert``."""
    limit_arrow_batch_size(files.sparkSession)
    passthrough_schema = files.drop("content").schema

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tensors = np.zeros((len(batch), IMAGE_SIZE, IMAGE_SIZE, 3), np.float32)
        dimensions = np.zeros((2, len(batch)), np.int32)
        for index, content in enumerate(batch["content"]):
            if (image := decode_ppm(content.as_py() or b"")) is not None:
                tensors[index], dimensions[:, index] = to_tensor(image), image.shape[:2]
        if "_change" in batch.column_names:
            params = batch["_change"]
            tensors = affine_transform(
                tensors,
                **{
                    field.name: np.asarray(params.field(field.name))
                    for field in params.type
                },
            )
        height, width = dimensions
        field_names = ["width", "height", field_ddl.split()[0]]
        decoded = pa.StructArray.from_arrays(
            [width, height, convert(tensors)], field_names, mask=pa.array(width == 0)
        )
        return batch.select(passthrough_schema.names).append_column("_picture", decoded)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), STACK_BATCH_SIZE):
                yield decode_batch(batch.slice(start, STACK_BATCH_SIZE))

    input_df = (
        files if affine_params is None else files.withColumn("_change", affine_params)
    )
    added_fields = StructType.fromDDL(
        f"_picture struct<width int, height int, {field_ddl}>"
    )
    return input_df.mapInArrow(
        decode_partition, StructType([*passthrough_schema, *added_fields])
    )


def _filter_decoded_images(decoded_df: DataFrame, field_name: str) -> DataFrame:
    return (
        decoded_df.where("_picture IS NOT NULL")
        .withColumn(field_name, F.col("_picture")[field_name])
        .drop("_picture")
    )


def with_pixels(files: DataFrame, affine_params: Column | None = None) -> DataFrame:
    """Replace ``content`` with ``width``, ``height`` and ``pixels``, optionally augmented by ``random_affine_params``."""
    decoded_df = _decode_images(
        files,
        affine_params,
        "pixels array<float>",
        lambda tensors: to_list_array(tensors.reshape(len(tensors), -1)),
    )
    return decoded_df.select("*", "_picture.*").drop("_picture")


def with_descriptor(files: DataFrame, affine_params: Column | None = None) -> DataFrame:
    """Replace ``content`` with a ``descriptor`` feature vector for classifiers, dropping unreadable images."""
    decoded_df = _decode_images(
        files,
        affine_params,
        "descriptor array<float>",
        lambda tensors: to_list_array(extract_features(tensors)),
    )
    return _filter_decoded_images(decoded_df, "descriptor")


def resize_to_tensor_size(files: DataFrame) -> DataFrame:
    """Re-encode ``content`` so it decodes to the same tensor without resizing, dropping unreadable images."""

    def encode_batch(tensors: np.ndarray) -> pa.Array:
        return pa.array(
            map(encode_ppm, np.rint(tensors * 255).astype(np.uint8)), pa.binary()
        )

    return _filter_decoded_images(
        _decode_images(files, None, "content binary", encode_batch), "content"
    )
