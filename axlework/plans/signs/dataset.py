"""Build a labelled index of the traffic sign dataset and decode its images into tensors.

Training images are stored in ``train/CLASS/``. Test images are stored in ``test/BATCH/``, alongside a
``labels.csv`` that lists their classes.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.errors import DataError
from axlework.execution import run_concurrently, materialize, ensure_parallelism
from axlework.functions.hashing import SEED
from axlework.functions.text import regexp_extract_or_null
from axlework.operators import pictures
from axlework.operators.lookup import literal_array
from axlework.operators.profiling import compute_class_balance
from axlework.sources.output import job_output
from axlework.sources.tables import Source, load

NUM_CLASSES = 43
CLASS_NAMES_FILE = "class_names.json"

_TRAINING_IMAGE_PATTERN = r"\Atrain/([^/]+)/[^/]+\.ppm\z"
_TEST_IMAGE_PATTERN = r"\Atest/[^/]+/[^/]+\.ppm\z"
_LABEL_FILE_PATTERN = r"\A(test/[^/]+/)labels\.csv\z"


def read_class_names(files: DataFrame) -> list[str | None]:
    """Return class names indexed by class id, with None where the file or the entry is missing."""
    names_file = (
        files.where(F.col("path") == CLASS_NAMES_FILE).select("content").first()
    )
    try:
        names = json.loads(names_file.content) if names_file else {}
        return [names.get(str(class_id)) for class_id in range(NUM_CLASSES)]
    except (ValueError, AttributeError) as error:
        raise DataError(f"{CLASS_NAMES_FILE} is not a JSON object.") from error


def class_name(class_id: str, names: Sequence[str | None]) -> Column:
    return F.get(literal_array(names, "string"), class_id)


def _parse_class_id(label: Column) -> Column:
    class_id = regexp_extract_or_null(label, r"\A0*([0-9]{1,2})\z", 1).cast("int")
    return F.when(class_id < NUM_CLASSES, class_id)


def _path_matches(prefix: str, pattern: str) -> Column:
    """Return a predicate for paths matching ``pattern``. The prefix check enables Parquet predicate pushdown."""
    return F.col("path").startswith(prefix) & F.col("path").rlike(pattern)


def get_training_images(files: DataFrame) -> DataFrame:
    """Return the training images with their directory name as ``label`` and its ``class_id`` (null if invalid)."""
    images = files.where(_path_matches("train/", _TRAINING_IMAGE_PATTERN))
    labelled = images.withColumn(
        "label", regexp_extract_or_null("path", _TRAINING_IMAGE_PATTERN, 1)
    )
    return labelled.withColumn("class_id", _parse_class_id(F.col("label")))


def parse_label_files(files: DataFrame) -> DataFrame:
    """Return each label file's ``lines`` and the indices of its Filename and ClassId columns (null if missing)."""
    lines = F.split(F.make_valid_utf8(F.col("content").cast("string")), r"\r?\n")
    indices = {
        index_col: F.expr(
            f"int(nullif(array_position(split(lines[0], ';'), '{header}'), 0)) - 1"
        )
        for index_col, header in (
            ("name_place", "Filename"),
            ("class_place", "ClassId"),
        )
    }
    return (
        files.where(_path_matches("test/", _LABEL_FILE_PATTERN))
        .select("path", lines.alias("lines"))
        .withColumns(indices)
    )


def get_labelled_images(files: DataFrame) -> DataFrame:
    """Return all training and test images with ``subset``, ``label`` and ``class_id``, without reading image data."""
    lines = (
        parse_label_files(files)
        .dropna()
        .selectExpr("*", "posexplode(lines) AS (line_no, line)")
        .where("line_no > 0")
    )
    fields = F.split("line", ";")
    first_labels = lines.groupBy(
        F.concat(
            regexp_extract_or_null("path", _LABEL_FILE_PATTERN, 1),
            F.get(fields, "name_place"),
        ).alias("path")
    ).agg(F.min_by(F.get(fields, "class_place"), "line_no").alias("label"))
    paths = files.select("file_id", "path")
    test_df = paths.where(_path_matches("test/", _TEST_IMAGE_PATTERN)).join(
        first_labels, "path", "left"
    )
    images = get_training_images(paths).unionByName(
        test_df.withColumn("class_id", _parse_class_id(F.col("label")))
    )
    return images.withColumn("subset", F.substring_index("path", "/", 1))


def build_image_index(labelled: DataFrame) -> DataFrame:
    return labelled.where("class_id IS NOT NULL").select(
        "file_id", "path", "subset", "class_id"
    )


def get_invalid_class_images(labelled: DataFrame) -> DataFrame:
    reason = "if(label IS NULL, 'missing_class', 'invalid_class') AS reason"
    return labelled.where("class_id IS NULL").selectExpr(
        "file_id", "path", "label", reason
    )


def sign_dataset_index(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the index of images with a valid class, quarantine the rest and report malformed label files.

    Image data is not read. If a test image has multiple label rows, the first is used.
    """
    files = load(spark, source, "sign_files")
    labelled = materialize(get_labelled_images(files))
    header_checks = parse_label_files(files).selectExpr(
        "path",
        "name_place IS NULL AS lacks_filename",
        "class_place IS NULL AS lacks_class_id",
    )
    with job_output(spark, output) as out:
        index, *_ = run_concurrently(
            spark,
            [
                lambda: out.table("index", build_image_index(labelled)),
                lambda: out.table("quarantine", get_invalid_class_images(labelled)),
                lambda: out.csv(
                    "broken_label_files",
                    header_checks.where("lacks_filename OR lacks_class_id"),
                ),
            ],
        )
    return index


def sign_class_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Count the training images per class and compute balanced class weights.

    ``imbalance`` is the ratio of the largest class size to the smallest.
    """
    valid_df = get_training_images(load(spark, source, "sign_files")).where(
        "class_id IS NOT NULL"
    )
    return compute_class_balance(valid_df, "class_id")


def sign_image_tensors(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each image into a 32x32x3 tensor with values in [0, 1]; unreadable files yield nulls.

    Images keep their aspect ratio and are centred with black padding. ``pixels`` is flattened in
    (row, column, channel) order.
    """
    decoded = pictures.with_pixels(
        pictures.filter_image_files(load(spark, source, "sign_files"))
    )
    return decoded.selectExpr(
        "file_id", "width IS NOT NULL AS readable", "width", "height", "pixels"
    )


def sign_image_augmentation(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Apply a small random rotation, translation and zoom to each readable training image.

    Each seed produces one epoch of augmented data. The affine parameters are returned with the pixels. They
    depend only on the file id and the seed, so task retries are deterministic.
    """
    valid_df = ensure_parallelism(
        get_training_images(load(spark, source, "sign_files")).where(
            "class_id IS NOT NULL"
        ),
        "file_id",
    )
    with_params = valid_df.withColumn(
        "change", pictures.random_affine_params(F.col("file_id"), seed)
    )
    augmented = pictures.with_pixels(with_params, F.col("change")).where(
        "width IS NOT NULL"
    )
    return augmented.select("file_id", "class_id", "change.*", "pixels")
