"""Detect pedestrians in street images and evaluate the detections against the ground truth.

Each image is decoded and scanned in the task that reads it. Only its candidate windows are shuffled, and they go
through the same non-maximum suppression and matching as those of any other detector.
"""

import json
import time
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from axlework.errors import DataError
from axlework.execution import run_concurrently, materialize, limit_arrow_batch_size
from axlework.functions.text import regexp_extract_or_null
from axlework.kernels import gradients
from axlework.kernels.batches import to_list_array
from axlework.kernels.pictures import decode_ppm, encode_ppm, draw_boxes
from axlework.operators import detection
from axlework.operators.pictures import filter_image_files
from axlework.plans.pedestrians.evaluation import (
    IMAGE_KEYS,
    MIN_SCORE,
    SHRINK_FACTOR,
    DetectionEvaluation,
    detect,
)
from axlework.plans.pedestrians.scenes import parse_annotation_boxes
from axlework.sources import filesystem
from axlework.sources.output import job_output
from axlework.sources.tables import Source, load

DETECTOR_FILE = "street/detector.json"
# A window is a candidate if it lies on the positive side of the decision boundary.
MIN_MARGIN = 0.0

DETECTION_COLOUR = (0, 255, 0)
GROUND_TRUTH_COLOUR = (255, 0, 0)

_ANNOTATION_PATH_PATTERN = r"\Astreet/annotations/([^/]+)\.txt\z"
_WINDOWS_ARROW_TYPE = pa.list_(
    pa.struct({**dict.fromkeys("xywh", pa.int32()), "score": pa.float64()})
)


@dataclass(frozen=True)
class Detector:
    """A linear classifier over the histogram of oriented gradients (HOG) features of a 64x128 pixel window."""

    weights: np.ndarray
    bias: float

    @classmethod
    def load(cls, files: DataFrame, path: str | None) -> Self:
        """Load the detector from the JSON file at ``path``, or from ``DETECTOR_FILE`` in ``files`` if no path is given."""
        if path:
            filesystem.require_path(files.sparkSession, path, "Detector")
            text = filesystem.read_text(files.sparkSession, path)
        elif (
            detector_row := files.where(F.col("path") == DETECTOR_FILE)
            .select("content")
            .first()
        ):
            text = detector_row.content
        else:
            raise DataError(
                f"The street files have no {DETECTOR_FILE}; name a detector file."
            )
        try:
            params = json.loads(text)
            return cls(
                np.array(params["weights"], float).reshape(gradients.WEIGHT_SHAPE),
                float(params["bias"]),
            )
        except (ValueError, TypeError, KeyError) as error:
            raise DataError(
                "A detector is a JSON object with a bias and 3,780 weights."
            ) from error

    def scan(self, files: DataFrame, min_score: float = MIN_MARGIN) -> DataFrame:
        """Return ``image_id``, ``path`` and candidate ``windows`` per image; ``windows`` is null for unreadable files."""
        limit_arrow_batch_size(files.sparkSession)
        weights = self.weights
        bias = self.bias
        score_windows = gradients.scored_windows

        @F.arrow_udf(from_arrow_type(_WINDOWS_ARROW_TYPE))
        def find_windows(contents: pa.Array) -> pa.Array:
            decoded_images = (
                decode_ppm(content.as_py() or b"") for content in contents
            )
            windows = [
                (
                    None
                    if image is None
                    else list(score_windows(image, weights, bias, min_score))
                )
                for image in decoded_images
            ]
            return pa.array(windows, _WINDOWS_ARROW_TYPE)

        images = filter_image_files(files).withColumnRenamed("file_id", "image_id")
        return images.select(
            "image_id", "path", find_windows("content").alias("windows")
        )


def _explode_candidates(scanned_df: DataFrame) -> DataFrame:
    return scanned_df.selectExpr(
        "image_id", "posexplode(windows) AS (idx, found)"
    ).select("image_id", "idx", "found.*")


def _get_labelled_images(images: DataFrame, files: DataFrame) -> DataFrame:
    """Return the annotated and negative (pedestrian-free) images with ``truths`` and ``n_truths``."""
    is_annotation = F.col("path").startswith("street/annotations/") & F.col(
        "path"
    ).rlike(_ANNOTATION_PATH_PATTERN)
    annotations = files.where(is_annotation).select(
        F.format_string(
            "street/pos/%s.ppm",
            regexp_extract_or_null("path", _ANNOTATION_PATH_PATTERN, 1),
        ).alias("path"),
        parse_annotation_boxes(F.decode("content", "ISO-8859-1")).alias("truths"),
    )
    return (
        images.join(annotations, "path", "left")
        .where("truths IS NOT NULL OR startswith(path, 'street/neg/')")
        .selectExpr(
            "image_id", "truths", "bigint(coalesce(array_size(truths), 0)) AS n_truths"
        )
    )


def _draw_bounding_boxes(files: DataFrame, boxes: DataFrame) -> DataFrame:
    """Draw the ``found`` and ``truths`` boxes on each image and return ``image_id``, ``path`` and ``content``."""
    limit_arrow_batch_size(files.sparkSession)

    @F.arrow_udf("binary")
    def annotate_images(
        contents: pa.Array, detections: pa.Array, ground_truths: pa.Array
    ) -> pa.Array:
        def annotate_image(
            content: pa.Scalar, detected_boxes: pa.Scalar, ground_truth_boxes: pa.Scalar
        ) -> bytes:
            image = draw_boxes(
                decode_ppm(content.as_py()),
                ground_truth_boxes.as_py() or [],
                GROUND_TRUTH_COLOUR,
            )
            return encode_ppm(
                draw_boxes(image, detected_boxes.as_py() or [], DETECTION_COLOUR)
            )

        return pa.array(
            list(map(annotate_image, contents, detections, ground_truths)), pa.binary()
        )

    images = (
        filter_image_files(files)
        .withColumnRenamed("file_id", "image_id")
        .join(boxes.drop("path"), IMAGE_KEYS)
    )
    return images.select(
        "image_id",
        "path",
        annotate_images("content", "found.box", "truths.box").alias("content"),
    )


def street_gradient_blocks(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a HOG descriptor for each 16x16 pixel block of every readable street image.

    The block stride is 8 pixels. A ``descriptor`` has nine orientation bins for each of the block's four cells and is
    normalized to reduce sensitivity to lighting. These are the input features of the sliding-window detector.
    """

    def extract_descriptors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                if (image := decode_ppm(content.as_py() or b"")) is not None:
                    blocks = gradients.compute_hog_descriptors(image)
                    y, x = gradients.CELL_SIZE * np.indices(
                        blocks.shape[:2], np.int32
                    ).reshape(2, -1)
                    descriptors = to_list_array(
                        blocks.reshape(-1, gradients.FEATURES_PER_BLOCK)
                    )
                    image_ids = pa.repeat(file_id, len(x))
                    yield pa.record_batch(
                        {
                            "image_id": image_ids,
                            "x": x,
                            "y": y,
                            "descriptor": descriptors,
                        }
                    )

    images = filter_image_files(load(spark, source, "street_files")).select(
        "file_id", "content"
    )
    return images.mapInArrow(
        extract_descriptors, "image_id bigint, x int, y int, descriptor array<float>"
    )


def pedestrian_pixel_detection(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    detector: str | None = None,
) -> DataFrame:
    """Run a multi-scale sliding-window detector on every street image and write the raw candidate windows.

    The windows have the ``box_candidates`` schema and overlap heavily. ``detector`` is the path of a JSON file with a
    bias and weights indexed by block column, block row and descriptor element; it defaults to ``street/detector.json``.
    """
    files = load(spark, source, "street_files")
    scanned_df = materialize(Detector.load(files, detector).scan(files))
    with job_output(spark, output) as out:
        out.csv(
            "unreadable_pictures", scanned_df.where("windows IS NULL").drop("windows")
        )
        return out.table("box_candidates", _explode_candidates(scanned_df))


def street_detection_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    detector: str | None = None,
    min_score: float = MIN_SCORE,
    shrink: float = SHRINK_FACTOR,
) -> DataFrame:
    """Detect pedestrians in every readable street image, evaluate the detections and write annotated copies.

    ``detections`` lists the indices of the retained ``pedestrian_pixel_detection`` windows, highest score first. Counts
    are null for images that are neither annotated nor under ``street/neg/``. The copies show detections in green
    and ground-truth boxes in red.
    """
    start_time = time.monotonic()
    files = load(spark, source, "street_files")
    scanned_df = materialize(
        Detector.load(files, detector).scan(files, min(MIN_MARGIN, min_score))
    )
    readable_images = scanned_df.where("windows IS NOT NULL").drop("windows")
    labelled_images, detections = run_concurrently(
        spark,
        [
            lambda: materialize(_get_labelled_images(readable_images, files)),
            lambda: materialize(
                detect(_explode_candidates(scanned_df), min_score, shrink)
            ),
        ],
    )
    detections_by_image = detections.groupBy(*IMAGE_KEYS).agg(
        F.expr("sort_array(collect_list(struct(det_rank, idx, box))) AS found")
    )
    results_df = materialize(
        readable_images.join(detections_by_image, IMAGE_KEYS, "left")
        .join(labelled_images.drop("n_truths"), IMAGE_KEYS, "left")
        .join(
            DetectionEvaluation.of(labelled_images, detections).per_image(),
            IMAGE_KEYS,
            "left",
        )
    )
    per_image = results_df.selectExpr(
        "image_id",
        "path",
        "coalesce(found.idx, array()) AS detections",
        "n_truths",
        "tp",
        "fp",
        "fn",
        "mean_iou",
    )
    with job_output(spark, output) as out:
        totals, *_ = run_concurrently(
            spark,
            [
                detection.totals(results_df.where("n_truths IS NOT NULL")).first,
                lambda: out.csv("per_image", per_image),
                lambda: out.csv(
                    "unreadable_pictures",
                    scanned_df.where("windows IS NULL").drop("windows"),
                ),
                lambda: out.table(
                    "detections",
                    detections.select("image_id", "det_rank", "idx", "box.*", "score"),
                ),
                lambda: out.table(
                    "annotated_pictures", _draw_bounding_boxes(files, results_df)
                ),
            ],
        )
        out.json("metrics", totals.asDict())
        out.json(
            "runtime",
            {
                "images_evaluated": totals.n_images,
                "seconds": time.monotonic() - start_time,
            },
        )
    return per_image
