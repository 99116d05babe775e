"""Post-process candidate windows into detections and evaluate them against the ground truth."""

from __future__ import annotations

import time
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.execution import run_concurrently, create_local_df, materialize
from axlework.functions.boxes import shrink_box
from axlework.functions.decisions import precision_recall_f1
from axlework.operators import detection
from axlework.operators.ranking import flag_best
from axlework.plans.pedestrians.scenes import (
    get_evaluation_images,
    explode_ground_truth_boxes,
)
from axlework.sources.output import job_output
from axlework.sources.tables import Source, load

MIN_SCORE = 0.5
# Detector windows include padding around the person, while ground-truth boxes do not.
SHRINK_FACTOR = 0.65
NMS_IOU_THRESHOLD = 0.4
MATCH_IOU_THRESHOLD = 0.5

SWEEP_SHRINK_FACTORS = [0.65, 1.0]
SWEEP_THRESHOLDS = [0.0, 0.3, 0.5, 0.9, 1.6]

IMAGE_KEYS = ["image_id"]


def _filter_candidate_windows(candidates: DataFrame, min_score: float) -> DataFrame:
    return candidates.where(F.col("score") > min_score).withColumn(
        "box", F.struct("x", "y", "w", "h")
    )


def detect(
    candidates: DataFrame, min_score: float = MIN_SCORE, shrink: float = SHRINK_FACTOR
) -> DataFrame:
    """Filter candidate windows by score, shrink their boxes and apply non-maximum suppression (NMS)."""
    windows = _filter_candidate_windows(candidates, min_score).withColumn(
        "box", shrink_box("box", shrink)
    )
    return detection.non_max_suppression(windows, IMAGE_KEYS, NMS_IOU_THRESHOLD)


@dataclass(frozen=True)
class DetectionEvaluation:
    """Materialized images and detections, with one-to-one matches between detected and ground-truth boxes."""

    images: DataFrame
    detections: DataFrame
    matches: DataFrame

    @classmethod
    def of(cls, images: DataFrame, detections: DataFrame) -> DetectionEvaluation:
        pairs = detection.find_overlapping_pairs(
            detections,
            explode_ground_truth_boxes(images),
            IMAGE_KEYS,
            MATCH_IOU_THRESHOLD,
        )
        return cls(images, detections, detection.match(pairs, IMAGE_KEYS))

    @classmethod
    def load(
        cls, spark: SparkSession, source: Source, min_score: float, shrink: float
    ) -> DetectionEvaluation:
        images, detections = run_concurrently(
            spark,
            [
                lambda: materialize(
                    get_evaluation_images(load(spark, source, "scene_files"))
                ),
                lambda: materialize(
                    detect(load(spark, source, "box_candidates"), min_score, shrink)
                ),
            ],
        )
        return cls.of(images, detections)

    def per_image(self) -> DataFrame:
        return detection.with_detection_counts(
            self.images.drop("truths"), self.detections, self.matches, IMAGE_KEYS
        )

    def outcomes(self) -> DataFrame:
        detected_df = (
            self.detections.join(self.images, IMAGE_KEYS, "left_semi")
            .join(self.matches, [*IMAGE_KEYS, "det_rank"], "left")
            .selectExpr(
                "image_id",
                "if(iou IS NULL, 'false_positive', 'matched') AS outcome",
                "det_rank AS position",
                "box.*",
                "score",
                "box_idx AS matched_box_idx",
                "iou",
            )
        )
        unmatched_df = explode_ground_truth_boxes(self.images).join(
            self.matches, [*IMAGE_KEYS, "box_idx"], "left_anti"
        )
        missed_df = unmatched_df.selectExpr(
            "image_id", "'missed' AS outcome", "box_idx AS position", "box.*"
        )
        return detected_df.unionByName(missed_df, allowMissingColumns=True)


def pedestrian_detections(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_score: float = MIN_SCORE,
    shrink: float = SHRINK_FACTOR,
) -> DataFrame:
    """Compute and write the final detections for each image from its candidate windows.

    Windows scoring above ``min_score`` are shrunk to remove padding. Greedy NMS then drops overlapping
    windows in descending score order; ``det_rank`` ranks the remaining detections.
    """
    detections = detect(load(spark, source, "box_candidates"), min_score, shrink)
    with job_output(spark, output) as out:
        return out.table(
            "detections",
            detections.select("image_id", "det_rank", "idx", "box.*", "score"),
        )


def pedestrian_evaluation_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_score: float = MIN_SCORE,
    shrink: float = SHRINK_FACTOR,
) -> DataFrame:
    """Count true positives, false positives and false negatives per annotated or negative image, and write the totals.

    A detection matches a ground-truth box if their IoU is at least 0.5. Each box is matched at most once, highest
    IoU first. Returns one row per image, including images without boxes.
    """
    start_time = time.monotonic()
    with job_output(spark, output) as out:
        per_image = out.report(
            "per_image",
            DetectionEvaluation.load(spark, source, min_score, shrink).per_image(),
        )
        totals = detection.totals(per_image).first().asDict()
        out.json("metrics", totals)
        out.json(
            "runtime",
            {
                "images_evaluated": totals["n_images"],
                "seconds": time.monotonic() - start_time,
            },
        )
    return per_image


def detection_outcomes(
    spark: SparkSession,
    source: Source,
    min_score: float = MIN_SCORE,
    shrink: float = SHRINK_FACTOR,
) -> DataFrame:
    """List every true positive, false positive and false negative with its bounding box.

    ``position`` is the detection rank, or the box index for a false negative. Each ground-truth box appears once,
    either as missed or as the ``matched_box_idx`` of a true positive.
    """
    return DetectionEvaluation.load(spark, source, min_score, shrink).outcomes()


def detection_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate five score thresholds with and without shrinking, and flag the combination with the best F1.

    A box can only be suppressed by a higher-scoring one, so raising the threshold just drops the lowest-scoring
    detections. NMS therefore runs once per shrink factor rather than once per combination.
    """
    param_columns = ["shrink", "threshold"]
    windows = (
        _filter_candidate_windows(
            load(spark, source, "box_candidates"), min(SWEEP_THRESHOLDS)
        )
        .withColumn("shrink", F.explode(F.lit(SWEEP_SHRINK_FACTORS)))
        .withColumn("box", shrink_box("box", "shrink"))
    )
    images, detections = run_concurrently(
        spark,
        [
            lambda: materialize(
                get_evaluation_images(load(spark, source, "scene_files"))
            ),
            lambda: materialize(
                detection.non_max_suppression(
                    windows, [*IMAGE_KEYS, "shrink"], NMS_IOU_THRESHOLD
                )
            ),
        ],
    )

    def explode_thresholds(df: DataFrame) -> DataFrame:
        return df.withColumn("threshold", F.explode(F.lit(SWEEP_THRESHOLDS))).where(
            "score > threshold"
        )

    pairs = detection.find_overlapping_pairs(
        detections, explode_ground_truth_boxes(images), IMAGE_KEYS, MATCH_IOU_THRESHOLD
    )
    matches, (n_truths,) = run_concurrently(
        spark,
        [
            lambda: detection.match(
                explode_thresholds(pairs), [*IMAGE_KEYS, *param_columns]
            ),
            images.agg(F.sum("n_truths")).first,
        ],
    )
    param_grid = create_local_df(
        spark,
        product(SWEEP_SHRINK_FACTORS, SWEEP_THRESHOLDS, [n_truths or 0]),
        "shrink double, threshold double, n_truths bigint",
    )
    counts_df = detection.with_detection_counts(
        param_grid,
        explode_thresholds(detections.join(images, IMAGE_KEYS, "left_semi")),
        matches,
        param_columns,
    )
    metrics = precision_recall_f1()
    sweep_df = counts_df.withColumns(metrics).select(
        *param_columns, "tp", "fp", "fn", *metrics, "mean_iou"
    )
    return flag_best(
        sweep_df, [F.desc("f1"), F.col("threshold"), F.col("shrink")], "best"
    )


def detection_calibrated_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_score: float | None = None,
    shrink: float | None = None,
) -> DataFrame:
    """Evaluate every image with the given parameters, defaulting to the best ones from the threshold sweep.

    Returns one row per image with the parameters used. Also writes the totals and the per-box outcomes.
    """
    if min_score is None or shrink is None:
        best = detection_threshold_sweep(spark, source).where("best").first()
        min_score = best.threshold if min_score is None else min_score
        shrink = best.shrink if shrink is None else shrink
    params = {"shrink": float(shrink), "threshold": float(min_score)}
    evaluation = DetectionEvaluation.load(spark, source, min_score, shrink)
    param_literals = (F.lit(value).alias(name) for name, value in params.items())
    counts_df = evaluation.per_image().select(
        "image_id", "path", *param_literals, *detection.COUNT_COLUMNS, "mean_iou"
    )
    with job_output(spark, output) as out:
        per_image, _ = run_concurrently(
            spark,
            [
                lambda: out.report("per_image", counts_df),
                lambda: out.csv("outcomes", evaluation.outcomes()),
            ],
        )
        out.json("metrics", params | detection.totals(per_image).first().asDict())
    return per_image
