"""Classification metrics and error analysis for traffic-sign classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.functions.decisions import most_probable_class
from axlework.operators import multiclass_metrics
from axlework.operators.lookup import left_join_details
from axlework.operators.ranking import top_k_per_group
from axlework.plans.evaluation.predictions import load_model_outputs
from axlework.plans.signs.dataset import NUM_CLASSES, class_name, read_class_names
from axlework.sources.tables import Source, load

NUM_CONFUSED_PAIRS = 8


def _load_predictions(spark: SparkSession, source: Source) -> DataFrame:
    has_all_scores = f"size(class_scores) = {NUM_CLASSES} AND forall(class_scores, score -> score IS NOT NULL)"
    scored_df = load_model_outputs(spark, source, "sign").where(has_all_scores)
    return scored_df.withColumn(
        "predicted_class", most_probable_class(F.col("class_scores"))
    )


def _load_labelled_predictions(spark: SparkSession, source: Source) -> DataFrame:
    labelled_df = _load_predictions(spark, source).where(
        f"actual BETWEEN 0 AND {NUM_CLASSES - 1} AND actual = rint(actual)"
    )
    return labelled_df.withColumn("actual_class", F.col("actual").try_cast("int"))


def get_named_confused_pairs(
    predictions: DataFrame, class_names: Sequence[str | None]
) -> DataFrame:
    return multiclass_metrics.top_confused_pairs(
        predictions, ["model"], NUM_CONFUSED_PAIRS
    ).select(
        "model",
        "rank",
        "actual_class",
        "predicted_class",
        class_name("actual_class", class_names).alias("actual_name"),
        class_name("predicted_class", class_names).alias("predicted_name"),
        "n",
    )


def sign_decisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most probable class for each complete probability vector, with its name and confidence.

    Ties go to the lowest class id. Vectors that have the wrong length or contain nulls are skipped.
    """
    class_names = read_class_names(load(spark, source, "sign_files"))
    return _load_predictions(spark, source).select(
        "model",
        "item_id",
        F.col("predicted_class").alias("class_id"),
        class_name("predicted_class", class_names).alias("class_name"),
        F.array_max("class_scores").alias("confidence"),
        F.expr("actual = predicted_class AS correct"),
    )


def sign_classification_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report per-class precision, recall and F1 of each sign model, with their averages and the accuracy.

    The macro average weights all 43 classes equally, which exposes poor performance on rare classes; the weighted
    average weights them by support.
    """
    return multiclass_metrics.classification_report(
        _load_labelled_predictions(spark, source), ["model"], NUM_CLASSES
    )


def sign_confusion_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sign model's full confusion matrix, including zero-count cells.

    ``row_share`` is the cell count normalized by its actual class total, so the diagonal holds per-class recall.
    """
    return multiclass_metrics.confusion_matrix(
        _load_labelled_predictions(spark, source), ["model"], NUM_CLASSES
    )


def sign_confused_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sign model's eight most frequently confused class pairs, with class names.

    Pairs are ordered: misclassifying A as B is counted separately from misclassifying B as A.
    """
    return get_named_confused_pairs(
        _load_labelled_predictions(spark, source),
        read_class_names(load(spark, source, "sign_files")),
    )


def sign_misclassified_examples(
    spark: SparkSession, source: Source, examples: int = 12
) -> DataFrame:
    """List each sign model's first misclassified images by item id, for manual review.

    Each row includes the image path (if the file still exists), the actual and predicted class names, and the
    confidence of the incorrect prediction.
    """
    files = load(spark, source, "sign_files")
    class_names = read_class_names(files)
    misclassified_df = (
        _load_labelled_predictions(spark, source)
        .where("actual_class != predicted_class")
        .selectExpr(
            "model",
            "item_id",
            "actual_class",
            "predicted_class",
            "array_max(class_scores) AS confidence",
        )
    )
    examples_df = top_k_per_group(
        misclassified_df, ["model"], [F.col("item_id")], examples, "example_no"
    )
    return left_join_details(
        examples_df, files.selectExpr("file_id AS item_id", "path"), "item_id"
    ).select(
        "model",
        "example_no",
        "item_id",
        "path",
        "actual_class",
        "predicted_class",
        class_name("actual_class", class_names).alias("actual_name"),
        class_name("predicted_class", class_names).alias("predicted_name"),
        "confidence",
    )
