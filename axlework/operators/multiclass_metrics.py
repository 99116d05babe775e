"""Multiclass metrics for predictions with zero-based ``actual_class`` and ``predicted_class`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axlework.functions.decisions import precision_recall_f1
from axlework.operators.ranking import top_k_per_group

_METRICS = ("precision", "recall", "f1")


def _count_confusion_cells(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return predictions_df.groupBy(*keys, "actual_class", "predicted_class").agg(
        F.expr("count(1) AS n")
    )


def confusion_matrix(
    predictions_df: DataFrame, keys: Sequence[str], classes: int
) -> DataFrame:
    """Return each group's full ``classes`` by ``classes`` matrix, with ``n`` and its fraction of the actual class."""
    cell_counts_df = (
        _count_confusion_cells(predictions_df, keys)
        .groupBy(*keys)
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(actual_class * {classes} + predicted_class, n))) AS cells"
            )
        )
    )
    matrix_df = cell_counts_df.selectExpr(
        "*", f"explode(sequence(0, {classes * classes - 1})) AS cell"
    ).selectExpr(
        *keys,
        f"int(cell DIV {classes}) AS actual_class",
        f"cell % {classes} AS predicted_class",
        "coalesce(try_element_at(cells, cell), 0) AS n",
    )
    return matrix_df.withColumn(
        "row_share",
        F.try_divide("n", F.sum("n").over(Window.partitionBy(*keys, "actual_class"))),
    )


def classification_report(
    predictions_df: DataFrame, keys: Sequence[str], classes: int
) -> DataFrame:
    """Compute precision, recall, F1 and support by ``label``: each class, plus 'macro', 'weighted' and 'accuracy'."""
    class_counts_sql = """inline(array(
        struct(actual_class AS class_id, if(hit, n, 0) AS tp, 0L AS fp, if(hit, 0, n) AS fn),
        struct(predicted_class AS class_id, 0L AS tp, if(hit, 0, n) AS fp, 0L AS fn)))"""
    per_class_df = (
        confusion_matrix(predictions_df, keys, classes)
        .withColumn("hit", F.expr("actual_class = predicted_class"))
        .selectExpr(*keys, class_counts_sql)
        .groupBy(*keys, "class_id")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in ("tp", "fp", "fn")))
        .withColumns({**precision_recall_f1(), "support": F.expr("tp + fn")})
    )
    # Each label's metrics are a weighted mean over classes; accuracy is the support-weighted recall.
    weights_sql = (
        "map(string(class_id), 1, 'macro', 1, 'weighted', support, 'accuracy', support)"
    )
    return (
        per_class_df.selectExpr("*", f"explode({weights_sql}) AS (label, weight)")
        .groupBy(*keys, "label")
        .agg(
            *(
                F.expr(
                    f"sum(weight * if(label = 'accuracy', recall, {metric})) / sum(weight) AS {metric}"
                )
                for metric in _METRICS
            ),
            F.expr("sum(support) AS support"),
        )
    )


def top_confused_pairs(
    predictions_df: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` most frequent misclassified (actual, predicted) class pairs in each group."""
    error_counts_df = _count_confusion_cells(
        predictions_df.where("actual_class != predicted_class"), keys
    )
    return top_k_per_group(
        error_counts_df,
        keys,
        [F.desc("n"), F.col("actual_class"), F.col("predicted_class")],
        k,
    )
