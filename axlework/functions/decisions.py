"""Column expressions for predicted labels and classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from axlework.functions.numbers import ratio_or_zero

THRESHOLD = 0.5


def predicted_label(probability: Column, threshold: float = THRESHOLD) -> Column:
    """Return 1 if the probability is at or above the threshold, otherwise 0."""
    return (probability >= threshold).cast("int")


def label_name(label: Column, positive: str, negative: str) -> Column:
    return F.when(label == 1, positive).when(label == 0, negative)


def binary_confidence(probability: Column, threshold: float = THRESHOLD) -> Column:
    """Return the probability of the predicted label."""
    return F.when(probability >= threshold, probability).otherwise(1 - probability)


def most_probable_class(probabilities: Column) -> Column:
    """Return the zero-based argmax, breaking ties by lowest index."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def precision_recall_f1() -> dict[str, Column]:
    """Compute precision, recall and F1 from count columns ``tp``, ``fp`` and ``fn``. Division by zero gives 0."""
    return {
        "precision": ratio_or_zero("tp", F.expr("tp + fp")),
        "recall": ratio_or_zero("tp", F.expr("tp + fn")),
        "f1": ratio_or_zero(F.expr("2 * tp"), F.expr("2 * tp + fp + fn")),
    }
