"""Error analysis of sentiment models, using the review texts they scored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.functions.decisions import label_name, predicted_label
from axlework.functions.text import word_count
from axlework.operators.multiclass_metrics import classification_report
from axlework.operators.ranking import sample_balanced_per_group
from axlework.plans.evaluation.predictions import binary_predictions
from axlework.plans.reviews.corpus import load_corpus
from axlework.sources.output import job_output
from axlework.sources.tables import Source

UNCERTAIN_SCORE_RANGE = (0.4, 0.6)
SAMPLE_SIZE = 12
EXCERPT_LENGTH = 180


def sentiment_name(label: Column) -> Column:
    return label_name(label, "Positive", "Negative")


def _join_predictions_to_corpus(
    predictions: DataFrame, corpus: DataFrame, text_feature: Column
) -> DataFrame:
    """Join predictions to corpus reviews and add ``correct``. Only ``text_feature`` is joined, not the full text."""
    reviews = corpus.select(F.col("review_id").alias("item_id"), text_feature)
    is_correct = predicted_label(F.col("score")) == F.col("actual")
    return predictions.select(
        "model", "item_id", "actual", "score", is_correct.alias("correct")
    ).join(reviews, "item_id")


def explain_errors(predictions: DataFrame, corpus: DataFrame) -> DataFrame:
    return (
        _join_predictions_to_corpus(
            predictions, corpus, word_count("text").alias("words")
        )
        .groupBy("model")
        .agg(
            F.expr("count(1) AS n"),
            F.expr("count_if(NOT correct) AS n_errors"),
            F.expr("avg(if(correct, NULL, words)) AS mean_words_errors"),
            F.expr("avg(if(correct, words, NULL)) AS mean_words_correct"),
            F.count_if(
                ~F.col("correct") & F.col("score").between(*UNCERTAIN_SCORE_RANGE)
            ).alias("uncertain_errors"),
            F.expr("count_if(actual = 0) AS n_negatives"),
            F.expr("count_if(actual = 0 AND NOT correct) AS false_alarms"),
        )
    )


def report_by_class(predictions: DataFrame) -> DataFrame:
    class_columns = {
        "actual_class": F.col("actual").cast("int"),
        "predicted_class": predicted_label(F.col("score")),
    }
    return classification_report(
        predictions.withColumns(class_columns), ["model"], classes=2
    )


def sample_predictions(predictions: DataFrame, corpus: DataFrame) -> DataFrame:
    joined_df = _join_predictions_to_corpus(
        predictions, corpus, F.substring("text", 1, EXCERPT_LENGTH).alias("excerpt")
    )
    return sample_balanced_per_group(
        joined_df, ["model"], "item_id", SAMPLE_SIZE
    ).select(
        "model",
        "correct",
        "draw",
        "item_id",
        "excerpt",
        sentiment_name(F.col("actual")).alias("true_sentiment"),
        sentiment_name(predicted_label(F.col("score"))).alias("predicted_sentiment"),
        F.col("score").alias("probability"),
    )


def sentiment_error_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each sentiment model's errors in terms of text length, uncertain scores and false positives.

    Only reviews in the cleaned corpus are included. ``false_alarms`` counts negative reviews predicted as positive.
    """
    return explain_errors(
        binary_predictions(spark, source, "sentiment"), load_corpus(spark, source)
    )


def sentiment_sample_predictions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Sample twelve predictions per sentiment model, half of them incorrect, for manual review.

    If there are too few incorrect predictions, correct ones fill the remainder. The sample is deterministic and is
    also written as CSV.
    """
    sample = sample_predictions(
        binary_predictions(spark, source, "sentiment"), load_corpus(spark, source)
    )
    with job_output(spark, output) as out:
        return out.report("sample_predictions", sample)


def sentiment_classification_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report precision, recall and F1 of each sentiment model for negative ('0') and positive ('1') reviews.

    Most reviews are positive, so only the negative row and the macro average show whether complaints are detected.
    """
    return report_by_class(binary_predictions(spark, source, "sentiment"))
