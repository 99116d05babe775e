"""Sentiment classification with class-balanced naive Bayes on unigrams and bigrams.

Bigrams let the model distinguish "good" from "not good". Fitting takes a single aggregation pass over the
training reviews.
"""

from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.execution import run_concurrently, materialize
from axlework.functions import text
from axlework.functions.decisions import THRESHOLD, binary_confidence, predicted_label
from axlework.ml import training
from axlework.ml.classifiers import NaiveBayes
from axlework.ml.stage import FittedStage
from axlework.ml.store import load_model, save_model
from axlework.operators import binary_metrics, vocabulary
from axlework.plans.evaluation.sentiment import (
    explain_errors,
    report_by_class,
    sample_predictions,
    sentiment_name,
)
from axlework.plans.requests import deduplicate_requests
from axlework.plans.reviews import sequences
from axlework.plans.reviews.corpus import clean_reviews, load_reviews
from axlework.sources.files import read_lines
from axlework.sources.output import RunOutput, job_output
from axlework.sources.tables import Source, load

PURPOSE = "review sentiment"
NUM_HASHED_FEATURES = 1 << 16
# Candidate smoothing values, tuned on the validation set.
SMOOTHING_GRID = (10, 100)


@dataclass
class NGramFeatures(FittedStage):
    """Adds a sparse binary ``features`` vector of the hashed unigrams and bigrams in ``token_ids``."""

    size: int
    columns: ClassVar = ["token_ids"]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        unigrams = f"array_remove(token_ids, {vocabulary.PADDING_ID})"
        bigrams = "transform(slice(_ids, 2, size(_ids)), (id, before) -> shiftleft(bigint(_ids[before]), 32) + id)"
        terms = dataset.withColumn("_ids", F.expr(unigrams)).withColumn(
            "_terms", F.expr(f"concat(_ids, {bigrams})")
        )
        hashing_tf = HashingTF(
            numFeatures=self.size, binary=True, inputCol="_terms", outputCol="features"
        )
        return hashing_tf.transform(terms).drop("_ids", "_terms")


TASK = training.TrainingTask(
    "review_id",
    "sentiment",
    NGramFeatures(NUM_HASHED_FEATURES),
    training.TargetType.BINARY,
)
CANDIDATES = {
    f"smoothing_{smoothing}": NaiveBayes(smoothing) for smoothing in SMOOTHING_GRID
}


def _fit_best_model(encoded: DataFrame) -> tuple[PipelineModel, str]:
    """Fit one model per smoothing value; return the model with the highest validation ROC AUC and its name."""
    models = training.fit(TASK, encoded.where("split = 'train'"), CANDIDATES)
    metrics = binary_metrics.metrics(
        training.predict(TASK, models, encoded.where("split = 'validation'")), ["model"]
    )
    auc_by_model = dict(metrics.select("model", "roc_auc").collect())
    best_name = max(models, key=lambda name: auc_by_model.get(name) or 0)
    return models[best_name], best_name


def _train_and_save(
    corpus: DataFrame, out: RunOutput
) -> tuple[PipelineModel, DataFrame]:
    """Train the model and save it with its vocabulary and metadata; return the model and the encoded corpus."""
    split = sequences.split_and_tokenize(corpus)
    vocab_words = vocabulary.collect_words(sequences.write_vocabulary(split, out))
    encoded = materialize(sequences.encode(split, vocab_words))
    model, model_name = _fit_best_model(encoded)
    metadata = {
        "model": model_name,
        "rows": split.sizes,
        "words": len(vocab_words),
        "sequence_length": sequences.SEQUENCE_LENGTH,
        "threshold": THRESHOLD,
    }
    save_model(out, PURPOSE, model, metadata)
    return model, encoded


def classify_lines(lines: DataFrame, model: str) -> DataFrame:
    """Strip each ``sentence``, drop blank ones and add ``probability``, ``sentiment`` and ``confidence``."""
    spark = lines.sparkSession
    saved_model = load_model(spark, model, PURPOSE)
    vocab_words = vocabulary.collect_words(
        spark.read.parquet(f"{saved_model.folder}/{sequences.VOCABULARY_TABLE}")
    )
    sentences = lines.withColumn("sentence", text.strip("sentence")).where(
        "sentence != ''"
    )
    encoded = vocabulary.encode(
        sentences,
        sequences.tokenize_text("sentence"),
        vocab_words,
        saved_model.metadata["sequence_length"],
    )
    probability = F.col("score")
    threshold = saved_model.metadata["threshold"]
    return saved_model.pipeline.transform(encoded).select(
        *lines.columns,
        probability.alias("probability"),
        sentiment_name(predicted_label(probability, threshold)).alias("sentiment"),
        binary_confidence(probability, threshold).alias("confidence"),
    )


def sentiment_model_training(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train, save and evaluate the classifier, and return its test set predictions.

    Smoothing is tuned on the validation set; the test set is used only for evaluation. The vocabulary,
    metrics, classification report, sample predictions and error analysis are written alongside the model.
    """
    corpus = materialize(clean_reviews(load_reviews(spark, source)))
    with job_output(spark, output) as out:
        model, encoded = _train_and_save(corpus, out)
        scored_test = materialize(
            model.transform(encoded.where("split = 'test'")).select(
                "review_id",
                "sentiment",
                "score",
                predicted_label(F.col("score")).alias("predicted"),
            )
        )
        predictions = scored_test.selectExpr(
            "'bayes' AS model", "review_id AS item_id", "sentiment AS actual", "score"
        )
        reports = {
            "classification_report": partial(report_by_class, predictions),
            "sample_predictions": partial(sample_predictions, predictions, corpus),
            "error_analysis": partial(explain_errors, predictions, corpus),
        }
        run_concurrently(
            spark,
            [
                lambda: out.csvs(reports),
                lambda: out.json(
                    "metrics", {"test": binary_metrics.metrics(predictions, ["model"])}
                ),
            ],
        )
    return scored_test.withColumnRenamed("score", "probability")


def sentiment_batch_scoring(
    spark: SparkSession, source: Source, model: str | None = None
) -> DataFrame:
    """Classify each line of the 'sentences' requests, training and saving a model first if ``model`` is None.

    Lines are normalised and encoded exactly as in training. Blank lines are dropped but still count towards
    ``line_no``.
    """
    if model is None:
        with job_output(spark, None) as out:
            _train_and_save(
                materialize(clean_reviews(load_reviews(spark, source))), out
            )
        model = out.location
    requests = deduplicate_requests(
        load(spark, source, "scoring_requests"), "sentences"
    )
    lines = requests.select(
        "request_id",
        F.posexplode(F.split("payload", "\n")).alias("line_no", "sentence"),
    )
    return classify_lines(lines.withColumn("line_no", F.col("line_no") + 1), model)


def sentiment_file_scoring(
    spark: SparkSession, sentences: str, model: str, output: str | None = None
) -> DataFrame:
    """Use a saved model to classify a text file with one sentence per line."""
    with job_output(spark, output) as out:
        return out.report(
            "predictions",
            classify_lines(read_lines(spark, sentences, "line_no", "sentence"), model),
        )
