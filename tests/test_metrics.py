import numpy as np
import pytest

from axlework import jobs
from axlework.execution import create_local_df
from axlework.operators import multiclass_metrics
from tests.support import by, run_specification

SCORED_SCHEMA = "model string, actual double, score double"


def _reference_average_precision(labels, scores):
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


@pytest.fixture(scope="module")
def scorings():
    rng = np.random.default_rng(8)
    labels = (rng.random(900) < 0.1).astype(float)
    signal = labels + rng.normal(0, 0.7, len(labels))
    scores_by_model = {
        "spread": 1 / (1 + np.exp(-signal)),
        "tied": np.round(1 / (1 + np.exp(-signal)), 1),
        "constant": np.full(len(labels), 0.3),
        "near_zero": np.exp(signal - 40),
        "near_one": 1 - np.exp(-signal - 25),
        "squeezed": 0.3 + 1e-9 * signal,
        "margins": np.round(signal * 2) / 2,
    }
    return labels, scores_by_model


def _make_scored_df(spark, labels, scores_by_model):
    return create_local_df(
        spark,
        [
            (name, *pair)
            for name, scores in scores_by_model.items()
            for pair in zip(labels, scores)
        ],
        SCORED_SCHEMA,
    )


def test_macro_average_includes_absent_classes(spark):
    df = create_local_df(
        spark,
        [("m", 0, 0), ("m", 0, 1), ("m", 1, 1)],
        "model string, actual_class int, predicted_class int",
    )
    report = by(multiclass_metrics.classification_report(df, ["model"], 3), "label")
    assert report["2"][2:] == (0, 0, 0, 0)
    assert report["macro"][2:] == pytest.approx((0.5, 0.5, 4 / 9, 3))
    assert report["weighted"][2:] == pytest.approx((5 / 6, 2 / 3, 2 / 3, 3))
    assert report["accuracy"][2:] == pytest.approx((2 / 3, 2 / 3, 2 / 3, 3))


def test_sampled_sentiment_predictions_match_source_rows(spark, medium):
    sample = jobs.sentiment_sample_predictions(spark, medium).toPandas()
    texts = (
        run_specification(medium, "review_corpus_cleaning")
        .to_pandas()
        .set_index("review_id")
        .text
    )
    predictions = (
        run_specification(medium, "binary_predictions")
        .to_pandas()
        .query("task == 'sentiment'")
    )
    joined = sample.merge(predictions, on=["model", "item_id"])
    assert all(
        sorted(group.draw) == [1, 2, 3, 4, 5, 6]
        for _, group in sample.groupby(["model", "correct"])
    )
    assert len(joined) == 12 * predictions.model.nunique()
    assert list(joined.excerpt) == [texts[item_id][:180] for item_id in joined.item_id]
    assert list(joined.true_sentiment == "Positive") == list(joined.actual == 1)
    assert list(joined.correct) == list((joined.score >= 0.5) == (joined.actual == 1))
