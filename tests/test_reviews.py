import pytest
from pyspark.sql import functions as F

from axlework import jobs
from axlework.errors import DataError, MissingPathError
from axlework.execution import create_local_df
from axlework.operators import vocabulary
from tests.support import (
    make_requests,
    reference_roc_auc,
    source,
    run_specification,
    collect_tuples,
    list_output_names,
)


@pytest.fixture(scope="module")
def trained(spark, medium, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("sentiment")
    return jobs.sentiment_model_training(
        spark, medium, str(output_dir)
    ).toPandas(), str(output_dir)


def test_cleaning_maps_ratings_to_labels_and_keeps_first_duplicate(spark):
    # Synthetic reviews.
    reviews = [
        (" Fine. ", "\xa0Works. ", 4.0),
        ("Fine.", "Works.", 1.0),
        (None, "Meh", 3.5),
        ("Neutral", "Dropped", 3.0),
        ("Unrated", "Dropped", None),
        ("Blank", " \n", 5.0),
        (None, "...", 2.0),
    ]
    records = [
        dict(zip(("review_id", "summary", "review_text", "overall"), (i, *r)))
        for i, r in enumerate(reviews)
    ]
    tables = source(spark, product_reviews=records)
    assert sorted(collect_tuples(jobs.review_corpus_cleaning(spark, tables))) == [
        (0, "Fine. . Works", 4, 1),
        (2, "Meh", 3.5, 0),
        (6, "", 2, 0),
    ]
    with pytest.raises(DataError, match="overall"):
        jobs.review_corpus_cleaning(
            spark, {"product_reviews": tables["product_reviews"].drop("overall")}
        )


def test_vocabulary_breaks_ties_by_first_appearance(spark):
    records = [
        (2**62, ["late", "often"]),
        (-5, ["often", "zebra", "apple", "often"]),
        (0, []),
    ]
    texts_df = create_local_df(spark, records, "id bigint, words array<string>")
    vocabulary_df = vocabulary.learn(texts_df, "id", F.col("words"), id_limit=5)
    assert sorted(collect_tuples(vocabulary_df)) == [
        (2, "often", 3),
        (3, "zebra", 1),
        (4, "apple", 1),
    ]


def test_encoding_left_pads_and_left_truncates(spark):
    texts_df = create_local_df(
        spark, [([],), (["b", "?"],), (["?", "a", "a", "b"],)], "words array<string>"
    )
    encoded_df = vocabulary.encode(texts_df, F.col("words"), ["a", "b"], 3).drop(
        "words"
    )
    assert collect_tuples(encoded_df) == [
        (0, 0, [0, 0, 0]),
        (2, 1, [0, 3, 1]),
        (4, 1, [2, 2, 3]),
    ]


def test_classifier_meets_auc_threshold_on_test_split(medium, trained):
    predictions, output_dir = trained
    test_split = (
        run_specification(medium, "review_three_way_split")
        .to_pandas()
        .query("split == 'test'")
    )
    assert sorted(predictions.review_id) == sorted(test_split.review_id)
    assert list(predictions.predicted == 1) == list(predictions.probability >= 0.5)
    assert reference_roc_auc(predictions.sentiment, predictions.probability) > 0.7
    assert {
        "model",
        "vocabulary",
        "metrics.json",
        "classification_report.csv",
        "sample_predictions.csv",
    } <= list_output_names(output_dir)


def test_sentences_with_same_encoding_get_same_score(spark, trained):
    # Synthetic sentences.
    payloads = [
        "Works GREAT\r\n\n \xa0\n works <b>great</b> www.example.com\n???",
        None,
    ]
    tables = source(spark, scoring_requests=make_requests("sentences", payloads) * 2)
    first, second, no_tokens = (
        jobs.sentiment_batch_scoring(spark, tables, trained[1])
        .orderBy("line_no")
        .collect()
    )
    assert [(row.line_no, row.sentence) for row in (first, no_tokens)] == [
        (1, "Works GREAT"),
        (5, "???"),
    ]
    assert first[3:] == second[3:] == (first.probability, "Positive", first.probability)
    assert 0.5 <= no_tokens.confidence <= 1


def test_text_file_is_scored_line_by_line(spark, trained, tmp_path):
    path = tmp_path / "sentences.txt"
    path.write_text("Excellent, perfect, love it\n\nBroke, bad, waste, refund\n")
    positive, negative = (
        jobs.sentiment_file_scoring(spark, str(path), trained[1])
        .orderBy("line_no")
        .collect()
    )
    assert (positive.line_no, negative.line_no) == (
        1,
        3,
    ) and positive.probability > negative.probability
    with pytest.raises(MissingPathError):
        jobs.sentiment_file_scoring(spark, str(path), str(tmp_path))
    with pytest.raises(DataError, match="holds a review sentiment model"):
        jobs.fuel_csv_scoring(spark, str(path), trained[1])
