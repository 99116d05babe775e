"""Tests for the toxicity classifier. The insults used as toxic content are fictional."""

import math

import numpy as np
import pytest

from axlework.execution import create_local_df
from axlework.llm import queries, toxicity
from axlework.llm.documents import read_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)
from tests.support import reference_roc_auc, collect_tuples

INSULTS = ["grobwitch", "pflaxhead", "dwurpface"]
TEXTS = [
    f"{generate_text(n)} {INSULTS[n % 3] * (n % 5 == 0)} {generate_text(-n, n % 40)}"
    for n in range(240)
]
LABELS = [(n, int(n % 5 == 0)) for n in range(240)]


def make_labels_df(spark, records):
    return create_local_df(spark, records, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    ignored_labels = [(1, None), (2, 7), (None, 1), (9999, 1), *LABELS[:20]]
    return toxicity.train(
        make_documents_df(spark, TEXTS), make_labels_df(spark, LABELS + ignored_labels)
    )


def test_ngrams_respect_word_boundaries_and_count_repeated_words_once():
    assert toxicity.count_ngrams("Ab, ab AB!").counts.tolist() == [1] * len(
        [" ab", "ab ", " ab "]
    )
    assert sorted(toxicity.count_ngrams("ab abc ab").counts) == [1] * 7 + [2]
    assert len(toxicity.count_ngrams("abcdefghi x").buckets) == sum(range(4, 10)) + 1
    assert len(toxicity.count_ngrams("").buckets) == 0


def test_score_weights_sublinear_counts_by_ratios_and_coefficients(spark):
    shared_buckets = np.intersect1d(
        toxicity.count_ngrams("abx").buckets, toxicity.count_ngrams("aby").buckets
    )
    manual_model = toxicity.ToxicityModel(
        shared_buckets,
        ratios=np.array([2.0]),
        coefficients=np.array([0.5]),
        intercept=-1.0,
    )
    scores_df = toxicity.score_documents(
        make_documents_df(spark, ["xyz", "abx abx", "abx aby abz"]), manual_model
    ).orderBy("doc_id")
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [1 / (1 + math.e), 1 / 2, 3 / 4]
    )


def test_ratios_match_naive_bayes_log_count_ratios(model):
    class_buckets = [
        np.concatenate(
            [toxicity.count_ngrams(TEXTS[n]).buckets for n, y in LABELS if y == label]
        )
        for label in (0, 1)
    ]
    pseudocounts = [
        len(buckets) / sum(map(len, class_buckets)) for buckets in class_buckets
    ]
    for bucket, ratio in zip(model.buckets, model.ratios, strict=True):
        p_clean, p_toxic = (
            ((buckets == bucket).sum() + pseudocount) / len(buckets)
            for buckets, pseudocount in zip(class_buckets, pseudocounts)
        )
        assert ratio == pytest.approx(math.log(p_toxic / p_clean)) and ratio > 0


def test_detects_inflected_insults_and_insults_at_end_of_long_texts(spark, model):
    toxic_texts = [
        f"{LONG_TEXT} grobwitch",
        "PFLAXHEADS!",
        f"{generate_text(1000)} dwurpfaced",
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, generate_text(1001), *toxic_texts, *toxic_texts]
    )
    rows = toxicity.score_documents(docs_df, model).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [0] * (len(EDGE_CASE_TEXTS) + 1) + [1] * 6
    assert (
        rows[0].score
        == rows[1].score
        == pytest.approx(1 / (1 + math.exp(-model.intercept)))
    )
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert sorted(collect_tuples(non_toxic_df.select("doc_id", "score"))) == [
        (n, "my score") for n in range(len(EDGE_CASE_TEXTS) + 1)
    ]
    assert toxicity.score_documents(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 1), (5, 1)], [(0, 0), (1, 1)]])
def test_uninformative_training_data_predicts_non_toxic(spark, labels):
    docs_df = make_documents_df(spark, [None, "", *TEXTS[2:8]])
    neutral_model = toxicity.train(docs_df, make_labels_df(spark, labels))
    assert set(
        collect_tuples(toxicity.score_documents(docs_df, neutral_model).drop("doc_id"))
    ) == {(0.5, 0)}


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df = make_documents_df(spark, TEXTS)
    labels_df = make_labels_df(spark, LABELS)
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    baseline_model, flipped_model = (
        queries.train_toxicity_model(docs_df, df) for df in (labels_df, flipped_df)
    )
    assert baseline_model.buckets.tolist() == flipped_model.buckets.tolist()
    assert baseline_model.coefficients == pytest.approx(
        flipped_model.coefficients, abs=1e-4
    )


def test_toxicity_scores_query_is_accurate_on_held_out_documents(spark, medium):
    scores_df = queries.toxicity_scores(spark, medium)
    rows = (
        scores_df.join(read_table(spark, medium, "labels"), "doc_id")
        .where("held_out")
        .collect()
    )
    assert (
        reference_roc_auc([row.toxic for row in rows], [row.score for row in rows])
        > 0.88
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.7
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.03
