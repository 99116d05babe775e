"""Test the estimators against closed-form solutions and datasets with known results."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from axlework.kernels.batches import iter_chunks, to_list_array
from axlework.ml import training
from axlework.ml.epochs import PlateauSchedule
from axlework.ml.examples import Examples, compute_label_stats
from axlework.ml.features import FeatureLayout, sparse_features
from axlework.ml.preprocessing import FeatureEncoder
from axlework.ml.store import load_model, save_model
from axlework.ml.trees import (
    TREES_PER_SUBFOREST,
    GradientBoosting,
    RandomForest,
    sort_partitions_by_leaf,
)
from axlework.sources.output import job_output


def make_dense_examples(spark, features, label, weight=None):
    weight = np.ones(len(label)) if weight is None else weight
    columns = {
        "id": np.arange(len(label)),
        "features": to_list_array(features),
        "label": label * 1.0,
        "weight": weight,
    }
    df = spark.createDataFrame(pa.table(columns))
    return Examples(df, compute_label_stats(df, F.col("label")))


def make_examples(spark, features, label, weight=None):
    dense = make_dense_examples(spark, features, label, weight)
    num_features = features.shape[1]
    df = dense.rows.withColumn(
        "features",
        sparse_features([f"features[{index}]" for index in range(num_features)]),
    )
    return Examples(df, dense.labels, FeatureLayout(num_features))


def collect_predictions(model, examples):
    return (
        model.transform(examples.rows)
        .toPandas()
        .sort_values("id")
        .prediction.to_numpy()
    )


def make_nonlinear_dataset(size, seed):
    """Return features and a nonlinear target.

    The target depends on two continuous features and one binary feature; the last feature is noise.
    """
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [*rng.uniform(-2, 2, (2, size)), *rng.integers(0, 2, (2, size))]
    )
    return features, np.sin(2 * features[:, 0]) + features[:, 1] * features[
        :, 2
    ] + rng.normal(0, 0.2, size)


def test_chunks_are_independent_of_input_batch_size():
    table = pa.table({"n": range(23)})
    for batch_size in (1, 4, 5, 100):
        chunks = [
            chunk["n"].to_pylist()
            for chunk in iter_chunks(table.to_batches(batch_size), 5)
        ]
        assert chunks == [
            list(range(start, min(start + 5, 23))) for start in range(0, 23, 5)
        ]


@pytest.mark.parametrize(
    "candidate",
    [RandomForest(3, 1, classify=True), GradientBoosting(2, 1, 0.5, classify=True)],
)
def test_trees_split_on_rare_category_in_large_dataset(spark, candidate):
    df = spark.range(400_000).selectExpr(
        "id", "id % 97 AS noise", "int(id % 10000 = 9999) AS failed"
    )
    df = df.withColumn("grade", F.expr("if(failed = 1, 'rare', 'common' || id % 3)"))
    task = training.TrainingTask(
        "id", "failed", FeatureEncoder(["noise"], ["grade"]), training.TargetType.BINARY
    )
    scored_df = training.fit_candidate(task, df, candidate).transform(df)
    scores = dict(scored_df.select("failed", "score").distinct().collect())
    assert scores[0] < 0.1 and scores[1] > 0.9


@pytest.mark.parametrize(
    "candidate",
    [RandomForest(6, 5, input_share=0.5), GradientBoosting(12, 3, 0.2, classify=True)],
)
def test_ensemble_predictions_are_unchanged_by_repartitioning_and_save_load(
    spark, tmp_path, candidate
):
    features, target = make_nonlinear_dataset(7_000, 4)
    examples = make_examples(spark, features, target > 0)
    repartitioned = replace(
        examples, rows=examples.rows.repartition(5).sortWithinPartitions(F.desc("id"))
    )
    with job_output(spark, str(tmp_path)) as out:
        save_model(out, "test", candidate.fit(repartitioned), {})
    predictions = collect_predictions(
        load_model(spark, str(tmp_path), "test").pipeline, examples
    )
    assert predictions == pytest.approx(
        collect_predictions(candidate.fit(examples), examples), rel=1e-12
    )
    assert ((predictions >= 0.5) == (target > 0)).mean() > 0.85


@pytest.mark.parametrize(
    ("candidate", "tolerance"),
    [(RandomForest(200, 3), 0.05), (GradientBoosting(5, 3, 0.1), 1e-9)],
)
def test_ensemble_predicts_mean_when_features_are_constant(spark, candidate, tolerance):
    examples = make_examples(spark, np.ones((9, 2)), np.arange(9) + 3)
    assert collect_predictions(candidate.fit(examples), examples) == pytest.approx(
        [7] * 9, rel=tolerance
    )


def test_plateau_schedule_reduces_learning_rate_and_stops_early_when_validation_worsens(
    spark,
):
    features = np.random.default_rng(9).normal(size=(60, 2))
    train_df, validation_df = (
        make_dense_examples(spark, features, sign * features[:, 0] > 0).rows.coalesce(1)
        for sign in (1, -1)
    )
    history = list(PlateauSchedule(rate=1.0).run(lambda _: train_df, validation_df, 2))
    assert [epoch.rate for epoch in history] == [1, 1, 1, 1, 0.5, 0.5]
    assert (
        history[0].loss == pytest.approx(np.log(2))
        and (np.diff([epoch.loss for epoch in history]) < 0).all()
    )
    assert history[-1].accuracy > 0.9 > 0.1 > history[-1].val_accuracy


@pytest.mark.parametrize("classify", [False, True])
def test_forest_trains_in_subforests_and_weights_trees_equally(spark, classify):
    features, target = make_nonlinear_dataset(1_500, 3)
    examples = make_examples(spark, features, target > 0)
    model = RandomForest(TREES_PER_SUBFOREST + 2, 3, classify=classify).fit(examples)
    layout_stage, *subforests, _ = model.stages
    assert [subforest.getNumTrees for subforest in subforests] == [
        TREES_PER_SUBFOREST,
        2,
    ]
    assert subforests[0].getSeed() != subforests[1].getSeed()
    feature_vector = (
        layout_stage.transform(examples.rows.where("id = 0")).first().features
    )
    trees = [tree for subforest in subforests for tree in subforest.trees]
    tree_predictions = [
        (
            tree.predictProbability(feature_vector)[1]
            if classify
            else tree.predict(feature_vector)
        )
        for tree in trees
    ]
    assert collect_predictions(model, examples)[0] == pytest.approx(
        np.mean(tree_predictions)
    )


def test_sort_partitions_by_leaf_groups_similar_rows_and_preserves_all_rows(spark):
    group_ids = np.arange(300) % 3
    examples = make_examples(spark, group_ids[:, None] * 1.0, group_ids / 7)
    ids = np.array(
        [
            row.id
            for row in sort_partitions_by_leaf(
                examples.dealt_vectors(300), examples.labels
            ).collect()
        ]
    )
    assert sorted(ids) == list(range(300)) and np.count_nonzero(np.diff(ids % 3)) == 2


def test_deep_forest_caches_node_ids_without_changing_predictions(spark, monkeypatch):
    features, target = make_nonlinear_dataset(1_500, 5)
    examples = make_examples(spark, features, target > 0)
    forest = RandomForest(3, 10, input_share=0.5, classify=True)
    cached_model = forest.fit(examples)
    monkeypatch.setattr("axlework.ml.trees._MOST_WALKED_DEPTH", forest.depth)
    uncached_model = forest.fit(examples)
    assert [
        model.stages[1].getCacheNodeIds() for model in (cached_model, uncached_model)
    ] == [True, False]
    assert list(collect_predictions(cached_model, examples)) == list(
        collect_predictions(uncached_model, examples)
    )
