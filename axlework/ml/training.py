"""Training of candidate models, with holdout and cross-validation predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial, reduce
from typing import Protocol

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.execution import (
    collect_bounded,
    run_concurrently,
    create_local_df,
    materialize,
)
from axlework.ml.examples import Examples, LabelStats, compute_label_stats
from axlework.ml.preprocessing import FeatureEncoderModel
from axlework.ml.stage import FittedStage, Learner
from axlework.operators.lookup import with_lookup_column
from axlework.operators.splits import Split

NUM_FOLDS = 5
MAX_CLASSES = 1_000

# Clipping range for log-scale predictions, so that scores are positive and their sum of squares does not overflow.
_LOG_RANGE = (1e-9, 300.0)


class ModelCandidate(Protocol):
    """A model type and its hyperparameters. The fitted model adds ``prediction`` to a DataFrame with ``features``."""

    def fit(self, examples: Examples) -> Transformer: ...


class TargetType(StrEnum):
    """The type of target, which determines the meaning of ``score``. Classification always uses balanced weights."""

    NUMBER = "number"
    LOG_NUMBER = "log_number"
    BINARY = "binary"
    CLASS = "class"


@dataclass
class ScoreTransformer(FittedStage):
    """Converts ``prediction`` to ``score``: a value in the target's units, the positive-class probability, or a class.

    Predictions for a log-transformed target are clipped only enough to keep the score positive and finite.
    """

    kind: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score, (low, high) = F.col("prediction"), map(F.lit, _LOG_RANGE)
        if self.kind == TargetType.LOG_NUMBER:
            score = F.expm1(F.least(F.greatest(score, low), high))
        return dataset.withColumn("score", score).drop("features", "prediction")


@dataclass(frozen=True)
class TrainingTask:
    """The target and features of a supervised learning task.

    ``encoder`` is an estimator or fitted stage that builds ``features`` from its ``columns``. ``excluded`` lists
    columns that would leak the target.
    """

    id_column: str
    target: str
    encoder: Learner | FittedStage
    kind: TargetType = TargetType.NUMBER
    excluded: Sequence[str] = ()

    def __post_init__(self) -> None:
        leaking_columns = {self.id_column, self.target, *self.excluded}.intersection(
            self.features
        )
        if leaking_columns:
            raise ValueError(
                f"These columns must not be features: {', '.join(sorted(leaking_columns))}."
            )

    @property
    def features(self) -> list[str]:
        return list(self.encoder.columns)

    @property
    def label(self) -> Column:
        return (
            F.log1p(self.target)
            if self.kind == TargetType.LOG_NUMBER
            else F.col(self.target).cast("double")
        )


@dataclass(frozen=True)
class PreparedData:
    """A task's fitted preprocessing, together with its training data encoded as examples."""

    encoder: FittedStage
    examples: Examples
    finish: ScoreTransformer

    @classmethod
    def of(cls, task: TrainingTask, df: DataFrame) -> PreparedData:
        def summarize_labels() -> tuple[LabelStats, list | None]:
            if task.kind not in (TargetType.BINARY, TargetType.CLASS):
                return compute_label_stats(df, task.label), None
            counts = _count_classes(df, task.target)
            return LabelStats(
                sum(counts.values()), min(counts, default=0), max(counts, default=0)
            ), _compute_balanced_weights(counts)

        (label_stats, weights), encoder = run_concurrently(
            df.sparkSession,
            [
                summarize_labels,
                lambda: (
                    task.encoder.fit(df)
                    if isinstance(task.encoder, Estimator)
                    else task.encoder
                ),
            ],
        )
        encoded_df = encoder.transform(df).select(
            F.col(task.id_column).alias("id"), "features", task.label.alias("label")
        )
        weighted_df = (
            with_class_weights(encoded_df, "label", weights)
            if weights
            else encoded_df.selectExpr("*", "1D AS weight")
        )
        return cls(
            encoder,
            Examples(weighted_df, label_stats, getattr(encoder, "layout", None)),
            ScoreTransformer(task.kind),
        )

    def pipeline(self, model: Transformer) -> PipelineModel:
        """Build the full pipeline, which adds ``score`` to any DataFrame with the task's feature columns."""
        stages = model.stages if isinstance(model, PipelineModel) else [model]
        return PipelineModel([self.encoder, *stages, self.finish])


def get_encoder(model: PipelineModel) -> FeatureEncoderModel:
    return model.stages[0]


def get_predictor(model: PipelineModel) -> Transformer:
    """Return the prediction stage of a linear or regression model's pipeline."""
    return model.stages[-2]


def score_encoded(model: PipelineModel, encoded_df: DataFrame) -> DataFrame:
    """Add ``score`` to an already encoded DataFrame, preserving its ``features`` column."""
    scored_df = PipelineModel(model.stages[1:]).transform(
        encoded_df.withColumn("_features", F.col("features"))
    )
    return scored_df.withColumnRenamed("_features", "features")


def compute_class_weights(
    train_df: DataFrame, label_column: str
) -> list[tuple[int, float]]:
    """Return (class, weight) pairs that give every class in the training data the same total weight."""
    return _compute_balanced_weights(_count_classes(train_df, label_column))


def _count_classes(train_df: DataFrame, label_column: str) -> dict[int, int]:
    return dict(
        collect_bounded(
            train_df.groupBy(F.col(label_column).cast("int")).count(),
            MAX_CLASSES,
            "classes",
        )
    )


def _compute_balanced_weights(counts: Mapping[int, int]) -> list[tuple[int, float]]:
    return [
        (class_id, sum(counts.values()) / (len(counts) * count))
        for class_id, count in sorted(counts.items())
    ]


def with_class_weights(
    df: DataFrame, label_column: str, weights: Sequence[tuple[int, float]]
) -> DataFrame:
    return with_lookup_column(
        df, F.col(label_column).cast("int"), "weight", weights, "int", "double"
    )


def fit(
    task: TrainingTask, df: DataFrame, candidates: Mapping[str, ModelCandidate]
) -> dict[str, PipelineModel]:
    """Fit the preprocessing once on the materialized ``df``, then fit all candidates concurrently."""
    prepared = PreparedData.of(task, df)
    fit_fns = [
        partial(candidate.fit, prepared.examples) for candidate in candidates.values()
    ]
    return dict(
        zip(
            candidates,
            map(prepared.pipeline, run_concurrently(df.sparkSession, fit_fns)),
        )
    )


def fit_candidate(
    task: TrainingTask, df: DataFrame, candidate: ModelCandidate
) -> PipelineModel:
    prepared = PreparedData.of(task, df)
    return prepared.pipeline(candidate.fit(prepared.examples))


def predict(
    task: TrainingTask, models: Mapping[str, PipelineModel], df: DataFrame
) -> DataFrame:
    """Return one row per model and input row, with ``model``, the ID column, ``actual`` and ``score``.

    The models must share the same preprocessing, because the input is read and encoded only once.
    """
    encoded_df = get_encoder(next(iter(models.values()))).transform(df)
    scored_df = encoded_df.selectExpr(
        task.id_column, f"double({task.target}) AS actual", "features"
    )
    for name, model in models.items():
        scored_df = score_encoded(model, scored_df).withColumnRenamed("score", name)
    return scored_df.unpivot(
        [task.id_column, "actual"], [f"`{name}`" for name in models], "model", "score"
    )


def predict_out_of_fold(
    task: TrainingTask,
    df: DataFrame,
    candidates: Mapping[str, ModelCandidate],
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Predict each ``fold`` of ``df`` using models and preprocessing fitted only on the other folds."""

    def predict_fold(fold: int) -> DataFrame:
        models = fit(task, df.where(f"fold != {fold}"), candidates)
        return materialize(
            predict(task, models, df.where(f"fold = {fold}")).withColumn(
                "fold", F.lit(fold)
            )
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            df.sparkSession, [partial(predict_fold, f) for f in range(num_folds)]
        ),
    )


@dataclass(frozen=True)
class ModelComparison:
    """Candidates fitted on the training set, with their test and out-of-fold predictions."""

    models: dict[str, PipelineModel]
    test: DataFrame
    folds: DataFrame


def compare_candidates(
    task: TrainingTask, split: Split, candidates: Mapping[str, ModelCandidate]
) -> ModelComparison:
    """Fit, test and cross-validate all candidates; ``split`` must have folds."""
    train_df = split.side("train")

    def fit_and_test() -> tuple[dict[str, PipelineModel], DataFrame]:
        models = fit(task, train_df, candidates)
        return models, materialize(predict(task, models, split.side("test")))

    (models, test_predictions), oof_predictions = run_concurrently(
        train_df.sparkSession,
        [fit_and_test, lambda: predict_out_of_fold(task, train_df, candidates)],
    )
    return ModelComparison(models, test_predictions, oof_predictions)


def build_coefficient_table(
    spark: SparkSession, model: PipelineModel | None
) -> DataFrame:
    """Return a linear model's coefficients, with ``center`` and ``scale`` for numeric features; empty if no model."""
    terms = []
    if model:
        encoder = get_encoder(model)
        linear_model = get_predictor(model)
        numeric_encoder = encoder.numbers
        for index, (term, coefficient) in enumerate(
            zip(encoder.names, linear_model.coefficients)
        ):
            is_numeric = index < len(numeric_encoder.statistics)
            scaling = (
                (
                    numeric_encoder.statistics[term]["center"],
                    numeric_encoder.scale(term),
                )
                if is_numeric
                else (None, None)
            )
            terms.append((term, *scaling, coefficient))
        terms.append(("intercept", None, None, linear_model.intercept))
    return create_local_df(
        spark, terms, "term string, center double, scale double, coefficient double"
    )
