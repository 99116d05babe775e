"""Tracked training and batch scoring for the fleet price random forest."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework import __version__
from axlework.errors import DataError
from axlework.execution import run_concurrently, create_local_df
from axlework.functions.hashing import SEED
from axlework.ml import training
from axlework.ml.preprocessing import PassthroughFeatures
from axlework.ml.store import SavedModel, has_model, load_model, save_model
from axlework.ml.trees import RandomForest
from axlework.operators import regression_metrics, splits
from axlework.plans.fleet import dataset, requests
from axlework.sources.output import ACCEPTED, QUARANTINED, job_output
from axlework.sources.tables import Source, load

PURPOSE = "fleet price"
NUM_TREES = 100
MAX_DEPTH = 8
FEATURE_SUBSET_FRACTION = 0.6

# Reduced settings for smoke tests and for bootstrapping a service that has no model yet.
SMOKE_ROWS = 600
SMOKE_NUM_TREES = 30

TASK = training.TrainingTask(
    "row_id", dataset.TARGET, PassthroughFeatures(dataset.FEATURES)
)

RUN_LOG_SCHEMA = """
    run_id string, logged_at timestamp, model_type string, n_estimators int, random_state int, n_features int,
    dataset_size bigint, n_test bigint, app_version string, mae double, rmse double, r2 double"""


def read_run_log(spark: SparkSession, location: str) -> DataFrame:
    """Read all training runs logged under an output location."""
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{location}/ledger")


def train_and_log_run(
    spark: SparkSession, size: int, num_trees: int, output: str | None, seed: int = SEED
) -> DataFrame:
    """Train, evaluate and export a random forest, append the run to the run log and return the logged record."""
    fleet_df = dataset.generate_fleet(spark, size, seed)
    summary, split = run_concurrently(
        spark,
        [
            lambda: dataset.validate_fleet(fleet_df),
            lambda: splits.split_holdout(fleet_df, "row_id", seed=seed),
        ],
    )
    models = training.fit(
        TASK,
        split.side("train"),
        {
            "forest": RandomForest(
                num_trees, MAX_DEPTH, FEATURE_SUBSET_FRACTION, seed=seed
            )
        },
    )
    metrics_row = regression_metrics.metrics(
        training.predict(TASK, models, split.side("test")), []
    ).first()
    metrics = {name: metrics_row[name] for name in regression_metrics.MEASURES}
    if not all(
        value is not None and math.isfinite(value) for value in metrics.values()
    ):
        raise DataError(f"Training gave metrics that are not finite: {metrics}.")

    parameters = {
        "model_type": "forest",
        "n_estimators": num_trees,
        "random_state": seed,
        "n_features": len(dataset.FEATURES),
        "dataset_size": size,
        "n_test": metrics_row.n,
    }
    with job_output(spark, output) as out:
        out.json(
            "feature_info",
            {
                "features": dict(fleet_df.select(*dataset.FEATURES).dtypes),
                "target": dataset.TARGET,
            },
        )
        out.json("data_summary", summary)
        out.json("metrics", metrics)
        save_model(
            out,
            PURPOSE,
            models["forest"],
            {"parameters": parameters, "metrics": metrics},
        )
        record = (
            out.run_id,
            datetime.now(UTC),
            *parameters.values(),
            __version__,
            *metrics.values(),
        )
        create_local_df(spark, [record], RUN_LOG_SCHEMA).write.mode("append").parquet(
            f"{out.location}/ledger"
        )
    return (
        read_run_log(spark, out.location)
        .where(F.col("run_id") == out.run_id)
        .drop("logged_at")
    )


def load_or_train_model(
    spark: SparkSession, location: str, seed: int = SEED
) -> SavedModel:
    """Load the model at ``location``, first training and exporting a small one as a tracked run if none exists."""
    if not has_model(spark, location):
        train_and_log_run(spark, SMOKE_ROWS, SMOKE_NUM_TREES, location, seed)
    return load_model(spark, location, PURPOSE)


def score_requests(requests_df: DataFrame, model: SavedModel) -> DataFrame:
    """Validate and score requests. Accepted rows get a ``prediction`` and have their payload set to null."""
    is_accepted = F.col("accepted")
    return model.pipeline.transform(
        requests.validate_requests(requests_df)
    ).withColumns(
        {
            "prediction": F.when(is_accepted, F.round("score", 2)),
            "model_type": F.when(
                is_accepted, model.metadata["parameters"]["model_type"]
            ),
            "model_version": F.when(is_accepted, model.metadata["app_version"]),
            "payload": F.when(~is_accepted, F.col("payload")),
        }
    )


def fleet_tracked_training(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    smoke: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Train the fleet price random forest at full or smoke-test size, log the run and export the model for serving.

    Returns the run's record as read back from the run log, which retains all earlier runs under the same
    ``output``. Invalid data or non-finite metrics fail the run before anything is exported.
    """
    if smoke:
        return train_and_log_run(spark, SMOKE_ROWS, SMOKE_NUM_TREES, output, seed)
    return train_and_log_run(
        spark, dataset.get_default_fleet_size(spark, source), NUM_TREES, output, seed
    )


def fleet_batch_scoring(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Score valid price requests with the exported model and quarantine invalid ones with their errors.

    If no model exists at the ``model`` path, a small one is trained there with ``seed``. Predictions match those
    of the streaming scoring job for the same model.
    """
    with job_output(spark, output) as out:
        saved_model = load_or_train_model(spark, model or f"{out.location}/model", seed)
        scored_df = score_requests(
            load(spark, source, "scoring_requests"), saved_model
        ).drop("score")
        written_df = out.screened_table(
            "predictions",
            scored_df,
            F.expr(f"if(accepted, '{ACCEPTED}', '{QUARANTINED}')"),
        )
    accepted_df = written_df.where(F.col("verdict") == ACCEPTED)
    return accepted_df.select(
        "request_id", *dataset.FEATURES, "prediction", "model_type", "model_version"
    )
