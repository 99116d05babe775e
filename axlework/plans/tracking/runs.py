"""Find the best runs and epochs in an append-only tracking log with late-arriving and duplicate entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.operators.ordering import OrderedRows, estimate_max_group_size
from axlework.sources.tables import Source, load

RUN_LOG_KEYS = ["run_id", "kind", "name"]
LOWER_IS_BETTER = ["mae", "rmse", "loss", "val_loss"]
CURVE_METRICS = ["loss", "accuracy", "val_loss", "val_accuracy"]

_ENTRY_COLUMNS = [
    "entry_id",
    "experiment",
    "step",
    "text_value",
    "num_value",
    "logged_at",
]


def current_entries(
    log: DataFrame, key: Sequence[str] = tuple(RUN_LOG_KEYS)
) -> DataFrame:
    """Return the latest entry for each key, ordering by ``step``, then ``logged_at``, then ``entry_id``."""
    latest = F.expr(
        "max(struct(step, logged_at, entry_id, experiment, text_value, num_value)) AS winner"
    )
    return (
        log.groupBy(*key)
        .agg(latest)
        .select(*key, *(f"winner.{name}" for name in _ENTRY_COLUMNS if name not in key))
    )


def _load_epoch_metrics(
    spark: SparkSession, source: Source, metrics: list[str]
) -> DataFrame:
    return load(spark, source, "run_logs").where(
        (F.col("kind") == "metric") & F.col("name").isin(metrics)
    )


def _pivot_metrics_by_epoch(entries: DataFrame, metrics: list[str]) -> DataFrame:
    """Pivot to one row per run and step, with a column for the latest value of each metric."""
    latest = current_entries(entries, ["run_id", "name", "step"]).where(
        "num_value IS NOT NULL"
    )
    return latest.groupBy("run_id", "step").agg(
        *(
            F.expr(f"max(if(name = '{name}', num_value, NULL)) AS {name}")
            for name in metrics
        )
    )


def best_run_per_metric(spark: SparkSession, source: Source) -> DataFrame:
    """Return the best finished run and its model type for each experiment and metric.

    Runs are ranked by their last logged value. Error and loss metrics are minimised, and all others are
    maximised. Ties are broken by the lowest run id.
    """
    log = load(spark, source, "run_logs")
    run_metadata_filter = "(kind = 'status' AND name = 'status') OR (kind = 'param' AND name = 'model_type')"
    finished_runs = (
        current_entries(log.where(run_metadata_filter))
        .groupBy("run_id")
        .agg(
            *(
                F.expr(f"max(if(name = '{name}', text_value, NULL)) AS {name}")
                for name in ("status", "model_type")
            )
        )
        .where("status = 'FINISHED'")
    )
    sort_key = F.when(F.col("name").isin(LOWER_IS_BETTER), 1).otherwise(-1) * F.col(
        "num_value"
    )
    return (
        current_entries(log.where("kind = 'metric'"))
        .where("num_value IS NOT NULL")
        .join(finished_runs, "run_id")
        .groupBy("experiment", F.col("name").alias("metric"))
        .agg(
            F.expr("count(1) AS n_runs"),
            F.min(F.struct(sort_key, "run_id", "num_value", "model_type")).alias(
                "best"
            ),
        )
        .selectExpr(
            "experiment",
            "metric",
            "n_runs",
            "best.run_id",
            "best.num_value AS best_value",
            "best.model_type",
        )
    )


def best_epoch_per_run(
    spark: SparkSession, source: Source, patience: int = 5
) -> DataFrame:
    """Find each run's best checkpoint and early stopping epoch.

    The best checkpoint is the first epoch with the highest validation accuracy. Early stopping triggers after
    ``patience`` epochs without an improvement in validation loss. If a metric is logged more than once for an
    epoch, the latest value is used.
    """
    log = _load_epoch_metrics(spark, source, ["val_loss", "val_accuracy"])
    epochs = _pivot_metrics_by_epoch(log, ["val_loss", "val_accuracy"]).toDF(
        "run_id", "step", "loss", "accuracy"
    )
    return (
        OrderedRows.by_position(
            epochs, ["run_id"], "step", estimate_max_group_size(log, ["run_id"], "step")
        )
        .earlier(
            lowest=(F.min, F.col("loss")),
            losses_before=(F.sum, F.expr("int(loss IS NOT NULL)")),
        )
        .derive(loss_no=F.expr("if(loss IS NULL, NULL, coalesce(losses_before, 0))"))
        .running(
            improved_no=(
                F.max,
                F.expr("if(lowest IS NULL OR loss < lowest, loss_no, NULL)"),
            )
        )
        .rows.groupBy("run_id")
        .agg(
            F.expr("int(count(1)) AS n_epochs"),
            F.expr(
                "min(if(accuracy IS NULL, NULL, struct(-accuracy, step))).step AS best_epoch"
            ),
            F.expr("max(accuracy) AS best_val_accuracy"),
            F.expr("min(loss) AS min_val_loss"),
            F.expr(
                f"min(if(loss_no - improved_no = {patience}, step, NULL)) AS stop_epoch"
            ),
        )
    )


def training_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Return the training and validation loss and accuracy for each run and epoch.

    Diverging curves indicate overfitting. Metrics that a run did not log are null.
    """
    return _pivot_metrics_by_epoch(
        _load_epoch_metrics(spark, source, CURVE_METRICS), CURVE_METRICS
    ).withColumnRenamed("step", "epoch")
