"""Streaming model scoring with exactly-once results, even for late or duplicate rows.

Duplicates within a micro-batch are removed before its shuffle. Duplicates across batches are detected against the
results table, so there is no streaming state that grows with the number of IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from axlework.ml.store import has_model, load_model
from axlework.plans.fleet import training as fleet
from axlework.plans.machines import training as failures
from axlework.plans.machines.features import DERIVED, INPUTS, stored_log
from axlework.sources.tables import Source
from axlework.streaming.runner import StreamJob
from axlework.streaming.table import BatchTable

STATUS_OK = 200
STATUS_REJECTED = 422

_QUARANTINE_SCHEMA = "request_id bigint, payload string, errors array<string>"


def fleet_request_scoring_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score each price request with the exported model, training a small model first if none exists.

    Every request gets a response. Rejected requests are also written to a quarantine table with payload and errors.
    """
    job = StreamJob.at(spark, output)
    saved_model = fleet.load_or_train_model(spark, model or job.path("model"))
    stream_df = job.arrivals(source, "scoring_requests")

    def build_responses(requests_df: DataFrame) -> DataFrame:
        scored_df = fleet.score_requests(requests_df, saved_model).selectExpr(
            "*", f"if(accepted, {STATUS_OK}, {STATUS_REJECTED}) AS status"
        )
        return scored_df.select(
            "request_id", "status", "prediction", "model_version", "payload", "errors"
        )

    responses_table = BatchTable(
        spark,
        job.path("answers"),
        build_responses(stream_df).schema,
        cluster_by="request_id",
    )
    quarantine_table = BatchTable(
        spark, job.path("quarantine"), StructType.fromDDL(_QUARANTINE_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses_table.commit_new(build_responses(batch_df), batch_id)
        quarantine_table.commit(
            responses_table.changes_of(batch_id).where(f"status = {STATUS_REJECTED}"),
            batch_id,
        )

    job.for_each_batch(stream_df, process_batch)
    return responses_table.read().drop("payload", "errors")


def failure_stream_scoring(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score sensor readings for failure risk. Without ``model``, the first run trains one and later runs reuse it."""
    job = StreamJob.at(spark, output)
    if model is None:
        model = job.path("model")
        if not has_model(spark, model):
            failures.train_default_model(stored_log(spark, source), model)
    saved_model = load_model(spark, model, failures.PURPOSE)
    stream_df = job.arrivals(source, "machine_readings").select(*INPUTS)

    def score_batch(readings_df: DataFrame) -> DataFrame:
        scored_df = failures.score_readings(readings_df.distinct(), saved_model)
        return scored_df.select(
            "udi", *DERIVED, "failure_probability", "predicted_failure"
        )

    scores_table = BatchTable(
        spark, job.path("scores"), score_batch(stream_df).schema, cluster_by="udi"
    )
    job.for_each_batch(
        stream_df,
        lambda batch_df, batch_id: scores_table.commit_new(
            score_batch(batch_df), batch_id
        ),
    )
    return scores_table.read()
