"""Streaming jobs that merge incoming rows into a stored table.

No watermarks are used, so arbitrarily late rows are still included. Rows are aggregated per micro-batch and
merged in the stored table, so these jobs need no streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.operators.dedup import merge_deduplicated
from axlework.plans.fleet import requests
from axlework.plans.listings import features
from axlework.plans.tracking.runs import current_entries
from axlework.sources.tables import Source
from axlework.streaming.runner import StreamJob
from axlework.streaming.table import BatchTable

# Verdict assigned to every request, so its count is the daily total.
_RECEIVED = "received"


def run_ledger_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the current parameters, metrics and status of each tracked run as log entries arrive.

    Entries are ranked by highest step, then by recency, so a late-arriving entry never overwrites a newer value.
    """
    job = StreamJob.at(spark, output)
    stream_df = job.arrivals(source, "run_logs")
    ledger_table = BatchTable(
        spark, job.path("ledger"), current_entries(stream_df).schema, current_entries
    )
    job.for_each_batch(
        stream_df,
        lambda batch_df, batch_id: ledger_table.commit(
            current_entries(batch_df), batch_id
        ),
    )
    return ledger_table.read().drop("logged_at")


def listing_incremental_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally load deduplicated listing features, counting how many times each listing was posted.

    The table stores the parsed values unchanged because they form the deduplication key; invalid values are
    set to null on read.
    """
    job = StreamJob.at(spark, output)
    stream_df = job.arrivals(source, "car_listings")
    features_table = BatchTable(
        spark,
        job.path("features"),
        features.deduplicate_listings(stream_df).schema,
        lambda versions: merge_deduplicated(
            versions, features.PARSED_COLUMNS, "listing_id"
        ),
    )
    job.for_each_batch(
        stream_df,
        lambda batch_df, batch_id: features_table.commit(
            features.deduplicate_listings(batch_df), batch_id
        ),
    )
    return features.with_usage_features(
        features.nullify_invalid_values(features_table.read())
    ).select(
        "listing_id",
        "copies",
        "brand",
        "year",
        "selling_price",
        "km_driven",
        *features.MEASUREMENT_COLUMNS,
        "km_per_year",
    )


def _classify_requests(requests_df: DataFrame) -> DataFrame:
    verdicts_expr = f"array_append(if(accepted, array('accepted'), errors), '{_RECEIVED}') AS verdicts"
    return requests.validate_requests(requests_df).selectExpr(
        "request_id", "date(received_at) AS day", verdicts_expr
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "verdict").agg(F.sum("n").alias("n"))


def _count_daily_verdicts(classified_df: DataFrame) -> DataFrame:
    return _sum_counts(
        classified_df.selectExpr("day", "explode(verdicts) AS verdict", "1L AS n")
    )


def request_rejects_stream(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain daily counts and shares of accepted price requests and of each rejection reason."""
    job = StreamJob.at(spark, output)
    stream_df = job.arrivals(source, "scoring_requests")
    classified_df = _classify_requests(stream_df)
    requests_table = BatchTable(
        spark, job.path("requests"), classified_df.schema, cluster_by="request_id"
    )
    counts_table = BatchTable(
        spark,
        job.path("verdicts"),
        _count_daily_verdicts(classified_df).schema,
        _sum_counts,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_table.commit_new(_classify_requests(batch_df), batch_id)
        counts_table.commit(
            _count_daily_verdicts(requests_table.changes_of(batch_id)), batch_id
        )

    job.for_each_batch(stream_df, process_batch)
    shares_df = counts_table.read().selectExpr(
        "*", "n / max(n) OVER (PARTITION BY day) AS share"
    )
    return shares_df.where(F.col("verdict") != _RECEIVED)
