"""Shared helpers for deduplicating and parsing scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlework.functions.json import parse_strict_object
from axlework.functions.planning import evaluate_once


def deduplicate_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Return the requests of the given kind, dropping exact duplicates caused by retries."""
    return (
        requests.where(F.col("kind") == kind)
        .select("request_id", "received_at", "payload")
        .distinct()
    )


def with_parsed_body(requests: DataFrame, fields: list[str]) -> DataFrame:
    """Add a ``body`` column with the payload's ``fields`` as variants, or null unless it is a single strict JSON object."""
    return requests.withColumn(
        "body", evaluate_once(parse_strict_object(F.col("payload"), fields))
    )
