"""Schema and validation rules for price requests."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.functions import json
from axlework.functions.planning import evaluate_once
from axlework.plans.requests import deduplicate_requests, with_parsed_body
from axlework.sources.output import ACCEPTED, QUARANTINED, job_output
from axlework.sources.tables import Source, load


class FieldSpec(NamedTuple):
    """A request field's SQL type in the accepted table, and the SQL predicate its value must satisfy."""

    sql_type: str
    allowed: str


FIELD_SPECS = {
    "vehicle_age": FieldSpec("int", "{0} BETWEEN 0 AND 80"),
    "km_driven": FieldSpec("bigint", "{0} BETWEEN 0 AND 2000000"),
    "mileage_kmpl": FieldSpec("double", "{0} > 0 AND {0} <= 100"),
    "engine_cc": FieldSpec("int", "{0} > 0 AND {0} <= 10000"),
    "max_power_bhp": FieldSpec("double", "{0} > 0 AND {0} <= 2000"),
}
MALFORMED_ERROR = "payload:malformed"
ERROR_CODES = [
    MALFORMED_ERROR,
    *(
        f"{name}:{error_type}"
        for name in FIELD_SPECS
        for error_type in ("missing", "type", "range")
    ),
]


def _field_error_sql(name: str) -> str:
    value = f"members.{name}.value"
    is_fractional = (
        "false"
        if FIELD_SPECS[name].sql_type == "double"
        else f"{value} != rint({value})"
    )
    return f"""CASE WHEN members.{name}.is_missing THEN '{name}:missing'
                    WHEN {value} IS NULL OR {is_fractional} THEN '{name}:type'
                    WHEN NOT ({FIELD_SPECS[name].allowed.format(value)}) THEN '{name}:range' END"""


def _parse_field(name: str) -> Column:
    field = F.col("body")[name]
    return F.struct(
        json.is_missing(field).alias("is_missing"),
        json.as_decimal(field).alias("value"),
    ).alias(name)


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate and validate price requests, adding ``accepted``, ``errors`` and, if accepted, typed values."""
    errors_sql = f"if(body IS NULL, array('{MALFORMED_ERROR}'), array_compact(array({', '.join(map(_field_error_sql, FIELD_SPECS))})))"
    return (
        with_parsed_body(
            deduplicate_requests(requests_df, "fleet_price"), list(FIELD_SPECS)
        )
        .withColumn("members", evaluate_once(F.struct(*map(_parse_field, FIELD_SPECS))))
        .withColumn("errors", F.expr(errors_sql))
        .selectExpr(
            "request_id",
            "received_at",
            "payload",
            "size(errors) = 0 AS accepted",
            "errors",
            *(
                f"if(size(errors) = 0, try_cast(members.{name}.value AS {spec.sql_type}), NULL) AS {name}"
                for name, spec in FIELD_SPECS.items()
            ),
        )
    )


def fleet_request_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write valid price requests to a typed table and quarantine invalid ones with all their errors.

    Returns one row per deduplicated request. Error codes are ``field:missing``, ``field:type`` or
    ``field:range``; a payload that is not a single JSON object gets ``payload:malformed``.
    """
    validated_df = validate_requests(load(spark, source, "scoring_requests"))
    output_df = validated_df.withColumn(
        "payload", F.expr("if(accepted, NULL, payload)")
    )
    with job_output(spark, output) as out:
        written_df = out.screened_table(
            "requests",
            output_df,
            F.expr(f"if(accepted, '{ACCEPTED}', '{QUARANTINED}')"),
        )
    return written_df.select("request_id", "accepted", "errors", *FIELD_SPECS)
