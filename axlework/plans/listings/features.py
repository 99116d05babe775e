"""Transform raw listings into typed feature rows. Training and scoring share these steps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.execution import collect_aggregates, materialize, ensure_parallelism
from axlework.functions import json
from axlework.functions.numbers import first_number, torque_in_newton_metres
from axlework.functions.planning import evaluate_once
from axlework.functions.text import first_word
from axlework.operators.dedup import deduplicate_keep_first
from axlework.plans.requests import deduplicate_requests, with_parsed_body
from axlework.sources.output import job_output
from axlework.sources.tables import Source, load

# Reference year for computing vehicle age.
VALUATION_YEAR = 2020

# Maps each string column holding a number and unit to its output column name and parser.
UNIT_COLUMNS = {
    "mileage": ("mileage_kmpl", first_number),
    "engine": ("engine_cc", first_number),
    "max_power": ("max_power_bhp", first_number),
    "torque": ("torque_nm", torque_in_newton_metres),
}
MEASUREMENT_COLUMNS = [name for name, _ in UNIT_COLUMNS.values()]
RAW_CATEGORICAL_COLUMNS = ["fuel", "seller_type", "transmission", "owner"]

CATEGORICAL_COLUMNS = [*RAW_CATEGORICAL_COLUMNS, "brand"]
NUMERIC_COLUMNS = ["year", "km_driven", *MEASUREMENT_COLUMNS, "seats"]
RAW_COLUMNS = [
    "name",
    "year",
    "selling_price",
    "km_driven",
    *RAW_CATEGORICAL_COLUMNS,
    *UNIT_COLUMNS,
    "seats",
]
PARSED_COLUMNS = [
    "year",
    "selling_price",
    "km_driven",
    *CATEGORICAL_COLUMNS,
    *MEASUREMENT_COLUMNS,
    "seats",
]
FEATURE_COLUMNS = ["listing_id", *PARSED_COLUMNS, "vehicle_age", "km_per_year"]

# These values are impossible for a real car, so they are treated as placeholders for missing data.
INVALID_VALUE_CONDITIONS = {
    "km_driven": "km_driven < 100",
    "mileage_kmpl": "mileage_kmpl = 0",
    "max_power_bhp": "max_power_bhp = 0",
}
_INVALID_VALUE_FLAGS = {
    f"impossible_{name}": f"({condition}) IS TRUE"
    for name, condition in INVALID_VALUE_CONDITIONS.items()
}

# Aggregates over audited feature rows: row counts before and after deduplication, and invalid value counts.
AUDIT_AGGREGATES = {
    "rows_loaded": "coalesce(sum(copies), 0)",
    "duplicates_removed": "coalesce(sum(copies - 1), 0)",
    "rows_final": "count(1)",
    **{flag: f"count_if({flag})" for flag in _INVALID_VALUE_FLAGS},
}


def vehicle_age() -> Column:
    return F.try_subtract(F.lit(VALUATION_YEAR), "year")


def parse_units(listings_df: DataFrame) -> DataFrame:
    """Add ``brand`` and the four parsed measurement columns."""
    measurements = {
        name: parse(F.col(raw_name)) for raw_name, (name, parse) in UNIT_COLUMNS.items()
    }
    return listings_df.withColumns({"brand": first_word("name"), **measurements})


def nullify_invalid_values(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumns(
        {
            name: F.expr(f"if({condition}, NULL, {name})")
            for name, condition in INVALID_VALUE_CONDITIONS.items()
        }
    )


def with_usage_features(
    parsed_df: DataFrame, at_least_one_year: bool = True
) -> DataFrame:
    """Add ``vehicle_age`` and ``km_per_year``.

    With ``at_least_one_year``, the divisor is at least 1; otherwise ``km_per_year`` is null for a car of age 0.
    """
    years_sql = (
        "if(vehicle_age < 1, 1, vehicle_age)" if at_least_one_year else "vehicle_age"
    )
    with_age_df = parsed_df.withColumn("vehicle_age", vehicle_age())
    return with_age_df.withColumn(
        "km_per_year", F.expr(f"try_divide(km_driven, {years_sql})")
    )


def deduplicate_listings(listings_df: DataFrame) -> DataFrame:
    """Parse and deduplicate listings; reposts often differ only in title. Also supports streaming DataFrames."""
    return deduplicate_keep_first(
        parse_units(listings_df), PARSED_COLUMNS, "listing_id"
    )


def load_audited_features(spark: SparkSession, source: Source) -> DataFrame:
    """Load the feature rows with audit columns: the ``copies`` count and flags for nullified invalid values."""
    deduplicated_df = deduplicate_listings(
        ensure_parallelism(load(spark, source, "car_listings"), "listing_id")
    )
    flagged_df = deduplicated_df.withColumns(
        {flag: F.expr(condition) for flag, condition in _INVALID_VALUE_FLAGS.items()}
    )
    return with_usage_features(nullify_invalid_values(flagged_df)).select(
        *FEATURE_COLUMNS, "copies", *_INVALID_VALUE_FLAGS
    )


def load_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feature table as a lazily evaluated DataFrame."""
    return load_audited_features(spark, source).select(*FEATURE_COLUMNS)


def materialize_features(
    spark: SparkSession, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Materialize the given feature columns or SQL expressions for reuse across multiple passes."""
    return materialize(load_features(spark, source).selectExpr(*columns))


def listing_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse units, deduplicate, nullify invalid values, add age and usage, and write the feature table.

    Among listings that are identical after parsing, the one with the lowest ID is kept. The written table also
    records how many source rows each row represents and which of its values were invalid.
    """
    with job_output(spark, output) as out:
        audited_df = out.table("features", load_audited_features(spark, source))
        out.json(
            "feature_report",
            collect_aggregates(
                audited_df,
                **{name: F.expr(sql) for name, sql in AUDIT_AGGREGATES.items()},
            ),
        )
    return audited_df.select(*FEATURE_COLUMNS)


def listing_record_features(spark: SparkSession, source: Source) -> DataFrame:
    """Parse JSON car records into full feature rows; fields that are missing or of the wrong type become null.

    Measurements may be plain numbers or strings with units. ``readable`` is false if the payload is not a single
    JSON object.
    """
    numeric_fields = ["year", "km_driven", "seats"]
    string_fields = ["name", *RAW_CATEGORICAL_COLUMNS]
    requests_df = deduplicate_requests(
        load(spark, source, "scoring_requests"), "listing_record"
    )
    body = F.col("body")
    fields_struct = F.struct(
        *(json.as_decimal(body[name]).alias(name) for name in numeric_fields),
        *(
            json.as_string(body[name]).alias(name)
            for name in (*string_fields, *UNIT_COLUMNS)
        ),
        *(
            json.as_number(body[raw_name]).alias(f"plain_{name}")
            for raw_name, (name, _) in UNIT_COLUMNS.items()
        ),
    )
    records_df = (
        with_parsed_body(requests_df, [*numeric_fields, *string_fields, *UNIT_COLUMNS])
        .select(
            "request_id",
            body.isNotNull().alias("readable"),
            evaluate_once(fields_struct).alias("members"),
        )
        .select("request_id", "readable", "members.*")
    )
    parsed_df = parse_units(records_df).withColumns(
        {name: F.coalesce(f"plain_{name}", name) for name in MEASUREMENT_COLUMNS}
    )
    return with_usage_features(parsed_df).select(
        "request_id",
        "readable",
        "vehicle_age",
        "km_driven",
        *MEASUREMENT_COLUMNS,
        "seats",
        "km_per_year",
        *CATEGORICAL_COLUMNS,
    )
