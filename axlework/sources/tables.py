"""Input table schemas and loading."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from axlework.errors import DataError
from axlework.operators.validation import require_columns
from axlework.sources import filesystem

# A job's input: either a directory containing NAME.parquet, or a mapping of table name to DataFrame.
Source = str | Mapping[str, DataFrame]

SCHEMAS = {
    "fuel_lines": "line_id bigint, raw_line string",
    "car_listings": """
        listing_id bigint, name string, year int, selling_price bigint, km_driven bigint, fuel string,
        seller_type string, transmission string, owner string, mileage string, engine string,
        max_power string, torque string, seats double""",
    "machine_readings": """
        udi bigint, product_id string, machine_type string, air_temp_k double, process_temp_k double,
        speed_rpm int, torque_nm double, tool_wear_min int, machine_failure int,
        twf int, hdf int, pwf int, osf int, rnf int, read_at timestamp_ntz""",
    "product_reviews": "review_id bigint, product_code string, summary string, review_text string, overall double",
    "sign_files": "file_id bigint, path string, content binary",
    "scene_files": "file_id bigint, path string, content string",
    "street_files": "file_id bigint, path string, content binary",
    "box_candidates": "image_id bigint, idx int, x int, y int, w int, h int, score double",
    "route_points": "route_id bigint, idx int, x double, y double",
    "trip_samples": """
        trip_id bigint, step int, route_id bigint, search_id bigint, generation int,
        x double, y double, heading double, speed double, sampled_at timestamp_ntz""",
    "scoring_requests": "request_id bigint, received_at timestamp_ntz, kind string, payload string",
    "run_logs": """
        entry_id bigint, run_id bigint, experiment string, logged_at timestamp_ntz, kind string,
        name string, step int, text_value string, num_value double""",
    "model_outputs": """
        item_id bigint, task string, model string, fold int, actual double, score double,
        class_scores array<double>""",
}


def table_path(directory: str, table: str) -> str:
    return f"{directory}/{table}.parquet"


def load(
    spark: SparkSession, source: Source, table: str, require: Sequence[str] = ()
) -> DataFrame:
    """Load a table from ``source``.

    With an explicit schema, a missing column is silently read as null. When ``require`` is given, the
    schema is therefore inferred from the files, and missing required columns raise an error.
    """
    if isinstance(source, Mapping):
        if table not in source:
            raise DataError(f"This job needs the table {table}.")
        df = source[table]
    else:
        filesystem.require_path(spark, table_path(source, table), "Input table")
        reader = spark.read if require else spark.read.schema(SCHEMAS[table])
        df = reader.parquet(table_path(source, table))
    if require:
        require_columns(df.columns, require, f"The table {table}")
    return df
