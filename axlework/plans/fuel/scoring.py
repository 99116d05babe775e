"""Predict fuel economy with a saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.functions.numbers import plain_decimal
from axlework.functions.planning import evaluate_once
from axlework.functions.text import words
from axlework.ml.store import load_model
from axlework.plans.fuel.ingest import FEATURES, load_lines, stored_cars
from axlework.plans.fuel.training import PURPOSE, fit_and_save
from axlework.plans.requests import deduplicate_requests
from axlework.sources.files import read_csv
from axlework.sources.output import job_output
from axlework.sources.tables import Source, load

DEFAULT_CANDIDATE = "ridge"


def _load_or_train_model(
    spark: SparkSession, source: Source, location: str | None
) -> PipelineModel:
    """Load the model at ``location``. If no location is given, first fit a model on ``source`` and save it."""
    if location is None:
        with job_output(spark, None) as out:
            location = fit_and_save(stored_cars(spark, source), DEFAULT_CANDIDATE, out)
    return load_model(spark, location, PURPOSE).pipeline


def _parse_key_value(token: Column) -> Column:
    parts = F.split(token, "=", 2)
    key, raw_value = F.get(parts, 0), F.get(parts, 1)
    return F.struct(
        key.alias("key"),
        raw_value.isNotNull().alias("is_pair"),
        plain_decimal(raw_value).alias("value"),
    )


def _token_error(pair: Column) -> Column:
    return (
        F.when(~pair.is_pair, "not_a_pair")
        .when(~pair.key.isin(FEATURES), "unknown_key")
        .when(pair.value.isNull(), "bad_value")
    )


def parse_specs(requests_df: DataFrame) -> DataFrame:
    """Parse ``key=value`` payloads, adding ``status`` and, where the status is 'ok', ``specs``.

    If several tokens are invalid, the first one determines the status.
    """
    last_values_sql = ", ".join(
        f"try_element_at(filter(pairs, p -> p.key = '{name}'), -1).value"
        for name in FEATURES
    )
    status_sql = """CASE WHEN pairs IS NULL OR size(pairs) = 0 THEN 'empty' WHEN fault IS NOT NULL THEN fault
                     WHEN exists(given, value -> value IS NULL) THEN 'missing_key' ELSE 'ok' END"""
    first_error = F.get(F.array_compact(F.transform("pairs", _token_error)), 0)
    return (
        requests_df.withColumn(
            "pairs", evaluate_once(F.transform(words("payload"), _parse_key_value))
        )
        .withColumns(
            {"fault": first_error, "given": F.expr(f"array({last_values_sql})")}
        )
        .withColumn("status", F.expr(status_sql))
        .withColumn("specs", F.expr("if(status = 'ok', given, NULL)"))
        .drop("pairs", "fault", "given")
    )


def fuel_batch_scoring(
    spark: SparkSession, source: Source, model: str | None = None
) -> DataFrame:
    """Predict mpg for every line of the raw file, including incomplete ones, ignoring the actual mpg.

    Missing values are imputed with the medians saved in the model. If ``model`` is not given, a ridge regression
    is first fitted on the cleaned data, saved and reloaded.
    """
    cars_df = load_lines(spark, source).drop("mpg")
    scored_df = _load_or_train_model(spark, source, model).transform(cars_df)
    return scored_df.selectExpr("line_id", "car_name", "score AS predicted_mpg")


def fuel_spec_scoring(
    spark: SparkSession, source: Source, model: str | None = None
) -> DataFrame:
    """Validate and score requests that specify a car as ``key=value`` tokens.

    ``status`` is 'ok', 'empty', 'not_a_pair', 'unknown_key', 'bad_value' or 'missing_key', and only 'ok' gets a
    prediction. If a key is repeated, its last value is used.
    """
    requests_df = parse_specs(
        deduplicate_requests(load(spark, source, "scoring_requests"), "fuel_specs")
    )
    cars_df = requests_df.withColumns(
        {name: F.get("specs", index) for index, name in enumerate(FEATURES)}
    )
    scored_df = _load_or_train_model(spark, source, model).transform(cars_df)
    return scored_df.selectExpr(
        "request_id",
        "status",
        "specs",
        "if(status = 'ok', score, NULL) AS predicted_mpg",
    )


def fuel_csv_scoring(
    spark: SparkSession, cars: str, model: str, output: str | None = None
) -> DataFrame:
    """Add ``predicted_mpg`` to a CSV of cars with a header row, preserving all other columns."""
    pipeline = load_model(spark, model, PURPOSE).pipeline
    cars_df = read_csv(
        spark,
        cars,
        ", ".join(["line_id bigint", *(f"{name} double" for name in FEATURES)]),
    )
    scored_df = pipeline.transform(cars_df.selectExpr("struct(*) AS given", *FEATURES))
    with job_output(spark, output) as out:
        return out.report(
            "predictions", scored_df.selectExpr("given.*", "score AS predicted_mpg")
        )
