"""Data profiling and outlier reports for listings, before imputation or capping."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from axlework.execution import to_local_df, run_concurrently, materialize
from axlework.functions.numbers import clip_sql, double_sql
from axlework.operators import profiling
from axlework.operators.dedup import count_duplicates
from axlework.operators.order_statistics import (
    FENCE_FACTOR,
    OrderStatistics,
    compute_column_quantiles,
)
from axlework.plans.listings.features import (
    RAW_CATEGORICAL_COLUMNS,
    RAW_COLUMNS,
    UNIT_COLUMNS,
    load_features,
    materialize_features,
)
from axlework.sources.output import RunOutput, job_output
from axlework.sources.tables import Source, load

# Long-tailed columns that are capped during cleaning. Large engine and torque values are valid, so they are only reported.
SKEWED_COLUMNS = ["km_driven", "selling_price", "mileage_kmpl", "max_power_bhp"]
OUTLIER_COLUMNS = [*SKEWED_COLUMNS, "engine_cc", "torque_nm"]

TEXT_COLUMNS = ["name", *RAW_CATEGORICAL_COLUMNS, *UNIT_COLUMNS]
NUM_TOP_VALUES = 8

_COMMON_PROFILE_COLUMNS = [
    "column_name",
    "kind",
    "n_rows",
    "missing",
    "missing_pct",
    "n_distinct",
]
_NUMERIC_PROFILE_COLUMNS = ["zeros", "negatives", *profiling.SUMMARY_STATISTICS]


def write_profile(listings: DataFrame, out: RunOutput) -> tuple[DataFrame, Row]:
    """Profile the raw columns, write the profile, and return it with the ``count_duplicates`` result."""
    raw_df = listings.select(*RAW_COLUMNS)
    profile_df, duplicate_counts = run_concurrently(
        out.spark,
        [
            lambda: to_local_df(profiling.profile_columns(raw_df)),
            count_duplicates(raw_df).first,
        ],
    )
    missing_cells = sum(row.missing for row in profile_df.collect())
    out.json(
        "profile",
        {
            **duplicate_counts.asDict(),
            "missing_cells": missing_cells,
            "columns": profile_df,
        },
    )
    out.csvs(
        {
            "numeric_summary": lambda: profile_df.where("kind = 'number'").select(
                *_COMMON_PROFILE_COLUMNS, *_NUMERIC_PROFILE_COLUMNS
            ),
            "categorical_summary": lambda: profile_df.where("kind = 'text'").drop(
                *_NUMERIC_PROFILE_COLUMNS
            ),
        }
    )
    return profile_df, duplicate_counts


def listing_outlier_aggregates(
    column_stats: Mapping[str, OrderStatistics],
) -> profiling.Aggregates:
    return {
        name: profiling.outlier_statistics(name, column_stats[name])
        for name in OUTLIER_COLUMNS
    }


def listing_profile(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute exact missing and distinct counts per raw column, plus moments and quartiles for numeric columns.

    Duplicate rows are included. Writes the profile as JSON, and numeric and categorical summaries as CSV.
    """
    with job_output(spark, output) as out:
        profile_df, _ = write_profile(load(spark, source, "car_listings"), out)
    return profile_df.select(*_COMMON_PROFILE_COLUMNS, *_NUMERIC_PROFILE_COLUMNS)


def listing_profile_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each raw column using sketches, in a single scan without shuffling raw values.

    Value and missing counts are exact. Distinct counts have an error of about 1%, and quartiles have a
    rank error of at most 0.01%.
    """
    return profiling.profile_columns_approx(
        load(spark, source, "car_listings").select(*RAW_COLUMNS)
    )


def listing_top_values(spark: SparkSession, source: Source) -> DataFrame:
    """List the eight most frequent values of each raw text column.

    Values are not normalized, so inconsistent case and whitespace show up in the result.
    """
    return profiling.get_top_values(
        load(spark, source, "car_listings"), TEXT_COLUMNS, NUM_TOP_VALUES
    )


def listing_outlier_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values outside the IQR fences for each measurement column.

    Runs on deduplicated listings before imputation, so the fences can differ from those used for capping
    during cleaning.
    """
    features = materialize_features(spark, source, OUTLIER_COLUMNS)
    report_df = profiling.aggregate_per_column(
        features,
        listing_outlier_aggregates(compute_column_quantiles(features, OUTLIER_COLUMNS)),
    )
    return report_df.withColumnRenamed("column_name", "feature")


def listing_winsorize_approx(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Winsorize the skewed columns at approximate IQR fences, write the table and return capping statistics.

    Quartiles are estimated in a single pass. Given those estimates, the fences, counts and capped means are exact.
    """
    features = materialize(load_features(spark, source))
    quartiles_df = profiling.aggregate_per_column(
        features,
        {name: profiling.approx_quartile_aggregates(name) for name in SKEWED_COLUMNS},
    )
    fence_offset = f"{FENCE_FACTOR}D * (q3 - q1)"
    capped_exprs, aggregates = {}, {}
    for name, *stats in quartiles_df.selectExpr(
        "column_name", "q1", "q3", f"q1 - {fence_offset}", f"q3 + {fence_offset}"
    ).collect():
        q1, q3, lower, upper = map(double_sql, stats)
        capped_exprs[name] = clip_sql(f"double({name})", lower, upper)
        aggregates[name] = {
            "n": f"count({name})",
            "q1": q1,
            "q3": q3,
            "lower_fence": lower,
            "upper_fence": upper,
            "capped_low": f"count_if({name} < {lower})",
            "capped_high": f"count_if({name} > {upper})",
            "capped_mean": f"avg({capped_exprs[name]})",
        }
    with job_output(spark, output) as out:
        out.table(
            "capped",
            features.withColumns(
                {name: F.expr(sql) for name, sql in capped_exprs.items()}
            ),
        )
    return profiling.aggregate_per_column(features, aggregates).withColumnRenamed(
        "column_name", "feature"
    )
