"""Exploratory data analysis of the cleaned fuel table."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.execution import to_local_df, run_concurrently, materialize
from axlework.operators import charts, profiling
from axlework.operators.distribution import melt
from axlework.plans.fuel.ingest import (
    FEATURES,
    NUMBERS,
    judge,
    line_accounts,
    load_cars,
    load_lines,
    stored_cars,
    usable,
)
from axlework.sources.output import job_output
from axlework.sources.tables import Source

GROUP_COLUMNS = ["cylinders", "origin"]
HISTOGRAM_BINS = 20
DENSITY_POINTS = 200


def fuel_eda_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Summarise each numeric column: missing values, moments, exact quartiles and correlation with mpg.

    Also writes the duplicate and invalid line counts, and the columns with missing values, highest count first.
    """
    validated_df = materialize(
        judge(load_lines(spark, source)).drop("line_id", "car_name")
    )
    cars_df = usable(validated_df)
    target_corr_df = profiling.compute_correlations(
        cars_df, [(name, "mpg") for name in NUMBERS]
    ).selectExpr("column_a AS column_name", "correlation AS corr_with_mpg")
    report_df, line_counts = run_concurrently(
        spark,
        [
            lambda: to_local_df(
                profiling.summarize_numeric_columns(cars_df, NUMBERS).join(
                    target_corr_df, "column_name"
                )
            ),
            lambda: line_accounts(validated_df),
        ],
    )
    missing_df = (
        report_df.where("missing > 0")
        .select("column_name", "missing")
        .orderBy(F.desc("missing"), "column_name")
    )
    with job_output(spark, output) as out:
        out.csv("summary", report_df)
        out.json("overview", {**line_counts, "missing_values": missing_df})
    return report_df


def fuel_correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations of the numeric columns, using the rows where both values are non-null.

    Returns the full matrix in long format, with the sample size of each Pearson coefficient.
    """
    upper_triangle_df = profiling.compute_correlations(
        load_cars(spark, source), list(combinations_with_replacement(NUMBERS, 2))
    )
    symmetric_pairs_sql = "explode(array_distinct(array(array(column_a, column_b), array(column_b, column_a)))) AS pair"
    return upper_triangle_df.selectExpr(
        symmetric_pairs_sql, "n", "correlation"
    ).selectExpr("pair[0] AS column_a", "pair[1] AS column_b", "n", "correlation")


def fuel_boxplot_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of mpg for each cylinder count and each origin.

    Whiskers extend to the most extreme value within 1.5 * IQR of the quartiles; values beyond them are counted as
    outliers.
    """
    melted_df = melt(
        load_cars(spark, source), GROUP_COLUMNS, "double", keep=["mpg"]
    ).where("value IS NOT NULL")
    groups_df = melted_df.selectExpr("column_name AS factor", "value AS level", "mpg")
    return charts.box_plot(groups_df, ["factor", "level"], F.col("mpg"))


def fuel_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 20-bin histogram of each numeric column.

    Bins have equal width and span each column's own range; empty bins are included.
    """
    melted_df = melt(stored_cars(spark, source, NUMBERS), NUMBERS, "double")
    return charts.histogram(melted_df, ["column_name"], F.col("value"), HISTOGRAM_BINS)


def fuel_density_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate a smooth density curve for each numeric column, to overlay on its histogram."""
    melted_df = melt(stored_cars(spark, source, NUMBERS), NUMBERS, "double")
    return charts.density_curves(
        melted_df, ["column_name"], F.col("value"), DENSITY_POINTS
    )


def fuel_scatter_grid(
    spark: SparkSession, source: Source, cells: int = 40
) -> DataFrame:
    """Bin mpg against each feature, by origin, into a scatter grid that can be plotted at any data volume.

    The feature is on ``x`` and mpg on ``y``. Curvature shows non-linearity that a linear model will miss.
    """
    plot_features = [name for name in FEATURES if name != "origin"]
    melted_df = melt(
        stored_cars(spark, source, NUMBERS),
        plot_features,
        "double",
        keep=["origin", "mpg"],
    )
    points_df = melted_df.selectExpr(
        "column_name AS feature", "origin", "value AS x", "mpg AS y"
    )
    return charts.scatter_grid(points_df, ["feature"], cells, colour=["origin"])
