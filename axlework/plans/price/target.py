"""Analysis of the selling price distribution, whose skew is why price models train on log prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.operators import charts, profiling
from axlework.operators.distribution import melt
from axlework.operators.order_statistics import compute_column_quantiles
from axlework.plans.listings.features import materialize_features
from axlework.sources.tables import Source, load

SCALES = ["price", "log"]
HISTOGRAM_BINS = 60


def _load_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Load the price and its ``log1p`` for each deduplicated listing; both are null unless the price is positive."""
    prices = materialize_features(
        spark, source, ["if(selling_price > 0, selling_price, NULL) AS price"]
    )
    return prices.withColumn("log", F.log1p("price"))


def price_target_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics and skewness of the valid prices, on linear and log scales.

    Listings are deduplicated first; ``rows_dropped`` counts the deduplicated listings without a positive price.
    """
    prices = _load_prices(spark, source)
    raw_row_count = load(spark, source, "car_listings").count()
    aggregates = {
        scale: {
            "rows_raw": f"{raw_row_count}L",
            "rows_dropped": f"count_if({scale} IS NULL)",
            "n": f"count({scale})",
            **profiling.summary_aggregates(scale, stats),
            "skewness": profiling.skewness(scale, stats),
        }
        for scale, stats in compute_column_quantiles(prices, SCALES).items()
    }
    return profiling.aggregate_per_column(prices, aggregates).selectExpr(
        "column_name AS scale",
        "rows_raw",
        "rows_dropped",
        "n",
        "min_value",
        "median",
        "mean",
        "max_value",
        "skewness",
    )


def price_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute 60-bin histograms of the valid prices, on linear and log scales.

    Bins have equal width on each scale, and empty bins are included.
    """
    prices = melt(_load_prices(spark, source), SCALES, "double").withColumnRenamed(
        "column_name", "scale"
    )
    return charts.histogram(prices, ["scale"], F.col("value"), HISTOGRAM_BINS)
