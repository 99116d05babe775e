"""Load the valid rows of ``model_outputs`` for each task type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.sources.tables import Source, load


def load_model_outputs(spark: SparkSession, source: Source, *tasks: str) -> DataFrame:
    return load(spark, source, "model_outputs").where(F.col("task").isin(*tasks))


def load_price_predictions(spark: SparkSession, source: Source) -> DataFrame:
    return load_model_outputs(spark, source, "price").where(
        "actual IS NOT NULL AND score IS NOT NULL"
    )


def binary_predictions(spark: SparkSession, source: Source, *tasks: str) -> DataFrame:
    return load_model_outputs(spark, source, *tasks).where(
        "actual IN (0, 1) AND score IS NOT NULL"
    )
