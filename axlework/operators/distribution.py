"""Frequency tables and exact quantiles for any number of groups.

To collect the quantiles of only a few series to the driver, ``order_statistics`` is cheaper.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.operators.ordering import OrderedRows


def melt(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, retaining the columns in ``keep``."""
    cast_df = df.selectExpr(
        *keep, *(f"CAST(`{name}` AS {value_type}) AS `{name}`" for name in columns)
    )
    return cast_df.unpivot(
        list(keep), [f"`{name}`" for name in columns], "column_name", "value"
    )


def value_counts(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """Count the occurrences of each non-null value in ``columns``, as ``column_name``, ``value`` and ``n``."""
    melted_df = melt(df, columns, value_type).where("value IS NOT NULL")
    return melted_df.groupBy("column_name", "value").agg(F.expr("count(1) AS n"))


def with_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's distinct values with their count ``weight``, the group size ``n`` and the named quantiles.

    Quantiles use linear interpolation and ignore nulls. Ranks use integer arithmetic to avoid off-by-one errors.
    """
    values_df = df.select(*keys, value.cast("double").alias("value")).where(
        "value IS NOT NULL"
    )
    counts_df = values_df.groupBy(*keys, "value").agg(F.expr("count(1) AS weight"))
    bounds, quantiles = {}, {}
    for name, probability in probabilities.items():
        scaled_rank = f"((n - 1) * {probability.numerator})"
        denominator = probability.denominator
        lower, upper = f"_below_{name}", f"_above_{name}"
        bounds[lower] = F.expr(
            f"min(if(upto * {denominator} > {scaled_rank}, value, NULL))"
        )
        bounds[upper] = F.expr(
            f"min(if((upto - 1) * {denominator} >= {scaled_rank}, value, NULL))"
        )
        quantiles[name] = F.expr(
            f"{lower} + ({upper} - {lower}) * ({scaled_rank} % {denominator} / {denominator})"
        )
    return (
        OrderedRows.by_value(counts_df, keys, [F.col("value")])
        .running(upto=(F.sum, F.col("weight")))
        .overall(n=F.sum("weight"))
        .overall(**bounds)
        .derive(**quantiles)
        .rows.select(*keys, "value", "weight", "n", *probabilities)
    )


def group_medians(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the exact ``median`` of each group that has a non-null value."""
    return (
        with_group_quantiles(df, keys, value, {"median": Fraction(1, 2)})
        .select(*keys, "median")
        .distinct()
    )


def quantile_edges(
    df: DataFrame, keys: Sequence[str], value: Column, num_buckets: int
) -> DataFrame:
    """Return each group's sorted, distinct equal-frequency bucket ``edges``, including the minimum and maximum."""
    probabilities = {
        f"edge_{i}": Fraction(i, num_buckets) for i in range(num_buckets + 1)
    }
    edges_df = (
        with_group_quantiles(df, keys, value, probabilities)
        .select(*keys, *probabilities)
        .distinct()
    )
    return edges_df.select(
        *keys, F.array_distinct(F.array(*probabilities)).alias("edges")
    )


def quantile_bucket(value: Column, edges: Column, num_buckets: int) -> Column:
    """Return the zero-based bucket index of ``value``. Buckets are right-closed and the first includes the minimum."""
    return sum(
        F.when(F.get(edges, i) < value, 1).otherwise(0)
        for i in range(1, num_buckets + 1)
    )
