"""Aggregations for histograms, scatter plots, box plots and density curves.

Nulls are ignored throughout. All functions except ``box_plot`` scan their input twice, so it should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlework.execution import broadcast_if_small
from axlework.operators.distribution import with_group_quantiles
from axlework.operators.order_statistics import FENCE_FACTOR, FENCE_TOLERANCE, QUARTILES

# Number of bandwidths by which a density curve extends beyond the data range.
CURVE_MARGIN = 3
# Density estimation summarizes the values in each cell by their mean and variance. At this resolution, the
# approximation error is less than 1e-7 of the curve's peak.
CELLS_PER_BANDWIDTH = 256


def _with_group_aggregates(
    df: DataFrame, keys: Sequence[str], value: Column, *agg_exprs: str
) -> DataFrame:
    """Join each non-null ``value`` to the given aggregates of its group."""
    values_df = df.select(*keys, value.cast("double").alias("value")).where(
        "value IS NOT NULL"
    )
    return values_df.join(
        broadcast_if_small(values_df.groupBy(*keys).agg(*map(F.expr, agg_exprs))),
        list(keys),
    )


def histogram(
    df: DataFrame, keys: Sequence[str], value: Column, num_bins: int
) -> DataFrame:
    """Compute ``num_bins`` equal-width bins per group, with ``low``, ``high`` and ``n``, including empty bins.

    The last bin includes its upper edge. A constant group's range is its value plus or minus 0.5.
    """
    with_range_df = _with_group_aggregates(
        df,
        keys,
        value,
        "min(value) - if(min(value) = max(value), 0.5D, 0D) AS first_edge",
        "if(min(value) = max(value), 1D, max(value) - min(value)) AS extent",
    )
    bin_index = F.expr(
        f"int(least(floor({num_bins} * (value - first_edge) / extent), {num_bins - 1})) AS place"
    )
    bin_counts_df = (
        with_range_df.groupBy(*keys, "first_edge", "extent", bin_index)
        .agg(F.expr("count(1) AS n"))
        .groupBy(*keys, "first_edge", "extent")
        .agg(F.expr("map_from_entries(collect_list(struct(place, n))) AS filled"))
    )
    return bin_counts_df.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS bin"
    ).selectExpr(
        *keys,
        "bin",
        f"first_edge + bin * extent / {num_bins} AS low",
        f"first_edge + (bin + 1) * extent / {num_bins} AS high",
        "coalesce(try_element_at(filled, bin), 0) AS n",
    )


def scatter_grid(
    points_df: DataFrame,
    keys: Sequence[str],
    grid_size: int,
    colour: Sequence[str] = (),
) -> DataFrame:
    """Bin each group's ``x`` and ``y`` into a ``grid_size`` by ``grid_size`` grid and return the non-empty cells.

    Each cell has its count ``n`` and the mean of its points, for each value of the ``colour`` columns.
    """
    valid_df = points_df.dropna(subset=["x", "y"])
    bounds_df = valid_df.groupBy(*keys).agg(
        *(F.expr(f"struct(min({a}) AS low, max({a}) AS high) AS _{a}") for a in "xy")
    )
    cell_indices = (
        F.expr(
            f"int(least(nvl(width_bucket({a}, _{a}.low, _{a}.high, {grid_size}), 1), {grid_size})) - 1 AS {a}_cell"
        )
        for a in "xy"
    )
    return (
        valid_df.join(broadcast_if_small(bounds_df), list(keys))
        .groupBy(*keys, *colour, *cell_indices)
        .agg(
            F.expr("count(1) AS n"),
            F.expr("avg(x) AS mean_x"),
            F.expr("avg(y) AS mean_y"),
        )
    )


def box_plot(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute each group's quartiles, whiskers (the most extreme values within the fences) and outlier count."""
    fence_offset = f"({FENCE_FACTOR}D * (q3 - q1) + {FENCE_TOLERANCE})"
    return (
        with_group_quantiles(df, keys, value, QUARTILES)
        .withColumn(
            "inside",
            F.expr(
                f"if(value BETWEEN q1 - {fence_offset} AND q3 + {fence_offset}, value, NULL)"
            ),
        )
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            F.expr("least(min(inside), q1) AS whisker_low"),
            F.expr("greatest(max(inside), q3) AS whisker_high"),
            F.expr("sum(if(inside IS NULL, weight, 0)) AS outliers"),
        )
    )


def density_curves(
    df: DataFrame, keys: Sequence[str], value: Column, num_points: int
) -> DataFrame:
    """Evaluate each group's Gaussian kernel density, with Scott's bandwidth, at ``num_points`` evenly spaced points.

    Values are first binned into narrow cells, so the kernel is evaluated per cell rather than per row. Constant
    groups are omitted.
    """
    bandwidth = "stddev_samp(value) * pow(count(value), -0.2D) AS bandwidth"
    cell_index = F.expr(f"floor((value - least) / bandwidth * {CELLS_PER_BANDWIDTH})")
    cells_df = (
        _with_group_aggregates(
            df, keys, value, "min(value) AS least", "max(value) AS most", bandwidth
        )
        .where("least < most")
        .groupBy(*keys, "least", "most", "bandwidth", cell_index)
        .agg(
            F.expr("avg(value) AS centre"),
            F.expr("var_pop(value) AS variance"),
            F.expr("count(1) AS weight"),
        )
    )
    step = f"(most - least + {2 * CURVE_MARGIN} * bandwidth) / {num_points - 1}"
    kernel = (
        "exp(-z * z / 2) * (1 + (z * z - 1) * variance / (2 * bandwidth * bandwidth))"
    )
    return (
        cells_df.selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point_no")
        .withColumn(
            "x", F.expr(f"least - {CURVE_MARGIN} * bandwidth + point_no * ({step})")
        )
        .withColumn("z", F.expr("(x - centre) / bandwidth"))
        .groupBy(*keys, "point_no", "bandwidth", "x")
        .agg(
            F.expr(
                f"sum(weight * {kernel}) / (sum(weight) * bandwidth * sqrt(2 * pi())) AS density"
            )
        )
    )
