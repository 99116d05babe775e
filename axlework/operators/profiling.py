"""Column profiles, missing-value counts, frequent values and correlations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from axlework.execution import to_local_df, create_local_df, materialize
from axlework.functions.numbers import double_sql
from axlework.operators.distribution import value_counts
from axlework.operators.lookup import with_lookup_column
from axlework.operators.order_statistics import (
    FENCE_TOLERANCE,
    QUARTILES,
    OrderStatistics,
    compute_column_quantiles,
    compute_series_quantiles,
)
from axlework.operators.ordering import OrderedRows
from axlework.operators.ranking import top_k_per_group

SUMMARY_STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")

# Sketch sizes: rank error is at most n / 10,000, and distinct-count error is typically 0.8%.
QUANTILE_ACCURACY = 10_000
DISTINCT_SKETCH_BITS = 14

# Column name -> statistic name -> SQL aggregate expression.
Aggregates = Mapping[str, Mapping[str, str]]


def get_numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def aggregate_per_column(rows: DataFrame, aggregates: Aggregates) -> DataFrame:
    """Run ``{column: {statistic: SQL aggregate}}`` in one pass and return one row per ``column_name``."""
    return _unpivot_stats(
        rows.agg(_build_stats_array(aggregates).alias("records")), "records", aggregates
    )


def aggregate_column_reports(
    rows: DataFrame, **reports: Aggregates
) -> dict[str, DataFrame]:
    """Eagerly compute several ``aggregate_per_column`` reports in a single pass."""
    stats_df = to_local_df(
        rows.agg(
            *(
                _build_stats_array(aggregates).alias(name)
                for name, aggregates in reports.items()
            )
        )
    )
    return {
        name: _unpivot_stats(stats_df, name, aggregates)
        for name, aggregates in reports.items()
    }


def _build_stats_array(aggregates: Aggregates) -> Column:
    struct_fields = (
        ", ".join(f"{sql} AS {name}" for name, sql in statistics.items())
        for statistics in aggregates.values()
    )
    return F.array(*(F.expr(f"struct({fields_sql})") for fields_sql in struct_fields))


def _unpivot_stats(
    stats_df: DataFrame, array_col: str, aggregates: Aggregates
) -> DataFrame:
    exploded = F.explode(F.map_from_arrays(F.lit(list(aggregates)), array_col)).alias(
        "column_name", "record"
    )
    return stats_df.select(exploded).select("column_name", "record.*")


def literal_aggregates(**values: float | None) -> dict[str, str]:
    """Convert precomputed values to SQL literals for use in ``aggregate_per_column``."""
    return {name: double_sql(value) for name, value in values.items()}


def _count_aggregates(column: str) -> dict[str, str]:
    return {"n": f"count(`{column}`)", "missing": f"count(1) - count(`{column}`)"}


def summary_aggregates(column: str, values: OrderStatistics) -> dict[str, str]:
    """Build aggregates for a numeric column's mean, sample standard deviation, min, max and exact quartiles."""
    return {
        "mean": f"avg(`{column}`)",
        "std": f"stddev_samp({f'0 * `{column}`' if values.is_constant else f'`{column}`'})",
        **literal_aggregates(
            min_value=values.quantile(0),
            **values.quartiles,
            max_value=values.quantile(1),
        ),
    }


def skewness(column: str, values: OrderStatistics) -> str:
    """Build a bias-adjusted skewness aggregate: null for fewer than three values, and 0 for a constant column."""
    if values.n < 3 or values.is_constant:
        return double_sql(None if values.n < 3 else 0)
    return f"skewness(`{column}`) * sqrt({values.n}D * {values.n - 1}) / {values.n - 2}"


def is_outlier_sql(column: str, values: OrderStatistics) -> str:
    """Build a SQL predicate that is true when ``column`` lies outside the IQR fences of ``values``."""
    lower, upper = map(double_sql, values.fences())
    return f"(`{column}` < {lower} - {FENCE_TOLERANCE} OR `{column}` > {upper} + {FENCE_TOLERANCE})"


def summarize_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n``, ``missing`` and the ``summary_aggregates`` for each column. ``rows`` should be materialized."""
    stats_by_column = compute_column_quantiles(rows, columns)
    return aggregate_per_column(
        rows,
        {
            name: {**_count_aggregates(name), **summary_aggregates(name, stats)}
            for name, stats in stats_by_column.items()
        },
    )


def outlier_statistics(column: str, values: OrderStatistics) -> dict[str, str]:
    """Build aggregates for a column's IQR fences and its outlier count and percentage."""
    (q1, _, q3), (lower, upper) = values.quartiles.values(), values.fences()
    count_sql = f"count(`{column}`)"
    outlier_count_sql = f"count_if({is_outlier_sql(column, values)})"
    fences = literal_aggregates(
        q1=q1, q3=q3, iqr=values.iqr, lower_fence=lower, upper_fence=upper
    )
    return {
        "n": count_sql,
        **fences,
        "outlier_count": outlier_count_sql,
        "outlier_pct": f"100 * {outlier_count_sql} / greatest({count_sql}, 1)",
    }


def compute_column_box_plots(
    rows: DataFrame, stats_by_column: Mapping[str, OrderStatistics]
) -> DataFrame:
    """Return each column's quartiles, whiskers (the outermost values within the fences) and outlier count."""

    def build_aggregates(name: str, values: OrderStatistics) -> dict[str, str]:
        quartiles = literal_aggregates(**values.quartiles)
        inlier_sql = f"if({is_outlier_sql(name, values)}, NULL, `{name}`)"
        return {
            "n": f"count(`{name}`)",
            **quartiles,
            "whisker_low": f"least(min({inlier_sql}), {quartiles['q1']})",
            "whisker_high": f"greatest(max({inlier_sql}), {quartiles['q3']})",
            "outliers": f"count_if({is_outlier_sql(name, values)})",
        }

    return aggregate_per_column(
        rows,
        {
            name: build_aggregates(name, stats)
            for name, stats in stats_by_column.items()
        },
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's missing and distinct counts, and its most frequent value with its count.

    Numeric columns also get counts of zeros and negatives, and the ``SUMMARY_STATISTICS``. The table is scanned
    once to compute value counts per column; all other statistics are derived from those counts.
    """
    numeric_cols = get_numeric_columns(rows)
    stack_args = (
        f"'{name}', "
        + (
            f"double(`{name}`), string(NULL)"
            if name in numeric_cols
            else f"double(NULL), string(`{name}`)"
        )
        for name in rows.columns
    )
    long_df = rows.selectExpr(
        f"stack({len(rows.columns)}, {', '.join(stack_args)}) AS (series, value, text)"
    )
    counts = materialize(
        long_df.groupBy("series", "value", "text").agg(F.expr("count(1) AS n"))
    )
    stats_by_column = compute_series_quantiles(
        counts.where(F.col("series").isin(numeric_cols)), QUARTILES.values(), "n"
    )

    # Centre the moments on the median, so they are exact for constant columns and numerically stable for others.
    medians = [(name, stats.median) for name, stats in stats_by_column.items()]
    non_null_counts = with_lookup_column(
        counts.dropna("all", subset=["value", "text"]),
        counts.series,
        "m",
        medians,
        "string",
        "double",
    )
    metrics_df = non_null_counts.groupBy("series").agg(
        F.expr("sum(n) AS n"),
        F.expr("count(1) AS n_distinct"),
        F.expr("min(struct(-n, value, text, n)) AS top"),
        F.expr("sum(n * int(value = 0)) AS zeros"),
        F.expr("sum(n * int(value < 0)) AS negatives"),
        F.expr("sum(n * (value - m)) AS offsets"),
        F.expr("sum(n * (value - m) * (value - m)) AS squares"),
    )

    def build_quantile_row(name: str) -> tuple:
        probabilities = (0, *QUARTILES.values(), 1)
        quantiles = (
            (
                stats_by_column[name].quantile(probability)
                if name in stats_by_column
                else None
            )
            for probability in probabilities
        )
        return name, "number" if name in numeric_cols else "text", *quantiles

    n_rows = (
        next((stats.n + stats.missing for stats in stats_by_column.values()), None)
        or rows.count()
    )
    schema = f"series string, kind string, {', '.join(f'{name} double' for name in SUMMARY_STATISTICS[2:])}"
    return (
        create_local_df(
            rows.sparkSession, map(build_quantile_row, rows.columns), schema
        )
        .join(metrics_df, "series", "left")
        .fillna(0, ["n", "n_distinct"])
        .selectExpr(
            "series AS column_name",
            "kind",
            f"{n_rows}L AS n_rows",
            f"{n_rows} - n AS missing",
            f"try_divide(100 * ({n_rows} - n), {n_rows}) AS missing_pct",
            *(
                f"if(kind = 'number', zeroifnull({name}), NULL) AS {name}"
                for name in ("zeros", "negatives")
            ),
            "median + offsets / nullif(n, 0) AS mean",
            "sqrt(try_divide(squares - offsets * offsets / nullif(n, 0), n - 1)) AS std",
            *SUMMARY_STATISTICS[2:],
            "n_distinct",
            "coalesce(string(top.value), top.text) AS top_value",
            "zeroifnull(top.n) AS top_count",
        )
    )


def approx_quartile_aggregates(column: str) -> dict[str, str]:
    """Build aggregates for ``q1``, ``median`` and ``q3`` from one mergeable sketch, without interpolation."""
    sketch_sql = f"percentile_approx(double(`{column}`), array(0.25D, 0.5D, 0.75D), {QUANTILE_ACCURACY})"
    return {name: f"{sketch_sql}[{index}]" for index, name in enumerate(QUARTILES)}


def profile_columns_approx(rows: DataFrame) -> DataFrame:
    """Compute exact counts, approximate distinct counts and approximate quartiles in one scan, shuffling no values."""
    numeric_cols = get_numeric_columns(rows)

    def build_aggregates(name: str) -> dict[str, str]:
        hash_sql = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        return {
            **_count_aggregates(name),
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {DISTINCT_SKETCH_BITS}))",
            **(
                approx_quartile_aggregates(name)
                if name in numeric_cols
                else literal_aggregates(**dict.fromkeys(QUARTILES))
            ),
        }

    return aggregate_per_column(
        rows, {name: build_aggregates(name) for name in rows.columns}
    )


def missing_value_aggregates(column: str) -> dict[str, str]:
    """Build aggregates for a column's null count (``missing``) and percentage (``pct``, 0 for empty input)."""
    missing_sql = _count_aggregates(column)["missing"]
    return {
        "missing": missing_sql,
        "pct": f"100 * ({missing_sql}) / greatest(count(1), 1)",
    }


def count_missing_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return aggregate_per_column(
        rows, {name: missing_value_aggregates(name) for name in columns}
    )


def get_top_values(rows: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values of each column, breaking ties by code point order."""
    top_df = top_k_per_group(
        value_counts(rows, columns, "string"),
        ["column_name"],
        [F.desc("n"), F.col("value")],
        k,
    )
    return top_df.select("column_name", "rank", "value", "n")


def compute_correlations(
    rows: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows that have both values; null where undefined.

    It is derived from the covariance because ``corr`` fails on a constant column in ANSI mode.
    """
    left_sql, right_sql = (
        ", ".join(f"double(`{name}`)" for name in side) for side in zip(*pairs)
    )
    has_variance_sql = "min(a) < max(a) AND min(b) < max(b)"
    pearson_sql = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    correlations_df = (
        rows.selectExpr(
            f"array({left_sql}) AS firsts", f"array({right_sql}) AS seconds"
        )
        .selectExpr("posexplode_outer(firsts) AS (pair, a)", "seconds")
        .selectExpr("pair", "a", "seconds[pair] AS b")
        .dropna()
        .groupBy("pair")
        .agg(
            F.expr("count(1) AS n"),
            F.expr(f"if({has_variance_sql}, {pearson_sql}, NULL) AS correlation"),
        )
    )
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    pairs_df = create_local_df(
        rows.sparkSession, indexed_pairs, "pair int, column_a string, column_b string"
    )
    return pairs_df.join(correlations_df, "pair", "left").drop("pair").fillna(0, ["n"])


def compute_class_balance(rows: DataFrame, label_col: str) -> DataFrame:
    """Return each class's count ``n``, ``share`` and balancing ``weight``, plus the overall ``imbalance`` ratio."""
    counts = (
        rows.groupBy(label_col)
        .agg(F.expr("count(1) AS n"))
        .withColumn("_label", F.lit(label_col))
    )
    totals = OrderedRows.by_value(counts, ["_label"], [F.col(label_col)]).overall(
        total=F.sum("n"), classes=F.count("n"), largest=F.max("n"), smallest=F.min("n")
    )
    return totals.rows.selectExpr(
        label_col,
        "n",
        "n / total AS share",
        "total / (classes * n) AS weight",
        "largest / smallest AS imbalance",
    )
