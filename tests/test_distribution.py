from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from axlework.execution import create_local_df
from axlework.operators import charts, profiling
from axlework.operators.distribution import quantile_edges, with_group_quantiles
from axlework.operators.order_statistics import (
    QUARTILES,
    compute_column_quantiles,
    compute_series_quantiles,
)
from tests.support import by, collect_tuples


def _make_series_df(spark, groups):
    records = [(series, value) for series, values in groups.items() for value in values]
    return create_local_df(spark, records, "series int, value double")


def _reference_summary_stats(values):
    return len(values), *np.quantile(values, [0, 0.25, 0.5, 0.75, 1])


@pytest.fixture(scope="module")
def ragged_groups():
    rng = np.random.default_rng(5)
    return {
        key: [
            *np.round(rng.standard_cauchy(1 + key % 13), key % 2).tolist(),
            *[None] * (key % 5),
        ]
        for key in range(60)
    }


def test_every_cleaning_stage_matches_numpy(spark, ragged_groups):
    groups = {
        **ragged_groups,
        60: [*np.random.default_rng(1).normal(5000, 1, 999).tolist(), *[None] * 200],
    }
    quantiles_by_series = compute_series_quantiles(
        _make_series_df(spark, groups), QUARTILES.values()
    )
    for key, values in groups.items():
        non_null = np.array([value for value in values if value is not None])
        imputed = np.array(
            [np.median(non_null) if value is None else value for value in values]
        )
        q1, q3 = np.quantile(imputed, [0.25, 0.75])
        clipped = np.clip(imputed, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        raw = quantiles_by_series[key]
        stages = [
            raw,
            raw.filled(),
            raw.filled().clipped(),
            raw.filled().clipped().filled(),
        ]
        for stage, expected in zip(stages, (non_null, imputed, clipped, clipped)):
            summary_stats = (
                stage.n,
                stage.quantile(0),
                *stage.quartiles.values(),
                stage.quantile(1),
            )
            assert summary_stats == pytest.approx(
                _reference_summary_stats(expected), rel=1e-12
            )


def test_quantiles_are_exact_for_tightly_clustered_values(spark):
    df = spark.range(60_001).selectExpr(
        "if(id % 1000 = 0, 1.001D, 1 + id * pow(2, -52)) AS neighbours",
        "if(id % 3 = 0, 7D, (id - 30000) * 1e-300) AS heaped",
        "if(id % 2 = 0, double('nan'), if(id < 100, double('inf'), -id)) AS holed",
    )
    pdf = df.toPandas()
    for name, quantiles in compute_column_quantiles(df, df.columns).items():
        assert list(quantiles.quartiles.values()) == list(
            np.quantile(pdf[name].dropna(), [0.25, 0.5, 0.75])
        )
        assert quantiles.missing == pdf[name].isna().sum()


def test_group_quantiles_match_numpy(spark, ragged_groups, both_plans):
    quantiles_df = with_group_quantiles(
        _make_series_df(spark, ragged_groups), ["series"], F.col("value"), QUARTILES
    )
    result = by(quantiles_df.select("series", "n", *QUARTILES).distinct(), "series")
    for key, values in ragged_groups.items():
        n, _, *quartiles, _ = _reference_summary_stats(
            [value for value in values if value is not None]
        )
        assert result[key][1:] == pytest.approx((n, *quartiles))


def test_known_quantiles_and_moments(spark):
    df = spark.range(100).selectExpr(
        "id + 1 AS counting",
        "get(array(1, NULL, 3, 5, 100), int(id)) AS skewed",
        "0.1D AS constant",
        "double(NULL) AS empty",
    )
    quantiles_by_column = compute_column_quantiles(
        df, df.columns, [*QUARTILES.values(), Fraction(19, 20)]
    )
    aggregates = {
        name: {
            **profiling.summary_aggregates(name, quantiles),
            "skewness": profiling.skewness(name, quantiles),
        }
        for name, quantiles in quantiles_by_column.items()
    }
    result = by(profiling.aggregate_per_column(df, aggregates), "column_name")
    skewed = pd.Series([1, 3, 5, 100])
    assert (result["counting"].q1, result["counting"].q3) == (25.75, 75.25)
    assert quantiles_by_column["counting"].quantile(Fraction(19, 20)) == pytest.approx(
        95.05
    )
    assert result["skewed"][1:] == pytest.approx(
        (skewed.mean(), skewed.std(), 1, 2.5, 4, 28.75, 100, skewed.skew())
    )
    assert (result["constant"].std, result["constant"].skewness) == (0, 0)
    assert result["empty"][1:] == (None,) * 8


def test_quantile_edges_are_deduplicated(spark):
    df = create_local_df(
        spark,
        [(1, v) for v in (1.0, 1.0, 1.0, 1.0, 9.0)] + [(2, 5.0)],
        "key int, v double",
    )
    assert dict(collect_tuples(quantile_edges(df, ["key"], F.col("v"), 4))) == {
        1: [1, 9],
        2: [5],
    }


def test_histogram_matches_numpy_and_widens_range_of_constant_group(spark):
    values = np.random.default_rng(2).integers(0, 41, 300).astype(float)
    df = create_local_df(
        spark,
        [(1, v) for v in values] + [(2, 7.0), (2, None), (3, None)],
        "key int, v double",
    )
    result = charts.histogram(df, ["key"], F.col("v"), 8).toPandas().sort_values("bin")
    assert set(result.key) == {1, 2}
    for key, data in ((1, values), (2, [7.0])):
        counts, edges = np.histogram(data, 8)
        assert list(result[result.key == key].n) == list(counts)
        assert list(result[result.key == key].low) == pytest.approx(edges[:-1])


def test_scatter_grid_counts_all_points_with_non_null_coordinates(spark):
    records = [
        (1, 0.0, 5.0),
        (1, 1.0, 5.0),
        (1, 10.0, 5.0),
        (1, 99.0, None),
        (2, -3.0, 2.0),
    ]
    result = charts.scatter_grid(
        create_local_df(spark, records, "plot int, x double, y double"), ["plot"], 4
    )
    assert sorted(collect_tuples(result)) == [
        (1, 0, 0, 2, 0.5, 5),
        (1, 3, 0, 1, 10, 5),
        (2, 0, 0, 1, -3, 2),
    ]


def test_density_curve_includes_all_grid_points_across_wide_gap(spark):
    values = np.array([0.0] * 3000 + [1.0] * 2000 + [5000.0])
    curves_df = charts.density_curves(
        _make_series_df(spark, {1: values.tolist(), 2: [3.0, 3.0]}),
        ["series"],
        F.col("value"),
        50,
    )
    result = curves_df.toPandas().sort_values("point_no")
    assert list(result.point_no) == list(range(50))
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernel_means = np.exp(
        -0.5 * ((result.x.to_numpy()[:, None] - values) / bandwidth) ** 2
    ).mean(axis=1)
    assert result.density.to_numpy() == pytest.approx(
        kernel_means / bandwidth / np.sqrt(2 * np.pi), abs=1e-15
    )


def test_binned_density_curve_approximates_exact_kde(spark):
    values = np.random.default_rng(8).lognormal(size=4000).clip(max=4)
    result = charts.density_curves(
        _make_series_df(spark, {1: values.tolist()}), ["series"], F.col("value"), 200
    ).toPandas()
    offsets = (result.x.to_numpy()[:, None] - values) / result.bandwidth[0]
    expected = (
        np.exp(-0.5 * offsets**2).mean(axis=1)
        / result.bandwidth[0]
        / np.sqrt(2 * np.pi)
    )
    assert result.density.to_numpy() == pytest.approx(
        expected, abs=1e-7 * expected.max()
    )


def test_correlations_are_pairwise_and_null_where_undefined(spark):
    records = [
        (1.0, 2.0, 0.1, None),
        (2.0, 4.0, 0.1, 1.0),
        (3.0, None, 0.1, None),
        (4.0, 8.0, 0.1, None),
    ]
    df = create_local_df(spark, records, "w double, x double, y double, z double")
    result = by(
        profiling.compute_correlations(df, [("w", "x"), ("w", "y"), ("w", "z")]),
        "column_b",
    )
    assert [(result[name].n, result[name].correlation) for name in "xyz"] == [
        (3, pytest.approx(1)),
        (4, None),
        (1, None),
    ]


def test_class_weights_balance_the_classes(spark):
    result = by(
        profiling.compute_class_balance(
            spark.range(100).selectExpr("int(id < 90) AS label"), "label"
        ),
        "label",
    )
    assert (
        result[0].weight,
        result[1].weight,
        result[1].share,
        result[0].imbalance,
    ) == pytest.approx((5, 5 / 9, 0.9, 9))
