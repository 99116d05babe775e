from dataclasses import replace

import numpy as np
import pyarrow.parquet as parquet
import pytest
from pyspark.ml import Pipeline, PipelineModel

from axlework import jobs
from axlework.errors import DataError
from axlework.execution import create_local_df
from axlework.ml.preprocessing import (
    CategoryEncoder,
    FeatureEncoder,
    FeatureEncoderModel,
    GroupMedianImputer,
    NumericPreprocessor,
)
from axlework.ml.training import TrainingTask
from axlework.operators import profiling
from axlework.plans.listings import cleaning, leakage
from axlework.plans.listings.features import PARSED_COLUMNS, materialize_features
from tests.support import (
    by,
    read_output_json,
    get_published_path,
    source,
    run_specification,
    collect_tuples,
    list_output_names,
)

NAN = float("nan")


def column(spark, values, data_type="double"):
    return create_local_df(spark, [(value,) for value in values], f"v {data_type}")


def collect_values(df):
    return [row.v for row in df.collect()]


def test_imputes_null_and_non_finite_values_with_exact_median(spark):
    df = column(spark, [1.0, None, 3.0, 5.0, 100.0, NAN, float("inf")])
    assert collect_values(
        NumericPreprocessor(["v"], scaler=None).fit(df).transform(df)
    ) == [1, 4, 3, 5, 100, 4, 4]


def test_scalers(spark):
    data = np.array([1.0, 2.0, 4.0, 8.0, 16.0])
    df = column(spark, data)
    standard, robust = (
        NumericPreprocessor(["v"], scaler=name).fit(df)
        for name in ("standard", "robust")
    )
    assert collect_values(standard.transform(df)) == pytest.approx(
        (data - data.mean()) / data.std()
    )
    assert collect_values(robust.transform(df)) == pytest.approx((data - 4) / 6)
    with pytest.raises(ValueError, match="Unknown scaler 'minmax'"):
        NumericPreprocessor(["v"], scaler="minmax")


def test_capping_uses_fitted_fences_and_may_make_column_constant(spark):
    model = NumericPreprocessor(["v"], fill=[], cap=["v"], scaler=None).fit(
        column(spark, [0.1] * 20 + [1000.0, -1000.0])
    )
    assert collect_values(model.transform(column(spark, [5.0, None]))) == [0.1, None]
    constant_model = NumericPreprocessor(["v"]).fit(column(spark, [0.1] * 7))
    assert collect_values(constant_model.transform(column(spark, [0.1, 2.1]))) == [0, 2]


def test_capping_can_skip_zero_iqr_columns(spark):
    seats_df = column(spark, [5.0] * 20 + [2.0, 7.0])
    model = NumericPreprocessor(["v"], cap=["v"], scaler=None, spare_flat=True).fit(
        seats_df
    )
    assert collect_values(model.transform(seats_df)) == collect_values(seats_df)


def test_unseen_group_falls_back_to_overall_median(spark):
    schema = "g double, v double"
    model = GroupMedianImputer("v", by="g").fit(
        create_local_df(
            spark, [(4.0, 70.0), (4.0, 80.0), (8.0, 200.0), (6.0, None)], schema
        )
    )
    df = create_local_df(
        spark,
        [(4.0, None), (4.0, 1.0), (6.0, None), (99.0, None), (None, None)],
        schema,
    )
    assert (
        collect_tuples(model.transform(df).drop("g"))
        == [(75, "group"), (1, "given")] + [(80, "overall")] * 3
    )


@pytest.mark.parametrize("extra", [0, 400])
def test_one_hot_indices_follow_code_point_order(spark, extra):
    train_values = [
        "b",
        "B",
        "b",
        "",
        "a",
        "a",
        None,
        *(f"z{number}" for number in range(extra)),
    ]
    model = CategoryEncoder(["v"]).fit(column(spark, train_values, "string"))
    encoded_df = model.transform(
        column(spark, ["", "B", "a", "b", None, "new"], "string")
    )
    assert dict(collect_tuples(encoded_df)) == {
        "": [0],
        "B": [1],
        "a": [2],
        "b": [3],
        None: [2],
        "new": [],
    }


def test_stages_round_trip_through_saved_spark_pipeline(spark, tmp_path):
    records = [
        (4.0, 70.0, None, "it's"),
        (4.0, None, None, 'say "é"'),
        (8.0, 190.0, None, None),
    ]
    df = create_local_df(
        spark, records, "g double, v double, empty double, class string"
    )
    encoder = FeatureEncoder(
        ["g", "v", "empty"], ["class"], GroupMedianImputer("v", "g"), scaler=None
    )
    model = Pipeline(stages=[encoder]).fit(df)
    model.save(str(tmp_path / "model"))
    encoded_rows = PipelineModel.load(str(tmp_path / "model")).transform(df).collect()
    assert [row[:4] for row in encoded_rows] == records
    assert [tuple(row.features) for row in encoded_rows] == [
        ([4, 70, 0], [0]),
        ([4, 70, 0], [1]),
        ([8, 190, 0], [0]),
    ]
    with pytest.raises(DataError, match="lacks required columns: v, class"):
        model.transform(df.drop("v", "class"))


def test_high_cardinality_groups_and_categories_are_fitted_and_saved_as_tables(
    spark, tmp_path, both_plans
):
    columns = "id % 2000 AS g", "if(id < 4000, id, NULL) AS v", "string(id % 3000) AS c"
    df = spark.range(6000).selectExpr("id", *columns)
    FeatureEncoder(["g", "v"], ["c"], GroupMedianImputer("v", "g"), scaler=None).fit(
        df
    ).save(str(tmp_path / "model"))
    assert (tmp_path / "model" / "metadata").stat().st_size < 2000
    encoded_df = (
        FeatureEncoderModel.load(str(tmp_path / "model"))
        .transform(df.where("id >= 4000"))
        .select("id", "features.*")
    )
    codes = {value: code for code, value in enumerate(sorted(map(str, range(3000))))}
    assert sorted(collect_tuples(encoded_df)) == [
        (n, [n % 2000, n - 3000], [codes[str(n % 3000)]]) for n in range(4000, 6000)
    ]


@pytest.mark.parametrize("brands", [30, 1200])
def test_feature_matrix_layout_is_independent_of_column_count(spark, tmp_path, brands):
    tables = source(
        spark,
        car_listings=[{"listing_id": n, "name": f"b{n:04d}"} for n in range(brands)],
    )
    jobs.listing_feature_matrix(spark, tables, str(tmp_path))
    matrix = (
        parquet.read_table(get_published_path(tmp_path) / "matrix")
        .to_pandas()
        .sort_values("listing_id")
    )
    assert list(matrix.columns[8:]) == [
        *(f"cat__brand_b{n:04d}" for n in range(brands)),
        "selling_price",
    ]
    assert (matrix.filter(like="cat__").to_numpy() == np.eye(brands)).all()


def test_missing_value_report_exposes_no_op_imputer(spark, small):
    features_df = materialize_features(spark, small, ["listing_id", *PARSED_COLUMNS])
    cleaner = cleaning.FittedCleaner.learn(features_df)
    raw_missing_counts = profiling.count_missing_values(features_df, ["seats"])
    no_op_report = replace(cleaner, capped=cleaner.parsed).missing_by_stage(
        raw_missing_counts
    )
    seats = by(no_op_report, "column_name")["seats"]
    assert seats.missing_after == seats.missing_before > 0


def test_fitting_on_pooled_rows_fails_both_leakage_reports(spark, tmp_path):
    test_ids = spark.range(80).where("md5(id || '|42') < '4'").toPandas().id.tolist()
    listings = [
        {"listing_id": n, "km_driven": 1000 + n + 500 * (n in test_ids), "seats": 5.0}
        for n in range(80)
    ]
    tables = source(spark, car_listings=listings)
    audit = {
        row[:2]: row
        for row in jobs.listing_fit_audit(spark, tables, str(tmp_path)).collect()
    }
    assert len(audit) == 14 and audit["train", "year"][2:] == (
        None,
        None,
        True,
        None,
        None,
        True,
    )
    assert {
        key for key, row in audit.items() if not (row.median_ok and row.mean_ok)
    } == {("pooled", "km_driven")}
    train_values = [1000 + n for n in range(80) if n not in test_ids]
    assert audit["pooled", "km_driven"].train_median == np.median(train_values)
    assert audit["train", "km_driven"].train_mean == pytest.approx(
        np.mean(train_values)
    )
    assert {
        "fitted_on": "pooled",
        "medians_ok": False,
        "means_ok": False,
    } in read_output_json(tmp_path, "fit_audit")["fits"]

    features_df = materialize_features(spark, tables, ["*"])
    pooled_report = leakage.check_against_training_rows(
        features_df, leakage.PREPARER.fit(features_df)
    )
    assert not pooled_report["medians_ok"] and not pooled_report["means_ok"]
    jobs.listing_leakage_check(spark, tables, str(tmp_path))
    assert all(
        read_output_json(tmp_path, "leakage_check")[name]
        for name in ("medians_ok", "means_ok")
    )


def test_training_task_rejects_leaky_features():
    with pytest.raises(ValueError, match="must not be features: flag"):
        TrainingTask(
            "id", "label", FeatureEncoder(["speed", "flag"]), excluded=["flag"]
        )


def test_holdout_rows_affect_only_pooled_median(spark):
    def run_leakage_check(test_year):
        test_ids = (
            spark.range(80).where("md5(id || '|42') < '4'").toPandas().id.tolist()
        )
        years = [test_year if i in test_ids else 1900 + i for i in range(80)]
        listings = [
            {"listing_id": i, "km_driven": 1000 + i, "year": year}
            for i, year in enumerate(years)
        ]
        return by(
            jobs.listing_leakage_check(spark, source(spark, car_listings=listings)),
            "feature",
        )["year"].asDict()

    baseline = run_leakage_check(1900)
    perturbed = run_leakage_check(9999)
    assert {name for name in baseline if baseline[name] != perturbed[name]} == {
        "pooled_median"
    }


def _is_near_rank(sorted_values, value, quantile):
    min_rank = np.searchsorted(sorted_values, value, "left") + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    tolerance = 0.001 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approximate_profile_is_within_error_bounds(spark, medium):
    raw_listings = (
        spark.read.parquet(f"{medium}/car_listings.parquet")
        .drop("listing_id")
        .toPandas()
    )
    profile = by(jobs.listing_profile_approx(spark, medium), "column_name")
    assert set(profile) == set(raw_listings.columns)
    for name, row in profile.items():
        values = raw_listings[name].dropna()
        assert (row.n, row.missing) == (len(values), len(raw_listings) - len(values))
        assert abs(row.approx_distinct - values.nunique()) <= max(
            2, 0.05 * values.nunique()
        )
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert (
                estimate is None
                if values.dtype == object
                else _is_near_rank(np.sort(values), estimate, quantile)
            )


def test_approximate_capping_is_exact_given_its_quartiles(spark, medium, tmp_path):
    features = run_specification(medium, "listing_features").to_pandas()
    summary_rows = jobs.listing_winsorize_approx(spark, medium, str(tmp_path)).collect()
    capped = spark.read.parquet(str(get_published_path(tmp_path) / "capped")).toPandas()
    assert len(summary_rows) == 4
    for row in summary_rows:
        values = np.sort(features[row.feature].dropna())
        assert _is_near_rank(values, row.q1, 0.25) and _is_near_rank(
            values, row.q3, 0.75
        )
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        assert (row.capped_low, row.capped_high) == (
            (values < row.lower_fence).sum(),
            (values > row.upper_fence).sum(),
        )
        assert row.capped_mean == pytest.approx(
            values.clip(row.lower_fence, row.upper_fence).mean()
        )
        assert (
            capped[row.feature].count(),
            capped[row.feature].mean(),
        ) == pytest.approx((row.n, row.capped_mean))


def test_cleaning_run_writes_all_outputs_and_rerun_replaces_them(
    spark, small, tmp_path
):
    first_run_rows = sorted(
        collect_tuples(jobs.listing_cleaning_run(spark, small, str(tmp_path)))
    )
    first_run_path = get_published_path(tmp_path)
    assert (
        sorted(collect_tuples(jobs.listing_cleaning_run(spark, small, str(tmp_path))))
        == first_run_rows
    )
    assert get_published_path(tmp_path) != first_run_path
    assert list_output_names(tmp_path) == {
        "cleaned",
        "matrix",
        "matrix_columns.json",
        "profile.json",
        "numeric_summary.csv",
        "categorical_summary.csv",
        "outliers.csv",
        "missing_values.csv",
        "scaling_comparison.csv",
        "leakage_check.json",
        "cleaning_report.json",
    }
    matrix = spark.read.parquet(str(get_published_path(tmp_path) / "matrix")).toPandas()
    assert matrix.shape == (
        len(first_run_rows),
        len(read_output_json(tmp_path, "matrix_columns")["columns"]) + 2,
    )
    assert (matrix.filter(like="cat__").sum(axis=1) == 5).all()
