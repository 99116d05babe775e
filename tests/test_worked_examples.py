"""Test jobs against hand-computed results on small synthetic datasets with ties, nulls and boundary values."""

import json
from datetime import datetime

import pytest

from axlework import jobs
from axlework.execution import create_local_df, materialize, scratch_scope
from axlework.functions import text
from axlework.sources import filesystem
from tests.support import assert_same_rows, by, make_requests, source, collect_tuples

SQUARE = [(400.0, 0.0), (400.0, 400.0), (0.0, 400.0), (0.0, 0.0)]


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_run_logs(spark, *entries):
    """Build run logs from (run_id, kind, name, step, value) entries, with one timestamp and sequential entry IDs."""
    rows = [
        (
            n,
            "e",
            datetime(2024, 3, 1),
            *entry[:4],
            *((None, entry[4]) if entry[1] == "metric" else (entry[4], None)),
        )
        for n, entry in enumerate(entries)
    ]
    columns = "entry_id experiment logged_at run_id kind name step text_value num_value"
    return source(spark, run_logs=records(columns, *rows))


def make_model_outputs(task, *rows):
    return records(
        "task model item_id actual score class_scores",
        *((task, "m", *row) for row in rows),
    )


def make_straight_trips(spark, *trips):
    """Build trips along the first edge of SQUARE from (trip_id, generation, y values) tuples, leaving speed unset."""
    points = records(
        "route_id idx x y", *((1, idx, *corner) for idx, corner in enumerate(SQUARE))
    )
    steps = [
        (trip, 1, 7, generation, 2 * n, 400.0, y)
        for trip, generation, ys in trips
        for n, y in enumerate(ys)
    ]
    samples = records("trip_id route_id search_id generation step x y", *steps)
    return source(spark, route_points=points, trip_samples=samples)


def test_best_epoch_picks_earliest_tie_and_stops_after_five_non_improving_losses(spark):
    losses = [
        (1, "metric", "val_loss", *point)
        for point in zip([1, 2, 3, 5, 6, 8, 9, 10], [3, 2, 2, 4, 2, 5, 2, 1])
    ]
    accuracies = [
        (1, "metric", "val_accuracy", *point)
        for point in [(1, 0.99), (1, 0.5), (3, 0.8), (4, 0.8)]
    ]
    nulled_losses = [
        (2, "metric", "val_loss", 1, 0.3),
        (2, "metric", "val_loss", 1, None),
    ]
    other_metrics = [(2, "metric", "val_accuracy", 2, 0.1), (3, "metric", "rmse", 0, 1)]
    result_df = jobs.best_epoch_per_run(
        spark,
        make_run_logs(spark, *losses, *accuracies, *nulled_losses, *other_metrics),
    )
    assert sorted(collect_tuples(result_df)) == [
        (1, 9, 3, 0.8, 1, 9),
        (2, 1, 2, 0.1, None, None),
    ]


def test_best_run_compares_latest_values_of_finished_runs_only(spark):
    tables = make_run_logs(
        spark,
        *((run, "status", "status", 0, "FINISHED") for run in (1, 2, 3)),
        (3, "status", "status", 0, "FAILED"),
        (2, "param", "model_type", 0, "ridge"),
        *(
            (run, "metric", "rmse", step, value)
            for run, step, value in [(1, 1, 5), (1, 0, 1), (2, 0, 4), (3, 0, 0)]
        ),
        *((run, "metric", "f1", 0, 0.7) for run in (2, 1)),
        *(
            (run, "metric", "r2", 0, value)
            for run, value in [(1, 0.9), (1, None), (2, 0.2)]
        ),
    )
    expected = [
        ("e", "f1", 2, 1, 0.7, None),
        ("e", "r2", 1, 2, 0.2, "ridge"),
        ("e", "rmse", 2, 2, 4, "ridge"),
    ]
    assert sorted(collect_tuples(jobs.best_run_per_metric(spark, tables))) == expected


def test_training_curves_keep_latest_value_per_epoch(spark):
    tables = make_run_logs(
        spark,
        *(
            (1, "metric", *point)
            for point in [("loss", 1, 9), ("loss", 1, 2), ("val_accuracy", 2, 0.5)]
        ),
    )
    result_df = jobs.training_curves(spark, tables).select(
        "epoch", "loss", "accuracy", "val_loss", "val_accuracy"
    )
    assert sorted(collect_tuples(result_df)) == [
        (1, 2, None, None, None),
        (2, None, None, None, 0.5),
    ]


def test_stuck_runs_pick_earliest_longest_streak_and_flag_at_ninety_samples(spark):
    tables = make_straight_trips(
        spark, (1, 0, [0.25, 0.5, 5, 4, 4, 9, 9, 9]), (2, 0, [0] * 90), (3, 0, [9] * 90)
    )
    assert sorted(
        collect_tuples(jobs.trip_stuck_runs(spark, tables).drop("route_id"))
    ) == [
        (1, "cumulative", 1, 0, 0, False),
        (1, "delta", 2, 0, 2, False),
        (2, "cumulative", 90, 0, 178, True),
        (2, "delta", 90, 0, 178, True),
        (3, "cumulative", 0, None, None, False),
        (3, "delta", 89, 2, 178, False),
    ]


def test_best_trip_per_search_is_earliest_with_max_fitness(spark):
    tables = make_straight_trips(
        spark,
        (5, 0, [16, 32]),
        (4, 0, [None, 32]),
        (6, 0, [0]),
        (2, 1, [16]),
        (1, 3, [32]),
    )
    # 32 metres is 1/50 of a lap, so it earns 1/50 of the full-lap bonus of 250.
    assert_same_rows(
        collect_tuples(jobs.generation_history(spark, tables)),
        [
            (7, 0, 3, 37.0, 74 / 3, 0.0, 4, 32.0, 0.02, 37.0, 0),
            (7, 1, 1, 18.5, 18.5, 18.5, 2, 16.0, 0.01, 37.0, 0),
            (7, 3, 1, 37.0, 37.0, 37.0, 1, 32.0, 0.02, 37.0, 0),
        ],
    )
    trajectory_df = jobs.best_trip_trajectories(spark, tables).select(
        "trip_id", "fitness", "step", "y"
    )
    assert collect_tuples(trajectory_df) == [(4, 37, 2, 32)]


def test_route_smoothing_applies_circular_moving_average_twice(spark):
    closed_route = [
        (1, idx, x, 1.0) for idx, x in [(0, 9.0), (5, 0.0), (6, 0.0), (20, 0.0)]
    ]
    points = records(
        "route_id idx x y",
        *closed_route,
        (2, 0, 9.0, 0.0),
        (2, 1, 0.0, 0.0),
        (3, 0, 4.0, 5.0),
    )
    expected = [(1, 0, 3.0, 1.0), *((1, idx, 2.0, 1.0) for idx in (5, 6, 20))]
    expected += [(2, 0, 5.0, 0.0), (2, 1, 4.0, 0.0), (3, 0, 4.0, 5.0)]
    assert_same_rows(
        collect_tuples(jobs.route_smoothing(spark, source(spark, route_points=points))),
        expected,
    )


@pytest.fixture
def seven_listings(spark):
    """Five listings and two duplicates; km_driven cleans to 1000, 2000, 3000, 2500 (imputed) and 4500 (capped)."""
    rows = [
        ("A x", 1000, "Petrol"),
        ("A x", 1000, "Petrol"),
        ("A y", 1000, "Petrol"),
        ("A", 2000, None),
    ]
    rows += [("A", 3000, "Petrol"), ("A", 99, "Diesel"), (None, 90_000, "")]
    rows_with_ids = ((n, *row) for n, row in enumerate(rows))
    return source(
        spark, car_listings=records("listing_id name km_driven fuel", *rows_with_ids)
    )


def test_cleaning_report_counts_every_change(spark, seven_listings):
    assert {
        row[:2]: row.n
        for row in jobs.listing_cleaning_report(spark, seven_listings).collect()
        if row.n
    } == {
        ("rows_loaded", "*"): 7,
        ("raw_duplicates", "*"): 1,
        ("duplicates_removed", "*"): 2,
        ("rows_final", "*"): 5,
        ("impossible", "km_driven"): 1,
        ("filled", "km_driven"): 1,
        ("filled", "fuel"): 1,
        ("filled", "brand"): 1,
        ("capped", "km_driven"): 1,
    }


def test_missing_values_are_counted_at_each_stage(spark, seven_listings):
    stats = {
        row[0]: row[1:]
        for row in collect_tuples(
            jobs.listing_missing_before_after(spark, seven_listings)
        )
    }
    assert stats["name"] == pytest.approx((1, 0, 0, 100 / 7, 0, 0))
    assert stats["fuel"] == pytest.approx((1, 1, 0, 100 / 7, 20, 0))
    assert stats["km_driven"] == stats["brand"] == (0, 1, 0, 0, 20, 0)
    assert stats["seats"] == (7, 5, 5, 100, 100, 100) and len(stats) == 18


def test_scaling_comparison_uses_cleaned_values(spark, seven_listings):
    stats = {
        row[:2]: row[2:]
        for row in collect_tuples(
            jobs.listing_scaling_comparison(spark, seven_listings)
        )
    }
    assert stats["km_driven", "raw"] == (2600, 1294.2179, 2500, 1000)
    assert stats["km_driven", "standard"] == (0, 1.118, -0.0864, 0.8639)
    assert stats["km_driven", "robust"] == (0.1, 1.2942, 0, 1)
    assert stats["selling_price", "robust"] == (None,) * 4


def test_record_features_are_null_for_missing_or_invalid_fields(spark):
    car = {
        "name": "\xa0Acme One",
        "year": "2020",
        "km_driven": 50,
        "mileage": 0,
        "torque": "10 KGM@ 2000",
        "fuel": 3,
    }
    payloads = [
        json.dumps(car),
        '{"year": 2016, "km_driven": "1e3", "engine": "CC", "owner": " x"}',
        "[]",
    ]
    tables = source(spark, scoring_requests=make_requests("listing_record", payloads))
    rows_by_id = by(jobs.listing_record_features(spark, tables), "request_id")
    non_null = [
        {
            name: value
            for name, value in rows_by_id[n].asDict().items()
            if value is not None
        }
        for n in range(3)
    ]
    new_car = dict(
        vehicle_age=0,
        km_driven=50,
        mileage_kmpl=0,
        torque_nm=pytest.approx(98.0665),
        km_per_year=50,
    )
    assert non_null[0] == {
        "request_id": 0,
        "readable": True,
        **new_car,
        "brand": "Acme",
    }
    assert non_null[1] == {
        "request_id": 1,
        "readable": True,
        "vehicle_age": 4,
        "owner": " x",
    }
    assert non_null[2] == {"request_id": 2, "readable": False}


def test_sentiment_error_analysis_reports_text_length_and_uncertainty(spark):
    texts = ["a", "a\xa0b c", "a b c d e", "a b", "neutral"]
    reviews = records(
        "review_id review_text overall",
        *((n, body, 3 if n == 4 else 5) for n, body in enumerate(texts)),
    )
    outputs = make_model_outputs(
        "sentiment",
        (0, 0, 0.6),
        (1, 1, 0.4),
        (2, 0, 0.61),
        (3, 1, 0.5),
        (4, 0, 0.9),
        (5, 0, 0.9),
    )
    result_df = jobs.sentiment_error_analysis(
        spark, source(spark, model_outputs=outputs, product_reviews=reviews)
    )
    assert collect_tuples(result_df) == [("m", 4, 3, 3, 2, 2, 2, 2)]


def test_sign_misclassifications_are_listed_and_counted_by_class_pair(spark):
    def make_class_scores(*classes):
        return [
            1 / len(classes) if class_id in classes else 0 for class_id in range(43)
        ]

    cases = [
        (2, [1]),
        (2, [1, 2]),
        (1, [0]),
        (0, [5]),
        (0, [0]),
        (43, [1]),
        (0.5, [1]),
        (None, [1]),
    ]
    outputs = make_model_outputs(
        "sign",
        *(
            (n, actual, None, make_class_scores(*top))
            for n, (actual, top) in enumerate(cases)
        ),
    )
    class_names = b'{"1": "Stop", "2": "Yield"}'
    files = records(
        "file_id path content",
        (1, "test/a/b.ppm", b""),
        (99, "class_names.json", class_names),
    )
    tables = source(spark, model_outputs=outputs, sign_files=files)
    assert sorted(collect_tuples(jobs.sign_confused_pairs(spark, tables))) == [
        ("m", 1, 2, 1, "Yield", "Stop", 2),
        ("m", 2, 0, 5, None, None, 1),
        ("m", 3, 1, 0, "Stop", None, 1),
    ]
    assert sorted(
        collect_tuples(jobs.sign_misclassified_examples(spark, tables, examples=2))
    ) == [
        ("m", 1, 0, None, 2, 1, "Yield", "Stop", 1),
        ("m", 2, 1, "test/a/b.ppm", 2, 1, "Yield", "Stop", 0.5),
    ]


def test_calibration_uses_lowest_threshold_that_removes_false_positive(spark):
    annotation = 'Bounding box for object 1 "PASperson" (Xmin, Ymin) - (Xmax, Ymax) : (0, 0) - (100, 200)'
    files = records(
        "file_id path content",
        (1, "scenes/pos/a.png", None),
        (2, "scenes/annotations/a.txt", annotation),
    )
    candidates = records(
        "image_id idx x y w h score",
        (1, 0, 0, 0, 100, 200, 2.0),
        (1, 1, 500, 0, 100, 200, 0.9),
    )
    tables = source(spark, scene_files=files, box_candidates=candidates)
    assert collect_tuples(jobs.detection_calibrated_run(spark, tables)) == [
        (1, "scenes/pos/a.png", 1, 0.9, 1, 1, 1, 0, 0, 1)
    ]
    override_df = jobs.detection_calibrated_run(spark, tables, min_score=0, shrink=0.65)
    assert collect_tuples(override_df) == [
        (1, "scenes/pos/a.png", 0.65, 0, 1, 2, 0, 2, 1, 0)
    ]


def test_lowercasing_is_unaffected_by_turkish_locale(spark):
    locale_cls = spark._jvm.java.util.Locale
    original_locale = locale_cls.getDefault()
    locale_cls.setDefault(locale_cls.forLanguageTag("tr-TR"))
    try:
        result = collect_tuples(
            create_local_df(spark, [("I LIKE IT café",)], "said string").select(
                text.normalize("said")
            )
        )
    finally:
        locale_cls.setDefault(original_locale)
    assert result == [("i like it café",)]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
        assert filesystem.exists(spark, scoped_files[0])
    assert not filesystem.exists(spark, scoped_files[0]) and outer_df.count() == 3
