import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from axlework import jobs
from axlework.errors import DataError
from axlework.plans.fleet import dataset
from axlework.plans.fleet.training import read_run_log
from tests.support import (
    read_output_json,
    get_published_path,
    make_requests,
    source,
    run_specification,
    collect_tuples,
)

VALID_PAYLOAD = {
    "vehicle_age": 5,
    "km_driven": 45000,
    "mileage_kmpl": 18.5,
    "engine_cc": 1498,
    "max_power_bhp": 100,
}


def compute_true_price(cars):
    engine_factor = (cars.max_power_bhp / 100) ** 0.55 * (cars.engine_cc / 1500) ** 0.35
    depreciation_factor = (cars.km_driven / 50000) ** -0.25 * np.exp(
        -0.075 * cars.vehicle_age
    )
    return (
        650000
        * engine_factor
        * depreciation_factor
        * np.exp(0.03 * (cars.mileage_kmpl - 18))
    )


def test_fleet_dataset_matches_expected_distributions(spark, medium):
    fleet = jobs.fleet_dataset(spark, medium).toPandas()
    assert sorted(fleet.row_id) == list(
        range(spark.read.parquet(f"{medium}/car_listings.parquet").count())
    )
    assert set(fleet.vehicle_age) == set(range(16))
    assert (
        fleet.km_driven.between(500, 300_000).all()
        and fleet.mileage_kmpl.between(8, 35).all()
    )
    assert (fleet.selling_price % 100 == 0).all() and (
        fleet.max_power_bhp.round(1) == fleet.max_power_bhp
    ).all()
    noise = np.log(fleet.selling_price / compute_true_price(fleet))
    assert (
        noise.mean(),
        noise.std(),
        noise.corr(fleet.engine_cc) / 3,
    ) == pytest.approx((0, 0.3, 0), abs=0.012)
    assert fleet.km_driven.mean() == pytest.approx(7.5 * 12_000, rel=0.03)


def test_smaller_fleet_is_prefix_of_larger_fleet(spark):
    assert sorted(collect_tuples(dataset.generate_fleet(spark, 300)))[:20] == sorted(
        collect_tuples(dataset.generate_fleet(spark, 20))
    )
    with pytest.raises(ValueError, match="at least one"):
        dataset.generate_fleet(spark, 0)


def test_validation_errors_identify_column_and_failed_check(spark):
    fleet_df = dataset.generate_fleet(spark, 10)
    invalid_cases = {
        "lacks required columns: engine_cc": fleet_df.drop("engine_cc"),
        "must be numeric: engine_cc": fleet_df.withColumn("engine_cc", F.lit("big")),
        "engine_cc:not_null": fleet_df.withColumn("engine_cc", F.expr("double(NULL)")),
        "engine_cc:finite": fleet_df.withColumn("engine_cc", F.lit(float("inf"))),
    }
    for message, invalid_df in invalid_cases.items():
        with pytest.raises(DataError, match=message):
            dataset.validate_fleet(invalid_df)


def test_training_runs_are_reproducible_and_appended_to_run_log(
    spark, medium, tmp_path
):
    first_run, second_run = (
        jobs.fleet_tracked_training(spark, medium, str(tmp_path)).first()
        for _ in range(2)
    )
    smoke_run = jobs.fleet_tracked_training(
        spark, medium, str(tmp_path), smoke=True
    ).first()
    assert first_run.run_id != second_run.run_id and first_run[1:] == second_run[1:]
    assert (
        first_run[1:8] == ("forest", 100, 42, 5, 9000, 1800, "1.0.0")
        and first_run.mae <= first_run.rmse
        and first_run.r2 > 0.7
    )
    assert (smoke_run.dataset_size, smoke_run.n_estimators) == (600, 30)
    assert read_run_log(spark, str(tmp_path)).count() == 3
    assert read_output_json(tmp_path, "model_metadata")["run_id"] == smoke_run.run_id


def test_invalid_requests_are_quarantined_with_all_errors(spark, tmp_path):
    # Synthetic requests, some of them deliberately invalid.
    cases = [
        ({}, []),
        ({"vehicle_age": 0.0, "km_driven": "2000000", "extra": [1]}, []),
        (
            {"vehicle_age": 5.5, "mileage_kmpl": 0, "engine_cc": None},
            ["vehicle_age:type", "mileage_kmpl:range", "engine_cc:missing"],
        ),
        (
            {"vehicle_age": True, "km_driven": 10**30, "max_power_bhp": "1e2"},
            ["vehicle_age:type", "km_driven:range", "max_power_bhp:type"],
        ),
    ]
    payloads = [
        json.dumps({**VALID_PAYLOAD, **overrides}) for overrides, _ in cases
    ] + [json.dumps(VALID_PAYLOAD) + "}"]
    tables = source(spark, scoring_requests=make_requests("fleet_price", payloads))
    result = (
        jobs.fleet_request_validation(spark, tables, str(tmp_path))
        .orderBy("request_id")
        .collect()
    )
    assert [row.errors for row in result] == [errors for _, errors in cases] + [
        ["payload:malformed"]
    ]
    assert (
        result[0][3:] == tuple(VALID_PAYLOAD.values()) and result[2][3:] == (None,) * 5
    )
    quarantine_df = spark.read.parquet(
        str(get_published_path(tmp_path) / "requests" / "verdict=quarantined")
    )
    assert {row.payload for row in quarantine_df.collect()} == set(payloads[2:])


def test_scoring_stream_returns_one_response_per_request(spark, medium, tmp_path):
    responses = jobs.fleet_request_scoring_stream(
        spark, medium, str(tmp_path)
    ).toPandas()
    quarantined = (
        spark.read.parquet(str(tmp_path / "quarantine" / "*"))
        .where("size(errors) > 0")
        .toPandas()
    )
    assert sorted(quarantined.request_id) == sorted(
        responses.request_id[responses.status == 422]
    )
    joined = (
        run_specification(medium, "fleet_request_validation")
        .to_pandas()
        .merge(responses, on="request_id", how="outer")
    )
    assert responses.request_id.is_unique and list(joined.status) == list(
        np.where(joined.accepted, 200, 422)
    )
    assert (
        list(joined.prediction > 0)
        == list(joined.model_version == "1.0.0")
        == list(joined.accepted)
    )
    used_cars = joined[joined.km_driven > 0]
    assert abs(used_cars.prediction / compute_true_price(used_cars) - 1).median() < 0.2


def test_batch_predictions_are_accurate_and_match_streaming(spark, small, tmp_path):
    model_dir = str(tmp_path / "model")
    output_dir = tmp_path / "batch"
    batch_result = jobs.fleet_batch_scoring(
        spark, small, str(output_dir), model_dir, seed=7
    ).toPandas()
    assert read_run_log(spark, model_dir).first().random_state == 7
    assert set(zip(batch_result.model_type, batch_result.model_version)) == {
        ("forest", "1.0.0")
    }
    assert (
        abs(batch_result.prediction / compute_true_price(batch_result) - 1).median()
        < 0.25
    )
    stream_result = (
        jobs.fleet_request_scoring_stream(spark, small, model=model_dir)
        .toPandas()
        .set_index("request_id")
    )
    assert (
        dict(zip(batch_result.request_id, batch_result.prediction))
        == stream_result.prediction.dropna().to_dict()
    )
    quarantine_df = spark.read.parquet(
        str(get_published_path(output_dir) / "predictions" / "verdict=quarantined")
    )
    assert (
        quarantine_df.where("size(errors) > 0").count()
        == len(stream_result) - len(batch_result)
        > 0
    )
