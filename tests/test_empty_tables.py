"""Tests for empty input tables, which every job that does not train a model must support."""

import pyarrow.parquet as parquet
import pytest

from axlework import jobs
from axlework.errors import DataError
from axlework.sources.tables import SCHEMAS

JOBS_WITHOUT_SQL = {
    "detection_calibrated_run",
    "detection_outcomes",
    "fleet_batch_scoring",
    "fleet_request_scoring_stream",
    "listing_holdout_folds",
    "pedestrian_detections",
    "pedestrian_evaluation_run",
    "scene_seeded_sample",
    "sentiment_sample_predictions",
    "sign_image_augmentation",
    "sign_image_tensors",
    "street_gradient_blocks",
    "trip_sensor_rays",
}
JOBS_REJECTING_EMPTY_INPUT = {"sign_model_training"}


@pytest.fixture(scope="module")
def empty(small, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        parquet.write_table(
            parquet.read_schema(f"{small}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("name", sorted(JOBS_REJECTING_EMPTY_INPUT))
def test_jobs_requiring_rows_raise_on_empty_input(spark, empty, name):
    with pytest.raises(DataError):
        getattr(jobs, name)(spark, empty)
