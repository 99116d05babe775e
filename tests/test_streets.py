"""Compare HOG features and the sliding-window detector with a per-pixel reference on synthetic images."""

import json
import math
from itertools import product

import numpy as np
import pyarrow.parquet as parquet
import pytest

from axlework import jobs
from axlework.errors import DataError
from axlework.kernels import gradients
from axlework.kernels.pictures import decode_ppm, encode_ppm
from axlework.plans.pedestrians.streets import Detector
from tests.support import (
    by,
    read_output_json,
    get_published_path,
    source,
    collect_tuples,
)


def make_random_image(height, width):
    return np.random.default_rng(height * width).integers(
        0, 256, (height, width, 3), np.uint8
    )


def make_street_source(spark, files):
    records = [
        {"file_id": n, "path": path, "content": content}
        for n, (path, content) in enumerate(files.items())
    ]
    return source(spark, street_files=records)


def reference_hog_descriptor(image, left, top):
    def sqrt_pixel(x, y, channel):
        x, y = (
            min(abs(coord), 2 * side - 2 - coord)
            for coord, side in ((x, image.shape[1]), (y, image.shape[0]))
        )
        return math.sqrt(image[y, x, channel])

    def cell_weight(offset, cell):
        return math.exp(-((offset - 8) ** 2) / 32) * max(
            0, 1 - abs(offset - 3.5 - 8 * cell) / 8
        )

    histograms = np.zeros((2, 2, 9))
    for x, y in product(range(left, left + 16), range(top, top + 16)):
        channel_gradients = [
            (
                sqrt_pixel(x + 1, y, c) - sqrt_pixel(x - 1, y, c),
                sqrt_pixel(x, y + 1, c) - sqrt_pixel(x, y - 1, c),
            )
            for c in range(3)
        ]
        dx, dy = max(channel_gradients, key=lambda gradient: math.hypot(*gradient))
        bin_distances = abs(
            (math.degrees(math.atan2(dy, dx)) - np.arange(10, 180, 20) + 90) % 180 - 90
        )
        for cell_x, cell_y in product((0, 1), repeat=2):
            histograms[cell_x, cell_y] += (
                cell_weight(x - left, cell_x)
                * cell_weight(y - top, cell_y)
                * math.hypot(dx, dy)
                * (1 - bin_distances / 20).clip(0)
            )
    clipped = np.minimum(histograms.ravel() / (np.linalg.norm(histograms) + 3.6), 0.2)
    return clipped / (np.linalg.norm(clipped) + 0.001)


def test_hog_blocks_match_reference_and_skip_unreadable_or_small_images(spark):
    image = make_random_image(24, 37)
    files = {
        "a.ppm": encode_ppm(image),
        "cut.ppm": encode_ppm(image)[:-1],
        "low.ppm": encode_ppm(make_random_image(15, 40)),
    }
    blocks = collect_tuples(
        jobs.street_gradient_blocks(
            spark, make_street_source(spark, {**files, "a.tmp": encode_ppm(image)})
        )
    )
    assert sorted(row[:3] for row in blocks) == list(product([0], (0, 8, 16), (0, 8)))
    for _, x, y, descriptor in blocks:
        assert descriptor == pytest.approx(
            reference_hog_descriptor(image, x, y), abs=1e-5
        )


def test_window_weights_are_indexed_by_block_column_then_row():
    image = make_random_image(132, 70)
    weights = np.zeros(gradients.WEIGHT_SHAPE)
    weights[2, 5] = np.arange(36)
    window_scores = {
        window[:4]: window[4]
        for window in gradients.scored_windows(image, weights, -3.0, 0.0)
    }
    assert list(window_scores) == [
        (x, y, 64, 128) for y, x in product((-8, 0, 8), repeat=2)
    ]
    assert window_scores[8, -8, 64, 128] == pytest.approx(
        reference_hog_descriptor(image, 24, 32) @ np.arange(36) - 3, abs=1e-3
    )


def test_evaluates_only_annotated_and_negative_images_and_renders_all_readable_images(
    spark, tmp_path
):
    annotation = b'Bounding box for object 1 "PASperson" (Xmin, Ymin) - (Xmax, Ymax) : (4, 20) - (44, 100)\xe9'
    valid_ppm = encode_ppm(np.zeros((128, 64, 3), np.uint8))
    files = {
        "street/pos/a.ppm": valid_ppm,
        "street/pos/unannotated.ppm": valid_ppm,
        "street/neg/tiny.ppm": encode_ppm(make_random_image(1, 1)),
        "street/neg/cut.ppm": valid_ppm[:50],
        "street/annotations/a.txt": annotation,
        "street/annotations/gone.txt": annotation,
    }
    with pytest.raises(DataError, match="detector"):
        jobs.street_detection_run(spark, make_street_source(spark, files))
    files["street/detector.json"] = json.dumps(
        {"bias": 1, "weights": [0] * 3780}
    ).encode()
    rows_by_id = by(
        jobs.street_detection_run(
            spark, make_street_source(spark, files), str(tmp_path)
        ),
        "image_id",
    )
    assert rows_by_id[0][2:] == (
        [0, 5],
        1,
        1,
        1,
        0,
        pytest.approx(40 * 77 / (42 * 83 + 40 * 3)),
    )
    assert rows_by_id[1][2:] == ([0, 5], None, None, None, None, None)
    assert rows_by_id[2][2:] == ([], 0, 0, 0, 0, 0) and len(rows_by_id) == 3
    assert read_output_json(tmp_path, "runtime")["images_evaluated"] == 2
    rendered_ppms = parquet.read_table(
        get_published_path(tmp_path) / "annotated_pictures"
    ).sort_by("image_id")["content"]
    rendered_image = decode_ppm(rendered_ppms[0].as_py())
    assert len(rendered_ppms) == 3 and rendered_image[[14, 99, 50], 10].tolist() == [
        [0, 255, 0],
        [255, 0, 0],
        [0, 0, 0],
    ]


def test_provided_detector_meets_precision_and_recall_thresholds(
    spark, medium, tmp_path
):
    jobs.street_detection_run(spark, medium, str(tmp_path))
    metrics = read_output_json(tmp_path, "metrics")
    assert metrics["precision"] > 0.8 and metrics["recall"] > 0.5
    candidates_df = jobs.pedestrian_pixel_detection(spark, medium)
    assert (
        jobs.pedestrian_detections(spark, {"box_candidates": candidates_df}).count()
        >= metrics["n_detections"]
    )


def test_detector_scans_images_in_small_batches(spark, largest_batch):
    files_df = make_street_source(
        spark, {"street/neg/a.ppm": encode_ppm(make_random_image(128, 64))}
    )["street_files"]
    (result,) = Detector(np.zeros(gradients.WEIGHT_SHAPE), 1.0).scan(files_df).collect()
    assert len(result.windows) == 9 and largest_batch() < 3_000_000
