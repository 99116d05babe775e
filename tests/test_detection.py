"""Test non-maximum suppression (NMS) and box matching against sequential reference implementations."""

import random
from collections import defaultdict
from itertools import product

import pyarrow.parquet as parquet
import pytest

from axlework import jobs
from axlework.execution import create_local_df
from axlework.operators import detection
from tests.support import (
    assert_same_rows,
    read_output_json,
    source,
    run_specification,
    collect_tuples,
    list_output_names,
)

BOX_SCHEMA = "struct<x: int, y: int, w: int, h: int>"


def reference_iou(a, b):
    intersection = 1
    for axis in (0, 1):
        intersection *= len(
            range(
                max(a[axis], b[axis]), min(a[axis] + a[axis + 2], b[axis] + b[axis + 2])
            )
        )
    return intersection and intersection / (a[2] * a[3] + b[2] * b[3] - intersection)


def reference_nms(candidates, iou_threshold=0.4):
    """Return the ``(idx, box, score)`` candidates retained by greedy NMS, highest score first."""
    selected = []
    for candidate in sorted(set(candidates), key=lambda c: (-c[2], c[0])):
        if all(
            reference_iou(candidate[1], box) <= iou_threshold for _, box, _ in selected
        ):
            selected.append(candidate)
    return selected


def match(detections, gt_boxes, iou_threshold=0.5):
    """Greedily match detections to ground-truth boxes by IoU and return ``(det_rank, box_idx, iou)`` tuples."""
    pairs = sorted(
        (-reference_iou(det, gt), i, j)
        for (i, det), (j, gt) in product(enumerate(detections), enumerate(gt_boxes))
    )
    matches = []
    for neg_iou, i, j in pairs:
        if -neg_iou >= iou_threshold and all(i != a and j != b for a, b, _ in matches):
            matches.append((i, j, -neg_iou))
    return matches


def generate_random_boxes(rng, count, extent):
    def generate_box():
        size = rng.choice([3, 7, 8, 30, 60, 70, 500, 520])
        w, h = (rng.randint(size // 2, size + size // 4) for _ in "wh")
        return rng.randint(-extent, extent), rng.randint(-extent, extent), w, h

    return [generate_box() for _ in range(count)]


@pytest.fixture(scope="module")
def scenes():
    rng = random.Random(11)
    return {
        "dense": generate_random_boxes(rng, 250, 25),
        "wide": generate_random_boxes(rng, 150, 900),
        "chain": [(20 * i, 0, 60, 60) for i in range(16)],
        "identical": [(5, 5, 40, 80)] * 30,
        "degenerate": [(0, 0, 0, 10), (0, 0, -5, -5), (0, 0, 10, 10)] * 6,
        "exactly_at_the_limit": [(0, 0, 70, 10), (30, 0, 70, 10)],
    }


def test_nms_matches_greedy_reference(spark, scenes, both_plans):
    rng = random.Random(4)
    candidates = {
        image: [
            (i, box, -float(i) if image == "chain" else rng.randint(0, 9) / 3)
            for i, box in enumerate(boxes)
        ]
        for image, boxes in scenes.items()
    }
    records = [
        (image, *candidate)
        for image, image_candidates in candidates.items()
        for candidate in image_candidates
    ]
    candidates_df = create_local_df(
        spark,
        records + records[::7],
        f"image string, idx int, box {BOX_SCHEMA}, score double",
    )
    result_df = detection.non_max_suppression(candidates_df, ["image"], 0.4).select(
        "image", "det_rank", "idx"
    )
    expected = [
        (image, rank, det[0])
        for image in scenes
        for rank, det in enumerate(reference_nms(candidates[image]))
    ]
    assert sorted(collect_tuples(result_df)) == sorted(expected)


def test_box_matching_matches_greedy_reference(spark, scenes, both_plans):
    boxes_by_image = {
        image: (boxes[::5], boxes[1::2]) for image, boxes in scenes.items()
    }
    boxes_by_image["half_covered"] = [(0, 0, 10, 10)], [(0, 0, 10, 20), (0, 0, 20, 10)]
    detections_df, ground_truth_df = (
        create_local_df(
            spark,
            [
                (image, *indexed_box)
                for image, boxes in boxes_by_image.items()
                for indexed_box in enumerate(boxes[side])
            ],
            f"image string, {index_col} int, box {BOX_SCHEMA}",
        )
        for side, index_col in enumerate(["det_rank", "box_idx"])
    )
    matches_df = detection.match(
        detection.find_overlapping_pairs(
            detections_df, ground_truth_df, ["image"], 0.5
        ),
        ["image"],
    )
    assert_same_rows(
        collect_tuples(matches_df),
        [
            (image, *pair)
            for image, boxes in boxes_by_image.items()
            for pair in match(*boxes)
        ],
    )


class ReferenceDetectionEvaluator:
    """Evaluate detections on the sample tables one image at a time in plain Python."""

    def __init__(self, data_dir):
        self.candidates = defaultdict(list)
        for row in parquet.read_table(f"{data_dir}/box_candidates.parquet").to_pylist():
            self.candidates[row["image_id"]].append(row)
        files_pdf = parquet.read_table(f"{data_dir}/scene_files.parquet").to_pandas()
        self.negatives = set(
            files_pdf[
                files_pdf.path.str.fullmatch(r"scenes/neg/[^/]+\.(png|jpg)")
            ].file_id
        )
        self.annotated = set(
            run_specification(data_dir, "annotated_images")["image_id"].to_pylist()
        )
        self.truths = {image: [] for image in self.annotated | self.negatives}
        for row in (
            run_specification(data_dir, "scene_ground_truth")
            .sort_by("box_idx")
            .to_pylist()
        ):
            self.truths[row["image_id"]].append(tuple(row[name] for name in "xywh"))

    def detect(self, image, threshold=0.5, shrink=0.65):
        def shrink_box(row):
            w = round(row["w"] * shrink)
            h = round(row["h"] * shrink)
            return (
                int(row["x"] + (row["w"] - w) / 2),
                int(row["y"] + (row["h"] - h) / 2),
                w,
                h,
            )

        return reference_nms(
            [
                (r["idx"], shrink_box(r), r["score"])
                for r in self.candidates[image]
                if r["score"] > threshold
            ]
        )

    def outcomes(self, **detect_kwargs):
        for image, gt_boxes in self.truths.items():
            detections = self.detect(image, **detect_kwargs)
            yield image, gt_boxes, detections, match(
                [box for _, box, _ in detections], gt_boxes
            )

    def totals(self, **detect_kwargs):
        _, gt_boxes, detections, matches = zip(*self.outcomes(**detect_kwargs))
        n_gt, n_detections, tp = (
            sum(map(len, per_image)) for per_image in (gt_boxes, detections, matches)
        )
        mean_iou = sum(iou for pairs in matches for *_, iou in pairs) / max(tp, 1)
        return (
            tp,
            n_detections - tp,
            n_gt - tp,
            tp / n_detections,
            tp / n_gt,
            2 * tp / (n_detections + n_gt),
            mean_iou,
        )


@pytest.fixture(scope="module")
def street(medium):
    return ReferenceDetectionEvaluator(medium)


def test_detections_match_reference(spark, medium, street):
    expected = [
        (image, rank, idx, *box, score)
        for image in list(street.candidates)
        for rank, (idx, box, score) in enumerate(street.detect(image))
    ]
    assert_same_rows(
        collect_tuples(jobs.pedestrian_detections(spark, medium)), expected
    )


def test_evaluation_run_matches_reference_and_writes_outputs(
    spark, medium, street, tmp_path
):
    expected = [
        (
            image,
            len(gt_boxes),
            len(detections),
            len(matches),
            len(detections) - len(matches),
            len(gt_boxes) - len(matches),
        )
        + (sum(iou for *_, iou in matches) / max(len(matches), 1),)
        for image, gt_boxes, detections, matches in street.outcomes()
    ]
    assert_same_rows(
        collect_tuples(
            jobs.pedestrian_evaluation_run(spark, medium, str(tmp_path)).drop("path")
        ),
        expected,
    )
    assert list_output_names(tmp_path) == {
        "per_image.csv",
        "metrics.json",
        "runtime.json",
    }
    assert list(read_output_json(tmp_path, "metrics").values())[3:] == pytest.approx(
        street.totals()
    )


def test_outcomes_match_reference(spark, medium, street):
    expected = []
    for image, gt_boxes, detections, matches in street.outcomes():
        match_by_rank = {rank: (box_idx, iou) for rank, box_idx, iou in matches}
        for rank, (_, box, score) in enumerate(detections):
            outcome = "matched" if rank in match_by_rank else "false_positive"
            expected.append(
                (
                    image,
                    outcome,
                    rank,
                    *box,
                    score,
                    *match_by_rank.get(rank, (None, None)),
                )
            )
        matched_gt_indices = {box_idx for _, box_idx, _ in matches}
        expected += [
            (image, "missed", i, *box, None, None, None)
            for i, box in enumerate(gt_boxes)
            if i not in matched_gt_indices
        ]
    assert_same_rows(collect_tuples(jobs.detection_outcomes(spark, medium)), expected)


def test_threshold_sweep_matches_reference_and_flags_best_f1(spark, medium, street):
    rows = jobs.detection_threshold_sweep(spark, medium).collect()
    assert sorted(row[:2] for row in rows) == list(
        product([0.65, 1.0], [0, 0.3, 0.5, 0.9, 1.6])
    )
    for row in rows:
        assert row[2:-1] == pytest.approx(
            street.totals(threshold=row.threshold, shrink=row.shrink)
        )
    assert [row.f1 for row in rows if row.best] == [max(row.f1 for row in rows)]


def test_streaming_totals_match_reference(spark, medium, street):
    (row,) = jobs.detection_totals_stream(spark, medium).collect()
    assert (row.n_images, *row[3:]) == pytest.approx(
        (len(street.truths), *street.totals())
    )


def test_seeded_sample_is_stratified_and_independent_of_partitioning(
    spark, medium, street
):
    sample_pdf = (
        jobs.scene_seeded_sample(spark, medium, annotated=50)
        .toPandas()
        .sort_values(["pool", "draw"])
    )
    for pool, image_ids, sample_size in (
        ("annotated", street.annotated, 50),
        ("negative", street.negatives, 20),
    ):
        pool_pdf = sample_pdf[sample_pdf.pool == pool]
        assert set(pool_pdf.image_id) <= image_ids
        assert list(pool_pdf.draw) == list(range(1, sample_size + 1))
        assert list(pool_pdf.path) == sorted(set(pool_pdf.path))
    repartitioned_tables = {
        "scene_files": spark.read.parquet(f"{medium}/scene_files.parquet").repartition(
            5
        )
    }
    assert set(
        jobs.scene_seeded_sample(spark, repartitioned_tables, annotated=50)
        .toPandas()
        .image_id
    ) == set(sample_pdf.image_id)


def test_ground_truth_resolves_annotations_to_images(spark):
    def make_annotation(image_path, *boxes):
        lines = [f'Image filename  : "{image_path}"'] + [
            f'Bounding box for object 1 "PASperson" (Xmin, Ymin) - (Xmax, Ymax) : ({xmin}, {ymin}) - ({xmax}, {ymax})'
            for xmin, ymin, xmax, ymax in boxes
        ]
        return "\r\n".join(lines)

    files = {
        "scenes/pos/a.jpg": None,
        "scenes/pos/a.png": None,
        "scenes/annotations/a.txt": make_annotation(
            "gone.png", (10, 50, 10, 250), (142, 66, 340, 646), (-1, 0, 5, 5)
        ),
        "scenes/annotations/b.txt": make_annotation(
            "scenes/pos/a.jpg", (1, 1, 2, 2), (1, 1, 2, 2)
        ),
        "scenes/annotations/c.txt": make_annotation("scenes/pos/a.jpg", (7, 7, 9, 9)),
        "scenes/annotations/orphan.txt": make_annotation("gone.png", (7, 7, 9, 9)),
    }
    records = [
        {"file_id": i, "path": path, "content": content}
        for i, (path, content) in enumerate(files.items())
    ]
    assert sorted(
        collect_tuples(
            jobs.scene_ground_truth(spark, source(spark, scene_files=records))
        )
    ) == [
        (0, 0, "PASperson", 1, 1, 1, 1, 2),
        (0, 1, "PASperson", 1, 1, 1, 1, 2),
        (1, 0, "PASperson", 142, 66, 198, 580, 1),
    ]
