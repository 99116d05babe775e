import numpy as np
import pyarrow.parquet as parquet
import pytest

from axlework import jobs
from axlework.errors import DataError, MissingPathError
from axlework.kernels import pictures
from axlework.operators.pictures import (
    STACK_BATCH_SIZE,
    resize_to_tensor_size,
    random_affine_params,
    with_pixels,
)
from axlework.plans.signs import dataset
from tests.support import (
    by,
    get_published_path,
    source,
    run_specification,
    collect_tuples,
    list_output_names,
)


def encode_ppm(image, header="P6\n{w} {h}\n255\n"):
    return header.format(w=image.shape[1], h=image.shape[0]).encode() + image.tobytes()


def make_random_image(height, width):
    return np.random.default_rng(height * width).integers(
        0, 256, (height, width, 3), np.uint8
    )


def make_sign_source(spark, files):
    records = [
        {"file_id": i, "path": path, "content": content}
        for i, (path, content) in enumerate(files.items())
    ]
    return source(spark, sign_files=records)


def resized(image):
    """Return the expected flattened tensor for an image, using separable linear interpolation and zero padding."""
    values = image.astype(float)
    longest_side = max(image.shape[:2])
    padding = []
    for axis, side in enumerate(image.shape[:2]):
        size = max(1, int(32 * side / longest_side))
        sample_coords = [(i + 0.5) * side / size - 0.5 for i in range(size)]
        values = np.apply_along_axis(
            lambda line, coords=sample_coords: np.interp(
                coords, range(len(line)), line
            ),
            axis,
            values,
        )
        pad_before = int((32 - 32 * side / longest_side) / 2)
        padding.append((pad_before, 32 - size - pad_before))
    return np.pad(values / 255, [*padding, (0, 0)]).ravel()


def test_tensors_match_reference_across_image_shapes(spark):
    shapes = [(32, 32), (15, 15), (17, 40), (200, 61), (1, 1), (1, 90), (90, 2)]
    header = "P6 # note\n#more\n{w}\t{h} 255 "
    files = {
        f"{i}.ppm": encode_ppm(make_random_image(*shape), header) + b"tail"
        for i, shape in enumerate(shapes)
    }
    rows_by_id = by(
        jobs.sign_image_tensors(spark, make_sign_source(spark, files)), "file_id"
    )
    for i, shape in enumerate(shapes):
        assert (rows_by_id[i].readable, rows_by_id[i].height, rows_by_id[i].width) == (
            True,
            *shape,
        )
        assert rows_by_id[i].pixels == pytest.approx(
            resized(make_random_image(*shape)), abs=0.51 / 255
        )


def test_unreadable_images_return_nulls(spark):
    # Synthetic files, deliberately malformed.
    malformed = [
        b"",
        b"P6",
        encode_ppm(make_random_image(4, 4))[:-1],
        b"P5\n1 1\n255\nabc",
        b"P6\n0 4\n255\n",
        b"P6\n1 1\n65535\nabcdef",
    ]
    files = {
        **{f"{i}.ppm": content for i, content in enumerate(malformed)},
        "other.PPM": encode_ppm(make_random_image(2, 2)),
    }
    rows = collect_tuples(
        jobs.sign_image_tensors(spark, make_sign_source(spark, files))
    )
    assert sorted(rows) == [(i, False, None, None, None) for i in range(len(malformed))]


def test_affine_transform_rotates_and_translates_without_flipping():
    tensor = make_random_image(32, 32).astype(np.float32) / 255
    assert pictures.affine_transform(tensor, 0, 0, 0, 1) == pytest.approx(tensor)
    assert pictures.affine_transform(tensor, 0.25, 0, 0, 1) == pytest.approx(
        np.rot90(tensor), abs=1e-6
    )
    assert pictures.affine_transform(tensor, 0, 2 / 32, 1 / 32, 1)[
        1:, 2:
    ] == pytest.approx(tensor[:-1, :-2])


def test_augmentation_is_seeded_bounded_and_limited_to_training_images(spark):
    files = {
        f"train/00003/{i}.ppm": encode_ppm(make_random_image(20, 20)) for i in range(40)
    }
    excluded_files = {
        "test/b/0.ppm": encode_ppm(make_random_image(9, 9)),
        "train/x/0.ppm": encode_ppm(make_random_image(9, 9)),
        "train/1/0.ppm": b"",
    }
    tables = make_sign_source(spark, files | excluded_files)
    rows_by_id = by(jobs.sign_image_augmentation(spark, tables), "file_id")
    assert set(rows_by_id) == set(range(40))
    assert len({row.rotation for row in rows_by_id.values()}) == 40
    for row in rows_by_id.values():
        assert (
            max(abs(row.rotation), abs(row.shift_x), abs(row.shift_y)) <= 0.06
            and abs(row.zoom - 1) <= 0.08
        )
        expected = pictures.affine_transform(
            pictures.to_tensor(make_random_image(20, 20)),
            row.rotation,
            row.shift_x,
            row.shift_y,
            row.zoom,
        )
        assert np.allclose(row.pixels, expected.ravel())
    repartitioned_tables = {"sign_files": tables["sign_files"].repartition(3)}
    assert (
        by(jobs.sign_image_augmentation(spark, repartitioned_tables), "file_id")
        == rows_by_id
    )
    assert (
        by(jobs.sign_image_augmentation(spark, tables, seed=43), "file_id")[0]
        != rows_by_id[0]
    )


def test_index_uses_first_label_row_and_quarantines_invalid_or_missing_labels(
    spark, tmp_path
):
    files = {
        "train/00007/a.ppm": b"",
        "test/one/a.ppm": b"",
        "test/one/b.ppm": b"",
        "test/one/unlisted.ppm": b"",
        "test/two/a.ppm": b"",
        "train/43/a.ppm": b"",
        "train/99999999999999999999/a.ppm": b"",
        "train/1/deeper/a.ppm": b"",
        "test/one/labels.csv": b"ClassId;Filename\r\n042;a.ppm\r\n3;a.ppm\r\n-1;b.ppm\r\n5;b.ppm\r\n6;gone.ppm\r\n",
        "test/two/labels.csv": b"Filename;Class\na.ppm;1\n",
    }
    index_df = jobs.sign_dataset_index(
        spark, make_sign_source(spark, files), str(tmp_path)
    )
    assert sorted(collect_tuples(index_df)) == [
        (0, "train/00007/a.ppm", "train", 7),
        (1, "test/one/a.ppm", "test", 42),
    ]
    quarantine = parquet.read_table(
        get_published_path(tmp_path) / "quarantine"
    ).sort_by("file_id")
    assert [reason.split("_")[0] for reason in quarantine["reason"].to_pylist()] == [
        "invalid",
        "missing",
        "missing",
        "invalid",
        "invalid",
    ]
    malformed_files_df = spark.read.csv(
        str(get_published_path(tmp_path) / "broken_label_files.csv"), header=True
    )
    assert collect_tuples(malformed_files_df) == [
        ("test/two/labels.csv", "false", "true")
    ]


def test_saved_model_classifies_held_out_images(spark, medium, tmp_path):
    (result,) = jobs.sign_model_training(spark, medium, str(tmp_path)).collect()
    assert result.n_validation == -(-15 * (result.n_train + result.n_validation) // 100)
    assert result.accuracy == pytest.approx(1 - result.n_incorrect / result.n_test)
    assert result.accuracy > 0.9
    assert {
        "model",
        "metrics.json",
        "classification_report.csv",
        "confusion_matrix.csv",
    } <= list_output_names(tmp_path)

    predictions = jobs.sign_batch_scoring(spark, medium, str(tmp_path)).toPandas()
    test_split = (
        run_specification(medium, "sign_dataset_index")
        .to_pandas()
        .query("subset == 'test'")
        .merge(predictions, on="file_id")
    )
    assert (
        len(test_split),
        (test_split.class_id_x != test_split.class_id_y).sum(),
    ) == (result.n_test, result.n_incorrect)
    class_names = (
        run_specification(medium, "sign_class_names")
        .to_pandas()
        .set_index("class_id")
        .class_name
    )
    assert list(predictions.class_name) == list(class_names[predictions.class_id])
    assert predictions.confidence.between(0, 1, inclusive="right").all()


def test_scoring_raises_when_model_is_missing(spark, small, tmp_path):
    with pytest.raises(MissingPathError, match="Saved traffic sign model not found"):
        jobs.sign_batch_scoring(spark, small, str(tmp_path))


def test_corrupt_class_names_raise_data_error(spark):
    # Synthetic files: truncated JSON, and valid JSON that is not an object.
    for content in (b'{"0": "Sto', b"[1, 2]"):
        with pytest.raises(DataError, match="class_names.json"):
            dataset.read_class_names(
                make_sign_source(spark, {"class_names.json": content})["sign_files"]
            )


def test_augmented_training_saves_best_epoch_for_scoring_and_evaluation(
    spark, medium, tmp_path
):
    model_dir = str(tmp_path / "model")
    scores_dir = tmp_path / "scores"
    history = (
        jobs.sign_augmented_training(spark, medium, model_dir, epochs=6)
        .toPandas()
        .sort_values("epoch")
    )
    assert (
        list(history.epoch) == [1, 2, 3, 4, 5, 6]
        and history.val_loss.is_monotonic_decreasing
    )
    assert list(history.index[history.best]) == [history.val_accuracy.idxmax()]
    (test_accuracy,) = history.test_accuracy.dropna()
    assert test_accuracy > 0.7
    unlabelled_df = spark.read.csv(
        str(get_published_path(model_dir) / "pictures_without_class.csv"), header=True
    )
    assert "invalid_class" in {row.reason for row in unlabelled_df.collect()}

    scores = (
        jobs.sign_class_probabilities(spark, medium, str(scores_dir), model_dir)
        .toPandas()
        .sort_values("item_id")
    )
    predictions = (
        jobs.sign_batch_scoring(spark, medium, model_dir)
        .toPandas()
        .sort_values("file_id")
    )
    probabilities = np.stack(scores.class_scores)
    assert probabilities.shape == (len(predictions), 43) and probabilities.sum(
        axis=1
    ) == pytest.approx(1)
    assert list(probabilities.argmax(axis=1)) == list(predictions.class_id)
    assert probabilities.max(axis=1) == pytest.approx(predictions.confidence.to_numpy())
    assert (probabilities.argmax(axis=1) == scores.actual)[
        scores.subset == "test"
    ].mean() == pytest.approx(test_accuracy)
    report = by(
        jobs.sign_classification_report(spark, str(get_published_path(scores_dir))),
        "label",
    )
    assert report["accuracy"].f1 >= test_accuracy


def test_tensors_are_decoded_in_small_batches_and_stay_aligned_with_file_ids(
    spark, largest_batch
):
    files = {
        f"{i}.ppm": encode_ppm(make_random_image(i, 9)) if i % 7 else b""
        for i in range(75)
    }
    rows_by_id = by(
        jobs.sign_image_tensors(spark, make_sign_source(spark, files)), "file_id"
    )
    assert [rows_by_id[i].height for i in range(75)] == [
        i if i % 7 else None for i in range(75)
    ]
    assert largest_batch() < 3_000_000


def test_augmentation_in_small_batches_applies_per_image_transform(
    spark, largest_batch
):
    heights = range(1, 2 * STACK_BATCH_SIZE + 6)
    files_df = make_sign_source(
        spark,
        {
            f"{height}.ppm": encode_ppm(make_random_image(height, 9))
            for height in heights
        },
    )["sign_files"].coalesce(1)
    params_df = files_df.withColumn("change", random_affine_params(files_df.file_id))
    augmented_rows = with_pixels(params_df, params_df.change).collect()
    assert len(augmented_rows) == len(heights) and largest_batch() < 3_000_000
    for row in augmented_rows:
        expected = pictures.affine_transform(
            pictures.to_tensor(make_random_image(heights[row.file_id], 9)), *row.change
        )
        assert np.array_equal(row.pixels, expected.ravel())


def test_batched_features_of_pre_resized_images_match_per_image_features(
    spark, monkeypatch
):
    originals = [
        make_random_image(17, 40),
        make_random_image(50, 50),
        make_random_image(32, 32),
    ]
    tables = make_sign_source(
        spark,
        {f"{i}.ppm": encode_ppm(image) for i, image in enumerate(originals)}
        | {"empty.ppm": b""},
    )
    resized_rows = (
        resize_to_tensor_size(tables["sign_files"]).orderBy("file_id").collect()
    )
    expected_features = [
        pictures.extract_features(pictures.to_tensor(image)) for image in originals
    ]
    monkeypatch.delattr(pictures, "resized")
    batch = np.array(
        [pictures.to_tensor(pictures.decode_ppm(row.content)) for row in resized_rows]
    )
    assert np.array_equal(pictures.extract_features(batch), expected_features)
