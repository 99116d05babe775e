"""Tests for raw file readers, job outputs and the CLI."""

import gzip
import json
from types import SimpleNamespace

import pyarrow.parquet as parquet
import pytest

from axlework import cli, execution, jobs
from axlework.errors import DataError
from axlework.execution import create_local_df
from axlework.sources import files
from axlework.sources.output import get_current_run_path, job_output
from tests.support import (
    assert_same_rows,
    get_published_path,
    run_specification,
    collect_tuples,
    list_output_names,
)


def read_sorted_table(tables_dir, name):
    table = parquet.read_table(f"{tables_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0])


def records(table, *excluded_columns):
    return [
        tuple(row.values())
        for row in table.drop_columns(list(excluded_columns)).to_pylist()
    ]


def write_tree(root, contents):
    for path, content in contents:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {number}" if number % 9 else "" for number in range(1, 601)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert sorted(collect_tuples(files.read_lines(spark, str(tmp_path)))) == list(
            enumerate(lines, 1)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_listings_round_trip_through_csv(spark, small, tmp_path):
    listings = (
        read_sorted_table(small, "car_listings")
        .to_pandas()
        .drop(columns="listing_id")
        .replace({"": None})
    )
    listings.loc[0, "name"] = 'Alpha "One", with a comma'
    listings[listings.columns[::-1]].to_csv(tmp_path / "cars.csv", index=False)
    actual = (
        files.read_listings(spark, str(tmp_path / "cars.csv"))
        .orderBy("listing_id")
        .toPandas()
    )
    assert list(actual.listing_id) == list(range(1, len(listings) + 1))
    assert actual.drop(columns="listing_id").equals(listings)


def test_reviews_are_read_from_gzipped_json_lines(spark, tmp_path):
    # Synthetic reviews.
    reviews = [
        {"reviewText": "Good", "summary": "Fine", "overall": 5, "helpful": [0, 1]},
        {"reviewText": "Bad", "overall": "?"},
    ]
    (tmp_path / "reviews.json.gz").write_bytes(
        gzip.compress("\n".join(map(json.dumps, reviews)).encode())
    )
    reviews_df = files.read_reviews(spark, str(tmp_path / "reviews.json.gz"))
    assert sorted(collect_tuples(reviews_df)) == [
        (1, None, "Fine", "Good", 5),
        (2, None, None, "Bad", None),
    ]
    (tmp_path / "unrated.json").write_text('{"reviewText": "Good"}\n')
    with pytest.raises(DataError, match="lacks required columns: overall"):
        files.read_reviews(spark, str(tmp_path / "unrated.json"))


def test_sign_directory_and_table_produce_same_index(spark, small, tmp_path):
    root = tmp_path / "sign pictures"
    write_tree(
        root,
        (
            (path, content or b" ")
            for path, content in records(
                read_sorted_table(small, "sign_files"), "file_id"
            )
        ),
    )
    index_df = jobs.sign_dataset_index(
        spark, {"sign_files": files.read_tree(spark, str(root))}
    )
    assert_same_rows(
        collect_tuples(index_df.drop("file_id")),
        records(run_specification(small, "sign_dataset_index"), "file_id"),
    )


def test_scene_directory_and_table_produce_same_boxes(spark, small, tmp_path):
    contents = records(read_sorted_table(small, "scene_files"), "file_id")
    write_tree(
        tmp_path,
        (
            (path, b"pixels" if content is None else content.encode("latin-1"))
            for path, content in contents
        ),
    )
    files_df = files.read_scene_tree(spark, str(tmp_path))
    assert_same_rows(
        collect_tuples(files_df.drop("file_id")),
        [(path, content) for path, content in contents if content != ""],
    )
    boxes_df = jobs.scene_ground_truth(spark, {"scene_files": files_df})
    assert_same_rows(
        collect_tuples(boxes_df.drop("image_id")),
        records(run_specification(small, "scene_ground_truth"), "image_id"),
    )


def test_csv_output_preserves_whitespace_quotes_and_arrays(spark, tmp_path):
    with job_output(spark, str(tmp_path)) as out:
        out.csv(
            "report",
            create_local_df(
                spark, [(' a, "b" ', [1, 2])], "name string, ids array<int>"
            ),
        )
    report_df = spark.read.csv(
        str(get_published_path(tmp_path) / "report.csv"), header=True, escape='"'
    )
    assert collect_tuples(report_df) == [(' a, "b" ', "[1,2]")]


def test_failed_run_leaves_previous_run_published(spark, tmp_path):
    with job_output(spark, str(tmp_path)) as successful_run:
        successful_run.json("report", {"ok": True})
    with pytest.raises(DataError), job_output(spark, str(tmp_path)) as failed_run:
        failed_run.json("report", {"ok": False})
        raise DataError("stop")
    assert (
        get_current_run_path(spark, str(tmp_path))
        == f"{tmp_path}/{successful_run.run_id}"
    )


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(checkpoint_dir):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        execution.get_scratch_dir(make_cluster_session("hdfs://namenode/shared"))
        == "hdfs://namenode/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_scratch_dir(make_cluster_session(None))


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(DataError, match="more than 3 things"):
        execution.collect_bounded(spark.range(4), 3, "things")


def test_cli_runs_jobs_on_raw_files(spark, small, tmp_path, capsys):
    (tmp_path / "cars.data").write_text(
        "\n".join(read_sorted_table(small, "fuel_lines")["raw_line"].to_pylist())
    )
    input_arg = f"fuel_lines={tmp_path / 'cars.data'}"
    assert (
        cli.main(
            ["fuel_eda_report", "--input", input_arg, "--output", str(tmp_path / "eda")]
        )
        == 0
    )
    assert list_output_names(tmp_path / "eda") == {"summary.csv", "overview.json"}
    assert "corr_with_mpg" in capsys.readouterr().out

    assert (
        cli.main(
            [
                "route_resampling",
                "--tables",
                small,
                "--points",
                "5",
                "--output",
                str(tmp_path / "routes"),
            ]
        )
        == 0
    )
    assert set(
        parquet.read_table(get_published_path(tmp_path / "routes") / "result")[
            "point_no"
        ].to_pylist()
    ) == set(range(5))
