"""Tests for streaming restarts, crash recovery and batch table compaction."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as parquet
import pytest
from pyspark.sql.types import StructType

from axlework import jobs
from axlework.execution import create_local_df, materialize
from axlework.operators.dedup import merge_deduplicated
from axlework.sources.tables import SCHEMAS
from axlework.streaming.runner import StreamJob
from axlework.streaming.table import BatchTable, keep_all, merge_latest_by
from tests.support import assert_same_rows, collect_tuples

STREAMED_TABLES = {
    "run_ledger_upsert": "run_logs",
    "listing_incremental_load": "car_listings",
    "request_rejects_stream": "scoring_requests",
    "fleet_request_scoring_stream": "scoring_requests",
    "failure_stream_scoring": "machine_readings",
    "detection_totals_stream": "box_candidates",
    "trip_progress_stream": "trip_samples",
}


def _list_scanned_folders(table):
    return sorted(
        {path.split("/")[-2].rpartition("-")[0] for path in table.read().inputFiles()}
    )


def _delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def _assert_resumed_matches_uninterrupted_run(spark, small, tmp_path, name):
    streamed_table = STREAMED_TABLES[name]
    job = getattr(jobs, name)
    tables_dir = tmp_path / "tables"
    output_dir = tmp_path / "resumed"
    expected = collect_tuples(job(spark, small, str(tmp_path / "straight")))
    options = (
        {"model": str(tmp_path / "straight" / "model")} if "scoring" in name else {}
    )

    landing_dir = tables_dir / f"{streamed_table}.parquet"
    landing_dir.mkdir(parents=True)
    for static_table in SCHEMAS.keys() - {streamed_table}:
        (tables_dir / f"{static_table}.parquet").symlink_to(
            f"{small}/{static_table}.parquet"
        )
    rows = parquet.read_table(f"{small}/{streamed_table}.parquet")
    early_indices, late_indices = np.array_split(
        np.random.default_rng(1).permutation(rows.num_rows), 2
    )
    duplicate_indices = (
        early_indices[:0] if streamed_table == "car_listings" else early_indices[::4]
    )

    parquet.write_table(rows.take(early_indices), landing_dir / "early.parquet")
    assert sorted(
        map(
            repr,
            collect_tuples(job(spark, str(tables_dir), str(output_dir), **options)),
        )
    ) != sorted(map(repr, expected))
    _delete_last_commit(output_dir)
    parquet.write_table(
        rows.take(np.concatenate([late_indices, duplicate_indices])),
        landing_dir / "late.parquet",
    )
    assert_same_rows(
        collect_tuples(job(spark, str(tables_dir), str(output_dir), **options)),
        expected,
    )
    assert_same_rows(
        collect_tuples(job(spark, str(tables_dir), str(output_dir), **options)),
        expected,
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_crash_and_out_of_order_input(
    spark, small, tmp_path, side_by_side, name
):
    side_by_side(
        lambda name: _assert_resumed_matches_uninterrupted_run(
            spark, small, tmp_path / name, name
        )
    )


def test_single_file_is_processed_exactly_once_in_multiple_batches(
    spark, small, tmp_path
):
    input_row_count = parquet.read_metadata(f"{small}/car_listings.parquet").num_rows
    for _ in range(2):
        listings_df = jobs.listing_incremental_load(spark, small, str(tmp_path))
        assert listings_df.selectExpr("sum(copies)").first()[0] == input_row_count
    assert len(list((tmp_path / "features").glob("tier0-*"))) == 3


@pytest.mark.parametrize("key", [["key"], []])
def test_table_ignores_replayed_and_uncommitted_batches_and_compacts(
    spark, tmp_path, key
):
    schema = "key int, value int"
    merge = merge_latest_by(key) if key else keep_all
    table = BatchTable(
        spark, str(tmp_path), StructType.fromDDL(schema), merge, compact_every=2
    )
    assert table.read().isEmpty()
    create_local_df(spark, [(0, -1)], schema).write.parquet(
        str(tmp_path / "tier0-0000000000-abc")
    )
    history = []
    for batch_id in range(5):
        changes = [(batch_id, batch_id), (None, batch_id)]
        table.commit(create_local_df(spark, changes, schema), batch_id)
        table.commit(create_local_df(spark, [(99, 99)], schema), batch_id)
        history += changes
        assert_same_rows(collect_tuples(table.changes_of(batch_id)), changes)
        assert_same_rows(
            collect_tuples(table.read()),
            list(dict(history).items()) if key else history,
        )
    assert _list_scanned_folders(table) == ["tier0-0000000004", "tier2-0000000003"]


def test_long_history_is_compacted_by_tier_into_few_directories(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("id bigint"),
        compact_every=4,
        cluster_by="id",
    )
    for batch_id in range(55):
        table.commit(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(collect_tuples(table.read())) == [
        (batch_id,) for batch_id in range(55)
    ]
    assert [name[-2:] for name in _list_scanned_folders(table)] == [
        "52",
        "53",
        "54",
        "51",
        "15",
        "31",
        "47",
    ]
    assert len(list(tmp_path.glob("tier*"))) == 7 + 3


def test_commit_new_skips_existing_keys(spark, tmp_path):
    schema = "id bigint, batch int"
    table = BatchTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(schema),
        compact_every=2,
        cluster_by="id",
    )
    for batch_id, ids in enumerate([[1, 10**15], [], [2], [10**15, 3, 1]]):
        table.commit_new(
            create_local_df(spark, [(key, batch_id) for key in ids], schema), batch_id
        )
    assert sorted(collect_tuples(table.read())) == [(1, 0), (2, 2), (3, 3), (10**15, 0)]


def test_each_batch_deletes_its_scratch_tables(spark, small, tmp_path):
    job = StreamJob.at(spark, str(tmp_path))
    scratch_files = []
    job.for_each_batch(
        job.arrivals(small, "run_logs"),
        lambda batch_df, _: scratch_files.extend(materialize(batch_df).inputFiles()),
    )
    assert scratch_files and not any(
        Path(urlparse(uri).path).exists() for uri in scratch_files
    )


def test_compaction_preserves_counts_summed_across_batches(spark, tmp_path):
    schema = "colour string, id bigint, copies bigint"
    table = BatchTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(schema),
        lambda df: merge_deduplicated(df, ["colour"], "id"),
        2,
    )
    for batch_id in range(5):
        table.commit(
            create_local_df(spark, [(None, 10 - batch_id, 2)], schema), batch_id
        )
        assert collect_tuples(table.read()) == [
            (None, 10 - batch_id, 2 * (batch_id + 1))
        ]
