"""Streaming jobs that recompute results when late data arrives: detection totals and trip progress.

A late detector window may suppress an earlier detection, and a late sample changes the adjacent steps, so these
jobs need the full history of the affected image or trip. It is kept in a history table rather than the state
store, where a hot key would have to fit in a single task. Each micro-batch recomputes only the affected keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from axlework.execution import run_concurrently, materialize
from axlework.functions.decisions import precision_recall_f1
from axlework.operators import detection, trips
from axlework.operators.ordering import estimate_max_group_size
from axlework.plans.driving.routes import HALF_WIDTH_M
from axlework.plans.driving.trips import MAX_TRAVEL_M
from axlework.plans.pedestrians.evaluation import (
    IMAGE_KEYS,
    MIN_SCORE,
    DetectionEvaluation,
    detect,
)
from axlework.plans.pedestrians.scenes import get_evaluation_images
from axlework.sources.tables import Source, load
from axlework.streaming.runner import StreamJob
from axlework.streaming.table import BatchTable, merge_latest_by, filter_by_batch_keys

_COUNT_COLUMNS_DDL = ", ".join(f"{name} bigint" for name in detection.COUNT_COLUMNS)
_PER_IMAGE_SCHEMA = f"image_id bigint, {_COUNT_COLUMNS_DDL}, mean_iou double"
_TOTALS_SCHEMA = f"n_images bigint, {_COUNT_COLUMNS_DDL}, precision double, recall double, f1 double, mean_iou double"

_POSITIONS_SCHEMA = """trip_id bigint, route_id bigint, step int, arc_pos double, on_track boolean,
    arc_at_start double, route_length double, n_vertices bigint"""
_TRIPS_SCHEMA = """trip_id bigint, route_id bigint, n_samples bigint, n_off_track bigint,
    last_step int, progress double, laps double"""


def detection_totals_stream(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert per-image metrics as detector windows arrive, and publish the totals after each micro-batch."""
    job = StreamJob.at(spark, output)
    images_df, stream_df = run_concurrently(
        spark,
        [
            lambda: materialize(
                get_evaluation_images(load(spark, source, "scene_files"))
            ),
            lambda: job.arrivals(source, "box_candidates"),
        ],
    )
    history_table = BatchTable(
        spark, job.path("windows"), stream_df.schema, cluster_by="image_id"
    )
    per_image_table = BatchTable(
        spark,
        job.path("per_image"),
        StructType.fromDDL(_PER_IMAGE_SCHEMA),
        merge_latest_by(IMAGE_KEYS),
    )
    totals_table = BatchTable(
        spark,
        job.path("totals"),
        StructType.fromDDL(f"batch_id bigint, {_TOTALS_SCHEMA}"),
    )

    n_images, n_truths = images_df.selectExpr(
        "count(1)", "coalesce(sum(n_truths), 0)"
    ).first()

    def compute_totals() -> DataFrame:
        """Aggregate over all images; ground-truth boxes in images with no windows yet count as false negatives."""
        dataset_exprs = {
            "n_images": f"{n_images}L",
            "n_truths": f"{n_truths}L",
            "fn": f"{n_truths}L - tp",
        }
        partial_totals_df = detection.totals(per_image_table.read())
        counts_df = partial_totals_df.withColumns(
            {name: F.expr(sql) for name, sql in dataset_exprs.items()}
        )
        return counts_df.withColumns(precision_recall_f1())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.commit(batch_df, batch_id)
        windows_df, affected_images_df = filter_by_batch_keys(
            history_table.changes_of(batch_id),
            "image_id",
            history_table.read(),
            images_df,
        )
        per_image_table.commit(
            DetectionEvaluation.of(
                affected_images_df, materialize(detect(windows_df))
            ).per_image(),
            batch_id,
        )
        totals_table.commit(
            compute_totals().selectExpr(f"{batch_id}L AS batch_id", "*"), batch_id
        )

    job.for_each_batch(stream_df.where(F.col("score") > MIN_SCORE), process_batch)
    return compute_totals()


def trip_progress_stream(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert each trip's progress and laps. Each sample is projected onto its route only once, on ingestion."""
    job = StreamJob.at(spark, output)
    route_index, stream_df = run_concurrently(
        spark,
        [
            lambda: trips.build_route_index(load(spark, source, "route_points")),
            lambda: job.arrivals(source, "trip_samples"),
        ],
    )
    history_table = BatchTable(
        spark,
        job.path("positions"),
        StructType.fromDDL(_POSITIONS_SCHEMA),
        cluster_by="trip_id",
    )
    trips_table = BatchTable(
        spark,
        job.path("trips"),
        StructType.fromDDL(_TRIPS_SCHEMA),
        merge_latest_by(trips.TRIP_KEYS),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.commit(
            trips.project_onto_route(batch_df, route_index, HALF_WIDTH_M), batch_id
        )
        (positions_df,) = filter_by_batch_keys(
            history_table.changes_of(batch_id), "trip_id", history_table.read()
        )
        progress = trips.compute_progress(
            positions_df.distinct(),
            estimate_max_group_size(positions_df, trips.TRIP_KEYS, "step"),
            MAX_TRAVEL_M,
        )
        updates_df = progress.rows.groupBy(*trips.TRIP_KEYS).agg(
            F.expr("count(1) AS n_samples"),
            F.expr("count_if(NOT on_track) AS n_off_track"),
            F.expr("max(step) AS last_step"),
            F.expr("max_by(progress, step) AS progress"),
            F.expr("max_by(laps, step) AS laps"),
        )
        trips_table.commit(updates_df, batch_id)

    job.for_each_batch(stream_df, process_batch)
    return trips_table.read()
