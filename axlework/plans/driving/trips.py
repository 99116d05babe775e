"""Progress and fitness of recorded trips, and the results of the controller searches that produced them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlework.execution import broadcast_if_small, run_concurrently
from axlework.operators import rays, trips
from axlework.operators.ordering import OrderedRows, estimate_max_group_size
from axlework.operators.ranking import top_k_per_group
from axlework.operators.trips import TRIP_KEYS
from axlework.plans.driving.routes import HALF_WIDTH_M
from axlework.sources.output import job_output
from axlework.sources.tables import Source, load

STEP_SECONDS = 0.1
# Distance covered in one step at top speed.
MAX_TRAVEL_M = 5.5

# Controller inputs: ray angles relative to the heading, the ray range, and the top speed used to normalize speed.
RAY_ANGLES = (-1.1, -0.6, -0.25, 0.0, 0.25, 0.6, 1.1)
RAY_RANGE_M = 120
MAX_SPEED = 55

# A trip is stuck after this many consecutive samples below the distance threshold.
STUCK_SAMPLES = 90
SLOW_THRESHOLD_M = 0.5

# Reward and penalty terms of the fitness score, applied on top of progress in metres.
SPEED_WEIGHT = 0.35
LAP_BONUS = 250
OFF_TRACK_PENALTY = 40


def _load_projected_samples(
    spark: SparkSession, source: Source, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    route_index = trips.build_route_index(load(spark, source, "route_points"))
    return trips.project_onto_route(
        load(spark, source, "trip_samples"),
        route_index,
        HALF_WIDTH_M,
        passthrough_columns,
    )


def _load_trip_progress(
    spark: SparkSession, source: Source, passthrough_columns: Sequence[str] = ()
) -> OrderedRows:
    samples = load(spark, source, "trip_samples")
    projected_samples, max_group_size = run_concurrently(
        spark,
        [
            lambda: _load_projected_samples(spark, source, passthrough_columns),
            lambda: estimate_max_group_size(samples, TRIP_KEYS, "step"),
        ],
    )
    return trips.compute_progress(projected_samples, max_group_size, MAX_TRAVEL_M)


def _compute_fitness(spark: SparkSession, source: Source) -> DataFrame:
    active_samples = (
        trips.with_streaks(
            _load_trip_progress(spark, source, ["speed"]),
            idle=F.col("progress") < SLOW_THRESHOLD_M,
        )
        .earlier(has_ended=(F.max, F.expr(f"NOT on_track OR idle >= {STUCK_SAMPLES}")))
        .rows.where("has_ended IS NOT TRUE")
    )
    summary = active_samples.groupBy(*TRIP_KEYS).agg(
        F.expr("count(1) AS steps"),
        F.expr("any(NOT on_track) AS left_road"),
        F.expr(f"max(idle) >= {STUCK_SAMPLES} AS stuck"),
        F.expr("coalesce(max_by(progress, if(on_track, step, NULL)), 0D) AS reached"),
        F.expr("max(route_length) AS route_length"),
        F.expr(
            f"coalesce(sum(if(on_track, {STEP_SECONDS}D * speed, NULL)), 0D) AS speed_integral"
        ),
    )
    reward_sql = f"progress + {SPEED_WEIGHT}D * speed_integral + {LAP_BONUS} * laps"
    return summary.selectExpr(
        *TRIP_KEYS,
        "steps",
        "CASE WHEN left_road THEN 'off_track' WHEN stuck THEN 'stuck' ELSE 'max_steps' END AS reason",
        "greatest(reached, 0D) AS progress",
        "reached / route_length AS laps",
        "speed_integral",
    ).withColumn(
        "fitness",
        F.expr(f"{reward_sql} - if(reason = 'off_track', {OFF_TRACK_PENALTY}, 0)"),
    )


def _compute_fitness_by_search(spark: SparkSession, source: Source) -> DataFrame:
    first_sample_aggs = [
        F.min_by(name, "step").alias(name) for name in ("search_id", "generation")
    ]
    return _compute_fitness(spark, source).join(
        load(spark, source, "trip_samples").groupBy(*TRIP_KEYS).agg(*first_sample_aggs),
        TRIP_KEYS,
    )


def trip_route_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project each sample onto its route, reporting its distance from the centre line and whether it is on the road.

    Returns one row per distinct sample that has coordinates and a known route. This map matching is the first step
    of all other trip jobs.
    """
    columns = [
        "trip_id",
        "step",
        "route_id",
        "nearest_idx",
        "arc_pos",
        "distance",
        "on_track",
    ]
    return _load_projected_samples(spark, source).select(*columns)


def trip_sensor_rays(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sensor readings for each sample with a position and heading: seven road-edge distances and the speed.

    ``distances`` are whole metres capped at 120, or 1 when off the road. ``observation`` is the controller's input:
    the distances normalized by the ray range, followed by the speed normalized by the top speed.
    """
    samples = load(spark, source, "trip_samples").select(
        *TRIP_KEYS, "step", "x", "y", "heading", "speed"
    )
    valid_samples = samples.dropna(subset=["x", "y", "heading"])
    points = load(spark, source, "route_points")
    readings = rays.with_edge_distances(
        valid_samples,
        points,
        ["trip_id", "step"],
        RAY_ANGLES,
        RAY_RANGE_M,
        HALF_WIDTH_M,
    )
    normalized_distances = [
        F.col("distances")[ray] / RAY_RANGE_M for ray in range(len(RAY_ANGLES))
    ]
    observation = F.array(*normalized_distances, F.col("speed") / MAX_SPEED)
    return readings.select(
        "trip_id", "step", "route_id", "distances", observation.alias("observation")
    )


def trip_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each trip's signed cumulative progress, in metres and laps, at every sample.

    Driving backwards reduces progress. Missing steps are skipped, and off-road samples are included.
    """
    return _load_trip_progress(spark, source).rows.select(
        "trip_id", "step", "route_id", "on_track", "delta", "progress", "laps"
    )


def trip_stuck_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find each trip's longest run of low total progress ('cumulative') and of low per-step progress ('delta').

    Returns two rows per trip, with the length and the first and last step of the earliest longest run. Fitness
    scoring uses the 'cumulative' mode to end a trip; only 'delta' detects a car that stops later in the trip.
    """
    modes = {"cumulative": "progress", "delta": "delta"}
    streaks = trips.with_streaks(
        _load_trip_progress(spark, source),
        **{
            f"{mode}_run": F.col(column) < SLOW_THRESHOLD_M
            for mode, column in modes.items()
        },
    )
    streaks_with_start = streaks.running(
        **{
            f"{mode}_start": (F.max, F.expr(f"if({mode}_run = 1, step, NULL)"))
            for mode in modes
        }
    )
    longest_runs_sql = ", ".join(
        f"""max(struct('{mode}' AS mode, {mode}_run AS longest_run, -row_no AS earliness,
                       {mode}_start AS first_step, if({mode}_run > 0, step, NULL) AS last_step))"""
        for mode in modes
    )
    return (
        streaks_with_start.rows.groupBy(*TRIP_KEYS)
        .agg(F.expr(f"array({longest_runs_sql}) AS runs"))
        .selectExpr(*TRIP_KEYS, "inline(runs)")
        .drop("earliness")
        .withColumn("stuck", F.col("longest_run") >= STUCK_SAMPLES)
    )


def trip_fitness(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score each trip up to where it left the road, got stuck or ran out of samples, and write the summaries.

    Fitness is the progress in metres, plus rewards for speed and laps, minus a penalty for leaving the road.
    ``reason`` records why the trip ended; later samples are ignored.
    """
    with job_output(spark, output) as out:
        return out.table("trips", _compute_fitness(spark, source))


def generation_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute per-generation fitness statistics and the running best for each controller search.

    A trip belongs to the generation of its first sample. Writes the history as CSV and each search's best trip
    as JSON lines.
    """
    generations = (
        _compute_fitness_by_search(spark, source)
        .groupBy("search_id", "generation")
        .agg(
            F.expr("count(1) AS n_trips"),
            F.expr("max(fitness) AS best_fitness"),
            F.expr("avg(fitness) AS average_fitness"),
            F.expr("min(fitness) AS worst_fitness"),
            F.expr("min(struct(-fitness, trip_id)).trip_id AS best_trip_id"),
            F.expr("max(progress) AS best_progress"),
            F.expr("max(laps) AS best_laps"),
        )
    )
    history = (
        OrderedRows.by_value(generations, ["search_id"], [F.col("generation")])
        .running(
            record=(F.min, F.expr("struct(-best_fitness, generation, best_fitness)"))
        )
        .rows.selectExpr(
            *generations.columns,
            "record.best_fitness AS best_so_far",
            "record.generation AS best_so_far_generation",
        )
    )
    best_generations = top_k_per_group(
        history, ["search_id"], [F.desc("best_fitness"), F.col("generation")], 1
    )
    with job_output(spark, output) as out:
        best_trips = best_generations.selectExpr(
            "search_id",
            "generation",
            "best_trip_id AS trip_id",
            "best_fitness AS fitness",
        )
        run_concurrently(
            spark,
            [
                lambda: out.csv("history", history),
                lambda: out.json_lines("best_trips", best_trips),
            ],
        )
    return history


def best_trip_trajectories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recorded positions of each search's highest-fitness trip, for plotting on its route.

    Ties are broken by the earliest generation, then the lowest trip id.
    """
    order_by = [F.desc("fitness"), F.col("generation"), F.col("trip_id")]
    best_trips = top_k_per_group(
        _compute_fitness_by_search(spark, source), ["search_id"], order_by, 1
    )
    trip_columns = ["search_id", "generation", *TRIP_KEYS, "fitness"]
    sample_columns = ["step", "x", "y", "heading", "speed"]
    valid_samples = (
        load(spark, source, "trip_samples")
        .select(*TRIP_KEYS, *sample_columns)
        .dropna(subset=["x", "y"])
    )
    return (
        valid_samples.join(
            broadcast_if_small(best_trips.select(*trip_columns)), TRIP_KEYS
        )
        .select(*trip_columns, *sample_columns)
        .distinct()
    )
