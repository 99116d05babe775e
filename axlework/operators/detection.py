"""Greedy non-maximum suppression and one-to-one box matching, exact for any number of boxes per image.

Both process an image's boxes in priority order. A small group is collected into one array and reduced in a single
expression. An oversized group is never collected into one task. Instead it is processed iteratively: each pass
finalizes the boxes or pairs that nothing of higher priority can still displace, until the remainder is small enough.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlework.execution import (
    materialize,
    find_oversized_groups,
    get_shuffle_partitions,
    ensure_parallelism,
)
from axlework.functions.boxes import iou_sql
from axlework.functions.decisions import precision_recall_f1
from axlework.functions.numbers import ratio_or_zero
from axlework.functions.planning import evaluate_once
from axlework.limits import BOXES_PER_GROUP
from axlework.operators.ranking import top_k_per_group, with_rank
from axlework.operators.tiles import with_center_tile, explode_candidate_tiles

COUNT_COLUMNS = ("n_truths", "n_detections", "tp", "fp", "fn")

_HAS_AREA = "box.w > 0 AND box.h > 0"
# Maximum number of boxes processed per tile in one pass over an oversized group.
_MAX_CANDIDATES_PER_TILE = 512


def non_max_suppression(
    candidates_df: DataFrame, keys: Sequence[str], max_iou: float
) -> DataFrame:
    """Keep each box unless its IoU with an already kept box exceeds ``max_iou``.

    ``candidates_df`` has the image ``keys``, ``idx``, ``box`` and ``score``; duplicate rows count once.
    Boxes are processed by descending score, then by ``idx``. ``det_rank`` is the zero-based rank of each kept box.
    """
    return _dispatch_by_group_size(
        candidates_df.select(*keys, "idx", "box", "score"),
        keys,
        lambda df: _suppress_small_groups(df, keys, max_iou),
        lambda df: _suppress_large_groups(df, keys, max_iou),
    )


def find_overlapping_pairs(
    detections_df: DataFrame,
    ground_truth_df: DataFrame,
    image_keys: Sequence[str],
    min_iou: float,
) -> DataFrame:
    """Join detections to ground-truth boxes with an IoU of at least ``min_iou``, adding ``box_idx`` and ``iou``.

    The tile is part of the join key, so only nearby boxes of similar size are compared.
    """
    truth_tiles_df = explode_candidate_tiles(ground_truth_df.where(_HAS_AREA), min_iou)
    return (
        with_center_tile(detections_df.where(_HAS_AREA))
        .join(
            truth_tiles_df.selectExpr(*image_keys, "box_idx", "box AS truth", "tile"),
            [*image_keys, "tile"],
        )
        .withColumn("iou", evaluate_once(F.expr(iou_sql("box", "truth"))))
        .where(F.col("iou") >= min_iou)
        .drop("tile", "box", "truth")
    )


def match(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Greedily select one-to-one matches from the output of ``find_overlapping_pairs``, by descending ``iou``.

    Ties are broken by the lower ``det_rank``, then the lower ``box_idx``.
    """
    pair = F.expr("struct(-iou AS priority, det_rank, box_idx, iou) AS pair")
    matches_df = _dispatch_by_group_size(
        materialize(pairs_df.select(*keys, pair)),
        keys,
        lambda df: _match_small_groups(df, keys),
        lambda df: _match_large_groups(df, keys),
    )
    return matches_df.select(*keys, "pair.det_rank", "pair.box_idx", "pair.iou")


def with_detection_counts(
    truth_counts_df: DataFrame,
    detections_df: DataFrame,
    matches_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Add detection, TP, FP and FN counts and the mean IoU to a DataFrame with one row of ``n_truths`` per key."""
    events_df = detections_df.selectExpr(*keys, "double(NULL) AS iou").union(
        matches_df.select(*keys, "iou")
    )
    counts_df = events_df.groupBy(*keys).agg(
        F.expr("count_if(iou IS NULL) AS n_detections"),
        F.expr("count(iou) AS tp"),
        F.expr("avg(iou) AS mean_iou"),
    )
    return (
        truth_counts_df.join(counts_df, list(keys), "left")
        .fillna(0, ["n_detections", "tp", "mean_iou"])
        .withColumns({"fp": F.expr("n_detections - tp"), "fn": F.expr("n_truths - tp")})
        .select(
            *(name for name in truth_counts_df.columns if name != "n_truths"),
            *COUNT_COLUMNS,
            "mean_iou",
        )
    )


def totals(per_image_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_detection_counts`` to one row. IoU is averaged over matches, not images."""
    totals_df = per_image_df.agg(
        F.expr("count(1) AS n_images"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNT_COLUMNS),
        F.expr("sum(mean_iou * tp) AS overlap"),
    )
    return totals_df.withColumns(
        {**precision_recall_f1(), "mean_iou": ratio_or_zero("overlap", "tp")}
    ).drop("overlap")


def _find_oversized_box_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    return find_oversized_groups(df, keys, BOXES_PER_GROUP.get(df.sparkSession))


def _dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small_group_fn: Callable[[DataFrame], DataFrame],
    large_group_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``small_group_fn`` to the groups that fit in one task and ``large_group_fn`` to the rest."""
    oversized_df = _find_oversized_box_groups(df, keys)
    if oversized_df is None:
        return small_group_fn(df)
    return small_group_fn(df.join(oversized_df, list(keys), "left_anti")).unionByName(
        large_group_fn(df.join(oversized_df, list(keys), "left_semi"))
    )


def _overlaps_any_sql(boxes_sql: str, max_iou: float) -> str:
    return (
        f"exists({boxes_sql}, other -> {iou_sql('other.box', 'next.box')} > {max_iou}D)"
    )


def _suppress_small_groups(
    candidates_df: DataFrame, keys: Sequence[str], max_iou: float
) -> DataFrame:
    nms_sql = f"""aggregate(queue, slice(queue, 1, 0),
        (kept, next) -> if({_overlaps_any_sql("kept", max_iou)}, kept, array_append(kept, next)))"""
    return (
        candidates_df.repartition(
            get_shuffle_partitions(candidates_df.sparkSession), *keys
        )
        .groupBy(*keys)
        .agg(
            F.expr(
                "sort_array(collect_set(struct(-score AS priority, idx, box, score))) AS queue"
            )
        )
        .selectExpr(*keys, f"posexplode({nms_sql}) AS (det_rank, kept)")
        .select(*keys, "det_rank", "kept.idx", "kept.box", "kept.score")
    )


def _suppress_large_groups(
    candidates_df: DataFrame, keys: Sequence[str], max_iou: float
) -> DataFrame:
    candidates_df = materialize(candidates_df.distinct())
    confirmed_dfs = [candidates_df.where(f"NOT ({_HAS_AREA})")]
    pending_df = candidates_df.where(_HAS_AREA)
    while _find_oversized_box_groups(pending_df, keys) is not None:
        confirmed_dfs.append(
            materialize(_find_confirmed_boxes(pending_df, keys, max_iou))
        )
        pending_df = materialize(
            _filter_remaining_boxes(confirmed_dfs[-1], pending_df, keys, max_iou)
        )
    confirmed_dfs.append(
        _suppress_small_groups(pending_df, keys, max_iou).drop("det_rank")
    )
    ranked_df = with_rank(
        reduce(DataFrame.unionByName, confirmed_dfs),
        keys,
        [F.desc("score"), F.col("idx")],
        "det_rank",
    )
    return ranked_df.withColumn("det_rank", F.col("det_rank") - 1)


def _find_confirmed_boxes(
    pending_df: DataFrame, keys: Sequence[str], max_iou: float
) -> DataFrame:
    """Return the boxes that are guaranteed to survive suppression, based on their center tile alone.

    Each tile receives every box that could suppress a box centered in it, and processes the top-scoring ones in
    order. It cannot confirm a box centered in another tile, or one that overlaps an unresolved box; those stay
    ``open``. An image's top-scoring pending box is always confirmed, so every pass makes progress.
    """
    max_per_tile = min(
        _MAX_CANDIDATES_PER_TILE, BOXES_PER_GROUP.get(pending_df.sparkSession)
    )
    box_tiles_df = explode_candidate_tiles(
        ensure_parallelism(pending_df, "idx"), max_iou
    )
    top_boxes_df = top_k_per_group(
        box_tiles_df, [*keys, "tile"], [F.desc("score"), F.col("idx")], max_per_tile
    )
    tile_nms_sql = f"""aggregate(queue, named_struct('kept', slice(queue, 1, 0), 'open', slice(queue, 1, 0)),
        (seen, next) -> CASE
            WHEN {_overlaps_any_sql("seen.kept", max_iou)} THEN seen
            WHEN next.at_home AND NOT {_overlaps_any_sql("seen.open", max_iou)}
                THEN named_struct('kept', array_append(seen.kept, next), 'open', seen.open)
            ELSE named_struct('kept', seen.kept, 'open', array_append(seen.open, next))
        END)"""
    return (
        with_center_tile(top_boxes_df, "home")
        .withColumn("at_home", F.expr("tile = home"))
        .repartition(get_shuffle_partitions(pending_df.sparkSession), *keys, "tile")
        .groupBy(*keys, "tile")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, idx, box, score, at_home))) AS queue"
            )
        )
        .selectExpr(*keys, f"inline({tile_nms_sql}.kept)")
        .select(*keys, "idx", "box", "score")
    )


def _filter_remaining_boxes(
    confirmed_df: DataFrame, pending_df: DataFrame, keys: Sequence[str], max_iou: float
) -> DataFrame:
    """Return the pending boxes that are neither confirmed nor suppressed by a confirmed box."""
    confirmed_tiles_df = explode_candidate_tiles(confirmed_df, max_iou).alias("winner")
    same_tile = " AND ".join(f"own.{name} = winner.{name}" for name in (*keys, "tile"))
    join_condition = f"{same_tile} AND (own.idx = winner.idx OR {iou_sql('own.box', 'winner.box')} > {max_iou}D)"
    pending_tiles_df = with_center_tile(ensure_parallelism(pending_df, "idx")).alias(
        "own"
    )
    return pending_tiles_df.join(
        confirmed_tiles_df, F.expr(join_condition), "left_anti"
    ).drop("tile")


def _match_small_groups(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    greedy_match_sql = """aggregate(queue, slice(queue, 1, 0), (taken, next) -> if(
        exists(taken, other -> other.det_rank = next.det_rank OR other.box_idx = next.box_idx),
        taken, array_append(taken, next)))"""
    sorted_pairs_df = pairs_df.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(pair)) AS queue")
    )
    return sorted_pairs_df.selectExpr(*keys, f"explode({greedy_match_sql}) AS pair")


def _match_large_groups(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Iteratively accept mutual best pairs, which gives the same result as sequential greedy matching."""
    key_sets = [[*keys, "det_rank"], [*keys, "box_idx"]]
    match_dfs = []
    pending_df = pairs_df.select("*", "pair.det_rank", "pair.box_idx")
    while _find_oversized_box_groups(pending_df, keys) is not None:
        best_per_detection, best_per_truth = (
            top_k_per_group(pending_df, key_set, [F.col("pair")], 1)
            for key_set in key_sets
        )
        mutual_best_df = materialize(
            best_per_detection.join(
                best_per_truth, [*keys, "det_rank", "box_idx"], "left_semi"
            )
        )
        match_dfs.append(mutual_best_df.select(*keys, "pair"))
        for key_set in key_sets:
            pending_df = pending_df.join(mutual_best_df, key_set, "left_anti")
        pending_df = materialize(pending_df)
    return reduce(DataFrame.union, [*match_dfs, _match_small_groups(pending_df, keys)])
