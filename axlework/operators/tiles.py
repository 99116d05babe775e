"""A multi-level grid of square tiles, used as a spatial index to find candidate pairs of overlapping boxes.

Both functions add a ``tile`` struct to rows whose ``box`` has a positive area. Joining one side's centre tiles
to the other side's candidate tiles matches every sufficiently overlapping pair exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each level of tiles is this many times coarser than the one below.
LEVEL_RATIO = 8

_TILE_SIZE_SQL = f"pow({LEVEL_RATIO}, _level + 1)"
_LONGER_SIDE_SQL = "greatest(box.w, box.h)"
_AXES = {
    "_across": ("box.x + box.w / 2", "box.w"),
    "_down": ("box.y + box.h / 2", "box.h"),
}


def with_center_tile(boxes: DataFrame, output_column: str = "tile") -> DataFrame:
    """Add the tile containing each box's centre, at the finest level whose tiles are larger than the box."""
    tile_coords = {
        axis: F.expr(f"floor(({centre}) / {_TILE_SIZE_SQL})")
        for axis, (centre, _) in _AXES.items()
    }
    return _with_tile_struct(
        boxes.withColumn(
            "_level", F.expr(_tile_level_sql(_LONGER_SIDE_SQL))
        ).withColumns(tile_coords),
        output_column,
    )


def explode_candidate_tiles(boxes: DataFrame, min_iou: float) -> DataFrame:
    """Explode each box into all possible centre tiles of a box that overlaps it by at least ``min_iou``.

    Such a box differs in size by a factor of at most ``1 / min_iou``, and on each axis the two centres
    lie within ``(1 / min_iou - 1) / 2`` times the smaller size, so each box has only a few candidate tiles.
    """
    if not 0 < min_iou <= 1:
        raise ValueError("The overlap threshold must be above 0 and at most 1.")
    min_level = _tile_level_sql(f"floor({_LONGER_SIDE_SQL} * {min_iou}D)")
    max_level = _tile_level_sql(f"ceil({_LONGER_SIDE_SQL} / {min_iou}D)")
    candidates = boxes.withColumn(
        "_level", F.expr(f"explode(sequence({min_level}, {max_level}))")
    )
    for axis, (centre, size) in _AXES.items():
        search_radius = (
            f"(least({size}, {_TILE_SIZE_SQL}) * {(1 / min_iou - 1) / 2}D + 1)"
        )
        first_tile, last_tile = (
            f"floor(({centre} {sign} {search_radius}) / {_TILE_SIZE_SQL})"
            for sign in "-+"
        )
        candidates = candidates.withColumn(
            axis, F.expr(f"explode(sequence({first_tile}, {last_tile}))")
        )
    return _with_tile_struct(candidates, "tile")


def _tile_level_sql(side_length: str) -> str:
    return f"floor(log({LEVEL_RATIO}, greatest({side_length}, 1)))"


def _with_tile_struct(df: DataFrame, output_column: str) -> DataFrame:
    return df.withColumn(output_column, F.struct("_level", *_AXES)).drop(
        "_level", *_AXES
    )
