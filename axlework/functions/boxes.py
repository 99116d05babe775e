"""Bounding box geometry. A box is a struct of its top-left corner ``x``, ``y`` and size ``w``, ``h``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def iou_sql(a: str, b: str) -> str:
    """Return SQL for the intersection over union of two boxes, or 0 if either has no area. Usable in lambdas."""
    overlap_w = f"(least(bigint({a}.x) + {a}.w, bigint({b}.x) + {b}.w) - greatest({a}.x, {b}.x))"
    overlap_h = f"(least(bigint({a}.y) + {a}.h, bigint({b}.y) + {b}.h) - greatest({a}.y, {b}.y))"
    union = (
        f"(bigint({a}.w) * {a}.h - {overlap_w} * {overlap_h} + bigint({b}.w) * {b}.h)"
    )
    return f"if({overlap_w} > 0 AND {overlap_h} > 0, {overlap_w} * {overlap_h} / {union}, 0D)"


def corners_to_xywh(
    left: Column, top: Column, right: Column, bottom: Column
) -> list[Column]:
    return [
        left.alias("x"),
        top.alias("y"),
        (right - left).alias("w"),
        (bottom - top).alias("h"),
    ]


def shrink_box(box: str, factor: str | float) -> Column:
    """Scale a box about its centre by a constant or column. Factors outside (0, 1) leave it unchanged."""
    ratio = f"if({factor} > 0 AND {factor} < 1, double({factor}), 1D)"
    w = f"rint({box}.w * {ratio})"
    h = f"rint({box}.h * {ratio})"
    return F.expr(
        f"""struct(int({box}.x + ({box}.w - {w}) / 2) AS x, int({box}.y + ({box}.h - {h}) / 2) AS y,
                   int({w}) AS w, int({h}) AS h)"""
    )
