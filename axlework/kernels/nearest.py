"""Nearest-neighbour search between size-limited groups of points and vertices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Maximum number of distances computed per chunk, so that the matrices fit in the CPU cache.
_MAX_MATRIX_CELLS = 1 << 15


def _iter_point_chunks(
    points: pa.Table, num_candidates: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    x, y = (points[axis].to_numpy()[:, None] for axis in "xy")
    chunk_size = max(_MAX_MATRIX_CELLS // max(num_candidates, 1), 1)
    for start in range(0, len(x) if num_candidates else 0, chunk_size):
        yield start, x[start : start + chunk_size], y[start : start + chunk_size]


def _concat_or_empty(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def attach_nearest(points: pa.Table, vertices: pa.Table) -> pa.Table:
    """Join each point to its nearest vertex, breaking ties by lowest ``idx``."""
    vertices = vertices.sort_by("idx")
    vx = vertices["vertex_x"].to_numpy()
    vy = vertices["vertex_y"].to_numpy()
    nearest_idx = _concat_or_empty(
        [
            ((x - vx) ** 2 + (y - vy) ** 2).argmin(axis=1)
            for _, x, y in _iter_point_chunks(points, len(vx))
        ]
    )
    nearest = vertices.select(
        [name for name in vertices.column_names if name not in points.column_names]
    ).take(nearest_idx)
    matched = points.slice(0, len(nearest_idx))
    return pa.table(
        [*matched.columns, *nearest.columns],
        [*matched.column_names, *nearest.column_names],
    )


def attach_parts_in_reach(points: pa.Table, parts: pa.Table) -> pa.Table:
    """Return one row for each point and each ``part`` whose bounding box is within the point's ``reach``.

    ``reach`` is an upper bound on the squared distance to the nearest vertex. It is first tightened
    using each part's known vertex.
    """
    left, right, bottom, top, known_x, known_y = (
        parts[name].to_numpy()
        for name in ("left", "right", "bottom", "top", "known_x", "known_y")
    )
    upper_bound = points["reach"].to_numpy().copy()
    point_indices = []
    part_indices = []
    for start, x, y in _iter_point_chunks(points, len(left)):
        chunk = slice(start, start + len(x))
        upper_bound[chunk] = np.minimum(
            upper_bound[chunk], ((x - known_x) ** 2 + (y - known_y) ** 2).min(axis=1)
        )
        box_dist_sq = (x - np.clip(x, left, right)) ** 2 + (
            y - np.clip(y, bottom, top)
        ) ** 2
        point_idx, part_idx = np.nonzero(box_dist_sq <= upper_bound[chunk, None])
        point_indices.append(start + point_idx)
        part_indices.append(part_idx)
    updated = points.set_column(
        points.column_names.index("reach"), "reach", pa.array(upper_bound)
    )
    return updated.take(_concat_or_empty(point_indices)).append_column(
        "part", parts["part"].take(_concat_or_empty(part_indices))
    )
