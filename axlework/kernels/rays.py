"""Ray-capsule intersection between size-limited groups of ray origins and line segments."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from axlework.kernels.batches import to_list_array

STEPS_PER_WORD = 60

_PAIR_BATCH_SIZE = 1 << 15


def attach_coverage(
    samples: pa.Table,
    segments: pa.Table,
    angles: Sequence[float],
    num_words: int,
    radius: float,
) -> pa.Table:
    """Append ``covered``: ``num_words`` bitmasks per ray, marking the integer steps within ``radius`` of a segment."""
    origins = samples["x"].to_numpy() + 1j * samples["y"].to_numpy()
    rotations = np.exp(
        -1j * (samples["heading"].to_numpy()[:, None] + np.array(angles))
    )
    starts, ends = (
        segments[f"{prefix}_x"].to_numpy() + 1j * segments[f"{prefix}_y"].to_numpy()
        for prefix in ("from", "to")
    )
    max_distance = num_words * STEPS_PER_WORD + radius + np.abs(ends - starts)
    covered = np.zeros((len(origins), len(angles), num_words), np.int64)
    batch_size = max(_PAIR_BATCH_SIZE // max(len(starts), 1), 1)
    for offset in range(0, len(origins), batch_size):
        sample_idx, segment_idx = np.nonzero(
            np.abs(starts - origins[offset : offset + batch_size, None]) <= max_distance
        )
        sample_idx += offset
        # Transform to each ray's frame: the real axis runs along the ray and the imaginary part is the lateral offset.
        a, b = (
            (points[segment_idx] - origins[sample_idx])[:, None] * rotations[sample_idx]
            for points in (starts, ends)
        )
        near_axis = (np.minimum(a.imag, b.imag) <= radius) & (
            np.maximum(a.imag, b.imag) >= -radius
        )
        pair_idx, ray_idx = np.nonzero(
            near_axis & (np.maximum(a.real, b.real) >= -radius)
        )
        entry_dist, exit_dist = _intersect_capsules(
            a[pair_idx, ray_idx], b[pair_idx, ray_idx], radius
        )
        for word_idx in range(num_words):
            start_bit, end_bit = (
                np.clip(step - word_idx * STEPS_PER_WORD, 0, STEPS_PER_WORD).astype(
                    np.int64
                )
                for step in (np.ceil(entry_dist) - 1, np.floor(exit_dist))
            )
            np.bitwise_or.at(
                covered,
                (sample_idx[pair_idx], ray_idx, word_idx),
                ((1 << end_bit) - 1) >> start_bit << start_bit,
            )
    return samples.append_column(
        "covered", to_list_array(covered.reshape(len(origins), len(angles) * num_words))
    )


def _intersect_capsules(
    a: np.ndarray, b: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return where the real axis enters and exits each segment's capsule. The axis must intersect every capsule.

    A capsule is the convex region within ``radius`` of a segment, bounded by two end circles and two straight edges.
    """
    with np.errstate(invalid="ignore", divide="ignore"):
        intersections = [
            end.real + side * np.sqrt(radius**2 - end.imag**2)
            for end in (a, b)
            for side in (-1, 1)
        ]
        direction = b - a
        for side in (-1j, 1j):
            edge_start = a + side * radius * direction / np.abs(direction)
            t = -edge_start.imag / direction.imag
            intersections.append(
                np.where(
                    (t >= 0) & (t <= 1), edge_start.real + t * direction.real, np.nan
                )
            )
    return np.fmin.reduce(intersections), np.fmax.reduce(intersections)
