"""Histogram of oriented gradients (HOG) features, after Dalal and Triggs, and a linear sliding-window detector."""

from collections.abc import Iterator
from itertools import count, product

import numpy as np

from axlework.kernels.pictures import resized

CELL_SIZE = 8
ORIENTATION_BINS = 9
FEATURES_PER_BLOCK = 4 * ORIENTATION_BINS
WINDOW_WIDTH, WINDOW_HEIGHT = 64, 128
# Detector weights are indexed by block column, block row and feature within the window.
WEIGHT_SHAPE = (
    WINDOW_WIDTH // CELL_SIZE - 1,
    WINDOW_HEIGHT // CELL_SIZE - 1,
    FEATURES_PER_BLOCK,
)

PYRAMID_STEP = 1.05

# Per-axis weights of a block's 16 pixels for each of its two cells: a Gaussian window times linear interpolation.
_BLOCK_PIXEL_OFFSETS = np.arange(2 * CELL_SIZE)
_CELL_WEIGHTS = np.exp(-((_BLOCK_PIXEL_OFFSETS - 8) ** 2) / 32) * np.maximum(
    0, 1 - np.abs(_BLOCK_PIXEL_OFFSETS - np.array([[3.5], [11.5]])) / CELL_SIZE
)


def compute_hog_descriptors(picture: np.ndarray) -> np.ndarray:
    """Return L2-Hys normalized HOG descriptors, indexed by block row and block column.

    Each descriptor is ordered by cell column, cell row and orientation bin.
    """
    num_rows, num_cols = (side // CELL_SIZE for side in picture.shape[:2])
    if min(num_rows, num_cols) < 2:
        return np.zeros((0, 0, FEATURES_PER_BLOCK), np.float32)
    votes = _compute_orientation_votes(picture)[
        : num_rows * CELL_SIZE, : num_cols * CELL_SIZE
    ]
    row_pooled = _pool_into_cells(votes).transpose(2, 1, 3, 0)
    histograms = (
        _pool_into_cells(row_pooled)
        .reshape(num_cols - 1, FEATURES_PER_BLOCK, num_rows - 1)
        .transpose(2, 0, 1)
    )
    clipped = np.minimum(
        histograms / (np.linalg.norm(histograms, axis=2, keepdims=True) + 3.6), 0.2
    )
    return clipped / (np.linalg.norm(clipped, axis=2, keepdims=True) + 0.001)


def scored_windows(
    picture: np.ndarray, weights: np.ndarray, bias: float, min_score: float
) -> Iterator[tuple]:
    """Yield ``x, y, w, h, score`` for each window scoring at least ``min_score``, ordered by scale, row and column.

    Scans an image pyramid until the window no longer fits. Each level is reflect-padded by one cell,
    so windows may extend past the image edges.
    """
    for scale in (PYRAMID_STEP**level for level in count()):
        height, width = (round(side / scale) for side in picture.shape[:2])
        if height < WINDOW_HEIGHT or width < WINDOW_WIDTH:
            return
        blocks = compute_hog_descriptors(
            _reflect_pad(resized(picture, height, width), CELL_SIZE)
        )
        num_rows, num_cols = (
            blocks.shape[0] - WEIGHT_SHAPE[1] + 1,
            blocks.shape[1] - WEIGHT_SHAPE[0] + 1,
        )
        responses = np.tensordot(weights, blocks, (2, 2))
        block_offsets = product(*map(range, WEIGHT_SHAPE[:2]))
        scores = bias + sum(
            responses[x, y, y : y + num_rows, x : x + num_cols]
            for x, y in block_offsets
        )
        for row, column in np.argwhere(scores >= min_score).tolist():
            box = (
                (column - 1) * CELL_SIZE,
                (row - 1) * CELL_SIZE,
                WINDOW_WIDTH,
                WINDOW_HEIGHT,
            )
            yield *(round(coord * scale) for coord in box), scores[row, column]


def _reflect_pad(picture: np.ndarray, margin: int) -> np.ndarray:
    return np.pad(picture, ((margin, margin), (margin, margin), (0, 0)), "reflect")


def _compute_orientation_votes(picture: np.ndarray) -> np.ndarray:
    """Split each pixel's gradient magnitude, from its strongest channel, between the two nearest orientation bins."""
    gamma_corrected = np.sqrt(_reflect_pad(picture, 1), dtype=np.float64)
    grad_x, grad_y = (
        gamma_corrected[1:-1, 2:] - gamma_corrected[1:-1, :-2],
        gamma_corrected[2:, 1:-1] - gamma_corrected[:-2, 1:-1],
    )
    max_channel = (grad_x**2 + grad_y**2).argmax(axis=2, keepdims=True)
    grad_x, grad_y = (
        np.take_along_axis(grad, max_channel, 2).astype(np.float32)
        for grad in (grad_x, grad_y)
    )
    bin_position = np.arctan2(grad_y, grad_x) * (ORIENTATION_BINS / np.pi) - 0.5
    magnitude = np.sqrt(grad_x**2 + grad_y**2)
    lower_bin = np.floor(bin_position)
    votes = np.zeros((*picture.shape[:2], ORIENTATION_BINS), np.float32)
    np.put_along_axis(
        votes,
        lower_bin.astype(int) % ORIENTATION_BINS,
        magnitude * (1 + lower_bin - bin_position),
        2,
    )
    np.put_along_axis(
        votes,
        (lower_bin.astype(int) + 1) % ORIENTATION_BINS,
        magnitude * (bin_position - lower_bin),
        2,
    )
    return votes


def _pool_into_cells(values: np.ndarray) -> np.ndarray:
    """Pool pixels along the first axis into overlapping blocks, replacing that axis with (block, cell) axes."""
    strips = values.reshape(len(values) // CELL_SIZE, CELL_SIZE, -1)
    weights = _CELL_WEIGHTS.astype(np.float32)
    return (
        weights[:, :CELL_SIZE] @ strips[:-1] + weights[:, CELL_SIZE:] @ strips[1:]
    ).reshape(-1, 2, *values.shape[1:])
