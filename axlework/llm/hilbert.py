"""Sort keys for vectors, based on shifted Hilbert curves over random projections."""

from dataclasses import dataclass

import numpy as np

KEY_BITS = 63


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (``bits`` bits per axis) using Skilling's method."""
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    # The interleaved bits are the Gray code of the Hilbert index, so decode them.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


@dataclass(frozen=True)
class Curve:
    """A Hilbert ordering defined by a low-dimensional orthogonal projection, scaled to the data and randomly shifted."""

    directions: np.ndarray
    origin: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, dimensions: int, rng: np.random.Generator
    ) -> "Curve":
        directions, _ = np.linalg.qr(
            rng.normal(size=(sample.shape[1], min(dimensions, KEY_BITS)))
        )
        p10, median, p90 = np.quantile(sample @ directions, [0.1, 0.5, 0.9], axis=0)
        scale = np.mean(p90 - p10) or 1.0
        return cls(
            directions / scale, median / scale + rng.uniform(-0.2, 0.2, len(median))
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        bits = min(KEY_BITS // len(self.origin), 30)
        unit_cube_coords = (1 + np.tanh(vectors @ self.directions - self.origin)) / 2
        return hilbert_keys(np.minimum(unit_cube_coords * 2**bits, 2**bits - 1), bits)
