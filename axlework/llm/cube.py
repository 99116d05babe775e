"""Flight and landing phases of Deville and Tillé's cube method for balanced sampling of one block of documents.

The balancing constraints are the number of sampled documents and their total size.
"""

from itertools import product

import numpy as np

# Inclusion probabilities within this tolerance of 0 or 1 are rounded to that value.
_ROUNDING_TOLERANCE = 1e-9


def fractional_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run a random walk in the null space of the constraints until at most two probabilities are fractional.

    Each iteration takes the largest feasible step forward or backward, chosen at random so that the expected
    inclusion probabilities are unchanged. ``sizes`` must be sorted in descending order, so that large documents
    are decided first, while smaller ones can still compensate for them.
    """
    probs = probs.copy()
    active_indices = fractional_indices(probs)
    while (
        direction := _null_space_direction(probs[active_indices], sizes[active_indices])
    ) is not None:
        active_probs = probs[active_indices]
        upper_ratios = direction / (1 - active_probs)
        lower_ratios = direction / active_probs
        forward_step = 1 / max(upper_ratios.max(), -lower_ratios.min())
        backward_step = 1 / max(lower_ratios.max(), -upper_ratios.min())
        active_probs += direction * (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        is_decided = np.abs(active_probs - 0.5) > 0.5 - _ROUNDING_TOLERANCE
        probs[active_indices] = np.where(is_decided, active_probs > 0.5, active_probs)
        active_indices = active_indices[~is_decided]
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities to minimize the error in total size, then in document count."""
    undecided_indices = fractional_indices(probs)

    def compute_rounding_error(rounding: tuple[float, ...]) -> tuple[float, float]:
        delta = np.array(rounding) - probs[undecided_indices]
        return abs(delta @ sizes[undecided_indices]), abs(delta.sum())

    rounded_probs = probs.copy()
    rounded_probs[undecided_indices] = min(
        product((0.0, 1.0), repeat=len(undecided_indices)), key=compute_rounding_error
    )
    return rounded_probs


def _null_space_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray | None:
    """Return a direction that raises the first free probability and preserves both totals, or None if none exists."""
    sizes_differ = len(sizes) > 1 and sizes[0] > sizes[-1]
    if len(sizes) <= 1 + sizes_differ:
        return None
    weights = probs * (1 - probs)
    weights /= weights.sum()
    centred_sizes = sizes - weights @ sizes
    slopes = (
        centred_sizes / (weights @ centred_sizes**2)
        if sizes_differ
        else np.zeros(len(sizes))
    )
    # Two constraints can fix at most two probabilities, so one of the first three is always free.
    pivot = np.argmax(weights[:3] * (1 + slopes[:3] * centred_sizes[:3]) < 1 - 1e-6)
    direction = -weights * (1 + slopes * centred_sizes[pivot])
    direction[pivot] += 1
    return direction
