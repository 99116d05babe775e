"""Epoch-based training of softmax regression, where each epoch may use different examples.

Each epoch is a single pass that aggregates the gradient across tasks. The gradient is preconditioned with the inverse
second-moment matrix of the features. This is a Newton step under a fixed curvature bound, so few epochs are needed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from axlework.kernels.batches import to_design_arrays
from axlework.ml.classifiers import WIDE_CHUNK_ROWS, SoftmaxModel
from axlework.operators.matrices import sum_over_chunks


class EpochMetrics(NamedTuple):
    """An epoch's training metrics, measured before the weight update, and validation metrics, measured after it."""

    epoch: int
    rate: float
    loss: float
    accuracy: float
    val_loss: float
    val_accuracy: float
    model: SoftmaxModel


@dataclass(frozen=True)
class PlateauSchedule:
    """A reduce-on-plateau learning rate schedule with early stopping.

    The rate halves every ``halve_after`` epochs without a lower validation loss; training stops after ``stop_after``.
    """

    max_epochs: int = 30
    rate: float = 8.0
    halve_after: int = 3
    stop_after: int = 5
    # Multiple of the mean feature variance added to each feature's variance, to limit step size when examples are few.
    damping: float = 3.0

    def run(
        self,
        get_examples: Callable[[int], DataFrame],
        validation: DataFrame,
        num_classes: int,
    ) -> Iterator[EpochMetrics]:
        """Train on ``get_examples(epoch)``. All rows must have dense ``features``, a ``label`` and a ``weight``."""
        preconditioner = self._step_scaling(get_examples(0))
        weights = np.zeros((num_classes, len(preconditioner)))
        rate = self.rate
        best_loss = np.inf
        stale_epochs = 0
        for epoch in range(1, self.max_epochs + 1):
            gradient, *train_metrics = _compute_gradient_and_metrics(
                get_examples(epoch), weights
            )
            weights = weights - rate * gradient @ preconditioner
            _, val_loss, val_accuracy = _compute_gradient_and_metrics(
                validation, weights
            )
            model = SoftmaxModel(
                np.arange(num_classes, dtype=np.int32),
                weights[:, :-1].copy(),
                weights[:, -1].copy(),
            )
            yield EpochMetrics(
                epoch, rate, *train_metrics, val_loss, val_accuracy, model
            )
            best_loss, stale_epochs = (
                (val_loss, 0) if val_loss < best_loss else (best_loss, stale_epochs + 1)
            )
            if stale_epochs == self.stop_after:
                return
            if stale_epochs and stale_epochs % self.halve_after == 0:
                rate /= 2

    def _step_scaling(self, examples: DataFrame) -> np.ndarray:
        def compute_gram_matrix(chunk: pa.Table) -> np.ndarray:
            design, _, sample_weight = to_design_arrays(chunk)
            return design.T @ (design * sample_weight[:, None])

        moments = sum_over_chunks(examples, compute_gram_matrix, WIDE_CHUNK_ROWS)
        moments = moments / moments[-1, -1]
        mean_variance = np.mean(moments.diagonal() - moments[-1] ** 2)
        non_intercept_mask = np.diag(np.arange(len(moments)) < len(moments) - 1)
        return np.linalg.inv(
            moments + self.damping * max(mean_variance, 1e-9) * non_intercept_mask
        )


def _compute_gradient_and_metrics(
    examples: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Compute the gradient of the weighted mean cross-entropy, that loss, and the unweighted accuracy in one pass."""

    def compute_partial_sums(chunk: pa.Table) -> np.ndarray:
        design, labels, sample_weight = to_design_arrays(chunk)
        logits = design @ weights.T
        label_index = (np.arange(len(labels)), labels)
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        errors = np.exp(log_probs)
        errors[label_index] -= 1
        totals = [
            -sample_weight @ log_probs[label_index],
            sample_weight.sum(),
            np.sum(logits.argmax(axis=1) == labels),
            len(labels),
        ]
        return np.vstack(
            [
                errors.T @ (design * sample_weight[:, None]),
                np.outer(totals, np.ones(design.shape[1])),
            ]
        )

    sums = sum_over_chunks(examples, compute_partial_sums, WIDE_CHUNK_ROWS)
    total_loss, total_weight, num_correct, num_examples = sums[
        len(weights) :, 0
    ].tolist()
    return (
        sums[: len(weights)] / total_weight,
        total_loss / total_weight,
        num_correct / num_examples,
    )
