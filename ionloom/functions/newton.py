"""Newton step computation for logistic regression, vectorised over many models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# L2 penalty that keeps the weights finite when a small run is perfectly separable.
RIDGE_PENALTY = 1.0
MAX_STEP_SIZE = 4.0


def newton_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate rows of `model`, `target`, `probability` and the features into one row of `sums` per model.

    `sums` is a flattened matrix: the gradient of the log-likelihood, followed by the rows of its negative Hessian.
    """
    sums_by_model: dict[int, np.ndarray] = defaultdict(float)
    for batch in batches:
        model_ids, target, probability, *features = (
            column.to_numpy() for column in batch.columns
        )
        design_matrix = np.column_stack(features)
        order = np.argsort(model_ids, kind="stable")
        unique_ids, starts = np.unique(model_ids[order], return_index=True)
        for model_id, rows in zip(unique_ids.tolist(), np.split(order, starts[1:])):
            x, p = design_matrix[rows], probability[rows]
            sums_by_model[model_id] += (
                np.column_stack([target[rows] - p, x * (p * (1 - p))[:, None]]).T @ x
            )
    if sums_by_model:
        yield pa.record_batch(
            {
                "model": list(sums_by_model),
                "sums": [sums.ravel() for sums in sums_by_model.values()],
            }
        )


def newton_steps(weights: pa.Array, sums: pa.Array) -> pa.Array:
    """Compute each model's L2-regularised Newton step from its weights (intercept first) and its `newton_sums`."""
    coefs = weights.flatten().to_numpy().reshape(len(weights), -1)
    n_models, n_coefs = coefs.shape
    matrices = sums.flatten().to_numpy().reshape(n_models, n_coefs + 1, n_coefs)
    penalty = np.r_[1e-9, np.full(n_coefs - 1, RIDGE_PENALTY)]
    steps = np.linalg.solve(
        matrices[:, 1:] + np.diag(penalty),
        (matrices[:, 0] - penalty * coefs)[..., None],
    )[..., 0]
    return pa.array(
        list(
            steps
            / np.maximum(np.abs(steps).max(axis=1, keepdims=True) / MAX_STEP_SIZE, 1.0)
        )
    )
