"""Cross-validated logistic regression that fits all folds in the same few passes over the data.

With a dozen features, Newton's method needs about six passes in total. MLlib would fit each fold separately, with up
to a hundred passes each.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    col,
    element_at,
    exp,
    from_json,
    lit,
    zip_with,
)

from laurelbeat.operators.vectors import ConvergenceError, as_matrix, sum_over_batches
from laurelbeat.session import register_module_by_value

register_module_by_value(__name__)

MAX_PASSES = 30

# Convergence tolerance on the largest weight update. The next Newton step would be roughly its square.
LAST_STEP = 1e-2

# A small L2 penalty keeps the intercept finite when the training set has only one class or is empty.
INTERCEPT_PENALTY = 0.1


def out_of_fold_probability(
    examples: DataFrame, num_features: int, num_folds: int, penalty: float
) -> Column:
    """Return an expression for each example's ``outcome`` probability, from a model trained only on the other folds.

    ``examples`` has ``num_features`` finite ``inputs``, a boolean ``outcome`` and a one-based ``fold``, and should be
    materialized. ``penalty`` is the L2 regularization strength, relative to the loss summed over examples.
    """
    examples = examples.select("inputs", "outcome", "fold")
    penalties = np.array([INTERCEPT_PENALTY, *[penalty] * num_features])
    weights = np.zeros((num_folds, num_features + 1))
    unconverged = np.ones(num_folds, bool)
    for _ in range(MAX_PASSES):
        sums = sum_over_batches(
            examples,
            partial(_gradient_and_hessian, weights),
            (num_folds, num_features + 1, num_features + 2),
        )
        gradients = sums[:, :, 0] - penalties * weights
        hessians = sums[:, :, 1:] + np.diag(penalties)
        steps = np.linalg.solve(hessians, gradients[:, :, None])[:, :, 0]
        weights = weights + steps * unconverged[:, None]
        unconverged &= np.abs(steps).max(axis=1) > LAST_STEP
        if not unconverged.any():
            break
    else:
        raise ConvergenceError(
            f"The logistic regression did not settle in {MAX_PASSES} passes."
        )

    fold_weights = element_at(
        from_json(lit(str(weights.tolist())), "array<array<double>>"), col("fold")
    )
    products = zip_with(
        array_prepend("inputs", 1.0), fold_weights, lambda value, weight: value * weight
    )
    return 1 / (1 + exp(-aggregate(products, lit(0.0), lambda acc, x: acc + x)))


def _gradient_and_hessian(weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return one batch's log-likelihood gradient (first column) and negative Hessian (other columns) per fold."""
    sums = np.zeros((*weights.shape, weights.shape[1] + 1))
    features = np.insert(as_matrix(batch["inputs"]), 0, 1, axis=1)
    labels = batch["outcome"].to_numpy(zero_copy_only=False)
    folds = batch["fold"].to_numpy()
    for index, fold_weights in enumerate(weights):
        is_training = folds != index + 1
        train_features = features[is_training]
        probabilities = (1 + np.tanh(train_features @ fold_weights / 2)) / 2
        sums[index, :, 0] = (labels[is_training] - probabilities) @ train_features
        sums[index, :, 1:] = (
            train_features.T * probabilities * (1 - probabilities)
        ) @ train_features
    return sums
