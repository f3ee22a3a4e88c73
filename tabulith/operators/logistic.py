"""Binary logistic regression using Newton's method, batched across sample weights and penalties.

Cross-validation and grid search fit dozens of models that differ only in sample weights and
regularization strength. Each pass over the data updates all of them, and they converge in a few passes.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    from_json,
    lit,
    posexplode,
    when,
    zip_with,
)

from tabulith.operators.batches import sum_over_partitions, to_matrix
from tabulith.operators.linear import LinearModel

_MAX_ITERATIONS = 60

# Newton's method converges quadratically, so no further iteration is needed after a step this small.
_STEP_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LogisticTask:
    """Configuration for one model: an optional filter ``rows`` and the inverse regularization strength ``c``.

    ``balanced`` reweights the classes so that each has half of the selected rows' total weight.
    """

    rows: Column | None = None
    c: float = 1.0
    balanced: bool = False


def probability(model: LinearModel | None) -> Column:
    """Return the predicted probability of class 1, or null if ``model`` is None."""
    return (
        lit(None).cast("double") if model is None else 1 / (1 + exp(-model.predict()))
    )


def score_with_models(
    df: DataFrame, features: Sequence[str], models: Sequence[LinearModel | None]
) -> DataFrame:
    """Return one row per input row and model, adding ``model_no`` and the ``probability`` of class 1."""
    terms_json = json.dumps(
        [list(model.terms.values()) if model else None for model in models]
    )
    products = zip_with(
        "_terms",
        array(*features, lit(1)),
        lambda coefficient, value: coefficient * value,
    )
    margin = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return (
        df.select(
            "*",
            posexplode(from_json(lit(terms_json), "array<array<double>>")).alias(
                "model_no", "_terms"
            ),
        )
        .withColumn("probability", 1 / (1 + exp(-margin)))
        .drop("_terms")
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, tasks: Sequence[LogisticTask]
) -> list[LinearModel | None]:
    """Fit one model per task on rows with a 0/1 ``label`` and a ``weight``. A task missing a class gets None.

    Each model minimizes ``c`` times its weighted log loss plus half the squared L2 norm of its coefficients.
    The intercept is not regularized. ``df`` is scanned once per iteration, so checkpoint it first.
    """
    task_filters = [lit(True) if task.rows is None else task.rows for task in tasks]
    training_df = df.select(
        array(*features, lit(1)).cast("array<double>").alias("x"),
        col(label).cast("int").alias("y"),
        array(
            *[
                when(condition, col("weight")).otherwise(0.0)
                for condition in task_filters
            ]
        ).alias("weights"),
    )
    n_terms = len(features) + 1
    penalty = np.diag([1.0] * len(features) + [0.0])
    task_coefs, steps = np.zeros((2, len(tasks), n_terms))
    objectives = np.full(len(tasks), np.inf)

    for _ in range(_MAX_ITERATIONS):
        weight_sum, loss, gradient, hessian = _per_class_loss_terms(
            training_df, task_coefs
        )
        has_both_classes = (weight_sum > 0).all(axis=1)
        for i in np.flatnonzero(has_both_classes):
            task, coefs = tasks[i], task_coefs[i]
            class_weights = task.c * (
                weight_sum[i].sum() / (2 * weight_sum[i])
                if task.balanced
                else np.ones(2)
            )
            objective = class_weights @ loss[i] + coefs @ penalty @ coefs / 2
            if objective > objectives[i] * (1 + 1e-9):
                steps[i] /= 2
                coefs -= steps[i]
            else:
                penalized_hessian = np.tensordot(class_weights, hessian[i], 1) + penalty
                steps[i] = -np.linalg.solve(
                    penalized_hessian, class_weights @ gradient[i] + penalty @ coefs
                )
                coefs += steps[i]
                objectives[i] = objective
        if np.abs(steps).max() < _STEP_TOLERANCE:
            break

    return [
        (
            LinearModel(float(coefs[-1]), dict(zip(features, coefs.tolist())))
            if is_fitted
            else None
        )
        for coefs, is_fitted in zip(task_coefs, has_both_classes)
    ]


def _per_class_loss_terms(
    training_df: DataFrame, task_coefs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the total weight, log loss, gradient and Hessian at ``task_coefs``, per task and class."""
    n_tasks, n_terms = task_coefs.shape

    def aggregate_partition(batches):
        sums = np.zeros((n_tasks, 2, 2 + n_terms + n_terms * n_terms))
        for batch in batches:
            for label in (0, 1):
                class_mask = batch["y"].to_numpy() == label
                x = to_matrix(batch["x"])[class_mask]
                weights = to_matrix(batch["weights"])[class_mask].T
                margins = task_coefs @ x.T
                probs = np.exp(-np.logaddexp(0, -margins))
                sums[:, label] += np.column_stack(
                    [
                        weights.sum(axis=1),
                        (weights * (np.logaddexp(0, margins) - label * margins)).sum(
                            axis=1
                        ),
                        (weights * (probs - label)) @ x,
                        [
                            np.ravel((x.T * hessian_weights) @ x)
                            for hessian_weights in weights * probs * (1 - probs)
                        ],
                    ]
                )
        return sums

    sums = sum_over_partitions(
        training_df, aggregate_partition, (n_tasks, 2, 2 + n_terms + n_terms * n_terms)
    )
    gradient = sums[..., 2 : 2 + n_terms]
    hessian = sums[..., 2 + n_terms :]
    return (
        sums[..., 0],
        sums[..., 1],
        gradient,
        hessian.reshape(n_tasks, 2, n_terms, n_terms),
    )
