"""Least-squares, ridge, lasso and quadratic regression from sufficient statistics.

These models depend on the data only through a small Gram matrix. Spark computes it in two passes
regardless of row count, and any number of models can then be solved exactly from it. Constant and
collinear features are supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    when,
)

from tabulith.operators.batches import sum_over_partitions, to_matrix

# Eigenvalues below this fraction of the largest are treated as zero, i.e. as exact collinearity.
_RANK_TOLERANCE = 1e-11
_LASSO_SWEEPS = 20_000


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    @property
    def terms(self) -> dict[str, float]:
        """The coefficients by name, with the intercept under 'intercept'."""
        return {**self.coefficients, "intercept": self.intercept}

    def predict(self) -> Column:
        """Return a column expression for each row's prediction."""
        return sum(
            (col(name) * value for name, value in self.coefficients.items()),
            lit(self.intercept),
        )


def _fit_scaler(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count and each column's center and scale. Constant columns standardize to exactly 0."""
    variation_checks = [F.min(name) < F.max(name) for name in columns]
    centres = [
        when(varies, avg(name)).otherwise(F.min(name))
        for name, varies in zip(columns, variation_checks)
    ]
    scales = [
        when(varies, stddev_pop(name)).otherwise(1.0)
        for name, varies in zip(columns, variation_checks)
    ]
    row_count, centres, scales = df.agg(
        count("*"), array(*centres), array(*scales)
    ).first()
    return row_count, np.array(centres, dtype=float), np.array(scales, dtype=float)


def _to_double_array(columns: Sequence[str]) -> Column:
    return array(*[col(name).cast("double") for name in columns])


def _gram_matrix(
    df: DataFrame, columns: Sequence[str], design_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix over all rows of the design matrix that ``design_fn`` builds from ``columns``."""
    n_terms = design_fn(np.zeros((1, len(columns)))).shape[1]

    def partition_gram(batches):
        return sum(
            matrix.T @ matrix
            for matrix in (design_fn(to_matrix(batch[0])) for batch in batches)
        )

    return sum_over_partitions(
        df.select(_to_double_array(columns).alias("values")),
        partition_gram,
        (n_terms, n_terms),
    )


@dataclass(frozen=True)
class Regression:
    """Sufficient statistics for linear regression. In every array, the target comes after the features."""

    features: Sequence[str]
    rows: int
    centres: np.ndarray
    scales: np.ndarray
    gram: np.ndarray

    @classmethod
    def summarise(
        cls, df: DataFrame, features: Sequence[str], target: str
    ) -> "Regression | None":
        """Compute the statistics for ``df``, which must have no missing values. Return None if it is empty."""
        columns = [*features, target]
        row_count, centres, scales = _fit_scaler(df, columns)
        if row_count == 0:
            return None
        gram = _gram_matrix(df, columns, lambda values: (values - centres) / scales)
        return cls(features, row_count, centres, scales, gram)

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix (centered sums of cross-products), in the columns' original units."""
        return self.gram * np.outer(self.scales, self.scales)

    def squared_error(self, model: LinearModel) -> float:
        """Return the residual sum of squares of a model fitted from these statistics."""
        residual_weights = np.append(list(model.coefficients.values()), -1.0)
        return max(float(residual_weights @ self.scatter @ residual_weights), 0.0)

    def least_squares(self) -> LinearModel:
        """Fit ordinary least squares, choosing the minimum-norm coefficients if the solution is not unique."""
        eigvals, eigvecs = np.linalg.eigh(self.gram[:-1, :-1])
        is_nonzero = eigvals > _RANK_TOLERANCE * eigvals.max()
        scaled_coefs = eigvecs[:, is_nonzero] @ (
            eigvecs[:, is_nonzero].T @ self.gram[:-1, -1] / eigvals[is_nonzero]
        )
        coefs = scaled_coefs * self.scales[-1] / self.scales[:-1]
        null_basis, _ = np.linalg.qr(eigvecs[:, ~is_nonzero] / self.scales[:-1, None])
        return self._model(coefs - null_basis @ (null_basis.T @ coefs))

    def ridge(self, alpha: float) -> tuple[LinearModel, float]:
        """Fit ridge regression and return the model and its objective value.

        Minimizes the residual sum of squares plus ``alpha`` times the squared L2 norm of the coefficients.
        """
        scatter = self.scatter
        coefs = np.linalg.solve(
            scatter[:-1, :-1] + alpha * np.eye(len(self.features)), scatter[:-1, -1]
        )
        model = self._model(coefs)
        return model, self.squared_error(model) + alpha * float(coefs @ coefs)

    def lasso(self, alpha: float) -> tuple[LinearModel, float]:
        """Fit lasso regression and return the model and its objective value.

        Minimizes half the mean squared error plus ``alpha`` times the L1 norm of the coefficients,
        using coordinate descent on the covariance matrix.
        """
        covariance = self.scatter / self.rows
        coefs = np.zeros(len(self.features))
        nonconstant_idx = np.flatnonzero(np.diag(covariance)[:-1])
        for _ in range(_LASSO_SWEEPS):
            previous_coefs = coefs.copy()
            for j in nonconstant_idx:
                residual_cov = (
                    covariance[j, -1]
                    - covariance[j, :-1] @ coefs
                    + covariance[j, j] * coefs[j]
                )
                coefs[j] = (
                    max(residual_cov - alpha, 0.0) + min(residual_cov + alpha, 0.0)
                ) / covariance[j, j]
            if (
                np.abs((coefs - previous_coefs) * self.scales[:-1]).max()
                <= 1e-9 * self.scales[-1]
            ):
                break
        model = self._model(coefs)
        return model, self.squared_error(model) / (2 * self.rows) + alpha * float(
            np.abs(coefs).sum()
        )

    def _model(self, coefs: np.ndarray) -> LinearModel:
        intercept = self.centres[-1] - self.centres[:-1] @ coefs
        return LinearModel(float(intercept), dict(zip(self.features, coefs.tolist())))


@dataclass(frozen=True)
class QuadraticModel:
    """A quadratic form over an intercept term and the standardized features."""

    features: Sequence[str]
    centres: np.ndarray
    scales: np.ndarray
    form: np.ndarray

    def predict(self) -> Column:
        """Return a column expression for each row's prediction."""

        @arrow_udf("double")
        def quadratic(values: pa.Array) -> pa.Array:
            basis = _add_intercept((to_matrix(values) - self.centres) / self.scales)
            return pa.array(((basis @ self.form) * basis).sum(axis=1))

        return quadratic(_to_double_array(self.features))


def _add_intercept(values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(values)), values])


def fit_quadratic(
    df: DataFrame, features: Sequence[str], target: str
) -> QuadraticModel | None:
    """Fit least squares on an intercept, the features, their squares and interactions. Return None if empty.

    Features are standardized before polynomial expansion. This spans the same model space and avoids
    floating-point precision loss when squaring a column with a large offset, such as a year.
    """
    row_count, centres, scales = _fit_scaler(df, features)
    if row_count == 0:
        return None
    row_idx, col_idx = np.triu_indices(len(features) + 1)

    def build_design_matrix(values: np.ndarray) -> np.ndarray:
        basis = _add_intercept((values[:, :-1] - centres) / scales)
        return np.column_stack([basis[:, row_idx] * basis[:, col_idx], values[:, -1]])

    gram = _gram_matrix(df, [*features, target], build_design_matrix)
    form = np.zeros((len(features) + 1, len(features) + 1))
    form[row_idx, col_idx] = (
        np.linalg.pinv(gram[:-1, :-1], _RANK_TOLERANCE, hermitian=True) @ gram[:-1, -1]
    )
    return QuadraticModel(features, centres, scales, form)
