"""Linear regression from a DataFrame's means and covariances, the sufficient statistics for squared error."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from factorloom.functions.numeric import total

# Relative singular value cutoff for the correlation matrix, below which inputs are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-11


class LinearModel(NamedTuple):
    """A linear model with one coefficient per input column and an intercept."""

    coefficients: dict[str, float]
    intercept: float

    def prediction(self) -> Column:
        return total(
            [
                lit(self.intercept),
                *(col(name) * coef for name, coef in self.coefficients.items()),
            ]
        )


class Moments(NamedTuple):
    """Means and population covariances of the inputs followed by the target; zeros for an empty DataFrame."""

    inputs: Sequence[str]
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, input_cols: Sequence[str], target_col: str) -> Moments:
        """Compute the moments in two aggregations. Expects rows without nulls.

        Centring before multiplying avoids losing precision when values have large offsets.
        """
        col_exprs = [f"double(`{name}`)" for name in (*input_cols, target_col)]
        means = df.selectExpr(
            *(
                f"coalesce(if(min({x}) = max({x}), min({x}), avg({x})), 0D)"
                for x in col_exprs
            )
        ).first()
        centred = [f"({x} - {mean!r}D)" for x, mean in zip(col_exprs, means)]
        rows, columns = np.triu_indices(len(col_exprs))
        covariance_df = df.selectExpr(
            *(
                f"coalesce(avg({centred[i]} * {centred[j]}), 0D)"
                for i, j in zip(rows, columns)
            )
        )
        covariance = np.zeros((len(col_exprs), len(col_exprs)))
        covariance[rows, columns] = covariance[columns, rows] = list(
            covariance_df.first()
        )
        return cls(input_cols, np.array(list(means)), covariance)

    def _model(self, coefs: np.ndarray, intercept: float) -> LinearModel:
        return LinearModel(dict(zip(self.inputs, coefs.tolist())), float(intercept))

    def least_squares(self) -> LinearModel:
        """Fit ordinary least squares. For collinear inputs, return the minimum-norm solution in standardized units."""
        std = np.sqrt(np.diag(self.covariance)[:-1])
        std[std == 0] = 1
        correlation = self.covariance[:-1, :-1] / std / std[:, None]
        coefs = (
            np.linalg.lstsq(
                correlation,
                self.covariance[:-1, -1] / std,
                rcond=_COLLINEARITY_TOLERANCE,
            )[0]
            / std
        )
        return self._model(coefs, self.mean[-1] - coefs @ self.mean[:-1])

    def descend(
        self, initial_model: LinearModel, learning_rate: float, num_steps: int
    ) -> Iterator[tuple[LinearModel, float]]:
        """Run exact full-batch gradient descent without rescanning the data.

        Yields the model and its mean squared error at the start and after each step.
        """
        coefs = np.array(
            [initial_model.coefficients[name] for name in self.inputs], float
        )
        intercept = initial_model.intercept
        for _ in range(num_steps + 1):
            error_coefs = np.append(coefs, -1.0)
            mean_error = error_coefs @ self.mean + intercept
            error_covariance = self.covariance @ error_coefs
            yield self._model(coefs, intercept), float(
                error_coefs @ error_covariance + mean_error**2
            )
            coefs = (
                coefs
                - 2 * learning_rate * (error_covariance + mean_error * self.mean)[:-1]
            )
            intercept -= 2 * learning_rate * mean_error
