"""Ordinary least squares regression computed from a single aggregation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cardloom.operators.aggregates import total

# Correlation matrix eigenvalues below this relative cutoff are rounding noise from collinearity.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A linear model and its root mean squared error. A model fitted on no rows predicts null."""

    intercept: float | None
    coefficients: dict[str, float]
    rows: int
    rmse: float | None

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from the feature columns."""
        terms = (col(name) * weight for name, weight in self.coefficients.items())
        return total([lit(self.intercept).cast("double"), *terms])


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Regress ``target`` on ``features`` with an intercept. The columns must not contain nulls.

    Spark computes the covariances, and only that small matrix is solved on the driver. Its
    pseudo-inverse gives exact fitted values even for constant or collinear features, where MLlib
    would fall back to an approximate solver.
    """
    columns = [f"double({name})" for name in (*features, target)]
    covariances = (
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    summary = df.selectExpr(
        "count(*) AS rows",
        f"array({', '.join(f'avg({column})' for column in columns)}) AS means",
        f"array({', '.join(f'min({column}) < max({column})' for column in columns)}) AS varies",
        f"array({', '.join(covariances)}) AS covariances",
    ).first()
    if not summary.rows:
        return LinearModel(intercept=None, coefficients={}, rows=0, rmse=None)

    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = summary.covariances
    covariance = (covariance + np.triu(covariance, 1).T) * np.outer(
        summary.varies, summary.varies
    )
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    std_devs = np.sqrt(np.diag(cov_xx))
    std_devs[std_devs == 0] = 1
    inverse = np.linalg.pinv(
        cov_xx / np.outer(std_devs, std_devs), _COLLINEARITY_TOLERANCE, hermitian=True
    )
    weights = inverse @ (cov_xy / std_devs) / std_devs
    return LinearModel(
        intercept=float(summary.means[-1] - weights @ summary.means[:-1]),
        coefficients=dict(zip(features, weights.tolist())),
        rows=summary.rows,
        rmse=math.sqrt(max(covariance[-1, -1] - weights @ cov_xy, 0.0)),
    )
