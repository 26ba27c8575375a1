"""Baseline models: logistic regression and ordinary least squares."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import sigmoid
from holdfast.functions.sql import literal, quoted
from holdfast.models.rows import TrainingRows
from holdfast.operators.arrays import Matrices

MAX_ITERATIONS = 3000

# Relative tolerance: Newton's method stops once a step would reduce the objective by less than this fraction.
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """Linear model: intercept + sum(coefficient * (value - mean) / scale). With `log_odds`, the result is a logit."""

    coefficients: Mapping[str, float]
    intercept: float
    means: Mapping[str, float]
    scales: Mapping[str, float]
    log_odds: bool

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the model's feature columns."""
        return tuple(self.coefficients)

    def prediction(self) -> Column:
        """Return an expression that computes the predicted probability or value from the feature columns."""
        slopes = {
            name: coefficient / self.scales[name]
            for name, coefficient in self.coefficients.items()
        }
        raw_intercept = self.intercept - math.fsum(
            slope * self.means[name] for name, slope in slopes.items()
        )
        linear_expr = literal(raw_intercept) + "".join(
            f" + {literal(slope)} * {quoted(name)}" for name, slope in slopes.items()
        )
        return F.expr(sigmoid(linear_expr) if self.log_odds else linear_expr)


def _log_loss(
    weights: tuple[float, float], solution: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return a batch's weighted log loss, gradient and Hessian as one flat array. `values[-1]` holds the labels."""
    labels = values[-1]
    inputs = np.vstack([values[:-1], np.ones(values.shape[1])])
    sample_weights = np.where(labels == 1, weights[1], weights[0])
    log_odds = solution @ inputs
    probability = np.exp(-np.logaddexp(0, -log_odds))
    loss = sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
    hessian = (inputs * (sample_weights * probability * (1 - probability))) @ inputs.T
    return np.concatenate(
        [[loss], inputs @ (sample_weights * (probability - labels)), hessian.ravel()]
    )


class _NewtonSolver:
    """Damped Newton solver. Call `advance` with `_log_loss` evaluated at `point` until `done` is true."""

    def __init__(self, size: int):
        self._penalised = np.append(np.ones(size - 1), 0)
        self._best = np.zeros(size)
        self._lowest = math.inf
        self.point, self.done = self._best, False

    def advance(self, loss_stats: np.ndarray) -> None:
        size = len(self.point)
        if (
            objective := loss_stats[0] + self._penalised @ self.point**2 / 2
        ) > self._lowest:
            self.point = (self._best + self.point) / 2
            return
        self._best, self._lowest = self.point, objective
        gradient = loss_stats[1 : size + 1] + self._penalised * self.point
        hessian = loss_stats[size + 1 :].reshape(size, size) + np.diag(self._penalised)
        scale = np.sqrt(hessian.diagonal())
        step = (
            -np.linalg.solve(hessian / np.outer(scale, scale), gradient / scale) / scale
        )
        self.point, self.done = (
            self.point + step,
            -gradient @ step < _TOLERANCE * objective,
        )


def solve_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    group: str,
    weights: Mapping[int, tuple[float, float]],
) -> dict[int, list[float]]:
    """Fit a class-weighted logistic regression per group id. Return each group's coefficients, then its intercept.

    Each fit minimises the total weighted log loss plus half the sum of squared coefficients, on unscaled features.
    Indicator features are collinear and regularisation is weak, so MLlib's quasi-Newton solver needs hundreds of
    passes over the data. With so few features the full Hessian is cheap, and about ten passes fit all groups.
    """
    solvers = {group_id: _NewtonSolver(len(features) + 1) for group_id in weights}
    with Matrices(df, [*features, label], group) as matrices:
        for _ in range(MAX_ITERATIONS):
            loss_fns = {
                group_id: partial(_log_loss, weights[group_id], solver.point)
                for group_id, solver in solvers.items()
                if not solver.done
            }
            if not loss_fns:
                break
            for group_id, loss_stats in matrices.summed(loss_fns).items():
                solvers[group_id].advance(loss_stats)
    return {group_id: solver.point.tolist() for group_id, solver in solvers.items()}


def fit_logistic(training: TrainingRows) -> LinearModel:
    """Fit one class-balanced logistic regression on all rows using `solve_logistic`."""
    weights = {0: training.class_weights()}
    *coefficients, intercept = solve_logistic(
        training.rows, training.features, training.label, "0", weights
    )[0]
    means = dict.fromkeys(training.features, 0.0)
    scales = dict.fromkeys(training.features, 1.0)
    return LinearModel(
        dict(zip(training.features, coefficients)),
        intercept,
        means,
        scales,
        log_odds=True,
    )


def fit_least_squares(training: TrainingRows) -> LinearModel:
    """Fit minimum-norm least squares on standardised features, using their covariance matrix."""
    columns = [*training.features, training.label]
    means, has_variance = training.rows.selectExpr(
        f"array({', '.join(f'avg(double({name}))' for name in map(quoted, columns))})",
        f"array({', '.join(f'min({name}) < max({name})' for name in map(quoted, columns))})",
    ).first()

    def compute_scatter_matrix(values: np.ndarray) -> np.ndarray:
        centred = (values.T - means) * has_variance
        return centred.T @ centred

    covariance = (
        Matrices(training.rows, columns)
        .summed({0: compute_scatter_matrix})[0]
        .reshape(len(columns), -1)
        / training.count
    )
    scales = np.where(has_variance, np.sqrt(covariance.diagonal()), 1.0)[:-1]
    correlation = covariance[:-1, :-1] / np.outer(scales, scales)
    solution = np.linalg.pinv(correlation, 1e-11, hermitian=True) @ (
        covariance[:-1, -1] / scales
    )

    def to_feature_dict(values: Iterable[float]) -> dict[str, float]:
        return dict(zip(training.features, map(float, values)))

    coefficients = to_feature_dict(np.where(has_variance[:-1], solution, 0))
    return LinearModel(
        coefficients,
        means[-1],
        to_feature_dict(means),
        to_feature_dict(scales),
        log_odds=False,
    )
