"""Maximum-likelihood estimation, with the log-likelihood aggregated in Spark."""

import logging
import math
from collections.abc import Mapping
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# All in log-parameter space: the finite-difference step, the maximum step per iteration, and the
# step size below which the fit has converged.
_FINITE_DIFF_STEP = 1e-3
_MAX_STEP_SIZE = 1.5
_CONVERGENCE_TOLERANCE = 1e-2


def log_gamma(value: Column) -> Column:
    """Approximate log-gamma, which Spark lacks, to six decimals using Stirling's series."""
    z = value + 4
    log_gamma_z = (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + (1 - 1 / (30 * z * z)) / (12 * z)
    )
    return log_gamma_z - F.log(value * (value + 1) * (value + 2) * (value + 3))


def maximize_likelihood(
    df: DataFrame,
    log_likelihood: Column,
    initial_params: Mapping[str, float],
    max_iter: int = 40,
) -> dict[str, float]:
    """Find the positive parameters that maximize the sum of ``log_likelihood`` over ``df``.

    The expression references the parameters as columns, named as in ``initial_params``. Each Newton
    iteration scans ``df`` once to sum the log-likelihood at a few points around the current one.
    A weak log-normal prior around ``initial_params`` keeps the fit well defined on sparse data.
    """
    param_names = list(initial_params)
    initial_point = np.log(list(initial_params.values()))
    offsets = _finite_diff_offsets(len(param_names))

    def evaluate_objective(centre: np.ndarray) -> np.ndarray:
        points = centre + offsets
        log_prior = -0.05 * ((points - initial_point) ** 2).sum(axis=1)
        return (
            _sum_at_points(df, log_likelihood, param_names, np.exp(points)) + log_prior
        )

    best_point = initial_point
    best_value = -math.inf
    step = np.zeros(len(param_names))
    for _ in range(max_iter):
        values = evaluate_objective(best_point + step)
        if values[0] >= best_value:
            best_point = best_point + step
            best_value = values[0]
            step = _newton_step(offsets, values)
        else:
            step = step / 4
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            best_point = best_point + step
            break
    else:
        logger.warning(
            "the fit of %s has not converged in %d passes", param_names, max_iter
        )
    return dict(zip(param_names, np.exp(best_point).tolist(), strict=True))


def _finite_diff_offsets(num_dims: int) -> np.ndarray:
    """Build the stencil: the centre, then steps both ways along each axis and each pair of axes."""
    axes = list(np.eye(num_dims))
    directions = np.array(axes + [a + b for a, b in combinations(axes, 2)])
    return _FINITE_DIFF_STEP * np.vstack([np.zeros(num_dims), directions, -directions])


def _sum_at_points(
    df: DataFrame, term: Column, param_names: list[str], points: np.ndarray
) -> np.ndarray:
    """Sum ``term`` over ``df`` for each parameter vector in ``points``."""
    point_index = F.col("point")
    param_cols = {
        name: F.lit(points[:, i].copy())[point_index]
        for i, name in enumerate(param_names)
    }
    sums = dict(
        df.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(len(points) - 1))))
        .withColumns(param_cols)
        .groupBy(point_index)
        .agg(F.sum(term))
        .collect()
    )
    return np.array([sums.get(i, 0.0) for i in range(len(points))])


def _newton_step(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute a Newton step from a quadratic fit to ``values``, always in an ascent direction."""
    num_points, num_dims = offsets.shape
    quadratic_terms = (offsets[:, :, None] * offsets[:, None, :]).reshape(
        num_points, -1
    ) / 2
    coeffs, *_ = np.linalg.lstsq(
        np.hstack([offsets, quadratic_terms]), values - values[0], rcond=1e-10
    )
    gradient = coeffs[:num_dims]
    hessian = coeffs[num_dims:].reshape(num_dims, num_dims)
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    step = eigenvectors @ (
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-6)
    )
    return step / max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)
