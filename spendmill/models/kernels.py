"""NumPy kernels that run inside Spark tasks on inputs of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Convergence tolerance: the gap between the objective and its minimum, relative to the objective.
_FIT_TOLERANCE = 1e-12


def make_array_udf(
    function: Callable, return_type: str = "array<double>"
) -> Callable[..., Column]:
    """Build a pandas UDF that calls ``function`` on each row's arrays to get an array or None."""

    def apply_to_batch(*columns: pd.Series) -> pd.Series:
        return pd.Series([function(*row) for row in zip(*columns)], dtype=object)

    return pandas_udf(apply_to_batch, return_type)


def resampled_ratios(
    seed: int, tops: np.ndarray, bottoms: np.ndarray, *, draws: int, ranks: list[float]
) -> np.ndarray:
    """Return quantiles of ``sum(tops) / sum(bottoms)`` from a paired bootstrap."""
    indices = np.random.default_rng(int(seed) % 2**64).integers(
        len(tops), size=(draws, len(tops))
    )
    ratios = tops[indices].sum(axis=1) / bottoms[indices].sum(axis=1)
    observed = tops / bottoms
    return np.quantile(ratios, ranks, method="inverted_cdf").clip(
        observed.min(), observed.max()
    )


def absorption_odds(
    statuses: np.ndarray,
    origins: np.ndarray,
    targets: np.ndarray,
    shares: np.ndarray,
    gains: np.ndarray,
) -> np.ndarray:
    """Return each status's probability of absorption in the outcome measured by ``gains``.

    States are eliminated in reverse order. Statuses that cannot reach the outcome, including those
    in closed cycles, get exactly 0.
    """
    origin_idx, target_idx = (
        pd.Index(statuses).get_indexer(names) for names in (origins, targets)
    )
    # Columns: absorption in the outcome, total absorption, then one per status.
    transitions = np.zeros((len(statuses), len(statuses) + 2))
    transitions[origin_idx, target_idx + 2] = shares
    transitions[:, 0] = np.bincount(origin_idx, gains)
    for pivot in reversed(range(len(statuses))):
        outgoing = transitions[pivot, : pivot + 2]
        outgoing[1] += not outgoing[1:].any()
        outgoing /= outgoing[1:].sum()
        predecessors = np.flatnonzero(transitions[:pivot, pivot + 2])
        transitions[predecessors, : pivot + 2] += np.outer(
            transitions[predecessors, pivot + 2], outgoing
        )
    probabilities = np.zeros(len(statuses))
    for status_idx, row in enumerate(transitions):
        probabilities[status_idx] = (
            row[0] + row[2 : status_idx + 2] @ probabilities[:status_idx]
        )
    return probabilities


def ridge_weights(spend: np.ndarray, revenue: np.ndarray) -> np.ndarray:
    """Return non-negative weights that minimise ``|revenue - weights @ spend|^2 + |weights|^2``.

    Uses an active-set method. Each iteration ends on an unconstrained ridge fit of a subset of
    campaigns with a strictly lower objective, so no active set repeats. The duality gap is the
    stopping criterion.
    """
    spend = np.stack(spend)
    fit = np.zeros(len(spend)), revenue
    while True:
        weights, residual = fit
        violations = np.where(weights > 0, 0, (spend @ residual).clip(min=0))
        if violations @ violations <= _FIT_TOLERANCE * _objective(*fit):
            return weights
        # Activating all KKT violators is much faster, but descent is only guaranteed one at a time.
        candidate = _fit_unconstrained_ridge(
            spend, revenue, (weights > 0) | (violations > 0)
        )
        while (candidate[0] < 0).any():
            candidate = _fit_unconstrained_ridge(spend, revenue, candidate[0] > 0)
        if _objective(*candidate) >= _objective(*fit):
            entering_idx = (violations**2 / (1 + (spend**2).sum(axis=1))).argmax()
            candidate = _active_set_step(spend, revenue, weights, entering_idx)
        if _objective(*candidate) >= _objective(*fit):
            return weights
        fit = candidate


def block_factor(spend: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Return the flattened R factor from the QR decomposition of a block's active campaigns.

    It has at most one row per day and gives the same fit as the original rows.
    """
    spend = np.stack(spend)
    return np.linalg.qr(spend[spend @ residual > 0]).R.ravel()


def newton_target(
    revenue: np.ndarray, residual: np.ndarray, factors: np.ndarray
) -> list:
    """Fit a ridge model to the stacked block factors.

    Returns the target residual, the curvature along the Newton direction, and each block's
    coefficients (``loads``).
    """
    stacked = np.concatenate(factors).reshape(-1, len(revenue))
    loads, target = _fit_unconstrained_ridge(
        stacked, revenue, np.ones(len(stacked), bool)
    )
    direction = target - residual
    offsets = np.cumsum([len(factor) // len(revenue) for factor in factors])
    return [
        target,
        np.array([_objective(stacked @ direction, direction)]),
        *np.split(loads, offsets[:-1]),
    ]


def block_scores(
    spend: np.ndarray, residual: np.ndarray, target: np.ndarray, loads: np.ndarray
) -> list[np.ndarray]:
    """Return a block's scores at the current and target residuals.

    Target scores of active campaigns are computed from ``loads`` for better numerical accuracy.
    """
    spend = np.stack(spend)
    scores = spend @ residual
    target_scores = spend @ target
    target_scores[scores > 0] = np.linalg.qr(spend[scores > 0]).Q @ loads
    return [scores, target_scores]


def newton_step(
    residual: np.ndarray,
    target: np.ndarray,
    curvature: float,
    kinks: np.ndarray,
    bends: np.ndarray,
) -> np.ndarray | None:
    """Return the next residual by exact line search towards ``target``, or None if converged.

    The dual objective is piecewise quadratic. At each breakpoint in ``kinks``, a score changes sign
    and the curvature changes by the corresponding value in ``bends``. The search does not go past
    the last breakpoint provided.
    """
    direction = target - residual
    step_sizes = np.append(0, kinks)
    curvatures = np.maximum(
        np.cumsum(np.append(curvature, bends[:-1])), direction @ direction
    )
    slopes = np.append(0, np.cumsum(curvatures * np.diff(step_sizes))) - curvature
    next_residual = residual + np.interp(0, slopes, step_sizes) * direction
    converged = curvature <= _FIT_TOLERANCE**2 * (target @ target)
    return (
        None if converged or np.array_equal(next_residual, residual) else next_residual
    )


def _objective(weights: np.ndarray, residual: np.ndarray) -> float:
    return weights @ weights + residual @ residual


def _fit_unconstrained_ridge(
    spend: np.ndarray, revenue: np.ndarray, active: np.ndarray
) -> tuple:
    """Return the weights and residual of an unconstrained ridge fit on the ``active`` rows."""
    u, singular_values, vt = np.linalg.svd(spend[active], full_matrices=False)
    shrunk_projection = vt @ revenue / (singular_values**2 + 1)
    weights = np.zeros(len(spend))
    weights[active] = u @ (shrunk_projection * singular_values)
    # Reorthogonalise: very large spends would amplify the rounding error of a single projection.
    unexplained = revenue - vt @ revenue @ vt
    unexplained -= vt @ unexplained @ vt
    return weights, unexplained + shrunk_projection @ vt


def _active_set_step(
    spend: np.ndarray, revenue: np.ndarray, weights: np.ndarray, entering_idx: int
) -> tuple:
    """Take a Lawson-Hanson step towards the unconstrained fit, dropping weights that reach 0."""
    active = weights > 0
    active[entering_idx] = True
    while True:
        target_weights, residual = _fit_unconstrained_ridge(spend, revenue, active)
        if not len(infeasible := np.flatnonzero(target_weights < 0)):
            return target_weights, residual
        step_sizes = weights[infeasible] / (
            weights[infeasible] - target_weights[infeasible]
        )
        weights = (weights + step_sizes.min() * (target_weights - weights)).clip(min=0)
        active[infeasible[step_sizes.argmin()]] = False
