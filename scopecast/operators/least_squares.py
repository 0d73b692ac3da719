"""Standardised least squares fitted from distributed moments.

The model is the classic scaler + ordinary least squares pair: every feature
is standardised with the fitting rows' mean and population deviation, and
least squares with an intercept is solved on the standardised features.  In
standardised space the normal equations are the feature correlation matrix
R and the feature-target correlations r, so the minimum-norm solution is
``pinv(R) r`` and the intercept is the target mean.  Spark computes the
moments (``operators.moments``); the solve is a features x features problem
on the Spark driver, the same split MLlib's normal-equation solver uses.

Exact dependencies (indicator levels that sum to one, shares that sum to a
total) make R singular.  Eigen-directions below ``RCOND`` times the largest
eigenvalue are treated as zero, which gives the minimum-norm solution.  The
cut-off sits between the rounding noise of the moment sums and the weakest
real direction of the data.

Scoring is a single column expression, so predictions are a shuffle-free
projection evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from scopecast.functions.expressions import quoted
from scopecast.operators.moments import GroupMoments

RCOND = 1e-10
_EPS = np.finfo(np.float64).eps


@dataclass
class LinearFit:
    """Fitted state of one standardised least-squares model."""

    target: str
    features: list[str]
    n: float
    mean: np.ndarray
    std: np.ndarray
    coef_scaled: np.ndarray
    intercept_scaled: float
    rank: int

    @property
    def coef_raw(self) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.std > 0, self.coef_scaled / np.where(self.std > 0, self.std, 1), 0.0)

    @property
    def intercept_raw(self) -> float:
        return float(self.intercept_scaled - np.sum(self.coef_raw * self.mean))

    def predict_column(self, columns: dict | None = None) -> Column:
        """intercept + sum_j coef_j * (x_j - mean_j) / std_j, as one expression."""
        expr = F.lit(float(self.intercept_scaled))
        for j, name in enumerate(self.features):
            if self.std[j] > 0 and self.coef_scaled[j] != 0:
                x = columns[name] if columns and name in columns else quoted(name)
                expr = expr + F.lit(float(self.coef_scaled[j] / self.std[j])) * (
                    x - F.lit(float(self.mean[j])))
        return expr


def _constant(var: np.ndarray, mean: np.ndarray, n: float) -> np.ndarray:
    """Variance within floating-point error of zero (the variance computation
    cannot resolve anything smaller)."""
    bound = n * _EPS * var + (n * np.abs(mean) * _EPS) ** 2
    return var <= bound


def solve_standardized(n: float, mean: np.ndarray, comoment: np.ndarray,
                       feature_idx: Sequence[int], target_idx: int,
                       rcond: float = RCOND) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(std, coef_scaled, mean_features, rank) from centred co-moments."""
    f = list(feature_idx)
    cov = comoment / n
    var = np.clip(np.diag(cov)[f], 0.0, None)
    mu = mean[f]
    const = _constant(var, mu, n)
    std = np.where(const, 0.0, np.sqrt(var))
    live = [i for i in range(len(f)) if not const[i]]
    coef = np.zeros(len(f))
    rank = 0
    if live:
        li = [f[i] for i in live]
        s = std[live]
        corr = cov[np.ix_(li, li)] / np.outer(s, s)
        rhs = cov[li, target_idx] / s
        w, v = np.linalg.eigh((corr + corr.T) / 2)
        keep = w > rcond * max(w.max(), 0.0)
        rank = int(keep.sum())
        inv = (v[:, keep] / w[keep]) @ v[:, keep].T
        coef[live] = inv @ rhs
    return std, coef, mu, rank


def fit_from_moments(moments: GroupMoments, features: Sequence[str], target: str,
                     groups: Sequence | None = None, rcond: float = RCOND) -> LinearFit:
    """Fit on the union of ``groups`` (all groups by default)."""
    n, mean, comoment = moments.combined(groups)
    if n == 0:
        raise ValueError(f"no fitting rows for {target}")
    idx = [moments.index(c) for c in features]
    t = moments.index(target)
    std, coef, mu, rank = solve_standardized(n, mean, comoment, idx, t, rcond)
    return LinearFit(target, list(features), n, mu, std, coef, float(mean[t]), rank)


def fit_rmse(fit: LinearFit, moments: GroupMoments, target: str, group) -> float:
    """RMSE of ``fit`` on the rows of one group, from their moments alone.

    The mean squared error is the squared mean residual plus the residuals' variance.
    """
    n, mean, comoment = moments.groups_by_key[group]
    idx = [moments.index(c) for c in fit.features]
    t = moments.index(target)
    gap = mean[t] - fit.intercept_scaled - fit.coef_raw @ (mean[idx] - fit.mean)
    weights = np.append(-fit.coef_raw, 1.0)
    cross = comoment[np.ix_([*idx, t], [*idx, t])]
    return float(np.sqrt(gap ** 2 + max(weights @ cross @ weights, 0.0) / n))
