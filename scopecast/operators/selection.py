"""Feature selection from column statistics.

Both selectors work on the moments of the fitting rows, found in one pass, and return a plain list of names, which the caller then
applies with a projection, so train and holdout get the same columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from scopecast.operators.moments import ColumnStats


@dataclass(frozen=True)
class VarianceRow:
    feature: str
    position: int
    variance: float
    kept: bool


def variance_table(stats: ColumnStats, candidates: Sequence[str],
                   threshold: float = 0.05) -> list[VarianceRow]:
    """Population variance of each candidate and whether it is strictly above
    ``threshold`` (unscaled values)."""
    rows = []
    for i, c in enumerate(candidates):
        v = stats.var[c]
        rows.append(VarianceRow(c, i + 1, v, v is not None and v > threshold))
    return rows


def _tiny(stats: ColumnStats, c: str) -> float:
    """Variance indistinguishable from 0 given the column's magnitude."""
    eps = 2.220446049250313e-16
    return (stats.n * abs(stats.mean.get(c, 0.0)) * eps) ** 2


def pearson(stats: ColumnStats, feature: str, target: str) -> float | None:
    """Correlation from population moments; None when either side is constant."""
    cov = stats.cov.get((feature, target))
    vx, vy = stats.var.get(feature), stats.var.get(target)
    if cov is None or not vx or not vy or vx <= _tiny(stats, feature) or vy <= _tiny(stats, target):
        return None
    r = cov / math.sqrt(vx * vy)
    return max(-1.0, min(1.0, r))


@dataclass(frozen=True)
class CorrelationRow:
    target: str
    feature: str
    position: int
    r: float | None
    kept: bool


def correlation_table(stats: ColumnStats, candidates: Sequence[str],
                      targets: Sequence[str], min_abs: float = 0.1) -> list[CorrelationRow]:
    out = []
    for t in targets:
        for i, c in enumerate(candidates):
            r = pearson(stats, c, t)
            out.append(CorrelationRow(t, c, i + 1, r, r is not None and abs(r) >= min_abs))
    return out
