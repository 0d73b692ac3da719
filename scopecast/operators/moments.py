"""Distributed first and second moments of a set of variables, per group.

Least squares, standardisation, variance and correlation selection all need
only counts, means and centred cross products.  These are sums, so Spark
computes them in one aggregation pass with map-side partial aggregation; only
one vector of (variables^2) numbers per group reaches the Spark driver.

Each task multiplies its rows around their own means (revenue reaches 1e11, so raw
sums of squares would cancel catastrophically).  Two such results merge exactly
into that of both together, so no earlier pass has to find the means, and the
moments of any union of groups, e.g. "every fold except f", need none either.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


TASKS_PER_BUNDLE = 100


@dataclass
class GroupMoments:
    """Per-group count, means and centred cross products."""

    names: list[str]
    groups_by_key: dict    # group -> (n, (q,) means, (q, q) sums of (x - mean)(x - mean)^T)

    @property
    def n(self) -> dict:
        return {g: moments[0] for g, moments in self.groups_by_key.items()}

    def groups(self) -> list:
        return sorted(self.groups_by_key)

    def combined(self, groups: Sequence | None = None) -> tuple[float, np.ndarray, np.ndarray]:
        """(n, mean, centred co-moment matrix) of the union of ``groups``."""
        q = len(self.names)
        total = (0.0, np.full(q, np.nan), np.full((q, q), np.nan))
        for g in self.groups() if groups is None else groups:
            total = merged(total, self.groups_by_key[g])
        return total

    def index(self, name: str) -> int:
        return self.names.index(name)


def merged(a: tuple, b: tuple) -> tuple[float, np.ndarray, np.ndarray]:
    """Count, means and centred cross products of two sets of rows together."""
    if not a[0] or not b[0]:
        return a if a[0] else b
    n, gap = a[0] + b[0], b[1] - a[1]
    return n, a[1] + gap * (b[0] / n), a[2] + b[2] + np.outer(gap, gap) * (a[0] * b[0] / n)


def _packed(n: float, mean: np.ndarray, cross: np.ndarray) -> list[float]:
    return [n, *mean.tolist(), *cross[np.triu_indices(len(mean))].tolist()]


def _unpacked(values, q: int) -> tuple[float, np.ndarray, np.ndarray]:
    values = np.asarray(values, dtype=float)
    cross = np.zeros((q, q))
    cross[np.triu_indices(q)] = values[1 + q:]
    return float(values[0]), values[1:1 + q], cross + np.triu(cross, 1).T


def _task_moments(names: list[str], group: str):
    """Moments of each group's rows in one task, with the number of the task's bundle."""

    def kernel(batches):
        import pandas as pd
        from pyspark import TaskContext

        found = {}
        for pdf in batches:
            keys = pdf[group].to_numpy()
            x = pdf[names].to_numpy(dtype=np.float64, na_value=np.nan)
            if np.isnan(x).any():
                missing = {n: int(k) for n, k in zip(names, np.isnan(x).sum(axis=0)) if k}
                raise ValueError(f"NULL or NaN values in model rows: {missing}")
            for g in pd.unique(keys):
                own = x[keys == g]
                mean = own.mean(axis=0)
                own = own - mean
                part = float(len(own)), mean, own.T @ own
                found[g] = merged(found[g], part) if g in found else part
        bundle = TaskContext.get().partitionId() // TASKS_PER_BUNDLE
        yield pd.DataFrame({"_g": list(found), "_bundle": [bundle] * len(found),
                            "_v": [_packed(*part) for part in found.values()]})

    return kernel


def group_moments(df: DataFrame, variables: Sequence[tuple[str, Column]], group: str) -> GroupMoments:
    """One pass: per group, the count, means and centred cross products of ``variables``.

    Each task hands on one vector per group; Spark merges those of ``TASKS_PER_BUNDLE``
    tasks at a time, and only the bundles reach the Spark driver.  A NULL or NaN in any
    variable is an error: it would silently bias the sums.
    """
    import pandas as pd

    names = [n for n, _ in variables]
    q = len(names)
    key_type = dict(df.select(group).dtypes)[group]
    schema = f"_g {key_type}, _bundle int, _v array<double>"

    def merge(pdf):
        total = _unpacked(pdf["_v"].iloc[0], q)
        for values in pdf["_v"].iloc[1:]:
            total = merged(total, _unpacked(values, q))
        return pd.DataFrame({"_g": pdf["_g"].iloc[:1], "_bundle": pdf["_bundle"].iloc[:1], "_v": [_packed(*total)]})

    rows = df.select(*[c.cast("double").alias(n) for n, c in variables], F.col(group))
    bundles = (rows.mapInPandas(_task_moments(names, group), schema)
               .groupBy("_g", "_bundle").applyInPandas(merge, schema).collect())
    found: dict = {}
    for r in sorted(bundles, key=lambda r: r["_bundle"]):
        part = _unpacked(r["_v"], q)
        found[r["_g"]] = merged(found[r["_g"]], part) if r["_g"] in found else part
    return GroupMoments(names, found)


@dataclass
class ColumnStats:
    """Population mean and variance of columns, and covariances with targets."""

    n: float
    mean: dict
    var: dict
    cov: dict          # (feature, target) -> population covariance


def stats_from_moments(moments: GroupMoments, targets: Sequence[str] = (),
                       groups: Sequence | None = None) -> ColumnStats:
    """Population statistics of the union of ``groups`` from their moments."""
    n, mean, comoment = moments.combined(groups)
    names = moments.names
    cov = comoment / n if n else comoment
    means = {c: float(mean[i]) for i, c in enumerate(names)}
    var = {c: float(max(cov[i, i], 0.0)) for i, c in enumerate(names)}
    tcov = {}
    for t in targets:
        j = moments.index(t)
        for i, c in enumerate(names):
            tcov[(c, t)] = float(cov[i, j])
    return ColumnStats(n, means, var, tcov)
