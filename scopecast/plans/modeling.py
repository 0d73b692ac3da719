"""Cross-validated, standardised least squares for several targets.

The whole model workflow touches the rows in a fixed, small number of Spark
passes, however many folds and targets there are:

1. open the committed candidate table, which the first model job on the same
   inputs builds;
2. one pass grouped by fold: counts, means and centred cross products of all
   candidates and targets, multiplied per Arrow batch with numpy and merged
   per fold.  Variance and correlation selection, every fold model
   ("all folds but f") and the final model ("all folds") are solved from
   these numbers on the Spark driver: 2 targets x (5 folds + 1) fits cost no
   extra pass;
3. scoring is a projection (one CASE over the fold for out-of-fold
   predictions), and fold RMSE a grouped aggregate over it.

Folds come from a seeded md5 hash of the key, so they do not depend on row
order or partitioning, and both targets share them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopecast.functions.expressions import fold_of, quoted, seeded_hash32
from scopecast.operators.entities import HOLDOUT, SPLIT, TRAIN
from scopecast.operators.least_squares import RCOND, LinearFit, fit_from_moments, fit_rmse
from scopecast.operators.moments import ColumnStats, GroupMoments, group_moments, stats_from_moments
from scopecast.operators.selection import correlation_table, variance_table
from scopecast.plans.features import CandidateFrame
from scopecast.session import shared_dir
from scopecast.sources.tables import TARGETS

FOLD = "fold"
PREDICTION_NAMES = {"target_scope_1": "s1_predictions", "target_scope_2": "s2_predictions"}


def written_once(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back, so later
    passes read only the columns they need."""
    path = f"{shared_dir(df.sparkSession)}/model-rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class ModelData:
    """Model rows: entity_id, split, fold, targets, candidates."""

    table: DataFrame
    candidates: list[str]

    def train(self) -> DataFrame:
        return self.table.where(F.col(SPLIT) == TRAIN)

    def holdout(self) -> DataFrame:
        return self.table.where(F.col(SPLIT) == HOLDOUT)


def model_data(frame: CandidateFrame, k: int = 5, seed: int = 42,
               replace: dict[str, Column] | None = None,
               extra: DataFrame | None = None, extra_columns: Sequence[str] = (),
               write: bool = True) -> ModelData:
    """Candidate table plus a fold column on training rows.

    ``replace`` swaps a candidate's values for an expression (same name and
    position); ``extra`` is a keyed table whose ``extra_columns`` are appended
    as further candidates (NULL counting as 0).
    """
    df = frame.df
    candidates = list(frame.candidates)
    if replace:
        df = df.withColumns(replace)
    if extra is not None:
        df = df.join(extra.select("entity_id", *extra_columns), "entity_id", "left")
        df = df.withColumns({c: F.coalesce(quoted(c).cast("double"), F.lit(0.0))
                             for c in extra_columns})
        candidates += list(extra_columns)
    df = df.withColumn(FOLD, F.when(F.col(SPLIT) == TRAIN, fold_of("entity_id", k, seed)))
    df = df.select("entity_id", SPLIT, FOLD, *TARGETS, *[quoted(c) for c in candidates])
    return ModelData(written_once(df) if write else df, candidates)


@dataclass(frozen=True)
class TargetSpec:
    """A target column and whether the model learns ln(1 + y)."""

    column: str
    log: bool = False

    @property
    def fit_name(self) -> str:
        return f"_fit_{self.column}" if self.log else self.column

    def fit_column(self) -> Column:
        y = F.col(self.column)
        if not self.log:
            return y
        return F.when(y <= -1, F.raise_error(
            F.lit(f"{self.column} must be above -1 for a log model"))).otherwise(F.log1p(y))

    def back(self, p: Column) -> Column:
        return F.expm1(p) if self.log else p


def target_specs(log: bool = False) -> list[TargetSpec]:
    return [TargetSpec(t, log) for t in TARGETS]


@dataclass
class FitStats:
    """Statistics of the training model rows: per-fold moments of every
    candidate and target, and the population statistics they imply."""

    stats: ColumnStats
    moments: GroupMoments


def fit_stats(data: ModelData, specs: Sequence[TargetSpec]) -> FitStats:
    """Per-fold moments of all candidates and targets in one pass.  Selection and
    every fit use only these."""
    variables = [(c, quoted(c)) for c in data.candidates]
    variables += [(s.column, F.col(s.column)) for s in specs]
    variables += [(s.fit_name, s.fit_column()) for s in specs if s.log]
    moments = group_moments(data.train(), variables, FOLD)
    if not moments.n:
        raise ValueError("there are no training model rows")
    targets = [s.column for s in specs] + [s.fit_name for s in specs if s.log]
    stats = stats_from_moments(moments, targets)
    return FitStats(stats, moments)


def variance_features(stats: ColumnStats, candidates: Sequence[str],
                      threshold: float = 0.05) -> list[str]:
    kept = [r.feature for r in variance_table(stats, candidates, threshold) if r.kept]
    if not kept:
        raise ValueError(f"no candidate has population variance above {threshold}")
    return kept


def correlation_features(stats: ColumnStats, candidates: Sequence[str], target: str,
                         min_abs: float = 0.1) -> list[str]:
    return [r.feature for r in correlation_table(stats, candidates, [target], min_abs) if r.kept]


@dataclass
class ModelRun:
    """Fitted fold and final models of every target."""

    data: ModelData
    specs: list[TargetSpec]
    features: dict[str, list[str]]
    moments: GroupMoments
    group: str
    fold_fits: dict = field(default_factory=dict)
    final_fits: dict = field(default_factory=dict)

    def prediction(self, spec: TargetSpec, fit: LinearFit) -> Column:
        return spec.back(fit.predict_column())


def fit_models(data: ModelData, specs: Sequence[TargetSpec], features: dict[str, list[str]],
               fitted: FitStats, k: int = 5, group: str = FOLD,
               rows: DataFrame | None = None, fit_groups: Sequence | None = None,
               rcond: float = RCOND, cross_validate: bool = True) -> ModelRun:
    """Every fold model and the final model, solved from the fold moments.

    With ``rows``/``group`` (e.g. a one-off train/validation split) a fresh
    moments pass groups those rows instead; the final model then uses
    ``fit_groups`` (all groups by default).
    """
    moments = fitted.moments
    if rows is not None or group != FOLD:
        names = []
        for spec in specs:
            for f in features[spec.column] + [spec.fit_name]:
                if f not in names:
                    names.append(f)
        lookup = {s.fit_name: s.fit_column() for s in specs}
        variables = [(n, lookup.get(n, quoted(n))) for n in names]
        rows = data.train() if rows is None else rows
        moments = group_moments(rows, variables, group)
    run = ModelRun(data, list(specs), features, moments, group)
    if group == FOLD and cross_validate:
        missing = [f for f in range(k) if f not in moments.n]
        if missing:
            raise ValueError(f"fold(s) {missing} hold no training rows")
    for spec in specs:
        feats = features[spec.column]
        if cross_validate and group == FOLD:
            for f in range(k):
                others = [g for g in moments.groups() if g != f]
                run.fold_fits[(spec.column, f)] = fit_from_moments(
                    moments, feats, spec.fit_name, others, rcond)
        run.final_fits[spec.column] = fit_from_moments(
            moments, feats, spec.fit_name, fit_groups, rcond)
    return run


def out_of_fold(run: ModelRun, k: int = 5) -> DataFrame:
    """entity_id, fold, and per target the actual value and the prediction of
    the model that did not see the row."""
    cols = [F.col("entity_id"), F.col(FOLD)]
    for spec in run.specs:
        expr = None
        for f in range(k):
            p = run.prediction(spec, run.fold_fits[(spec.column, f)])
            expr = F.when(F.col(FOLD) == f, p) if expr is None else expr.when(F.col(FOLD) == f, p)
        cols += [F.col(spec.column).alias(f"_y_{spec.column}"), expr.alias(f"_p_{spec.column}")]
    return run.data.train().select(*cols)


def _long_by_target(df: DataFrame, keep: Sequence[str], specs: Sequence[TargetSpec],
                    fields: dict[str, str]) -> DataFrame:
    """Unpivot per-target column groups into one row per (keep..., target)."""
    structs = []
    for spec in specs:
        parts = [F.lit(spec.column).alias("target")]
        parts += [F.col(f"{prefix}{spec.column}").alias(out) for prefix, out in fields.items()]
        structs.append(F.struct(*parts))
    return df.select(*keep, F.inline(F.array(*structs)))


def cv_rmse(run: ModelRun, k: int = 5) -> DataFrame:
    """target, fold, n, rmse of every fold under the model that did not see it.

    The error of a linear model follows from the moments of the fold's rows; only
    models of a transformed target, and fits opened without moments, score the rows.
    """
    if run.moments is not None and not any(spec.log for spec in run.specs):
        rows = [(spec.column, f, int(run.moments.n[f]),
                 fit_rmse(run.fold_fits[(spec.column, f)], run.moments, spec.fit_name, f))
                for f in range(k) for spec in run.specs]
        return run.data.table.sparkSession.createDataFrame(rows, "target string, fold int, n bigint, rmse double")
    oof = out_of_fold(run, k)
    aggs = [F.count(F.lit(1)).alias("n")]
    for spec in run.specs:
        err = F.col(f"_y_{spec.column}") - F.col(f"_p_{spec.column}")
        aggs.append(F.sqrt(F.avg(err * err)).alias(f"_r_{spec.column}"))
    per_fold = oof.groupBy(FOLD).agg(*aggs)
    out = _long_by_target(per_fold, [FOLD, "n"], run.specs, {"_r_": "rmse"})
    return out.select("target", F.col(FOLD).cast("int").alias(FOLD), "n", "rmse")


def out_of_fold_long(run: ModelRun, k: int = 5) -> DataFrame:
    oof = out_of_fold(run, k)
    out = _long_by_target(oof, ["entity_id", FOLD], run.specs,
                          {"_y_": "actual", "_p_": "predicted"})
    return out.select("entity_id", "target", F.col(FOLD).cast("int").alias(FOLD),
                      "actual", "predicted")


def holdout_predictions(run: ModelRun, rows: DataFrame | None = None) -> DataFrame:
    """entity_id and one unclipped prediction column per target."""
    rows = run.data.holdout() if rows is None else rows
    return rows.select("entity_id", *[
        run.prediction(spec, run.final_fits[spec.column]).alias(PREDICTION_NAMES[spec.column])
        for spec in run.specs])


def train_residuals(run: ModelRun) -> DataFrame:
    cols = [F.col("entity_id")]
    for spec in run.specs:
        p = run.prediction(spec, run.final_fits[spec.column])
        cols += [F.col(spec.column).alias(f"_y_{spec.column}"), p.alias(f"_p_{spec.column}")]
    df = run.data.train().select(*cols)
    out = _long_by_target(df, ["entity_id"], run.specs, {"_y_": "actual", "_p_": "predicted"})
    return out.select("entity_id", "target", "actual", "predicted",
                      (F.col("actual") - F.col("predicted")).alias("residual"))


def coefficient_rows(run: ModelRun) -> list[tuple]:
    """(target, feature, mean, std, coef_scaled, coef_raw) of the final models."""
    rows = []
    for spec in run.specs:
        fit = run.final_fits[spec.column]
        raw = fit.coef_raw
        for j, f in enumerate(fit.features):
            rows.append((spec.column, f, float(fit.mean[j]), float(fit.std[j]),
                         float(fit.coef_scaled[j]), float(raw[j])))
        rows.append((spec.column, "(intercept)", None, None,
                     float(fit.intercept_scaled), fit.intercept_raw))
    return rows


def split_side(key: str = "entity_id", fraction: float = 0.2, seed: int = 42) -> Column:
    """'validation' for a seeded hash share of ``fraction`` of keys, else 'train'."""
    cut = int(round(fraction * 100))
    return F.when(F.pmod(seeded_hash32(key, seed), F.lit(100)) < cut,
                  F.lit("validation")).otherwise(F.lit("train"))
