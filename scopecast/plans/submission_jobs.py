"""Persisted model workflow: feature tables, validation report, final fits
and the submission file.

Stages are written to a committed run folder (``sources.storage``): the
selected-feature tables for train and holdout, the per-fold RMSE report and
its summary, and the single submission CSV.  Predictions are scored from the
persisted holdout table, so what is written is exactly what was scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.functions.columns import select_columns
from scopecast.functions.expressions import fold_of, quoted, round6
from scopecast.functions.reshape import to_long
from scopecast.operators.aggregates import score_summary
from scopecast.operators.entities import HOLDOUT, SPLIT, TRAIN, distinct_train
from scopecast.operators.least_squares import LinearFit
from scopecast.plans import modeling as m
from scopecast.plans.features import candidate_frame, stored_vocabularies
from scopecast.plans.model_jobs import FOLDS, SEED, prepare
from scopecast.plans.runs import run_store
from scopecast.sources.sinks import read_submission, write_submission
from scopecast.sources.storage import StageStore
from scopecast.sources.tables import MODEL_TABLES, TARGETS, EmissionInputs, load_inputs

PREDICTIONS = [m.PREDICTION_NAMES[t] for t in TARGETS]


FIT_SCHEMA = ("target string, fold int, n double, features array<string>, mean array<double>, "
              "std array<double>, coef array<double>, intercept double, rank int")


@dataclass
class FeatureTables:
    """Selected feature names and the persisted tables that hold them."""

    selected: list[str]
    train: DataFrame
    holdout: DataFrame
    fitted: m.FitStats | None = None  # of the training rows, if this run has found them


def persisted_tables(inputs: EmissionInputs, store: StageStore, enriched: bool = False) -> FeatureTables:
    """Select features and write both tables, or open the committed ones."""
    prepared = lru_cache(lambda: prepare(inputs, enriched=enriched))
    names = store.parquet("selected", lambda: store.spark.createDataFrame(
        list(enumerate(prepared().selected)), "position int, feature string"))
    selected = [r["feature"] for r in names.orderBy("position").collect()]
    columns = [*selected, "entity_id"]
    train = store.parquet("final_train", lambda: select_columns(prepared().data.train(), [*columns, *TARGETS]))
    holdout = store.parquet("final_holdout", lambda: select_columns(prepared().data.holdout(), columns))
    fitted = prepared().fitted if prepared.cache_info().currsize else None
    return FeatureTables(selected, train, holdout, fitted)


def _fit_rows(run: m.ModelRun) -> list[tuple]:
    fits = run.fold_fits | {(target, None): fit for target, fit in run.final_fits.items()}
    return [(target, fold, float(fit.n), list(fit.features), [float(x) for x in fit.mean],
             [float(x) for x in fit.std], [float(x) for x in fit.coef_scaled],
             float(fit.intercept_scaled), int(fit.rank)) for (target, fold), fit in fits.items()]


def persisted_run(tables: FeatureTables, store: StageStore, cross_validate: bool = True) -> m.ModelRun:
    """Fit the persisted training table, from its moments if they are known, or load the committed fits."""
    specs = m.target_specs()
    rows = tables.train.withColumns({SPLIT: F.lit(TRAIN), m.FOLD: fold_of("entity_id", FOLDS, SEED)})
    data = m.ModelData(rows, tables.selected)
    features = {s.column: tables.selected for s in specs}

    def fitted() -> DataFrame:
        stats = tables.fitted or m.fit_stats(data, specs)
        run = m.fit_models(data, specs, features, stats, FOLDS, cross_validate=cross_validate)
        return store.spark.createDataFrame(_fit_rows(run), FIT_SCHEMA)

    run = m.ModelRun(data, specs, features, tables.fitted and tables.fitted.moments, m.FOLD)
    for r in store.parquet("fits", fitted).collect():
        fit = LinearFit(r["target"], r["features"], r["n"], np.array(r["mean"]), np.array(r["std"]),
                        np.array(r["coef"]), r["intercept"], r["rank"])
        if r["fold"] is None:
            run.final_fits[r["target"]] = fit
        else:
            run.fold_fits[r["target"], r["fold"]] = fit
    return run


@dataclass
class PersistedModel:
    """Outputs of one persisted model run."""

    predictions: DataFrame
    submission_path: str


def persisted_model(inputs: EmissionInputs, store: StageStore, enriched: bool = False,
                    cross_validate: bool = True) -> PersistedModel:
    """Feature tables, fits, validation report, predictions and the submission file.

    Each is a committed stage, so a restarted job goes on after the last one.
    """
    tables = persisted_tables(inputs, store, enriched)
    run = persisted_run(tables, store, cross_validate)
    if cross_validate:
        fold_rmse = store.parquet("fold_rmse", lambda: m.cv_rmse(run, FOLDS))
        store.parquet("rmse_summary", lambda: score_summary(fold_rmse).select(
            "target", "folds", "mean_rmse", "std_rmse"))
    predictions = m.holdout_predictions(run, tables.holdout)
    return PersistedModel(predictions, write_submission(store, predictions))


def _store(spark: SparkSession, base_dir: str, job: str, tables: list[str]) -> StageStore:
    return run_store(spark, job, base_dir, tables, {"folds": FOLDS, "seed": SEED})


def emission_model(spark: SparkSession, base_dir: str) -> PersistedModel:
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    return persisted_model(inputs, _store(spark, base_dir, "emission_model", MODEL_TABLES))


def stored_tables(inputs: EmissionInputs) -> FeatureTables:
    """The committed feature tables of the submission job, written only if no job has done so yet."""
    return persisted_tables(inputs, _store(inputs.train.sparkSession, inputs.base_dir, "emission_model", MODEL_TABLES))


def stored_run(inputs: EmissionInputs) -> m.ModelRun:
    """The committed fits of the submission job, fitted only if no job has done so yet."""
    store = _store(inputs.train.sparkSession, inputs.base_dir, "emission_model", MODEL_TABLES)
    return persisted_run(persisted_tables(inputs, store), store)


def feature_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected features per model row, read back from the persisted wide
    train and holdout tables, in long form."""
    tables = persisted_tables(load_inputs(spark, base_dir, with_intensity=False),
                              _store(spark, base_dir, "emission_model", MODEL_TABLES))
    parts = []
    for table, split in ((tables.train, TRAIN), (tables.holdout, HOLDOUT)):
        long = to_long(table, ["entity_id"], tables.selected)
        parts.append(long.select("entity_id", F.lit(split).alias(SPLIT), "feature", "position",
                                 round6("value").alias("value")))
    return parts[0].unionByName(parts[1])


def validate_and_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validate, fit both targets on all training model rows, write
    the report and the submission, and return every holdout prediction."""
    return emission_model(spark, base_dir).predictions


def holdout_submission(spark: SparkSession, base_dir: str) -> DataFrame:
    """The submission file read back: row_index, entity_id, both predictions."""
    model = emission_model(spark, base_dir)
    return read_submission(spark, model.submission_path, PREDICTIONS)


def enriched_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout predictions from least squares on the variance-selected,
    enriched candidate list; also written as a submission file."""
    inputs = load_inputs(spark, base_dir, with_intensity=True)
    store = _store(spark, base_dir, "enriched_model", MODEL_TABLES + ["sector_intensity"])
    return persisted_model(inputs, store, enriched=True, cross_validate=False).predictions


def company_emissions_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both emission scopes of every known company, reported or else predicted.

    Holdout companies without a classified sector are scored by the same fits, with
    sector shares of 0.  All predictions are also written as a submission file.
    """
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    store = _store(spark, base_dir, "emission_model", MODEL_TABLES)
    tables = persisted_tables(inputs, store)
    run = persisted_run(tables, store)
    unclassified = (candidate_frame(inputs, stored_vocabularies(inputs), keep_unclassified=True).holdout_rows()
                    .join(tables.holdout.select("entity_id"), "entity_id", "left_anti")
                    .select("entity_id", *[quoted(c) for c in tables.selected]))
    predictions = store.parquet("all_predictions", lambda: m.holdout_predictions(run, tables.holdout).unionByName(
        m.holdout_predictions(run, unclassified)))
    write_submission(store, predictions, stage="full_submission")
    scopes = ["scope_1", "scope_2"]
    reported = distinct_train(inputs.train, ["entity_id", *TARGETS]).select(
        "entity_id", F.lit("reported").alias("source"), *[F.col(t).alias(s) for t, s in zip(TARGETS, scopes)])
    return reported.unionByName(predictions.select(
        "entity_id", F.lit("predicted").alias("source"), *[F.col(p).alias(s) for p, s in zip(PREDICTIONS, scopes)]))


def _feature_tables_sql() -> str:
    from scopecast.plans.company_jobs import CANDIDATES_RAW_SQL
    return f"""
WITH c AS ({CANDIDATES_RAW_SQL}),
v AS (SELECT feature, var_pop(value) AS var FROM c WHERE split = 'train' GROUP BY feature),
k AS (
  SELECT d.feature, ROW_NUMBER() OVER (ORDER BY d.position) AS pos
  FROM (SELECT DISTINCT feature, position FROM c) d JOIN v ON v.feature = d.feature
  WHERE v.var > 0.05
)
SELECT c.entity_id, c.split, c.feature, CAST(k.pos AS INTEGER) AS position,
       ROUND(c.value, 6) AS value
FROM c JOIN k ON k.feature = c.feature
"""


# Reference SQL of the persisted feature tables in long form.
FEATURE_TABLES_SQL = _feature_tables_sql()
