"""Model jobs: feature selection, folds, cross-validation, final fits,
predictions and their variants (log target, log revenue, correlation
selection, enriched candidates).

Every job reads the five emissions tables under ``base_dir`` and runs the
moments-based workflow of ``plans.modeling``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.functions.expressions import fold_of, quoted
from scopecast.functions.reshape import to_long
from scopecast.operators.aggregates import score_summary
from scopecast.operators.entities import distinct_train
from scopecast.operators.moments import ColumnStats
from scopecast.operators.sectors import classified_entities
from scopecast.operators.selection import correlation_table, variance_table
from scopecast.plans import modeling as m
from scopecast.plans.extended_jobs import MODEL_EXTRA_COLUMNS, extended_table
from scopecast.plans.features import candidate_frame, shared_candidates
from scopecast.sources.tables import TARGETS, EmissionInputs, load_inputs

VARIANCE_THRESHOLD = 0.05
MIN_ABS_CORRELATION = 0.1
FOLDS = 5
SEED = 42


@dataclass
class Prepared:
    data: m.ModelData
    fitted: m.FitStats
    selected: list[str]

    @property
    def stats(self) -> ColumnStats:
        return self.fitted.stats


def prepare(inputs: EmissionInputs, log_target: bool = False, log_revenue: bool = False,
            enriched: bool = False, threshold: float = VARIANCE_THRESHOLD, read_again: bool = True) -> Prepared:
    """Candidate table, its statistics and the variance cut.

    Tables opened from a folder share one committed candidate table; only a table with
    joined extra columns is written again, unless its rows are not ``read_again`` after
    the statistics.
    """
    shared = inputs.base_dir is not None
    frame = shared_candidates(inputs) if shared else candidate_frame(inputs)
    replace = None
    if log_revenue:
        rev = F.col("revenue")
        replace = {"revenue": F.when(rev <= -1, F.raise_error(
            F.lit("revenue must be above -1 for ln(1 + revenue)"))).otherwise(F.log1p(rev))}
    extra = None
    if enriched:
        extra = extended_table(inputs).withColumn(
            "has_activity", F.col("has_activity").cast("double"))
    data = m.model_data(frame, FOLDS, SEED, replace=replace, extra=extra,
                        extra_columns=MODEL_EXTRA_COLUMNS if enriched else (),
                        write=read_again and (enriched or not shared))
    fitted = m.fit_stats(data, m.target_specs(log_target))
    selected = m.variance_features(fitted.stats, data.candidates, threshold)
    return Prepared(data, fitted, selected)


def _variance_run(spark: SparkSession, base_dir: str, log_target: bool = False,
                  log_revenue: bool = False, enriched: bool = False,
                  cross_validate: bool = True, read_again: bool = True) -> m.ModelRun:
    inputs = load_inputs(spark, base_dir, with_intensity=enriched)
    prep = prepare(inputs, log_target, log_revenue, enriched, read_again=read_again)
    specs = m.target_specs(log_target)
    features = {s.column: prep.selected for s in specs}
    return m.fit_models(prep.data, specs, features, prep.fitted, FOLDS,
                        cross_validate=cross_validate)


# ---------------------------------------------------------------- selection

def feature_variances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population variance of every candidate over the training model rows
    and whether it passes the strict 0.05 cut (unscaled values)."""
    prep = prepare(load_inputs(spark, base_dir, with_intensity=False))
    rows = [(r.feature, r.position, r.variance, r.kept)
            for r in variance_table(prep.stats, prep.data.candidates, VARIANCE_THRESHOLD)]
    schema = "feature string, position int, variance double, kept boolean"
    return spark.createDataFrame(rows, schema)


def correlation_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each candidate with each target over the
    training model rows, and whether |r| reaches 0.1 (NULL r for constants)."""
    prep = prepare(load_inputs(spark, base_dir, with_intensity=False))
    rows = [(r.target, r.feature, r.position, r.r, r.kept)
            for r in correlation_table(prep.stats, prep.data.candidates, TARGETS,
                                       MIN_ABS_CORRELATION)]
    schema = "target string, feature string, position int, r double, kept boolean"
    return spark.createDataFrame(rows, schema)


def standardized_train_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected features of the training model rows as z-scores with their
    own mean and population deviation (a constant feature gives 0)."""
    prep = prepare(load_inputs(spark, base_dir, with_intensity=False))
    cols = []
    for f in prep.selected:
        mean, var = prep.stats.mean[f], prep.stats.var[f]
        sd = var ** 0.5 if var and var > 0 else 0.0
        z = (quoted(f) - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        cols.append(z.alias(f))
    wide = prep.data.train().select("entity_id", *cols)
    return to_long(wide, ["entity_id"], prep.selected, value_col="z", position_col=None)


def fold_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded md5-hash fold (0-4) of every training model row."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    ids = distinct_train(inputs.train, ["entity_id"]).join(
        classified_entities(inputs.sectors), "entity_id", "inner")
    return ids.select("entity_id", fold_of("entity_id", FOLDS, SEED).alias("fold"))


# ---------------------------------------------------------- cross-validation

def cross_validated_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold RMSE per target of standardised least squares on the
    variance-selected features (scaler refitted inside every fold)."""
    return m.cv_rmse(_variance_run(spark, base_dir), FOLDS)


def cv_rmse_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population deviation of the five fold RMSEs per target."""
    return score_summary(cross_validated_rmse(spark, base_dir)).select(
        "target", "folds", "mean_rmse", "std_rmse")


def out_of_fold_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every training model row's prediction from the fold model that did not see it."""
    return m.out_of_fold_long(_variance_run(spark, base_dir), FOLDS)


def log_target_cv_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold RMSE on the original scale of models fitted to ln(1 + target)."""
    return m.cv_rmse(_variance_run(spark, base_dir, log_target=True), FOLDS)


def log_revenue_cv_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold RMSE when revenue is replaced by ln(1 + revenue) before selection."""
    return m.cv_rmse(_variance_run(spark, base_dir, log_revenue=True), FOLDS)


def enriched_cv_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold RMSE when the extended company features join the candidates
    before the variance cut.

    Selection, fits and errors all follow from one pass over the joined rows.
    """
    return m.cv_rmse(_variance_run(spark, base_dir, enriched=True, read_again=False), FOLDS)


def _correlation_run(spark: SparkSession, base_dir: str) -> m.ModelRun:
    prep = prepare(load_inputs(spark, base_dir, with_intensity=False))
    specs = m.target_specs()
    features = {s.column: m.correlation_features(prep.stats, prep.data.candidates, s.column,
                                                 MIN_ABS_CORRELATION) for s in specs}
    return m.fit_models(prep.data, specs, features, prep.fitted, FOLDS)


def correlation_model_cv_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold RMSE when each target uses the candidates passing its correlation
    cut (intercept-only when none passes)."""
    return m.cv_rmse(_correlation_run(spark, base_dir), FOLDS)


def holdout_split_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """One seeded 80/20 split of the training model rows: fit on the train
    side, RMSE on both sides, per target."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    prep = prepare(inputs)
    specs = m.target_specs()
    rows = prep.data.train().withColumn("side", m.split_side("entity_id", 0.2, SEED))
    run = m.fit_models(prep.data, specs, {s.column: prep.selected for s in specs}, prep.fitted,
                       FOLDS, group="side", rows=rows, fit_groups=["train"],
                       cross_validate=False)
    aggs = [F.count(F.lit(1)).alias("n")]
    for s in specs:
        err = F.col(s.column) - run.prediction(s, run.final_fits[s.column])
        aggs.append(F.sqrt(F.avg(err * err)).alias(f"_r_{s.column}"))
    per_side = rows.groupBy("side").agg(*aggs)
    out = m._long_by_target(per_side, ["side", "n"], specs, {"_r_": "rmse"})
    return out.select("target", "side", "n", "rmse")


# -------------------------------------------------------------- final models

def model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training mean, population deviation and scaled / raw coefficients of
    both final models, plus each intercept."""
    run = _variance_run(spark, base_dir, cross_validate=False)
    schema = ("target string, feature string, mean double, std double, "
              "coef_scaled double, coef_raw double")
    return spark.createDataFrame(m.coefficient_rows(run), schema)


def train_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample predictions and residuals of both final models."""
    return m.train_residuals(_variance_run(spark, base_dir, cross_validate=False))


def log_target_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout predictions of models fitted to ln(1 + target), transformed back."""
    return m.holdout_predictions(_variance_run(spark, base_dir, log_target=True,
                                               cross_validate=False))


# Reference SQL over the candidate table in long form (unrounded values).
def _with_candidates(body: str) -> str:
    from scopecast.plans.company_jobs import CANDIDATES_RAW_SQL
    return f"WITH c AS ({CANDIDATES_RAW_SQL})\n{body}"


FEATURE_VARIANCES_SQL = _with_candidates("""
SELECT feature, position, var_pop(value) AS variance, var_pop(value) > 0.05 AS kept
FROM c WHERE split = 'train' GROUP BY feature, position
""")

FOLD_ASSIGNMENT_SQL = """
SELECT DISTINCT entity_id,
       CAST(CAST(concat('0x', substr(md5(concat('42:', CAST(entity_id AS VARCHAR))), 1, 8))
                 AS BIGINT) % 5 AS INTEGER) AS fold
FROM company_train
WHERE entity_id IN (SELECT entity_id FROM sector_revenue WHERE nace_level_1_code IS NOT NULL)
"""

STANDARDIZED_TRAIN_FEATURES_SQL = _with_candidates("""
, v AS (SELECT feature, var_pop(value) AS var, avg(value) AS mu FROM c
        WHERE split = 'train' GROUP BY feature)
SELECT c.entity_id, c.feature,
       CASE WHEN v.var > 0 THEN (c.value - v.mu) / sqrt(v.var) ELSE 0.0 END AS z
FROM c JOIN v ON v.feature = c.feature WHERE c.split = 'train' AND v.var > 0.05
""")

CORRELATION_SELECTION_SQL = _with_candidates("""
, t AS (SELECT DISTINCT entity_id, target_scope_1, target_scope_2 FROM company_train),
j AS (SELECT c.feature, c.position, c.value, t.target_scope_1 AS y1, t.target_scope_2 AS y2
      FROM c JOIN t ON t.entity_id = c.entity_id WHERE c.split = 'train'),
r AS (
  SELECT 'target_scope_1' AS target, feature, position,
         CASE WHEN var_pop(value) > 0 AND var_pop(y1) > 0
              THEN covar_pop(value, y1) / sqrt(var_pop(value) * var_pop(y1)) END AS r
  FROM j GROUP BY feature, position
  UNION ALL
  SELECT 'target_scope_2', feature, position,
         CASE WHEN var_pop(value) > 0 AND var_pop(y2) > 0
              THEN covar_pop(value, y2) / sqrt(var_pop(value) * var_pop(y2)) END
  FROM j GROUP BY feature, position
)
SELECT target, feature, position, r, COALESCE(abs(r) >= 0.1, false) AS kept FROM r
""")
