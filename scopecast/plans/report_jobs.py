"""Reports on the emission models: variants side by side, intervals, feature
families and errors by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.functions.columns import drop_columns, matching_names
from scopecast.operators.aggregates import score_summary
from scopecast.operators.entities import distinct_train
from scopecast.operators.indexing import with_row_index
from scopecast.operators.sectors import dominant
from scopecast.plans import model_jobs as jobs
from scopecast.plans import modeling as m
from scopecast.plans.submission_jobs import validate_and_predict
from scopecast.plans.tree_jobs import forest_cv_rmse
from scopecast.sources.tables import TARGETS, load_inputs

FAMILIES = {
    "revenue": r"^revenue$",
    "scores": r"_score$",
    "region": r"^region_code_",
    "sectors": r"^sect_",
    "activities": r"^env_score_adjustment$",
    "goals": r"^sdg_",
}


def _fold_rmse(prep: jobs.Prepared, features: dict[str, list[str]] | None = None) -> DataFrame:
    specs = m.target_specs()
    features = features or {s.column: prep.selected for s in specs}
    return m.cv_rmse(m.fit_models(prep.data, specs, features, prep.fitted, jobs.FOLDS), jobs.FOLDS)


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold RMSE per target of every model variant, one column each.

    The variants that start from the same candidates share one table.
    """
    prep = jobs.prepare(load_inputs(spark, base_dir, with_intensity=False))
    by_correlation = {t: m.correlation_features(prep.stats, prep.data.candidates, t, jobs.MIN_ABS_CORRELATION)
                      for t in TARGETS}
    variants = {
        "plain": _fold_rmse(prep),
        "log_target": jobs.log_target_cv_rmse(spark, base_dir),
        "log_revenue": jobs.log_revenue_cv_rmse(spark, base_dir),
        "correlation": _fold_rmse(prep, by_correlation),
        "enriched": jobs.enriched_cv_rmse(spark, base_dir),
        "forest": forest_cv_rmse(prep),
    }
    out = variants["plain"].select("target", "fold", "n")
    for name, scores in variants.items():
        out = out.join(scores.select("target", "fold", F.col("rmse").alias(f"rmse_{name}")), ["target", "fold"])
    return out


def prediction_intervals(spark: SparkSession, base_dir: str, tail_percent: int = 5) -> DataFrame:
    """Holdout predictions with an interval from the out-of-fold residuals.

    Each bound is the residual that at least its share of the target's residuals do
    not exceed.  Residuals are numbered in parallel, never sorted in one task.
    """
    residuals = jobs.out_of_fold_predictions(spark, base_dir).select(
        "target", (F.col("actual") - F.col("predicted")).alias("residual"))
    bounds = {}
    for target in TARGETS:
        own = with_row_index(residuals.where(F.col("target") == target), "residual")
        n = own.count()
        low, high = (-(-n * p // 100) - 1 for p in (tail_percent, 100 - tail_percent))
        found = {r["row_index"]: r["residual"] for r in own.where(F.col("row_index").isin(low, high)).collect()}
        bounds[target] = found[low], found[high]
    rows = F.array(*[F.struct(
        F.lit(t).alias("target"), F.col(m.PREDICTION_NAMES[t]).alias("predicted"),
        (F.col(m.PREDICTION_NAMES[t]) + bounds[t][0]).alias("lower"),
        (F.col(m.PREDICTION_NAMES[t]) + bounds[t][1]).alias("upper")) for t in TARGETS])
    return validate_and_predict(spark, base_dir).select("entity_id", F.inline(rows))


def feature_family_ablation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of the fold RMSEs with each family of selected columns left out."""
    prep = jobs.prepare(load_inputs(spark, base_dir, with_intensity=False))
    selected = prep.data.table.select(*[f"`{c}`" for c in prep.selected])
    parts = []
    for family, pattern in {"none": None, **FAMILIES}.items():
        left = drop_columns(selected, matching_names(selected, pattern) if pattern else []).columns
        scores = _fold_rmse(prep, {t: left for t in TARGETS})
        parts.append(score_summary(scores).select(F.lit(family).alias("left_out"), "target",
                                                  F.lit(len(left)).alias("n_features"), "mean_rmse", "std_rmse"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def error_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold error per target by revenue decile, region and main sector."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    errors = jobs.out_of_fold_predictions(spark, base_dir).select(
        "entity_id", "target", (F.col("predicted") - F.col("actual")).alias("error"))
    errors = m.written_once(errors)
    # Each company has one error per target.  The companies are ranked, counted and joined.
    companies = m.written_once(distinct_train(inputs.train, ["entity_id", "region_code", "revenue"]).join(
        errors.where(F.col("target") == TARGETS[0]).select("entity_id"), "entity_id", "left_semi"))
    ranked = with_row_index(companies, "revenue")
    lower = ranked.groupBy("revenue").agg(F.min("row_index").alias("lower"))
    n = companies.count()
    decile = F.floor(F.col("lower") * 10 / F.lit(n)).cast("int") + 1
    segments = (companies.join(lower, "revenue")
                .join(dominant(inputs.sectors, "nace_level_1_code", "main"), "entity_id", "left")
                .select("entity_id", F.inline(F.array(*[
                    F.struct(F.lit(d).alias("dimension"), c.cast("string").alias("segment")) for d, c in (
                        ("revenue_decile", decile), ("region", F.col("region_code")), ("sector", F.col("main_code")))]))))
    total = errors.groupBy("target").agg(F.sum(F.col("error") ** 2).alias("total"))
    return (errors.join(segments, "entity_id").groupBy("dimension", "segment", "target")
            .agg(F.count("*").alias("n"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
                 F.avg("error").alias("bias"), F.sum(F.col("error") ** 2).alias("own"))
            .join(total, "target")
            .select("dimension", "segment", "target", "n", "rmse", "bias",
                    F.when(F.col("total") > 0, F.col("own") / F.col("total")).alias("error_share")))
