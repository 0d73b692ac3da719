"""What the emission models and the reported figures say: totals, peers, drift,
parts of each prediction and the features that matter."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.functions.columns import matching_names
from scopecast.functions.expressions import clean_number, quoted, round6, safe_ratio
from scopecast.functions.reshape import to_long
from scopecast.operators.entities import HOLDOUT, TRAIN, company_universe, distinct_train
from scopecast.operators.indexing import with_running_totals
from scopecast.operators.least_squares import fit_from_moments, fit_rmse
from scopecast.operators.moments import GroupMoments
from scopecast.operators.sectors import dominant
from scopecast.plans.delivery_jobs import ingest
from scopecast.plans.features import LEVEL_1, LEVEL_2, company_features, shared_candidates
from scopecast.plans.model_jobs import prepare
from scopecast.plans.report_jobs import FAMILIES
from scopecast.plans.scoring_jobs import latest_companies
from scopecast.plans.submission_jobs import company_emissions_inventory, stored_run, stored_tables
from scopecast.sources.tables import TARGETS, load_inputs

PER_MILLION = 1_000_000


def emissions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported and predicted emissions of all known companies by region, country and main sector."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    companies = (company_emissions_inventory(spark, base_dir)
                 .join(company_universe(inputs.train, inputs.holdout, ["region_code", "country_code", "revenue"])
                       .drop("split"), "entity_id")
                 .join(dominant(inputs.sectors, LEVEL_1, "main"), "entity_id", "left"))
    segments = {"all": F.lit("all"), "region": F.col("region_code"), "country": F.col("country_code"),
                "sector": F.col("main_code")}
    rows = (companies.select("source", "scope_1", "scope_2", "revenue", F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.coalesce(c.cast("string"), F.lit("(none)")).alias("segment"))
        for d, c in segments.items()])))
        .select("dimension", "segment", "source", "revenue", F.inline(F.array(*[
            F.struct(F.lit(t).alias("target"), F.col(s).alias("amount"))
            for t, s in zip(TARGETS, ["scope_1", "scope_2"])]))))
    amount = lambda source: F.coalesce(F.sum(F.when(F.col("source") == source, clean_number("amount"))), F.lit(0.0))
    return (rows.groupBy("dimension", "segment", "target")
            .agg(F.count_if(F.col("source") == "reported").alias("n_reported"),
                 F.count_if(F.col("source") == "predicted").alias("n_predicted"),
                 amount("reported").alias("reported"), amount("predicted").alias("predicted"),
                 F.sum(clean_number("revenue")).alias("_revenue"))
            .withColumn("intensity", safe_ratio(F.col("reported") + F.col("predicted"), F.col("_revenue")) * PER_MILLION)
            .drop("_revenue"))


def peer_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reporting company's emissions per revenue, ranked among the companies of its main sector.

    Companies are counted per distinct intensity and ranked by running totals, so a sector
    of any size is never sorted in one task.
    """
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    companies = (distinct_train(inputs.train, ["entity_id", "revenue", *TARGETS])
                 .where((F.col("revenue") > 0) & ~F.isnan("revenue"))
                 .join(dominant(inputs.sectors, LEVEL_2, "main"), "entity_id")
                 .join(inputs.sectors.where(F.col(LEVEL_1).isNotNull()).select("entity_id").distinct(), "entity_id")
                 .select("entity_id", F.col("main_code").alias("sector"), F.inline(F.array(*[
                     F.struct(F.lit(t).alias("target"), (F.col(t) / F.col("revenue") * PER_MILLION).alias("intensity"))
                     for t in TARGETS]))))
    peers = ["target", "sector"]
    ranked = with_running_totals(companies.groupBy(*peers, "intensity").agg(F.count("*").alias("n")),
                                 peers, "intensity", {"up_to": "n"})
    sizes = ranked.groupBy(*peers).agg(F.max("up_to").alias("n_peers"))
    ranked = ranked.join(sizes, peers)
    # The middle value, or the two around the middle.
    holds = lambda rank: (F.col("up_to") - F.col("n") < rank) & (rank <= F.col("up_to"))
    low, high = F.floor((F.col("n_peers") + 1) / 2), F.floor(F.col("n_peers") / 2) + 1
    medians = ranked.groupBy(*peers).agg(
        ((F.max(F.when(holds(low), F.col("intensity"))) + F.max(F.when(holds(high), F.col("intensity")))) / 2)
        .alias("peer_median"))
    return (companies.join(ranked, [*peers, "intensity"]).join(medians, peers)
            .select("entity_id", "target", "sector", "n_peers", "intensity", "peer_median",
                    safe_ratio(F.col("intensity"), F.col("peer_median")).alias("ratio"),
                    (F.lit(100.0) * (F.col("up_to") - F.col("n")) / F.col("n_peers")).alias("percentile")))


def distribution_gaps(values: DataFrame, populations: Sequence[str], reference: str = TRAIN) -> DataFrame:
    """Means and the largest distance between distribution functions, per population and feature.

    ``values`` has columns population, feature, position and value, without nulls.
    """
    everyone = [reference, *populations]
    counts = values.groupBy("feature", "position", "value").agg(*[
        F.count_if(F.col("population") == p).alias(f"n_{p}") for p in everyone])
    running = with_running_totals(counts, ["feature", "position"], "value", {f"up_to_{p}": f"n_{p}" for p in everyone})
    totals = running.groupBy("feature").agg(
        *[F.sum(f"n_{p}").alias(f"all_{p}") for p in everyone],
        *[safe_ratio(F.sum(F.col("value") * F.col(f"n_{p}")), F.sum(f"n_{p}")).alias(f"mean_{p}") for p in everyone])
    share = lambda p: safe_ratio(F.col(f"up_to_{p}"), F.col(f"all_{p}"))
    gaps = running.join(totals, "feature").groupBy("feature").agg(*[
        F.max(F.abs(share(reference) - share(p))).alias(f"gap_{p}") for p in populations])
    return totals.join(gaps, "feature").select("feature", F.inline(F.array(*[
        F.struct(F.lit(p).alias("population"), F.col(f"all_{p}").alias("n"), F.col(f"mean_{reference}").alias("mean_train"),
                 F.col(f"mean_{p}").alias("mean"), F.col(f"gap_{p}").alias("gap")) for p in populations])))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far holdout and delivered companies differ from the training companies, feature by feature."""
    frame = shared_candidates(load_inputs(spark, base_dir, with_intensity=False))
    ingested = ingest(spark, base_dir)
    delivered = company_features(latest_companies(ingested), ingested.inputs(), frame.vocab, keep_unclassified=True)
    populations = {TRAIN: frame.train_rows(), HOLDOUT: frame.holdout_rows(), "delivered": delivered}
    names, values = frame.candidates, None
    for population, rows in populations.items():
        wide = rows.select("entity_id", *[quoted(c).cast("double").alias(c) for c in names])
        long = to_long(wide, ["entity_id"], names).select(
            F.lit(population).alias("population"), "feature", "position", round6(clean_number("value")).alias("value"))
        values = long if values is None else values.unionByName(long)
    found = distribution_gaps(values.where(F.col("value").isNotNull()), [HOLDOUT, "delivered"])
    # A feature without any value still has its rows.
    every = spark.createDataFrame([(p, name, i) for p in (HOLDOUT, "delivered") for i, name in enumerate(names, 1)],
                                  "population string, feature string, position int")
    return every.join(found, ["population", "feature"], "left").select(
        "population", "feature", "position", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_train", "mean", "gap")


def prediction_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each family of features adds to the average company's emissions, for every holdout prediction."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    run, holdout = stored_run(inputs), stored_tables(inputs).holdout
    parts = []
    for spec in run.specs:
        fit = run.final_fits[spec.column]
        weight = dict(zip(fit.features, zip(fit.coef_raw, fit.mean)))
        columns = [F.lit(spec.column).alias("target"), F.lit(float(fit.intercept_scaled)).alias("base")]
        for family, pattern in FAMILIES.items():
            own = [weight[c] + (c,) for c in matching_names(holdout, pattern) if c in weight]
            columns.append(sum((F.lit(float(w)) * (quoted(c) - F.lit(float(mean))) for w, mean, c in own),
                               F.lit(0.0)).alias(family))
        parts.append(F.struct(*columns, run.prediction(spec, fit).alias("predicted")))
    return holdout.select("entity_id", F.inline(F.array(*parts)))


def fold_error(moments: GroupMoments, features: list[str], target: str) -> float:
    """Mean fold RMSE of least squares, from the folds' moments alone."""
    errors = []
    for fold in moments.groups():
        fit = fit_from_moments(moments, features, target, [g for g in moments.groups() if g != fold])
        errors.append(fit_rmse(fit, moments, target, fold))
    return float(np.mean(errors))


def stepwise_features(moments: GroupMoments, candidates: Sequence[str], target: str,
                      min_gain: float = 0.001, tie: float = 1e-9) -> list[tuple[str, float]]:
    """Features in the order in which each lowers the mean fold RMSE most, with that error.

    Starts from the mean alone and stops when the best candidate gains less than ``min_gain``.
    """
    chosen: list[str] = []
    steps = [("(intercept)", fold_error(moments, [], target))]
    while len(chosen) < len(candidates):
        errors = {c: fold_error(moments, [*chosen, c], target) for c in candidates if c not in chosen}
        least = min(errors.values())
        best = next(c for c, e in errors.items() if e <= least * (1 + tie))
        if errors[best] > steps[-1][1] * (1 - min_gain):
            break
        chosen.append(best)
        steps.append((best, errors[best]))
    return steps


def stepwise_feature_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The few features that carry each model.  The rows are read once; every trial fit uses their moments."""
    prep = prepare(load_inputs(spark, base_dir, with_intensity=False))
    rows = [(t, k, feature, error) for t in TARGETS for k, (feature, error) in enumerate(
        stepwise_features(prep.fitted.moments, prep.data.candidates, t))]
    return spark.createDataFrame(rows, "target string, step int, feature string, mean_rmse double")
