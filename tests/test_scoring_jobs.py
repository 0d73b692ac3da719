"""Stored models: scoring deliveries, the shared candidate table, and the written feature tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scopecast.operators import moments
from scopecast.plans import delivery_jobs, features, model_jobs, modeling, scoring_jobs, submission_jobs
from scopecast.sources.tables import load_inputs


@pytest.fixture(scope="module")
def fitted(spark, sf0001):
    submission_jobs.validate_and_predict(spark, sf0001)


def test_scoring_fits_nothing_and_equals_a_plain_calculation(spark, sf0001, fitted, monkeypatch):
    def refused(*_, **__):
        raise AssertionError("a stored model must not be fitted again")

    for name in ("fit_models", "fit_stats"):
        monkeypatch.setattr(modeling, name, refused)
    monkeypatch.setattr(features, "fit_emission_vocabularies", refused)
    scored = scoring_jobs.score_new_deliveries(spark, sf0001).toPandas().set_index(["entity_id", "target"])
    monkeypatch.undo()

    coefficients = model_jobs.model_coefficients(spark, sf0001).toPandas()
    rows = {k: job(spark, sf0001).toPandas() for k, job in (
        ("companies", delivery_jobs.csv_company_rows), ("holdout", delivery_jobs.csv_holdout_rows),
        ("sectors", delivery_jobs.csv_sector_rows), ("activities", delivery_jobs.csv_activity_rows),
        ("goals", delivery_jobs.csv_goal_rows))}
    last = {}
    for name in ("companies", "holdout"):
        for r in rows[name].to_dict("records"):
            last[r["entity_id"]] = max(last.get(r["entity_id"], r), r, key=lambda x: (x["file_name"], x["line_no"]))
    assert set(scored.index) == {(e, t) for e in last for t in ("target_scope_1", "target_scope_2")}
    values = {e: {k: v for k, v in r.items() if k.endswith("_score") or k == "revenue"} | {
        f"region_code_{r['region_code']}": 1.0} for e, r in last.items()}

    def add(entity, name, value):
        if entity in values and value == value and value is not None:
            values[entity][name] = values[entity].get(name, 0.0) + value

    for r in rows["sectors"].to_dict("records"):
        add(r["entity_id"], f"sect_{r['nace_level_1_code']}_pct", r["revenue_pct"])
    for r in rows["activities"].to_dict("records"):
        add(r["entity_id"], "env_score_adjustment", r["env_score_adjustment"])
    for r in rows["goals"].to_dict("records"):
        add(r["entity_id"], f"sdg_id_{r['sdg_id']}", 1.0)
    for target, own in coefficients.groupby("target"):
        raw = dict(zip(own["feature"], own["coef_raw"]))
        for entity, known in values.items():
            expected = raw["(intercept)"] + sum(c * known.get(f, 0.0) for f, c in raw.items() if f != "(intercept)")
            got = scored.loc[(entity, target)]
            assert np.isnan(expected) and np.isnan(got["predicted"]) or abs(got["predicted"] - expected) < 1e-3 * (
                1 + abs(expected))
            actual = last[entity].get(target, np.nan)
            assert got["actual"] == actual or np.isnan(got["actual"]) and np.isnan(actual)


def test_later_lines_win_and_missing_numbers_give_no_prediction(spark, sf0001, fitted):
    inputs = load_inputs(spark, sf0001, with_intensity=False)
    ingested = delivery_jobs.ingest(spark, sf0001)
    companies = scoring_jobs.latest_companies(ingested)
    one = companies.limit(1).drop("revenue", "region_code").withColumn("region_code", F.lit("nowhere"))
    odd = one.withColumn("revenue", F.explode(F.array(F.lit(None).cast("double"), F.lit(float("nan")), F.lit(1e9))))
    scored = scoring_jobs.scored_companies(odd, ingested, features.stored_vocabularies(inputs),
                                           submission_jobs.stored_run(inputs)).collect()
    assert sum(r["predicted"] is None for r in scored) == 4 and len(scored) == 6


def test_model_jobs_share_one_candidate_table(spark, sf0001, fitted, monkeypatch):
    def refused(*_, **__):
        raise AssertionError("the candidate table is already there")

    monkeypatch.setattr(features, "candidate_frame", refused)
    monkeypatch.setattr(model_jobs, "candidate_frame", refused)
    assert model_jobs.feature_variances(spark, sf0001).count() > 20
    assert model_jobs.log_revenue_cv_rmse(spark, sf0001).count() == 10


def test_written_tables_hold_features_then_key_then_targets(spark, sf0001, fitted):
    inputs = load_inputs(spark, sf0001, with_intensity=False)
    store = submission_jobs._store(spark, sf0001, "emission_model", submission_jobs.MODEL_TABLES)
    tables = submission_jobs.persisted_tables(inputs, store)
    assert tables.train.columns == [*tables.selected, "entity_id", "target_scope_1", "target_scope_2"]
    assert tables.holdout.columns == [*tables.selected, "entity_id"]


def test_moments_merge_to_those_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(moments, "TASKS_PER_BUNDLE", 2)
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(1e11, 1.0, 900), rng.normal(0, 5, 900), np.full(900, 3.0)])
    df = spark.createDataFrame([(*map(float, r), i % 3) for i, r in enumerate(x)], "a double, b double, c double, g int")
    found = moments.group_moments(df.repartition(7), [(c, F.col(c)) for c in "abc"], "g")
    for groups in ([0], [0, 2], None):
        own = x[np.isin(np.arange(900) % 3, groups if groups else [0, 1, 2])]
        n, mean, cross = found.combined(groups)
        assert n == len(own) and np.allclose(mean, own.mean(axis=0))
        assert np.allclose(cross / n, np.cov(own.T, bias=True), rtol=1e-3, atol=1e-3)
    with pytest.raises(Exception, match="NULL or NaN"):
        moments.group_moments(df.withColumn("b", F.lit(None).cast("double")), [("b", F.col("b"))], "g")
