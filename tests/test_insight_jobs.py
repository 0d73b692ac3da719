"""Reports on emissions and models against plain recomputation."""

import math

import numpy as np
import pandas as pd

from scopecast.operators.indexing import with_running_totals
from scopecast.operators.moments import GroupMoments
from scopecast.plans import company_jobs, insight_jobs, model_jobs, sector_jobs, submission_jobs
from scopecast.sources.tables import TARGETS, read_table


def close(a, b):
    return (a is None or a != a) and (b is None or b != b) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-4)


def test_running_totals_cross_partitions(spark):
    rows = [(g, i, (i * 7) % 5) for g in "ab" for i in range(500)]
    df = spark.createDataFrame(rows, "g string, at int, n long").repartition(7)
    found = {(r["g"], r["at"]): r["total"] for r in with_running_totals(df, ["g"], "at", {"total": "n"}).collect()}
    for g in "ab":
        assert [found[g, i] for i in range(500)] == np.cumsum([(i * 7) % 5 for i in range(500)]).tolist()


def test_report_adds_up(spark, odd):
    report = insight_jobs.emissions_report(spark, odd).toPandas()
    inventory = submission_jobs.company_emissions_inventory(spark, odd).toPandas()
    for target, scope in zip(TARGETS, ["scope_1", "scope_2"]):
        own = report[report.target == target].groupby("dimension")[["n_reported", "n_predicted", "reported", "predicted"]].sum()
        assert set(own.index) == {"all", "region", "country", "sector"}
        for source in ("reported", "predicted"):
            rows = inventory[inventory.source == source]
            assert (own[f"n_{source}"] == len(rows)).all()
            assert np.allclose(own[source].astype(float), rows[scope].sum(), rtol=1e-9)


def test_peers_equal_plain_ranks(spark, sf0001):
    companies = read_table(spark, sf0001, "company_train").toPandas().drop_duplicates("entity_id")
    main = sector_jobs.dominant_sector(spark, sf0001).toPandas()[["entity_id", "dominant_level_2_code"]].dropna()
    known = companies[companies.revenue > 0].merge(main)
    found = insight_jobs.peer_benchmark(spark, sf0001).toPandas().set_index(["entity_id", "target"])
    assert len(found) == 2 * len(known)
    for target in TARGETS:
        known["x"] = known[target] / known.revenue * 1e6
        groups = known.groupby("dominant_level_2_code")["x"]
        median, lower = groups.transform("median"), groups.rank(method="min") - 1
        for i, r in known.iterrows():
            got = found.loc[r.entity_id, target]
            assert got.n_peers == groups.size()[r.dominant_level_2_code]
            assert close(got.peer_median, median[i]) and close(got.percentile, 100 * lower[i] / got.n_peers)


def test_gap_of_small_samples(spark):
    values = [("train", x) for x in (1, 2, 3, 4)] + [("holdout", x) for x in (3, 4)] + [("same", x) for x in (1, 2, 3, 4) * 2]
    df = spark.createDataFrame([(p, "f", 1, float(x)) for p, x in values],
                               "population string, feature string, position int, value double")
    found = {r["population"]: r for r in insight_jobs.distribution_gaps(df, ["holdout", "same"]).collect()}
    assert (found["holdout"]["gap"], found["holdout"]["n"], found["holdout"]["mean"]) == (0.5, 2, 3.5)
    assert found["same"]["gap"] == 0


def test_drift_covers_every_candidate(spark, sf0001):
    found = insight_jobs.feature_drift(spark, sf0001).toPandas().set_index(["population", "feature"])
    rows = company_jobs.candidate_features(spark, sf0001).toPandas()
    assert len(found) == 2 * rows.feature.nunique()
    for feature in ("revenue", "env_score_adjustment"):
        own = rows[rows.feature == feature]
        train, holdout = (np.sort(own[own.split == s].value) for s in ("train", "holdout"))
        at = np.concatenate([train, holdout])
        gap = np.abs(np.searchsorted(train, at, "right") / len(train) - np.searchsorted(holdout, at, "right") / len(holdout))
        got = found.loc["holdout", feature]
        assert close(got.gap, gap.max()) and close(got["mean"], holdout.mean()) and close(got.mean_train, train.mean())


def test_parts_add_up_to_the_prediction(spark, sf0001):
    rows = insight_jobs.prediction_breakdown(spark, sf0001).collect()
    predicted = {r["entity_id"]: r for r in submission_jobs.validate_and_predict(spark, sf0001).collect()}
    assert len(rows) == 2 * len(predicted)
    for r in rows:
        name = "s1_predictions" if r["target"] == "target_scope_1" else "s2_predictions"
        parts = r["base"] + sum(r[f] for f in insight_jobs.FAMILIES)
        assert math.isclose(parts, r["predicted"], rel_tol=1e-9, abs_tol=1e-2)
        assert math.isclose(predicted[r["entity_id"]][name], r["predicted"], rel_tol=1e-12)


def test_fold_error_from_moments(spark, sf0001):
    prep = model_jobs.prepare(insight_jobs.load_inputs(spark, sf0001, with_intensity=False))
    scores = model_jobs.cross_validated_rmse(spark, sf0001).toPandas().groupby("target").rmse.mean()
    for t in TARGETS:
        assert math.isclose(insight_jobs.fold_error(prep.fitted.moments, prep.selected, t), scores[t], rel_tol=1e-7)


def test_steps_find_the_features_that_matter():
    # Made-up rows: y depends on b, then on a; "copy" equals b and "flat" never changes.
    rng = np.random.default_rng(1)
    x = pd.DataFrame(rng.normal(size=(500, 3)), columns=["noise", "a", "b"]).assign(copy=lambda d: d.b, flat=3.0)
    x["y"] = 5 * x.b + 2 * x.a + rng.normal(size=500) * 0.1
    groups = {}
    for fold in range(5):
        own = x[fold::5].to_numpy()
        groups[fold] = float(len(own)), own.mean(axis=0), (own - own.mean(axis=0)).T @ (own - own.mean(axis=0))
    steps = insight_jobs.stepwise_features(GroupMoments(list(x.columns), groups), ["noise", "a", "b", "copy", "flat"], "y")
    assert [f for f, _ in steps][:3] == ["(intercept)", "b", "a"]
    assert not {"copy", "flat"} & {f for f, _ in steps}
    assert all(later < before for (_, before), (_, later) in zip(steps, steps[1:]))
