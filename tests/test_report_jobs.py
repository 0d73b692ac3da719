"""Model reports against the single jobs they build on."""

import math

from scopecast.plans import model_jobs, report_jobs, submission_jobs


def test_intervals_are_residual_quantiles(spark, sf0001):
    residuals: dict[str, list[float]] = {}
    for r in model_jobs.out_of_fold_predictions(spark, sf0001).collect():
        residuals.setdefault(r["target"], []).append(r["actual"] - r["predicted"])
    predicted = {r["entity_id"]: r for r in submission_jobs.validate_and_predict(spark, sf0001).collect()}
    rows = report_jobs.prediction_intervals(spark, sf0001).collect()
    assert len(rows) == 2 * len(predicted)
    for r in rows:
        own = sorted(residuals[r["target"]])
        low, high = own[math.ceil(len(own) * 5 / 100) - 1], own[math.ceil(len(own) * 95 / 100) - 1]
        assert math.isclose(r["lower"], r["predicted"] + low, rel_tol=1e-9, abs_tol=1e-3)
        assert math.isclose(r["upper"], r["predicted"] + high, rel_tol=1e-9, abs_tol=1e-3)


def test_segments_cover_all_rows(spark, sf0001):
    rows = report_jobs.error_by_segment(spark, sf0001).collect()
    n = model_jobs.fold_assignment(spark, sf0001).count()
    for dimension in ("revenue_decile", "region", "sector"):
        own = [r for r in rows if r["dimension"] == dimension and r["target"] == "target_scope_1"]
        assert sum(r["n"] for r in own) == n
        assert math.isclose(sum(r["error_share"] for r in own), 1, rel_tol=1e-9)


def test_segments_read_written_errors_and_companies(spark, sf0001, monkeypatch):
    written, write = [], report_jobs.m.written_once
    monkeypatch.setattr(report_jobs.m, "written_once", lambda df: written.append(set(df.columns)) or write(df))
    report = report_jobs.error_by_segment(spark, sf0001)
    assert written == [{"entity_id", "target", "error"}, {"entity_id", "region_code", "revenue"}]
    # Every company counts once per dimension and target, however the scores were found.
    assert len({r["n"] for r in report.groupBy("dimension", "target").agg({"n": "sum"}).toDF("d", "t", "n").collect()}) == 1
