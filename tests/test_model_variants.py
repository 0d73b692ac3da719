"""Model variants against a brute-force numpy version of the same fits.

The candidate table itself is checked against SQL elsewhere; here numpy
standardises, solves least squares with an intercept (minimum norm) and
scores, and the Spark jobs must give the same errors, predictions and
coefficients.
"""

import hashlib

import numpy as np
import pytest

from scopecast.plans import model_jobs as mj
from scopecast.plans import modeling as m
from scopecast.plans import submission_jobs as sj
from scopecast.sources.tables import TARGETS, load_inputs


def _fit(X, y):
    mu, sd = X.mean(0), X.std(0)
    sd = np.where(sd == 0, 1.0, sd)
    A = np.column_stack([np.ones(len(X)), (X - mu) / sd])
    coef, *_ = np.linalg.lstsq(A, y, rcond=None)
    return (lambda Z: np.column_stack([np.ones(len(Z)), (Z - mu) / sd]) @ coef), mu, sd, coef


def _variance_cut(X, names):
    return [n for n, v in zip(names, X.var(0)) if v > 0.05]


def _cv(train, features, target, transform=None, back=None):
    X = train[features].to_numpy(float)
    y = train[target].to_numpy(float)
    fit_y = transform(y) if transform else y
    out = {}
    for f in range(5):
        test = train.fold.to_numpy() == f
        pred = _fit(X[~test], fit_y[~test])[0](X[test])
        pred = back(pred) if back else pred
        out[f] = (int(test.sum()), float(np.sqrt(np.mean((y[test] - pred) ** 2))))
    return out


@pytest.fixture(scope="module")
def plain(spark, sf001):
    prep = mj.prepare(load_inputs(spark, sf001, with_intensity=False))
    return prep, prep.data.table.toPandas()


def _rows(df):
    return {(r.target, r.fold): (r.n, r.rmse) for r in df.collect()}


def _assert_cv(got, want_by_target, rel=1e-9):
    for t, want in want_by_target.items():
        for f, (n, rmse) in want.items():
            assert got[(t, f)][0] == n
            assert got[(t, f)][1] == pytest.approx(rmse, rel=rel)


def test_log_target_cv(spark, sf001, plain):
    prep, pdf = plain
    train = pdf[pdf.split == "train"]
    want = {t: _cv(train, prep.selected, t, np.log1p, np.expm1) for t in TARGETS}
    _assert_cv(_rows(mj.log_target_cv_rmse(spark, sf001)), want, rel=1e-7)


def test_log_revenue_cv(spark, sf001, plain):
    prep, pdf = plain
    train = pdf[pdf.split == "train"].copy()
    train["revenue"] = np.log1p(train["revenue"].to_numpy(float))
    feats = _variance_cut(train[prep.data.candidates].to_numpy(float), prep.data.candidates)
    want = {t: _cv(train, feats, t) for t in TARGETS}
    _assert_cv(_rows(mj.log_revenue_cv_rmse(spark, sf001)), want)


def test_correlation_model_cv(spark, sf001, plain):
    prep, pdf = plain
    train = pdf[pdf.split == "train"]
    want = {}
    for t in TARGETS:
        y = train[t].to_numpy(float)
        feats = []
        for c in prep.data.candidates:
            x = train[c].to_numpy(float)
            if x.std() > 0 and y.std() > 0 and abs(np.corrcoef(x, y)[0, 1]) >= 0.1:
                feats.append(c)
        want[t] = _cv(train, feats, t)
    _assert_cv(_rows(mj.correlation_model_cv_rmse(spark, sf001)), want, rel=1e-8)


def test_enriched_cv_and_predictions(spark, sf001):
    prep = mj.prepare(load_inputs(spark, sf001, with_intensity=True), enriched=True)
    pdf = prep.data.table.toPandas()
    train = pdf[pdf.split == "train"]
    hold = pdf[pdf.split == "holdout"].set_index("entity_id").sort_index()
    feats = _variance_cut(train[prep.data.candidates].to_numpy(float), prep.data.candidates)
    assert feats == prep.selected
    assert prep.data.candidates[-8:] == ["scope_1_intensity", "scope_2_intensity", "hhi_level_1",
                                         "hhi_level_2", "n_sectors_level_2", "benefit_total",
                                         "penalty_total", "has_activity"]
    _assert_cv(_rows(mj.enriched_cv_rmse(spark, sf001)),
               {t: _cv(train, feats, t) for t in TARGETS})
    got = sj.enriched_predictions(spark, sf001).toPandas().set_index("entity_id").sort_index()
    X = train[feats].to_numpy(float)
    for t, col in m.PREDICTION_NAMES.items():
        pred = _fit(X, train[t].to_numpy(float))[0](hold[feats].to_numpy(float))
        np.testing.assert_allclose(got[col].to_numpy(), pred, rtol=1e-8, atol=1e-6)


def test_holdout_split(spark, sf001, plain):
    prep, pdf = plain
    train = pdf[pdf.split == "train"]
    side = np.array(["validation" if int(hashlib.md5(f"42:{e}".encode()).hexdigest()[:8], 16)
                     % 100 < 20 else "train" for e in train.entity_id])
    X = train[prep.selected].to_numpy(float)
    got = {(r.target, r.side): (r.n, r.rmse) for r in mj.holdout_split_rmse(spark, sf001).collect()}
    for t in TARGETS:
        y = train[t].to_numpy(float)
        fit = _fit(X[side == "train"], y[side == "train"])[0]
        for s in ("train", "validation"):
            rows = side == s
            rmse = np.sqrt(np.mean((y[rows] - fit(X[rows])) ** 2))
            assert got[(t, s)][0] == rows.sum()
            assert got[(t, s)][1] == pytest.approx(rmse, rel=1e-9)


def test_log_target_predictions(spark, sf001, plain):
    prep, pdf = plain
    train = pdf[pdf.split == "train"]
    hold = pdf[pdf.split == "holdout"].set_index("entity_id").sort_index()
    got = mj.log_target_predictions(spark, sf001).toPandas().set_index("entity_id").sort_index()
    X = train[prep.selected].to_numpy(float)
    for t, col in m.PREDICTION_NAMES.items():
        fit = _fit(X, np.log1p(train[t].to_numpy(float)))[0]
        pred = np.expm1(fit(hold[prep.selected].to_numpy(float)))
        np.testing.assert_allclose(got[col].to_numpy(), pred, rtol=1e-7)
        assert (got[col] > -1).all()


def test_model_coefficients_predict_like_numpy(spark, sf001, plain):
    prep, pdf = plain
    train = pdf[pdf.split == "train"]
    coefs = mj.model_coefficients(spark, sf001).toPandas()
    X = train[prep.selected].to_numpy(float)
    for t in TARGETS:
        c = coefs[coefs.target == t].set_index("feature")
        assert list(c.index[:-1]) == prep.selected and c.index[-1] == "(intercept)"
        fit, mu, sd, _ = _fit(X, train[t].to_numpy(float))
        feats = c.loc[prep.selected]
        np.testing.assert_allclose(feats["mean"].to_numpy(), mu, rtol=1e-9)
        np.testing.assert_allclose(feats["std"].to_numpy(), X.std(0), rtol=1e-9)
        assert c.loc["(intercept)", "coef_scaled"] == pytest.approx(train[t].mean(), rel=1e-9)
        raw = c.loc["(intercept)", "coef_raw"] + X @ feats["coef_raw"].to_numpy()
        np.testing.assert_allclose(raw, fit(X), rtol=1e-6, atol=1e-6 * np.abs(fit(X)).max())


def test_log_target_rejects_targets_at_or_below_minus_one(spark):
    spec = m.TargetSpec("target_scope_1", log=True)
    df = spark.createDataFrame([(1, -1.0)], "entity_id bigint, target_scope_1 double")
    with pytest.raises(Exception, match="above -1"):
        df.select(spec.fit_column()).collect()


def test_enriched_cv_writes_no_joined_rows(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(m, "written_once", lambda df: written.append(df) or df)
    assert len(mj.enriched_cv_rmse(spark, sf0001).collect()) == 10
    assert not written
