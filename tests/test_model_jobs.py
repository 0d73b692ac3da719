import numpy as np
import pytest

from scopecast.plans import model_jobs as mj
from scopecast.plans import modeling as m
from scopecast.plans import submission_jobs as sj
from scopecast.sources.tables import load_inputs
from tests.compare import assert_same_rows, duck_frame

SQL_CASES = [
    (mj, "feature_variances", mj.FEATURE_VARIANCES_SQL, ["feature"]),
    (mj, "fold_assignment", mj.FOLD_ASSIGNMENT_SQL, ["entity_id"]),
    (mj, "standardized_train_features", mj.STANDARDIZED_TRAIN_FEATURES_SQL, ["entity_id", "feature"]),
    (mj, "correlation_selection", mj.CORRELATION_SELECTION_SQL, ["target", "feature"]),
    (sj, "feature_tables", sj.FEATURE_TABLES_SQL, ["entity_id", "feature"]),
]


@pytest.mark.parametrize("mod,name,sql,key", SQL_CASES, ids=[c[1] for c in SQL_CASES])
def test_matches_sql(spark, sf001, mod, name, sql, key):
    assert_same_rows(getattr(mod, name)(spark, sf001), duck_frame(sf001, sql), key,
                     rel=1e-7)


@pytest.fixture(scope="module")
def model_rows(spark, sf001):
    prep = mj.prepare(load_inputs(spark, sf001, with_intensity=False))
    pdf = prep.data.table.toPandas()
    return prep, pdf


def _numpy_fit(X, y):
    """Brute force: standardise, least squares with an intercept column."""
    mu, sd = X.mean(0), X.std(0)
    sd[sd == 0] = 1
    A = np.column_stack([np.ones(len(X)), (X - mu) / sd])
    coef, *_ = np.linalg.lstsq(A, y, rcond=None)
    return lambda Z: np.column_stack([np.ones(len(Z)), (Z - mu) / sd]) @ coef


def test_cv_rmse_matches_numpy(spark, sf001, model_rows):
    prep, pdf = model_rows
    got = {(r.target, r.fold): (r.n, r.rmse) for r in mj.cross_validated_rmse(spark, sf001).collect()}
    train = pdf[pdf.split == "train"]
    X = train[prep.selected].to_numpy(float)
    for t in ["target_scope_1", "target_scope_2"]:
        y = train[t].to_numpy(float)
        for f in range(5):
            test = train.fold.to_numpy() == f
            pred = _numpy_fit(X[~test], y[~test])(X[test])
            rmse = np.sqrt(np.mean((y[test] - pred) ** 2))
            assert got[(t, f)][0] == test.sum()
            assert got[(t, f)][1] == pytest.approx(rmse, rel=1e-9)


def test_fold_errors_need_no_pass_over_the_rows(spark, model_rows):
    """They come from the folds' moments, which the fits have found already."""
    prep, _ = model_rows
    specs = m.target_specs()
    run = m.fit_models(prep.data, specs, {s.column: prep.selected for s in specs}, prep.fitted)
    scores = m.cv_rmse(run)
    assert scores.inputFiles() == [] and scores.count() == 10


def test_oof_predictions_agree_with_fold_rmse(spark, sf001):
    oof = mj.out_of_fold_predictions(spark, sf001).toPandas()
    cv = {(r.target, r.fold): r.rmse for r in mj.cross_validated_rmse(spark, sf001).collect()}
    for (t, f), g in oof.groupby(["target", "fold"]):
        assert np.sqrt(np.mean((g.actual - g.predicted) ** 2)) == pytest.approx(cv[(t, f)], rel=1e-9)


def test_holdout_predictions_match_numpy(spark, sf001, model_rows):
    prep, pdf = model_rows
    got = sj.validate_and_predict(spark, sf001).toPandas().set_index("entity_id").sort_index()
    train, hold = pdf[pdf.split == "train"], pdf[pdf.split == "holdout"].set_index("entity_id").sort_index()
    X = train[prep.selected].to_numpy(float)
    for t, col in m.PREDICTION_NAMES.items():
        pred = _numpy_fit(X, train[t].to_numpy(float))(hold[prep.selected].to_numpy(float))
        np.testing.assert_allclose(got[col].to_numpy(), pred, rtol=1e-8, atol=1e-6)


def test_submission_round_trip(spark, sf001):
    preds = sj.validate_and_predict(spark, sf001).toPandas().sort_values("entity_id")
    sub = sj.holdout_submission(spark, sf001).toPandas().sort_values("row_index")
    assert list(sub.row_index) == list(range(len(preds)))
    assert list(sub.entity_id) == list(preds.entity_id)
    np.testing.assert_array_equal(sub.s1_predictions.to_numpy(), preds.s1_predictions.to_numpy())
    path = sj.emission_model(spark, sf001).submission_path
    with open(path.replace("file:", ""), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",entity_id,s1_predictions,s2_predictions"


def test_residuals_sum_to_zero(spark, sf001):
    res = mj.train_residuals(spark, sf001).toPandas()
    for t, g in res.groupby("target"):
        assert abs(g.residual.sum()) <= 1e-6 * np.abs(g.actual).sum()


def test_summary_is_mean_and_population_std(spark, sf001):
    cv = mj.cross_validated_rmse(spark, sf001).toPandas()
    summary = {r.target: r for r in mj.cv_rmse_summary(spark, sf001).collect()}
    for t, g in cv.groupby("target"):
        assert summary[t].folds == 5
        assert summary[t].mean_rmse == pytest.approx(g.rmse.mean())
        assert summary[t].std_rmse == pytest.approx(g.rmse.std(ddof=0))
