import numpy as np
import pandas as pd

from scopecast.plans.model_jobs import model_coefficients
from scopecast.plans.submission_jobs import company_emissions_inventory, validate_and_predict


def test_every_company_once_with_reported_or_predicted_scopes(spark, sf0001):
    got = company_emissions_inventory(spark, sf0001).toPandas().set_index("entity_id")
    train = pd.read_parquet(f"{sf0001}/company_train.parquet").drop_duplicates("entity_id").set_index("entity_id")
    holdout = pd.read_parquet(f"{sf0001}/company_holdout.parquet").drop_duplicates("entity_id").set_index("entity_id")
    holdout = holdout[~holdout.index.isin(train.index)]
    assert got.index.is_unique and set(got.index) == set(train.index) | set(holdout.index)
    assert got.notna().all(axis=None)

    reported = got[got.source == "reported"]
    assert set(reported.index) == set(train.index)
    np.testing.assert_array_equal(reported.scope_1, train.target_scope_1.reindex(reported.index))

    predicted = got[got.source == "predicted"]
    joined = validate_and_predict(spark, sf0001).toPandas().set_index("entity_id")
    np.testing.assert_array_equal(predicted.scope_2.reindex(joined.index), joined.s2_predictions)

    # The others have no classified sector: score them by hand from the published coefficients.
    left = predicted[~predicted.index.isin(joined.index)]
    assert len(left)
    fits = model_coefficients(spark, sf0001).toPandas()
    fits = fits[fits.target == "target_scope_1"].set_index("feature")
    x = holdout.reindex(left.index)
    activities = pd.read_parquet(f"{sf0001}/env_activities.parquet").groupby("entity_id").env_score_adjustment.sum()
    x["env_score_adjustment"] = activities.reindex(x.index).fillna(0)
    goals = pd.read_parquet(f"{sf0001}/sdg_commitments.parquet").value_counts(["entity_id", "sdg_id"])
    expected = np.zeros(len(x))
    for feature, fit in fits.iterrows():
        if feature == "(intercept)":
            expected += fit["coef_raw"]
        elif feature in x:
            expected += fit["coef_raw"] * x[feature].to_numpy()
        elif feature.startswith("region_code_"):
            expected += fit["coef_raw"] * (x.region_code == feature.removeprefix("region_code_")).to_numpy()
        elif feature.startswith("sdg_id_"):
            goal = int(feature.removeprefix("sdg_id_"))
            expected += fit["coef_raw"] * np.array([goals.get((e, goal), 0) for e in x.index])
    np.testing.assert_allclose(left.scope_1, expected, rtol=1e-4, atol=1)
