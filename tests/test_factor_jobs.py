import numpy as np
import pandas as pd
import pytest

from scopecast.plans.factor_jobs import fitted_sector_factors


def brute_force(base):
    """Dense least squares over the company by sector share matrix."""
    train = pd.read_parquet(f"{base}/company_train.parquet").drop_duplicates("entity_id")
    rows = pd.read_parquet(f"{base}/sector_revenue.parquet").dropna(subset=["nace_level_2_code"])
    pct = rows.pivot_table(index="entity_id", columns="nace_level_2_code", values="revenue_pct", aggfunc="sum")
    train = train[train.revenue > 0].set_index("entity_id")
    pct = pct[pct.index.isin(train.index) & (pct.sum(axis=1) != 0)].dropna(axis=1, how="all")
    train = train.loc[pct.index]
    shares = pct.fillna(0).div(pct.sum(axis=1), axis=0).to_numpy()
    y = train[["target_scope_1", "target_scope_2"]].div(train.revenue, axis=0).to_numpy() * 1e6
    return list(pct.columns), pct.notna().sum().tolist(), np.linalg.lstsq(shares, y, rcond=None)[0]


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_factors_equal_dense_least_squares(spark, request, folder):
    base = request.getfixturevalue(folder)
    codes, counts, factors = brute_force(base)
    got = fitted_sector_factors(spark, base).toPandas().sort_values("nace_level_2_code")
    assert got["nace_level_2_code"].tolist() == codes
    assert got["n_companies"].tolist() == counts
    np.testing.assert_allclose(got[["fitted_scope_1", "fitted_scope_2"]], factors, rtol=1e-6, atol=1e-6)
    catalogue = pd.read_parquet(f"{base}/sector_intensity.parquet").set_index("nace_level_2_code")
    expected = catalogue["scope_1_factor"].reindex(codes).to_numpy()
    np.testing.assert_array_equal(got["catalogue_scope_1"].to_numpy(), expected)


def test_odd_tables_give_factors(spark, odd):
    got = fitted_sector_factors(spark, odd).toPandas()
    assert got["nace_level_2_code"].is_unique
    assert got[["fitted_scope_1", "fitted_scope_2"]].notna().all(axis=None)
