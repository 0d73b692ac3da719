import pytest
from pyspark.sql import Row

from scopecast.operators import sectors as sec
from scopecast.plans import sector_jobs as sj
from tests.compare import assert_same_rows, duck_frame

CASES = [
    ("sector_share_pivot", sj.SECTOR_SHARE_PIVOT_SQL, ["entity_id", "nace_level_1_code"]),
    ("sector_level2_shares", sj.SECTOR_LEVEL2_SHARES_SQL, ["entity_id", "nace_level_2_code"]),
    ("sector_features", sj.SECTOR_FEATURES_SQL, ["entity_id", "feature"]),
    ("sector_diversification", sj.SECTOR_DIVERSIFICATION_SQL, ["entity_id", "level"]),
    ("dominant_sector", sj.DOMINANT_SECTOR_SQL, ["entity_id"]),
    ("sector_weighted_intensity", sj.SECTOR_WEIGHTED_INTENSITY_SQL, ["entity_id"]),
    ("intensity_based_estimate", sj.INTENSITY_BASED_ESTIMATE_SQL, ["entity_id"]),
    ("intensity_estimate_rmse", sj.INTENSITY_ESTIMATE_RMSE_SQL, ["target"]),
    ("sector_revenue_exposure", sj.SECTOR_REVENUE_EXPOSURE_SQL, ["nace_level_1_code"]),
    ("share_total_mismatch", sj.SHARE_TOTAL_MISMATCH_SQL, ["entity_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, key):
    got = getattr(sj, name)(spark, sf001)
    assert_same_rows(got, duck_frame(sf001, sql), key)


@pytest.mark.parametrize("name,sql,key", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_odd_tables(spark, odd, name, sql, key):
    got = getattr(sj, name)(spark, odd)
    assert_same_rows(got, duck_frame(odd, sql), key)


def _sectors(spark, rows):
    return spark.createDataFrame(
        [Row(entity_id=e, nace_level_1_code=c1, nace_level_1_name=None,
             nace_level_2_code=c2, nace_level_2_name=None, revenue_pct=p)
         for e, c1, c2, p in rows],
        "entity_id bigint, nace_level_1_code string, nace_level_1_name string, "
        "nace_level_2_code string, nace_level_2_name string, revenue_pct double")


def test_pivot_repeats_count_and_missing_codes_are_zero(spark):
    df = _sectors(spark, [(1, "C", "10", 25.0), (1, "C", "10", 25.0), (1, "J", "62", 50.0),
                          (2, None, None, 100.0)])
    rows = {(r.entity_id, r.nace_level_1_code): r.share_pct
            for r in sec.share_pivot_long(df, ["A", "C", "J"], ["a", "c", "j"]).collect()}
    assert rows == {(1, "A"): 0.0, (1, "C"): 50.0, (1, "J"): 50.0}


def test_dominant_ties_go_to_lowest_code(spark):
    df = _sectors(spark, [(1, "J", "62", 30.0), (1, "C", "10", 20.0), (1, "C", "11", 10.0),
                          (1, "B", "05", 40.0)])
    r = sec.dominant(df, "nace_level_1_code", "d").collect()[0]
    assert (r.d_code, r.d_pct) == ("B", 40.0)
    df2 = _sectors(spark, [(1, "J", "62", 30.0), (1, "C", "10", 20.0), (1, "C", "11", 10.0)])
    r = sec.dominant(df2, "nace_level_1_code", "d").collect()[0]
    assert (r.d_code, r.d_pct) == ("C", 30.0)


def test_hhi_is_scale_free_and_null_on_zero_total(spark):
    pct = _sectors(spark, [(1, "A", "01", 60.0), (1, "B", "05", 40.0), (2, "A", "01", 0.0)])
    frac = _sectors(spark, [(1, "A", "01", 0.6), (1, "B", "05", 0.4)])
    a = {r.entity_id: r.hhi for r in sec.diversification(pct, "nace_level_1_code").collect()}
    b = {r.entity_id: r.hhi for r in sec.diversification(frac, "nace_level_1_code").collect()}
    assert a[1] == pytest.approx(0.52) and b[1] == pytest.approx(0.52)
    assert a[2] is None


def test_weighted_intensity_skips_null_factors(spark):
    df = _sectors(spark, [(1, "A", "01", 50.0), (1, "B", "05", 50.0), (2, "Z", "99", 10.0)])
    cat = spark.createDataFrame([("01", 10.0, None), ("05", 20.0, 4.0)],
                                "nace_level_2_code string, scope_1_factor double, scope_2_factor double")
    rows = {r.entity_id: r for r in sec.weighted_intensity(
        df, cat, [("scope_1_factor", "s1"), ("scope_2_factor", "s2")]).collect()}
    assert rows[1].s1 == 15.0 and rows[1].s2 == 4.0 and rows[1].covered_pct == 100.0
    assert rows[2].s1 is None and rows[2].covered_pct == 0.0
