from pyspark.sql import Row

from scopecast.operators.activities import activity_profile, activity_type_totals
from scopecast.plans import activity_jobs
from tests.compare import assert_same_rows, duck_frame


def test_net_adjustment_matches_sql(spark, sf001):
    got = activity_jobs.net_activity_adjustment(spark, sf001)
    expected = duck_frame(sf001, activity_jobs.NET_ACTIVITY_ADJUSTMENT_SQL)
    assert_same_rows(got, expected, ["entity_id"])


def test_net_adjustment_odd_tables(spark, odd):
    got = activity_jobs.net_activity_adjustment(spark, odd)
    expected = duck_frame(odd, activity_jobs.NET_ACTIVITY_ADJUSTMENT_SQL)
    assert_same_rows(got, expected, ["entity_id"])


def test_activity_profile_matches_sql(spark, sf001):
    got = activity_jobs.activity_profile(spark, sf001)
    expected = duck_frame(sf001, activity_jobs.ACTIVITY_PROFILE_SQL)
    assert_same_rows(got, expected, ["entity_id"])


def test_activity_type_totals_matches_sql(spark, odd):
    got = activity_jobs.activity_type_totals(spark, odd)
    expected = duck_frame(odd, activity_jobs.ACTIVITY_TYPE_TOTALS_SQL)
    assert_same_rows(got, expected, ["entity_id", "activity_type"])


def test_nan_is_skipped_and_types_fold(spark):
    acts = spark.createDataFrame([
        Row(entity_id=1, activity_type="Waste handling ", activity_code="A", env_score_adjustment=0.3),
        Row(entity_id=1, activity_type=" waste handling", activity_code="B", env_score_adjustment=float("nan")),
        Row(entity_id=1, activity_type="Water", activity_code="C", env_score_adjustment=-0.5),
        Row(entity_id=2, activity_type=None, activity_code="D", env_score_adjustment=None),
    ], "entity_id bigint, activity_type string, activity_code string, env_score_adjustment double")
    companies = spark.createDataFrame([(1,), (2,), (3,)], "entity_id bigint")
    rows = {r.entity_id: r for r in activity_profile(companies, acts).collect()}
    assert rows[1].n_activities == 3 and rows[1].n_types == 2
    assert rows[1].benefit_total == -0.5 and rows[1].penalty_total == 0.3
    assert abs(rows[1].net_total - (-0.2)) < 1e-12
    assert rows[2].n_activities == 1 and rows[2].n_types == 0 and rows[2].net_total == 0.0
    assert rows[3].n_activities == 0 and rows[3].has_activity is False
    totals = {(r.entity_id, r.activity_type): (r.n, r.adjustment_sum)
              for r in activity_type_totals(acts).collect()}
    assert totals == {(1, "waste handling"): (2, 0.3), (1, "water"): (1, -0.5)}
