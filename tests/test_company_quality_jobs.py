import pytest
from pyspark.sql import Row

from scopecast.operators import checks
from scopecast.operators.entities import known_ids
from scopecast.plans import company_jobs as cj
from scopecast.plans import quality_jobs as qj
from scopecast.sources.tables import load_inputs
from tests.compare import assert_same_rows, duck_frame

CASES = [
    (cj, "region_indicators", cj.REGION_INDICATORS_SQL, ["entity_id", "feature"]),
    (cj, "goal_counts", cj.GOAL_COUNTS_SQL, ["entity_id", "sdg_id"]),
    (cj, "goal_features", cj.GOAL_FEATURES_SQL, ["entity_id", "feature"]),
    (cj, "candidate_features", cj.CANDIDATE_FEATURES_SQL, ["entity_id", "feature"]),
    (cj, "composite_score_residuals", cj.COMPOSITE_SCORE_RESIDUALS_SQL, ["entity_id"]),
    (qj, "orphan_child_rows", qj.ORPHAN_CHILD_ROWS_SQL, ["table_name", "entity_id"]),
    (qj, "duplicate_entity_rows", qj.DUPLICATE_ENTITY_ROWS_SQL, ["table_name", "entity_id"]),
    (qj, "holdout_coverage", qj.HOLDOUT_COVERAGE_SQL, ["entity_id"]),
    (qj, "data_contract_checks", qj.DATA_CONTRACT_CHECKS_SQL, ["check", "table_name"]),
]
IDS = [c[1] for c in CASES]


@pytest.mark.parametrize("mod,name,sql,key", CASES, ids=IDS)
def test_matches_sql(spark, sf001, mod, name, sql, key):
    assert_same_rows(getattr(mod, name)(spark, sf001), duck_frame(sf001, sql), key)


@pytest.mark.parametrize("mod,name,sql,key", CASES, ids=IDS)
def test_odd_tables(spark, odd, mod, name, sql, key):
    assert_same_rows(getattr(mod, name)(spark, odd), duck_frame(odd, sql), key)


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [Row(entity_id=1, a=None, b=2.0), Row(entity_id=1, a=None, b=2.0),
         Row(entity_id=2, a="x", b=1.0), Row(entity_id=2, a="y", b=1.0),
         Row(entity_id=3, a="z", b=1.0)], "entity_id bigint, a string, b double")
    got = {r.entity_id: (r.n_rows, r.identical) for r in checks.duplicate_rows(df).collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_contract_checks_read_each_table_once(spark, sf0001):
    counts = qj.rule_counts(load_inputs(spark, sf0001, with_intensity=False))
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 5


def test_known_ids_stay_in_small_shares(spark):
    """Shares of the ids are not merged until one per core is left."""
    def ids(*values):
        return spark.createDataFrame([(v,) for v in values], "entity_id bigint")

    known = known_ids(ids(1, 1, 2, None), ids(3))
    assert known.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [tuple(r) for r in checks.orphan_rows(ids(1, 5, 5, None), known).collect()] == [(5, 2)]
