"""Activity jobs: net adjustment, activity profile and per-type totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.functions.expressions import round6
from scopecast.operators.activities import activity_profile as profile_of
from scopecast.operators.activities import activity_type_totals as type_totals_of
from scopecast.operators.entities import SPLIT, company_universe
from scopecast.plans.features import ADJUSTMENT, activity_net
from scopecast.sources.tables import load_inputs

# Company universe shared by the reference SQL below: training ids first
# (exact copies once), then holdout ids that are not training ids.
COMPANIES_SQL = """
companies AS (
  SELECT DISTINCT entity_id, 'train' AS split FROM company_train
  UNION ALL
  SELECT DISTINCT entity_id, 'holdout' AS split FROM company_holdout
  WHERE entity_id NOT IN (SELECT entity_id FROM company_train)
)"""

NET_ACTIVITY_ADJUSTMENT_SQL = f"""
WITH {COMPANIES_SQL},
net AS (
  SELECT entity_id,
         SUM(CASE WHEN isnan(env_score_adjustment) THEN NULL
                  ELSE env_score_adjustment END) AS s
  FROM env_activities GROUP BY entity_id
)
SELECT c.entity_id, c.split, ROUND(COALESCE(n.s, 0.0), 6) AS env_score_adjustment
FROM companies c LEFT JOIN net n ON n.entity_id = c.entity_id
"""


def net_activity_adjustment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net environmental-score adjustment per company (0 without activities).

    One row per company of either company table; the sum runs over every
    activity row of the company (repeats count, NULL/NaN skipped).
    """
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    companies = company_universe(inputs.train, inputs.holdout, columns=[])
    out = companies.join(activity_net(inputs.activities), "entity_id", "left")
    return out.select("entity_id", SPLIT,
                      round6(F.coalesce(ADJUSTMENT, F.lit(0.0))).alias(ADJUSTMENT))


ACTIVITY_PROFILE_SQL = f"""
WITH {COMPANIES_SQL},
a AS (
  SELECT entity_id,
         CASE WHEN isnan(env_score_adjustment) THEN NULL ELSE env_score_adjustment END AS v,
         lower(regexp_replace(activity_type, '^\\s+|\\s+$', '', 'g')) AS t
  FROM env_activities
),
s AS (
  SELECT entity_id, COUNT(*) AS n_activities, COUNT(DISTINCT t) AS n_types,
         SUM(CASE WHEN v < 0 THEN v END) AS b, SUM(CASE WHEN v > 0 THEN v END) AS p,
         SUM(v) AS net
  FROM a GROUP BY entity_id
)
SELECT c.entity_id, c.split,
       COALESCE(s.n_activities, 0) AS n_activities, COALESCE(s.n_types, 0) AS n_types,
       ROUND(COALESCE(s.b, 0.0), 6) AS benefit_total,
       ROUND(COALESCE(s.p, 0.0), 6) AS penalty_total,
       ROUND(COALESCE(s.net, 0.0), 6) AS net_total,
       COALESCE(s.n_activities, 0) > 0 AS has_activity
FROM companies c LEFT JOIN s ON s.entity_id = c.entity_id
"""


def activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company: activity rows, distinct normalised types, benefit, penalty
    and net totals, and whether it has any activity at all."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    companies = company_universe(inputs.train, inputs.holdout, columns=[])
    return profile_of(companies, inputs.activities).select(
        "entity_id", SPLIT, "n_activities", "n_types", "benefit_total",
        "penalty_total", "net_total", "has_activity")


ACTIVITY_TYPE_TOTALS_SQL = """
WITH a AS (
  SELECT entity_id,
         lower(regexp_replace(activity_type, '^\\s+|\\s+$', '', 'g')) AS activity_type,
         CASE WHEN isnan(env_score_adjustment) THEN NULL ELSE env_score_adjustment END AS v
  FROM env_activities WHERE activity_type IS NOT NULL
)
SELECT entity_id, activity_type, COUNT(*) AS n, ROUND(COALESCE(SUM(v), 0.0), 6) AS adjustment_sum
FROM a GROUP BY entity_id, activity_type
"""


def activity_type_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and adjustment sum per entity and normalised activity type,
    over every entity id of the activity table."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    return type_totals_of(inputs.activities).select(
        "entity_id", "activity_type", "n", "adjustment_sum")
