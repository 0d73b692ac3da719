"""Richer per-company features: share-weighted intensities, sector
concentration, dominant sector, activity benefit/penalty totals and goal
counts.  Every part is a keyed aggregate joined on ``entity_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.functions.expressions import round6
from scopecast.operators import sectors as sec
from scopecast.operators.activities import activity_summary
from scopecast.operators.checks import rows_per_key
from scopecast.operators.entities import SPLIT, company_universe
from scopecast.plans.activity_jobs import COMPANIES_SQL
from scopecast.plans.features import LEVEL_1, LEVEL_2
from scopecast.plans.sector_jobs import WEIGHTED_INTENSITY_RAW_SQL, weighted_intensity_of
from scopecast.sources.tables import EmissionInputs, load_inputs

EXTENDED_COLUMNS = ["scope_1_intensity", "scope_2_intensity", "hhi_level_1", "hhi_level_2",
                    "n_sectors_level_2", "dominant_level_1_code", "benefit_total",
                    "penalty_total", "has_activity", "n_goals"]

# Extended features appended to the model candidates (booleans as 0/1).
MODEL_EXTRA_COLUMNS = ["scope_1_intensity", "scope_2_intensity", "hhi_level_1", "hhi_level_2",
                       "n_sectors_level_2", "benefit_total", "penalty_total", "has_activity"]


def extended_table(inputs: EmissionInputs) -> DataFrame:
    """entity_id, split and the extended features of every classified company."""
    companies = company_universe(inputs.train, inputs.holdout, columns=[]).join(
        sec.classified_entities(inputs.sectors), "entity_id", "inner")
    w = weighted_intensity_of(inputs.sectors, inputs.intensity).select(
        "entity_id", "scope_1_intensity", "scope_2_intensity")
    d1 = sec.diversification(inputs.sectors, LEVEL_1).select(
        "entity_id", F.col("hhi").alias("hhi_level_1"))
    d2 = sec.diversification(inputs.sectors, LEVEL_2).select(
        "entity_id", F.col("hhi").alias("hhi_level_2"),
        F.col("n_sectors").alias("n_sectors_level_2"))
    dom = sec.dominant(inputs.sectors, LEVEL_1, "dominant_level_1").select(
        "entity_id", "dominant_level_1_code")
    act = activity_summary(inputs.activities).select(
        "entity_id", "benefit_total", "penalty_total", "n_activities")
    goals = rows_per_key(inputs.goals).select("entity_id", F.col("n_rows").alias("n_goals"))
    out = companies
    for part in (w, d1, d2, dom, act, goals):
        out = out.join(part, "entity_id", "left")
    return out.select(
        "entity_id", SPLIT,
        round6("scope_1_intensity").alias("scope_1_intensity"),
        round6("scope_2_intensity").alias("scope_2_intensity"),
        "hhi_level_1", "hhi_level_2", "n_sectors_level_2", "dominant_level_1_code",
        round6(F.coalesce("benefit_total", F.lit(0.0))).alias("benefit_total"),
        round6(F.coalesce("penalty_total", F.lit(0.0))).alias("penalty_total"),
        (F.coalesce("n_activities", F.lit(0)) > 0).alias("has_activity"),
        F.coalesce("n_goals", F.lit(0)).cast("bigint").alias("n_goals"))


def extended_company_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extended features per company with a classified sector row."""
    return extended_table(load_inputs(spark, base_dir)).select("entity_id", SPLIT,
                                                                *EXTENDED_COLUMNS)


EXTENDED_COMPANY_FEATURES_SQL = f"""
WITH {COMPANIES_SQL},
kept AS (
  SELECT c.* FROM companies c
  WHERE c.entity_id IN (SELECT entity_id FROM sector_revenue WHERE nace_level_1_code IS NOT NULL)
),
w AS ({WEIGHTED_INTENSITY_RAW_SQL}),
cs AS (
  SELECT entity_id, 1 AS level, nace_level_1_code AS code,
         SUM(CASE WHEN isnan(revenue_pct) THEN NULL ELSE revenue_pct END) AS s
  FROM sector_revenue WHERE nace_level_1_code IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT entity_id, 2, nace_level_2_code,
         SUM(CASE WHEN isnan(revenue_pct) THEN NULL ELSE revenue_pct END)
  FROM sector_revenue WHERE nace_level_2_code IS NOT NULL GROUP BY 1, 2, 3
),
ct AS (SELECT *, SUM(s) OVER (PARTITION BY entity_id, level) AS total FROM cs),
div AS (
  SELECT entity_id, level, COUNT(*) AS n,
         ROUND(CASE WHEN MIN(total) = 0 THEN NULL ELSE SUM((s / total) * (s / total)) END, 6) AS hhi
  FROM ct GROUP BY 1, 2
),
dom AS (
  SELECT entity_id, code FROM (
    SELECT entity_id, code, ROW_NUMBER() OVER (PARTITION BY entity_id ORDER BY ROUND(s, 6) DESC, code) AS rn
    FROM cs WHERE level = 1) WHERE rn = 1
),
a AS (
  SELECT entity_id, COUNT(*) AS n,
         SUM(CASE WHEN env_score_adjustment < 0 AND NOT isnan(env_score_adjustment)
                  THEN env_score_adjustment END) AS b,
         SUM(CASE WHEN env_score_adjustment > 0 AND NOT isnan(env_score_adjustment)
                  THEN env_score_adjustment END) AS p
  FROM env_activities GROUP BY 1
),
g AS (SELECT entity_id, COUNT(*) AS n FROM sdg_commitments GROUP BY 1)
SELECT k.entity_id, k.split, ROUND(w.scope_1_intensity, 6) AS scope_1_intensity,
       ROUND(w.scope_2_intensity, 6) AS scope_2_intensity,
       d1.hhi AS hhi_level_1, d2.hhi AS hhi_level_2, d2.n AS n_sectors_level_2,
       dom.code AS dominant_level_1_code,
       ROUND(COALESCE(a.b, 0.0), 6) AS benefit_total, ROUND(COALESCE(a.p, 0.0), 6) AS penalty_total,
       COALESCE(a.n, 0) > 0 AS has_activity, COALESCE(g.n, 0) AS n_goals
FROM kept k
LEFT JOIN w ON w.entity_id = k.entity_id
LEFT JOIN div d1 ON d1.entity_id = k.entity_id AND d1.level = 1
LEFT JOIN div d2 ON d2.entity_id = k.entity_id AND d2.level = 2
LEFT JOIN dom ON dom.entity_id = k.entity_id
LEFT JOIN a ON a.entity_id = k.entity_id
LEFT JOIN g ON g.entity_id = k.entity_id
"""
