"""Company-level feature jobs: region indicators, goal counts, the full
candidate feature list and the composite-score check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.functions.expressions import round6
from scopecast.functions.reshape import to_long
from scopecast.operators.encoding import fit_vocabulary, one_hot
from scopecast.operators.entities import SPLIT, company_universe
from scopecast.plans.activity_jobs import COMPANIES_SQL
from scopecast.plans.features import (GOAL, REGION, candidate_frame, goal_count_wide,
                                      goal_names, region_names)
from scopecast.sources.tables import load_inputs, read_table

REGION_INDICATORS_SQL = f"""
WITH {COMPANIES_SQL},
reg AS (
  SELECT DISTINCT entity_id, region_code FROM company_train
  UNION ALL
  SELECT entity_id, region_code FROM company_holdout
  WHERE entity_id NOT IN (SELECT entity_id FROM company_train)
),
vocab AS (SELECT DISTINCT region_code AS code FROM company_train WHERE region_code IS NOT NULL)
SELECT c.entity_id, c.split, 'region_code_' || v.code AS feature,
       CAST(COALESCE(r.region_code = v.code, false) AS INTEGER) AS value
FROM companies c JOIN reg r ON r.entity_id = c.entity_id CROSS JOIN vocab v
"""


def region_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot region indicators per company; the vocabulary is fitted on the
    training companies and reused for holdout (unseen codes give all 0)."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    vocab = fit_vocabulary(inputs.train, REGION)
    companies = company_universe(inputs.train, inputs.holdout, columns=[REGION])
    wide = one_hot(companies, REGION, vocab)
    return to_long(wide, ["entity_id", SPLIT], region_names(vocab),
                   position_col=None, value_type="int")


GOAL_COUNTS_SQL = """
SELECT entity_id, sdg_id, COUNT(*) AS n FROM sdg_commitments GROUP BY 1, 2
"""


def goal_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commitments per (entity, goal id), repeated rows each counting; every
    entity id of the goal table, known company or not."""
    goals = read_table(spark, base_dir, "sdg_commitments")
    return (goals.where(F.col("entity_id").isNotNull() & F.col(GOAL).isNotNull())
            .groupBy("entity_id", GOAL).agg(F.count(F.lit(1)).alias("n")))


GOAL_FEATURES_SQL = f"""
WITH {COMPANIES_SQL},
vocab AS (SELECT DISTINCT sdg_id FROM sdg_commitments WHERE sdg_id IS NOT NULL),
cnt AS (SELECT entity_id, sdg_id, COUNT(*) AS n FROM sdg_commitments GROUP BY 1, 2)
SELECT c.entity_id, c.split, 'sdg_id_' || CAST(v.sdg_id AS VARCHAR) AS feature,
       COALESCE(n.n, 0) AS value
FROM companies c CROSS JOIN vocab v
LEFT JOIN cnt n ON n.entity_id = c.entity_id AND n.sdg_id = v.sdg_id
"""


def goal_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company and goal id of the table: how many commitments it lists (0
    for companies without commitments)."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    vocab = fit_vocabulary(inputs.goals, GOAL, numeric=True)
    names = goal_names(vocab)
    companies = company_universe(inputs.train, inputs.holdout, columns=[])
    wide = companies.join(goal_count_wide(inputs.goals, vocab), "entity_id", "left")
    wide = wide.withColumns({n: F.coalesce(n, F.lit(0)).cast("bigint") for n in names})
    return to_long(wide, ["entity_id", SPLIT], names, position_col=None, value_type="bigint")


def candidate_long(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    frame = candidate_frame(inputs)
    out = to_long(frame.df, ["entity_id", SPLIT], frame.candidates)
    return out.withColumn("value", round6("value"))


def candidate_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate model feature per company before selection, in model
    order: base columns, region indicators, level-1 shares, net adjustment,
    goal counts.  Only companies with a classified sector row appear."""
    return candidate_long(spark, base_dir).select(
        "entity_id", SPLIT, "feature", "position", "value")


COMPOSITE_SCORE_RESIDUALS_SQL = f"""
WITH {COMPANIES_SQL},
s AS (
  SELECT DISTINCT entity_id, overall_score, environmental_score, social_score, governance_score
  FROM company_train
  UNION ALL
  SELECT entity_id, overall_score, environmental_score, social_score, governance_score
  FROM company_holdout WHERE entity_id NOT IN (SELECT entity_id FROM company_train)
),
r AS (
  SELECT c.entity_id, c.split,
         0.45 * environmental_score + 0.30 * social_score + 0.25 * governance_score AS comp,
         overall_score
  FROM companies c JOIN s ON s.entity_id = c.entity_id
)
SELECT entity_id, split, ROUND(comp, 6) AS composite, ROUND(overall_score - comp, 6) AS residual,
       ABS(ROUND(overall_score - comp, 6)) <= 0.001 AS consistent
FROM r
"""

# Weights of the overall score: environmental, social, governance.
COMPOSITE_WEIGHTS = (0.45, 0.30, 0.25)


def composite_score(e, s, g, weights=COMPOSITE_WEIGHTS):
    """0.45 E + 0.30 S + 0.25 G as a column expression."""
    we, ws, wg = weights
    return F.lit(we) * e + F.lit(ws) * s + F.lit(wg) * g


def composite_score_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recompute the overall score from its parts and report the gap; a gap
    of at most 0.001 counts as consistent."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    companies = company_universe(
        inputs.train, inputs.holdout,
        columns=["overall_score", "environmental_score", "social_score", "governance_score"])
    comp = composite_score(F.col("environmental_score"), F.col("social_score"),
                           F.col("governance_score"))
    residual = round6(F.col("overall_score") - comp)
    return companies.select(
        "entity_id", SPLIT, round6(comp).alias("composite"), residual.alias("residual"),
        (F.abs(residual) <= F.lit(0.001)).alias("consistent"))


def _region_and_base_sql() -> str:
    return """
base AS (
  SELECT DISTINCT entity_id, region_code, revenue, overall_score, environmental_score,
         social_score, governance_score FROM company_train
  UNION ALL
  SELECT entity_id, region_code, revenue, overall_score, environmental_score, social_score,
         governance_score FROM company_holdout
  WHERE entity_id NOT IN (SELECT entity_id FROM company_train)
)"""


# Candidate features in long form with unrounded values; the building block
# of the feature, selection and correlation reference SQL.
CANDIDATES_RAW_SQL = f"""
WITH {COMPANIES_SQL},
{_region_and_base_sql()},
kept AS (
  SELECT c.entity_id, c.split FROM companies c
  WHERE c.entity_id IN (SELECT entity_id FROM sector_revenue WHERE nace_level_1_code IS NOT NULL)
),
rv AS (SELECT code, ROW_NUMBER() OVER (ORDER BY code) AS k
       FROM (SELECT DISTINCT region_code AS code FROM company_train WHERE region_code IS NOT NULL)),
sv AS (SELECT code, ROW_NUMBER() OVER (ORDER BY code) AS k
       FROM (SELECT DISTINCT nace_level_1_code AS code FROM sector_revenue
             WHERE nace_level_1_code IS NOT NULL)),
gv AS (SELECT sdg_id, ROW_NUMBER() OVER (ORDER BY sdg_id) AS k
       FROM (SELECT DISTINCT sdg_id FROM sdg_commitments WHERE sdg_id IS NOT NULL)),
nr AS (SELECT COUNT(*) AS n FROM rv),
ns AS (SELECT COUNT(*) AS n FROM sv),
ss AS (
  SELECT entity_id, nace_level_1_code AS code,
         SUM(CASE WHEN isnan(revenue_pct) THEN NULL ELSE revenue_pct END) AS s
  FROM sector_revenue WHERE nace_level_1_code IS NOT NULL GROUP BY 1, 2
),
adj AS (
  SELECT entity_id,
         SUM(CASE WHEN isnan(env_score_adjustment) THEN NULL ELSE env_score_adjustment END) AS a
  FROM env_activities GROUP BY 1
),
gc AS (SELECT entity_id, sdg_id, COUNT(*) AS n FROM sdg_commitments GROUP BY 1, 2),
b AS (SELECT k.entity_id, k.split, base.* EXCLUDE (entity_id)
      FROM kept k JOIN base ON base.entity_id = k.entity_id)
SELECT entity_id, split, 'revenue' AS feature, 1 AS position, revenue AS value FROM b
UNION ALL SELECT entity_id, split, 'overall_score', 2, overall_score FROM b
UNION ALL SELECT entity_id, split, 'environmental_score', 3, environmental_score FROM b
UNION ALL SELECT entity_id, split, 'social_score', 4, social_score FROM b
UNION ALL SELECT entity_id, split, 'governance_score', 5, governance_score FROM b
UNION ALL
SELECT b.entity_id, b.split, 'region_code_' || rv.code, CAST(5 + rv.k AS INTEGER),
       CAST(COALESCE(b.region_code = rv.code, false) AS DOUBLE)
FROM b CROSS JOIN rv
UNION ALL
SELECT b.entity_id, b.split, 'sect_' || sv.code || '_pct', CAST(5 + nr.n + sv.k AS INTEGER),
       COALESCE(ss.s, 0.0)
FROM b CROSS JOIN sv CROSS JOIN nr
LEFT JOIN ss ON ss.entity_id = b.entity_id AND ss.code = sv.code
UNION ALL
SELECT b.entity_id, b.split, 'env_score_adjustment', CAST(6 + nr.n + ns.n AS INTEGER),
       COALESCE(adj.a, 0.0)
FROM b CROSS JOIN nr CROSS JOIN ns LEFT JOIN adj ON adj.entity_id = b.entity_id
UNION ALL
SELECT b.entity_id, b.split, 'sdg_id_' || CAST(gv.sdg_id AS VARCHAR),
       CAST(6 + nr.n + ns.n + gv.k AS INTEGER), CAST(COALESCE(gc.n, 0) AS DOUBLE)
FROM b CROSS JOIN gv CROSS JOIN nr CROSS JOIN ns
LEFT JOIN gc ON gc.entity_id = b.entity_id AND gc.sdg_id = gv.sdg_id
"""

CANDIDATE_FEATURES_SQL = f"""
SELECT entity_id, split, feature, position, ROUND(value, 6) AS value
FROM ({CANDIDATES_RAW_SQL})
"""
