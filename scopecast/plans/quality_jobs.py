"""Data-quality jobs: rule violations, orphan child rows, duplicate company
rows and holdout companies that cannot be predicted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.functions.expressions import quoted
from scopecast.operators import checks
from scopecast.operators.entities import known_ids
from scopecast.operators.sectors import classified_entities
from scopecast.sources.tables import EmissionInputs, load_inputs

CHILD_TABLES = ["sector_revenue", "env_activities", "sdg_commitments"]


def _children(inputs):
    return {"sector_revenue": inputs.sectors, "env_activities": inputs.activities,
            "sdg_commitments": inputs.goals}


ORPHAN_CHILD_ROWS_SQL = """
WITH known AS (SELECT entity_id FROM company_train UNION SELECT entity_id FROM company_holdout)
SELECT 'sector_revenue' AS table_name, entity_id, COUNT(*) AS n_rows FROM sector_revenue
WHERE entity_id NOT IN (SELECT entity_id FROM known) GROUP BY entity_id
UNION ALL
SELECT 'env_activities', entity_id, COUNT(*) FROM env_activities
WHERE entity_id NOT IN (SELECT entity_id FROM known) GROUP BY entity_id
UNION ALL
SELECT 'sdg_commitments', entity_id, COUNT(*) FROM sdg_commitments
WHERE entity_id NOT IN (SELECT entity_id FROM known) GROUP BY entity_id
"""


def orphan_child_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child-table entity ids that are in neither company table, with their
    row counts, per child table."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    known = known_ids(inputs.train, inputs.holdout)
    parts = [checks.orphan_rows(df, known).select(
                F.lit(name).alias("table_name"), "entity_id", "n_rows")
             for name, df in _children(inputs).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


DUPLICATE_ENTITY_ROWS_SQL = """
WITH v AS (
  SELECT 'company_train' AS table_name, entity_id, COUNT(*) AS n FROM company_train
  GROUP BY ALL
  UNION ALL
  SELECT 'company_holdout', entity_id, COUNT(*) FROM company_holdout GROUP BY ALL
)
SELECT table_name, entity_id, SUM(n)::BIGINT AS n_rows, COUNT(*) = 1 AS identical
FROM v GROUP BY 1, 2 HAVING SUM(n) > 1
"""


def duplicate_entity_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies listed more than once in a company table, and whether the
    copies are equal in every column (NULLs equal)."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    parts = [checks.duplicate_rows(df).select(
                F.lit(name).alias("table_name"), "entity_id", "n_rows", "identical")
             for name, df in (("company_train", inputs.train),
                              ("company_holdout", inputs.holdout))]
    return parts[0].unionByName(parts[1])


HOLDOUT_COVERAGE_SQL = """
SELECT h.entity_id, COUNT(s.entity_id) AS n_sector_rows, h.region_code
FROM company_holdout h LEFT JOIN sector_revenue s ON s.entity_id = h.entity_id
WHERE h.entity_id NOT IN (SELECT entity_id FROM sector_revenue WHERE nace_level_1_code IS NOT NULL)
GROUP BY h.entity_id, h.region_code
"""


def holdout_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout companies the sector inner join drops (no classified sector
    row), with their sector row count and region."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    lost = (inputs.holdout.select("entity_id", "region_code")
            .join(classified_entities(inputs.sectors), "entity_id", "left_anti"))
    counts = checks.rows_per_key(inputs.sectors)
    return (lost.join(counts, "entity_id", "left")
            .select("entity_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_sector_rows"),
                    "region_code"))


DATA_CONTRACT_CHECKS_SQL = """
WITH known AS (SELECT entity_id FROM company_train UNION SELECT entity_id FROM company_holdout),
bad_share AS (
  SELECT entity_id FROM sector_revenue GROUP BY entity_id
  HAVING ABS(ROUND(COALESCE(SUM(CASE WHEN isnan(revenue_pct) THEN NULL ELSE revenue_pct END), 0.0), 6)
             - 100) > 0.5
)
SELECT 'duplicate_key' AS "check", 'company_train' AS table_name,
       COUNT(*) - COUNT(DISTINCT entity_id) AS n_bad FROM company_train
UNION ALL SELECT 'duplicate_key', 'company_holdout', COUNT(*) - COUNT(DISTINCT entity_id)
FROM company_holdout
UNION ALL SELECT 'score_range', 'company_train', COUNT(*) FILTER (WHERE
  overall_score < 1 OR overall_score > 5 OR environmental_score < 1 OR environmental_score > 5
  OR social_score < 1 OR social_score > 5 OR governance_score < 1 OR governance_score > 5)
FROM company_train
UNION ALL SELECT 'score_range', 'company_holdout', COUNT(*) FILTER (WHERE
  overall_score < 1 OR overall_score > 5 OR environmental_score < 1 OR environmental_score > 5
  OR social_score < 1 OR social_score > 5 OR governance_score < 1 OR governance_score > 5)
FROM company_holdout
UNION ALL SELECT 'train_holdout_overlap', 'company_holdout', COUNT(*) FROM company_holdout
WHERE entity_id IN (SELECT entity_id FROM company_train)
UNION ALL SELECT 'share_total', 'sector_revenue', COUNT(*) FROM bad_share
UNION ALL SELECT 'orphan', 'sector_revenue', COUNT(*) FROM sector_revenue
WHERE entity_id NOT IN (SELECT entity_id FROM known)
UNION ALL SELECT 'orphan', 'env_activities', COUNT(*) FROM env_activities
WHERE entity_id NOT IN (SELECT entity_id FROM known)
UNION ALL SELECT 'orphan', 'sdg_commitments', COUNT(*) FROM sdg_commitments
WHERE entity_id NOT IN (SELECT entity_id FROM known)
UNION ALL SELECT 'missing_adjustment', 'env_activities', COUNT(*) FROM env_activities
WHERE env_score_adjustment IS NULL OR isnan(env_score_adjustment)
UNION ALL SELECT 'goal_range', 'sdg_commitments', COUNT(*) FROM sdg_commitments
WHERE sdg_id < 1 OR sdg_id > 17
UNION ALL SELECT 'holdout_unpredicted', 'company_holdout', COUNT(*) FROM company_holdout
WHERE entity_id NOT IN (SELECT entity_id FROM sector_revenue WHERE nace_level_1_code IS NOT NULL)
"""


def rule_counts(inputs: EmissionInputs) -> DataFrame:
    """One row with the violations of every rule, named ``<check>:<table>``.

    The rows of all tables are grouped by company once, so each table is read once
    and a company's rows meet in one place.
    """
    classified = F.col("nace_level_1_code").isNotNull()
    goal_out = (F.col("sdg_id") < 1) | (F.col("sdg_id") > 17)
    sources = {
        "train": (inputs.train, checks.score_out_of_range()),
        "holdout": (inputs.holdout, checks.score_out_of_range()),
        "sectors": (inputs.sectors, classified),
        "activities": (inputs.activities, checks.missing_value("env_score_adjustment")),
        "goals": (inputs.goals, F.coalesce(goal_out, F.lit(False))),
    }
    rows = None
    for name, (df, marked) in sources.items():
        share = checks.clean_number("revenue_pct") if name == "sectors" else F.lit(None).cast("double")
        own = df.select("entity_id", F.lit(name).alias("source"), marked.alias("marked"), share.alias("share"))
        rows = own if rows is None else rows.unionByName(own)
    of = {name: F.col("source") == name for name in sources}
    companies = rows.groupBy("entity_id").agg(
        *[F.count_if(own).alias(name) for name, own in of.items()],
        *[F.count_if(own & F.col("marked")).alias(f"{name}_marked") for name, own in of.items()],
        F.coalesce(F.sum("share"), F.lit(0.0)).alias("share"))
    keyed = F.col("entity_id").isNotNull()
    unknown = keyed & (F.col("train") + F.col("holdout") == 0)

    def total(amount, where=F.lit(True)):
        return F.coalesce(F.sum(F.when(where, F.col(amount))), F.lit(0))

    rules = {f"duplicate_key:company_{t}": total(t) - F.count_if(keyed & (F.col(t) > 0)) for t in ("train", "holdout")}
    rules |= {f"score_range:company_{t}": total(f"{t}_marked") for t in ("train", "holdout")}
    rules |= {
        "train_holdout_overlap:company_holdout": total("holdout", keyed & (F.col("train") > 0)),
        "share_total:sector_revenue": F.count_if(keyed & (F.col("sectors") > 0) & checks.misses_total("share")),
        "orphan:sector_revenue": total("sectors", unknown),
        "orphan:env_activities": total("activities", unknown),
        "orphan:sdg_commitments": total("goals", unknown),
        "missing_adjustment:env_activities": total("activities_marked"),
        "goal_range:sdg_commitments": total("goals_marked"),
        "holdout_unpredicted:company_holdout": total("holdout", ~keyed | (F.col("sectors_marked") == 0)),
    }
    return companies.agg(*[count.alias(rule) for rule, count in rules.items()])


def data_contract_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the documented data rules, one row per rule and table
    (0 for a clean table)."""
    counts = rule_counts(load_inputs(spark, base_dir, with_intensity=False))
    rows = [F.struct(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                     quoted(f"{check}:{table}").cast("bigint").alias("n_bad"))
            for check, table in (name.split(":") for name in counts.columns)]
    return counts.select(F.inline(F.array(*rows)))
