"""Environmental-activity summaries per entity.

Activity types arrive with stray white space and mixed case, so they are
normalised (trimmed, lower-cased) before counting.  Adjustments below 0 are
benefits and above 0 penalties; NULL and NaN adjustments are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopecast.functions.expressions import clean_number, normalised_text, round6


def activity_type_totals(activities: DataFrame, key: str = "entity_id",
                         type_col: str = "activity_type",
                         value: str = "env_score_adjustment") -> DataFrame:
    """Row count and adjustment sum per (entity, normalised type)."""
    v = clean_number(value)
    return (activities.where(F.col(type_col).isNotNull() & F.col(key).isNotNull())
            .withColumn(type_col, normalised_text(type_col))
            .groupBy(key, type_col)
            .agg(F.count(F.lit(1)).alias("n"),
                 round6(F.coalesce(F.sum(v), F.lit(0.0))).alias("adjustment_sum")))


def activity_summary(activities: DataFrame, key: str = "entity_id",
                     type_col: str = "activity_type",
                     value: str = "env_score_adjustment") -> DataFrame:
    """Per entity: row and distinct-type counts, benefit, penalty and net totals.

    Distinct types need the normalised type per row; ``count_distinct`` is
    planned as a two-level aggregate, so it stays partial before the shuffle.
    """
    v = clean_number(value)
    return (activities.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_activities"),
                 F.count_distinct(normalised_text(type_col)).alias("n_types"),
                 F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0.0)).alias("benefit_total"),
                 F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0.0)).alias("penalty_total"),
                 F.coalesce(F.sum(v), F.lit(0.0)).alias("net_total")))


def activity_profile(companies: DataFrame, activities: DataFrame,
                     key: str = "entity_id") -> DataFrame:
    """Left-join the activity summary onto ``companies`` (key plus any columns).

    A company without activities gets zero counts and totals and
    ``has_activity`` false.
    """
    summary = activity_summary(activities, key)
    out = companies.join(summary, key, "left")
    return out.withColumns({
        "n_activities": F.coalesce("n_activities", F.lit(0)).cast("bigint"),
        "n_types": F.coalesce("n_types", F.lit(0)).cast("bigint"),
        "benefit_total": round6(F.coalesce("benefit_total", F.lit(0.0))),
        "penalty_total": round6(F.coalesce("penalty_total", F.lit(0.0))),
        "net_total": round6(F.coalesce("net_total", F.lit(0.0))),
    }).withColumn("has_activity", F.col("n_activities") > 0)
