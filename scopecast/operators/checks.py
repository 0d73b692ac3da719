"""Data-rule checks over the input tables.

Each check is a count of violations, computed with partial aggregates and
anti-joins on pre-aggregated keys; the per-table counts of one table are
gathered in a single aggregate so the table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopecast.functions.expressions import clean_number

SCORES = ["overall_score", "environmental_score", "social_score", "governance_score"]


def rows_per_key(df: DataFrame, key: str = "entity_id") -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows")))


def orphan_rows(child: DataFrame, known: DataFrame, key: str = "entity_id") -> DataFrame:
    """Keys of ``child`` absent from ``known``, with their row counts.

    The child is collapsed to one row per key first, so the anti-join moves
    one row per key, however many rows a hot key holds.
    """
    return rows_per_key(child, key).join(known.select(key), key, "left_anti")


def duplicate_rows(df: DataFrame, key: str = "entity_id") -> DataFrame:
    """Keys occurring in more than one row, and whether all copies are equal.

    Rows are grouped on every column first (NULLs group together, so two
    NULLs count as equal); a key is identical when only one variant remains.
    """
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (variants.groupBy(key)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("_variants"))
            .where(F.col("n_rows") > 1)
            .select(key, "n_rows", (F.col("_variants") == 1).alias("identical")))


def score_out_of_range(lo: float = 1.0, hi: float = 5.0):
    """Row predicate: any score outside [lo, hi] (0 means not assessed)."""
    cond = None
    for s in SCORES:
        c = (F.col(s) < lo) | (F.col(s) > hi)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def missing_value(c: str):
    return F.col(c).isNull() | F.isnan(F.col(c))


def misses_total(c: str, total: float = 100.0, tolerance: float = 0.5):
    return F.abs(F.round(c, 6) - F.lit(total)) > F.lit(tolerance)
