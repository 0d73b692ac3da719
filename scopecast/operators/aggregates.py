"""Per-entity aggregates that collapse a child table to one row per key.

Each is a single ``groupBy(key)`` with partial (map-side) aggregation, so a
hot key is pre-combined on every map task before the shuffle, and the result
comes out hash-partitioned on the key, ready for the join onto the entity
table without a second exchange.  Pivots are written as one conditional sum
per vocabulary value: one shuffle, where ``GroupedData.pivot`` plans two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopecast.functions.expressions import clean_number


def _keyed(df: DataFrame, key: str) -> DataFrame:
    # A NULL key would otherwise form its own group.
    return df.where(F.col(key).isNotNull())


def pivot_sum(df: DataFrame, key: str, category: str, value: str,
              vocab: Sequence, names: Sequence[str],
              require_category: bool = True) -> DataFrame:
    """key x category sums of ``value``; empty cells are 0.

    Rows with a NULL category are left out.  With ``require_category`` only
    keys having at least one non-null category appear (the sector join rule).
    Also returns ``_n_categorised``, the key's count of rows with a category.
    """
    v = clean_number(value)
    cat = F.col(category)
    aggs = [F.coalesce(F.sum(F.when(cat == F.lit(c), v)), F.lit(0.0)).alias(n)
            for c, n in zip(vocab, names)]
    aggs.append(F.count(cat).alias("_n_categorised"))
    out = _keyed(df, key).groupBy(key).agg(*aggs)
    if require_category:
        out = out.where(F.col("_n_categorised") > 0)
    return out


def group_sum(df: DataFrame, key: str, value: str,
              alias: str | None = None) -> DataFrame:
    """Signed sum of ``value`` per key; NULL and NaN are skipped, no value gives 0."""
    return (_keyed(df, key).groupBy(key)
            .agg(F.coalesce(F.sum(clean_number(value)), F.lit(0.0))
                 .alias(alias or value)))


def category_counts(df: DataFrame, key: str, category: str, vocab: Sequence,
                    names: Sequence[str]) -> DataFrame:
    """Per key, how many rows carry each category value (counts, not flags)."""
    cat = F.col(category)
    return (_keyed(df, key).groupBy(key)
            .agg(*[F.count_if(cat == F.lit(c)).alias(n)
                   for c, n in zip(vocab, names)]))


def score_summary(scores: DataFrame, group: str = "target",
                  value: str = "rmse") -> DataFrame:
    """Plain mean and population deviation of per-fold scores.

    The mean of fold RMSEs, not a pooled RMSE: folds with mean squared errors
    1 and 9 give mean 2 and deviation 1.
    """
    return (scores.groupBy(group)
            .agg(F.count(value).cast("int").alias("folds"),
                 F.avg(value).alias(f"mean_{value}"),
                 F.stddev_pop(value).alias(f"std_{value}")))
