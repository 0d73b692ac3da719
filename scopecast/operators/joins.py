"""Key joins of aggregated child features onto the entity table.

Child tables are always aggregated to one row per key *before* joining, so a
join can never fan out.  Strategy is left to Catalyst and AQE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scopecast.functions.columns import fill_missing


def spread_by_key(df: DataFrame, key: str = "entity_id") -> DataFrame:
    """Rows dealt by ``key`` to ``spark.sql.shuffle.partitions`` tasks, however small each share is.

    Left to itself, adaptive execution merges shares until about one per core is left, so
    the memory of a task grows with the table.  It keeps a number that is asked for, and
    aggregates and joins that meet these rows follow it.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def join_required(df: DataFrame, features: DataFrame, key: str = "entity_id") -> DataFrame:
    """Inner equi-join: entities without a feature row are dropped."""
    return df.join(features, key, "inner")


def join_optional(df: DataFrame, features: DataFrame, key: str = "entity_id",
                  fill: Sequence[str] | None = None, value=0) -> DataFrame:
    """Left equi-join that keeps every entity; ``fill`` columns get ``value`` when absent."""
    out = df.join(features, key, "left")
    if fill:
        out = fill_missing(out, list(fill), value)
    return out
