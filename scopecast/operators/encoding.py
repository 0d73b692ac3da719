"""Category vocabularies and one-hot indicators.

A vocabulary is a small, explicitly fitted value: the distinct non-null values
of a column, sorted (text in byte order, integers numerically).  It is fitted
once (on training rows) and reused, so holdout rows get exactly the training
columns and an unseen value gives zeros everywhere.  Several vocabularies are
fitted in a single Spark job, and every value is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopecast.functions.expressions import col_of


@dataclass(frozen=True)
class VocabSpec:
    name: str
    df: DataFrame
    column: str
    numeric: bool = False


def fit_vocabularies(specs: Sequence[VocabSpec]) -> dict[str, list]:
    """Fit every vocabulary in one job; only distinct values reach the driver."""
    parts = []
    for spec in specs:
        parts.append(
            spec.df.where(F.col(spec.column).isNotNull())
            .select(F.col(spec.column).cast("string").alias("value"))
            .distinct()
            .select(F.lit(spec.name).alias("vocab"), "value"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found: dict[str, list] = {spec.name: [] for spec in specs}
    for row in union.collect():
        found[row["vocab"]].append(row["value"])
    out = {}
    for spec in specs:
        values = found[spec.name]
        out[spec.name] = (sorted(int(v) for v in values) if spec.numeric
                          else sorted(values))
    return out


def fit_vocabulary(df: DataFrame, column: str, numeric: bool = False) -> list:
    return fit_vocabularies([VocabSpec(column, df, column, numeric)])[column]


def indicator(c: Column | str, value) -> Column:
    """1 when the column equals ``value`` exactly, else 0 (NULL gives 0)."""
    return F.coalesce((col_of(c) == F.lit(value)).cast("int"), F.lit(0))


def one_hot_names(prefix: str, vocab: Sequence) -> list[str]:
    return [f"{prefix}{v}" for v in vocab]


def one_hot(df: DataFrame, column: str, vocab: Sequence,
            prefix: str | None = None, drop: bool = True) -> DataFrame:
    """Replace ``column`` with one ``<column>_<value>`` indicator per vocabulary value.

    Indicators are appended last in vocabulary order and no level is dropped.
    """
    prefix = f"{column}_" if prefix is None else prefix
    cols = {name: indicator(column, v)
            for name, v in zip(one_hot_names(prefix, vocab), vocab)}
    out = df.withColumns(cols)
    return out.drop(column) if drop else out
