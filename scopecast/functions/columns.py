"""Name-level column operations: select, drop, match, affix and fill.

Names are resolved in Python against ``df.columns`` (cheap, no job), so an
unknown name fails before any data is read, and regex matching searches
within a name rather than requiring a full match.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopecast.functions.expressions import quoted


def _require(df: DataFrame, names: Iterable[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"unknown column(s): {missing}; have {df.columns}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    _require(df, names)
    return df.select(*[quoted(n) for n in names])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the named columns; an unknown name is an error."""
    _require(df, names)
    drop = set(names)
    return df.select(*[quoted(n) for n in df.columns if n not in drop])


def matching_names(df: DataFrame, regex: str | None = None,
                   like: str | None = None) -> list[str]:
    """Names containing a regex match (searched, not anchored) or a substring."""
    if (regex is None) == (like is None):
        raise ValueError("give exactly one of regex or like")
    if regex is not None:
        pattern = re.compile(regex)
        return [n for n in df.columns if pattern.search(n)]
    return [n for n in df.columns if like in n]


def fill_missing(df: DataFrame, names: Sequence[str], value=0) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with ``value`` in ``names``."""
    _require(df, names)
    types = dict(df.dtypes)
    replaced = {}
    for n in names:
        c = quoted(n)
        if types[n] in ("double", "float"):
            c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
        replaced[n] = F.coalesce(c, F.lit(value).cast(types[n]))
    return df.withColumns(replaced)
