"""Column expressions shared by the operators.

All of them are built-in Spark functions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 6


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """Reference a column whose generated name may hold dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_number(c: Column | str) -> Column:
    """NaN becomes NULL so that sums skip it instead of turning into NaN."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round6(c: Column | str) -> Column:
    return F.round(col_of(c), DECIMALS)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI)."""
    return F.try_divide(num, den)


def seeded_hash32(key: Column | str, seed: int = 42) -> Column:
    """Unsigned 32-bit hash of ``'<seed>:<key>'``: the first 8 hex digits of md5.

    Portable across engines (any SQL engine with md5 gives the same value),
    independent of row order and partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def fold_of(key: Column | str, k: int = 5, seed: int = 42) -> Column:
    """Fold number 0..k-1 of an entity key."""
    return F.pmod(seeded_hash32(key, seed), F.lit(k)).cast("int")


def normalised_text(c: Column | str) -> Column:
    """Trim surrounding white space and fold case, e.g. for activity types."""
    return F.lower(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))
