"""Wide <-> long reshaping without a shuffle.

``to_long`` turns a list of value columns into (name, position, value) rows
with a single generator (``inline`` over an array of structs), so it is a
narrow, per-row expansion inside whole-stage codegen rather than a join
against a vocabulary table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopecast.functions.expressions import quoted


def to_long(df: DataFrame, keep: Sequence[str], values: Sequence[str],
            name_col: str = "feature", value_col: str = "value",
            position_col: str | None = "position", value_type: str = "double",
            labels: Sequence | None = None, label_col: str | None = None) -> DataFrame:
    """One output row per (input row, value column).

    ``position`` is the 1-based order of the column in ``values``; ``labels``
    optionally adds a per-column label (e.g. the category behind a column).
    """
    structs = []
    for i, name in enumerate(values):
        fields = [F.lit(name).alias(name_col)]
        if position_col:
            fields.append(F.lit(i + 1).alias(position_col))
        if labels is not None and label_col:
            fields.append(F.lit(labels[i]).alias(label_col))
        fields.append(quoted(name).cast(value_type).alias(value_col))
        structs.append(F.struct(*fields))
    return df.select(*[quoted(k) for k in keep], F.inline(F.array(*structs)))
