"""Dense 0-based row numbers and running totals in key order, computed in parallel.

A global ``row_number()`` window would pull every row into one task.  Here
rows are range-partitioned and sorted on the key, each partition numbers
its own rows, and a per-partition offset (one small count per partition) is
added.  The partitioned, numbered rows are checkpointed to reliable storage
first, so partition ids cannot change between the count and the numbering.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scopecast.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def with_row_index(df: DataFrame, order_col: str, name: str = "row_index") -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... in ascending ``order_col`` (unique keys)."""
    checkpoint_dir(df.sparkSession)
    ordered = (df.repartitionByRange(F.col(order_col).asc())
               .sortWithinPartitions(F.col(order_col).asc())
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
               .checkpoint(eager=True))
    counts = sorted((r["_pid"], r["count"]) for r in ordered.groupBy("_pid").count().collect())
    starts = [0] + list(accumulate(c for _, c in counts))[:-1]
    if counts:
        pairs = []
        for (pid, _), start in zip(counts, starts):
            pairs += [F.lit(pid), F.lit(start)]
        offset = F.create_map(*pairs)[F.col("_pid")]
    else:
        offset = F.lit(0)
    return (ordered.withColumn(name, (offset + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local"))


def with_running_totals(df: DataFrame, group: Sequence[str], order_col: str, totals: dict[str, str]) -> DataFrame:
    """Add running totals of columns (``{new name: column}``) within each group, in ascending ``order_col``.

    ``order_col`` is unique within a group.  A group of any size is spread over range
    partitions: each adds up its own rows and starts from the sums of those before it.
    """
    checkpoint_dir(df.sparkSession)
    ordered = (df.repartitionByRange(*group, order_col).withColumn("_pid", F.spark_partition_id())
               .checkpoint(eager=True))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy(*group, "_pid").orderBy(order_col)
    starts = (ordered.groupBy(*group, "_pid").agg(*[F.sum(c).alias(f"_{new}") for new, c in totals.items()])
              .withColumns({f"_{new}": F.coalesce(F.sum(f"_{new}").over(earlier), F.lit(0)) for new in totals}))
    return (ordered.withColumns({new: F.sum(c).over(own) for new, c in totals.items()})
            .join(starts, [*group, "_pid"])
            .withColumns({new: F.col(new) + F.col(f"_{new}") for new in totals})
            .drop("_pid", *[f"_{new}" for new in totals]))
