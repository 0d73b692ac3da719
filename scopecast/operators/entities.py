"""The company universe: one row per entity with its train/holdout split.

Rows of the same id are copies (a company delivered twice) and count once; an
id present in both tables counts as training.  Holdout rows get
NULL targets so both splits share one schema.

Only the requested columns are read: copies agree on every column, so
de-duplicating a projection that contains the key still yields one row per
company, and the parquet scan prunes everything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopecast.operators.joins import spread_by_key
from scopecast.sources.tables import COMPANY_COLUMNS, TARGETS

SPLIT = "split"
TRAIN = "train"
HOLDOUT = "holdout"

COMPANY_NAMES = [name for name, _ in COMPANY_COLUMNS]


def distinct_train(train: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Training companies with exact repeated rows counted once."""
    cols = list(columns) if columns is not None else COMPANY_NAMES + TARGETS
    if "entity_id" not in cols:
        cols = ["entity_id"] + cols
    return spread_by_key(train.select(*cols)).dropDuplicates(["entity_id"])


def company_universe(train: DataFrame, holdout: DataFrame,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """entity_id, split and the requested company columns.

    ``columns`` defaults to every company column plus both targets; targets
    are NULL on holdout rows.
    """
    wanted = list(columns) if columns is not None else COMPANY_NAMES[1:] + TARGETS
    wanted = [c for c in wanted if c not in ("entity_id", SPLIT)]
    t = distinct_train(train, ["entity_id"] + wanted).withColumn(SPLIT, F.lit(TRAIN))
    h_cols = ["entity_id"] + [c for c in wanted if c not in TARGETS]
    h = (spread_by_key(holdout.select(*h_cols)).dropDuplicates(["entity_id"])
         .join(spread_by_key(train.select("entity_id")), "entity_id", "left_anti")
         .withColumn(SPLIT, F.lit(HOLDOUT)))
    for target in TARGETS:
        if target in wanted:
            h = h.withColumn(target, F.lit(None).cast("double"))
    cols = ["entity_id", SPLIT] + wanted
    return t.select(*cols).unionByName(h.select(*cols))


def known_ids(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Entity ids of either company table, repeats included, dealt by id."""
    ids = train.select("entity_id").unionByName(holdout.select("entity_id"))
    return spread_by_key(ids.where(F.col("entity_id").isNotNull()))
