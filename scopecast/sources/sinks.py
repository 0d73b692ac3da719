"""Sinks: persisted feature tables and the prediction submission file.

Feature tables are Parquet, so column order and types survive the round
trip.  The submission is one CSV file whose header starts with an empty
name (the 0-based row index column), then entity_id and the predictions.
Numbers are written with Java's shortest round-trip double formatting, so
reading the file back gives the same doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scopecast.functions.expressions import quoted
from scopecast.operators.indexing import with_row_index
from scopecast.sources.storage import StageStore

SUBMISSION_FILE = "submission.csv"


def _csv_field(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def submission_lines(indexed: DataFrame, columns: Sequence[str],
                     index_col: str = "row_index") -> DataFrame:
    """Header line plus one line per row as ``value``, to be sorted by ``line_order``."""
    header = ",".join([""] + list(columns))
    spark = indexed.sparkSession
    head = spark.range(1).select(F.lit(-1).cast("bigint").alias("line_order"),
                                 F.lit(header).alias("value"))
    body = indexed.select(F.col(index_col).alias("line_order"),
                          F.concat_ws(",", *[_csv_field(quoted(c))
                                             for c in [index_col, *columns]]).alias("value"))
    return head.unionByName(body)


def write_submission(store: StageStore, predictions: DataFrame, key: str = "entity_id",
                     stage: str = "submission") -> str:
    """Number rows 0, 1, ... in ascending key order and write one CSV file.

    Row numbers are assigned in parallel; the single output file is the one
    step that runs as a single writer task.
    """
    columns = [c for c in predictions.columns]

    def build():
        indexed = with_row_index(predictions, key)
        return submission_lines(indexed, columns)

    return store.single_text_file(stage, SUBMISSION_FILE, build, "line_order")


def read_submission(spark: SparkSession, path: str,
                    prediction_columns: Sequence[str]) -> DataFrame:
    schema = T.StructType(
        [T.StructField("row_index", T.LongType()), T.StructField("entity_id", T.LongType())]
        + [T.StructField(c, T.DoubleType()) for c in prediction_columns])
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .csv(path))
