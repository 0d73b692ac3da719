"""Stage tables in the shared folder and helpers for Arrow batches."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scopecast.session import shared_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path below the folder that the driver and all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from complete files: a lost executor costs no
    earlier step, and a plan that uses the table twice computes it once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, text_column: int, max_bytes: int = 8_000_000
           ) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``max_bytes`` of text, or one row."""
    column = batch.column(text_column)
    start = size = 0
    for i in range(batch.num_rows):
        value = column[i]
        n = value.as_buffer().size if value.is_valid else 0
        if i > start and size + n > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)
    # Workers serve many tasks; memory that one leaves behind would add up.
    pa.default_memory_pool().release_unused()


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
