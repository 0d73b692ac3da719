"""Prepare a document table for language-model training, stage by stage.

Toxic documents go, one document of each near-duplicate class stays, documents
that hold benchmark items go, personal data is replaced by its kind, and what is left
is packed into token sequences.  Each stage commits its table and reads what the one
before committed, so a later application on the same files starts again after the last
complete stage.

All stages but the last keep the columns of the documents, whatever their names.  Null texts
count as empty; repeated rows and ids are rows like any other until one of each class stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from scopecast.llm.stages import table, tokenizer_file
from scopecast.plans.runs import run_store

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
OWN_COLUMNS = {"doc_id", "text", "n_chars"}


def other_columns_aside(function: Stage) -> Stage:
    """Give columns that a stage does not use neutral names meanwhile, so none clashes with its own."""
    @wraps(function)
    def renamed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        names = [c if c in OWN_COLUMNS else f"kept_{i}" for i, c in enumerate(docs.columns)]
        return function(spark, docs.toDF(*names), base_dir).select(*names).toDF(*docs.columns)

    return renamed


@other_columns_aside
def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.train(docs, table(spark, base_dir, "labels"))
    scored = toxicity.with_scores(docs, model, output="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


@other_columns_aside
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each class; rows are told apart by their place in the written table."""
    numbered = docs.withColumn("_place", F.monotonically_increasing_id())
    classes = near_duplicates.near_duplicate_classes(numbered, "_place")
    kept = classes.where(F.col("_place") == F.col("class_id")).select("_place")
    return numbered.join(kept, "_place", "left_semi").select(*docs.columns)


@other_columns_aside
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.with_benchmark_hits(docs, table(spark, base_dir, "benchmark"), output="_hits")
    return found.where(F.size("_hits") == 0).drop("_hits")


@other_columns_aside
def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind in brackets; n_chars follows."""
    found = personal_data.with_spans(docs, personal_data.fit_judge(docs))
    personal = F.size("_spans") > 0
    changed = found.withColumn("text", F.when(personal, personal_data.redacted(F.col("text"), F.col("_spans")))
                               .otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        # In a step of its own: the length of the redacting expression itself leaves out what follows the last span.
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(personal, size).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces with their place in the training sequences."""
    return packing.packed_pieces(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; stages that an earlier run has committed are opened."""
    code = hashlib.sha1(Path(__file__).read_bytes()).hexdigest()
    store = run_store(spark, "corpus-pipeline", base_dir, ["documents", "labels", "benchmark"], {"stages": code})
    docs = table(spark, base_dir, "documents")
    for name, function in STAGES:
        docs = store.parquet(name.replace(" ", "-"), lambda given=docs, apply=function: apply(spark, given, base_dir))
    return docs
