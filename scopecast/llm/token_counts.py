"""Count the tokens of documents without tokenising them.

The tokenizer is compiled to a transducer whose transitions carry the number of tokens they
give out.  Chunks of text run through it side by side, and a prefix scan composes what they do.

Null texts are empty and hold no token.  Strings of the vocabulary's special tokens count
as one token each, as in the library's default.  Very long texts are read piece by piece.  Repeated
rows and ids are counted row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scopecast.llm.stages import slices, table, tokenizer_file
from scopecast.llm.transducer import PIECE, pieces, transducer

LIMIT = 2048


def with_token_counts(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """Columns doc_id, n_bytes (UTF-8), n_tokens and over_limit, one row per document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(tokenizer_path)
        for batch in batches:
            for part in slices(batch, 1, PIECE):
                texts = part.column(1).to_pylist()
                n = (machine.count(texts) if len(texts) > 1 else
                     np.array([sum(int(machine.count([p])[0]) for p in pieces(texts[0] or ""))]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(n), pa.array(n > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.selectExpr("doc_id", "text", "CAST(coalesce(octet_length(text), 0) AS LONG)")
            .mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_token_counts(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
