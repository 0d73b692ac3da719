"""Find benchmark items in training documents.

The items form a BM25 inverted index.  Each posting holds an item's share of its
own full score, so a passage that repeats an item scores 1 and one threshold
fits all items.  Postings are grouped in blocks of items with the largest share
of each term.  As in block-max WAND, a block whose summed maxima stay below the
threshold cannot hold a hit, and its postings are never read.

Queries are passages of the whole text.  A longer stretch has all terms of the
passages inside it, so its score bounds theirs: a stretch below the threshold is
done with, any other is halved, with an overlap, down to passages.

A hit counts if five-word runs of both the item's question (its first two
thirds) and its answer (the rest) recur in the passage.

A benchmark beyond ``INDEX_ITEMS`` items is searched in several indexes of that
size.  How rare a term is and how long items are is counted over all items, so hits and scores
are the same in one index and in several.  Null and empty texts match nothing.  Repeated documents are each
reported; repeated items too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scopecast.llm.stages import slices, table
from scopecast.llm.words import shingles, word_hashes

K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
INDEX_ITEMS = 20_000
QUESTION_SHARE = 2 / 3


class ItemIndex:
    """Inverted index of benchmark items with block maxima.

    ``spread`` holds the sorted terms of these items and the number of all benchmark items that
    have each; ``n_items`` and ``mean_words`` describe all items too.
    """

    def __init__(self, ids: list[int], texts: list[str | None], spread: tuple[np.ndarray, np.ndarray],
                 n_items: int, mean_words: float):
        self.ids = ids
        words, starts = word_hashes(texts)
        self.words = [words[a:b] for a, b in zip(starts, starts[1:])]
        self.longest = max([32, *map(len, self.words)])
        sizes = np.diff(starts)
        owner = np.repeat(np.arange(len(ids)), sizes)
        pairs, counts = np.unique(np.stack([words, owner.astype("u8")]), axis=1, return_counts=True)
        self.terms, having = spread
        term = np.searchsorted(self.terms, pairs[0])
        item = pairs[1].astype(int)
        rarity = np.log(1 + (n_items - having + 0.5) / (having + 0.5))
        weight = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[item] / max(mean_words, 1)))
        share = weight / np.bincount(item, weight, len(ids))[item]
        # Postings by term and item; a block's postings of one term lie together.
        order = np.lexsort((item, term))
        term, self.item, self.share = term[order], item[order], share[order]
        block = self.item // BLOCK_ITEMS
        first = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        self.postings = np.append(first, len(term))
        self.block, self.most = block[first], np.maximum.reduceat(self.share, first) if len(first) else self.share
        self.blocks = np.searchsorted(term[first], np.arange(len(self.terms) + 1))

    @staticmethod
    def _ranges(starts: np.ndarray, which: np.ndarray) -> np.ndarray:
        """All places from ``starts[i]`` up to ``starts[i + 1]``, for each given i."""
        length = starts[which + 1] - starts[which]
        return np.arange(length.sum()) + np.repeat(starts[which] - (np.cumsum(length) - length), length)

    def known(self, words: np.ndarray) -> np.ndarray:
        """Term number of each word, -1 for words of no item."""
        if not len(self.terms):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def scores(self, terms: np.ndarray, threshold: float) -> dict[int, float]:
        """Items whose score by the given distinct terms reaches the threshold."""
        blocks = self._ranges(self.blocks, terms)
        is_open = np.bincount(self.block[blocks], self.most[blocks], 1 + len(self.ids) // BLOCK_ITEMS) >= threshold
        if not is_open.any():
            return {}
        at = self._ranges(self.postings, blocks[is_open[self.block[blocks]]])
        items, place = np.unique(self.item[at], return_inverse=True)
        scores = np.bincount(place, self.share[at])
        return {int(i): float(x) for i, x in zip(items, scores) if x >= threshold}

    def hits(self, words: np.ndarray, threshold: float, overlap: float) -> dict[int, tuple[float, float, float]]:
        """Items found in a text, with score, question overlap and answer overlap."""
        terms, found = self.known(words), {}
        stretches = [(0, len(words))]
        while stretches:
            a, b = stretches.pop()
            own = np.unique(terms[a:b])
            own = own[own >= 0]
            scored = self.scores(own, threshold - 1e-9) if len(own) else {}
            if not scored:
                continue
            if b - a > 3 * self.longest:
                middle = (a + b) // 2
                stretches += [(a, middle + self.longest // 2 + 1), (middle - self.longest // 2 - 1, b)]
                continue
            passage = shingles(words[a:b])
            for item, score in scored.items():
                runs = np.isin(shingles(self.words[item]), passage)
                cut = max(1, int(len(runs) * QUESTION_SHARE))
                question, answer = runs[:cut].mean(), runs[cut:].mean() if len(runs) > cut else runs[-1]
                if min(question, answer) >= overlap:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, float(question), float(answer)))
        return found


HIT = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("score", T.DoubleType()),
    T.StructField("question_overlap", T.DoubleType()), T.StructField("answer_overlap", T.DoubleType())]))


def _with_hits(docs: DataFrame, index: ItemIndex, threshold: float, overlap: float, output: str) -> DataFrame:
    at = docs.columns.index("text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                   ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
        for batch in batches:
            for part in slices(batch, at, 500_000):
                words, starts = word_hashes(part.column(at).to_pylist())
                found = [[(index.ids[i], *values) for i, values in sorted(
                    index.hits(words[a:b], threshold, overlap).items())] for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kind)],
                                                 names=[*part.schema.names, output])

    return docs.mapInArrow(search, T.StructType([*docs.schema.fields, T.StructField(output, HIT)]))


def item_terms(items: DataFrame) -> DataFrame:
    """part, term and n_words of every distinct word of every item; items without words have a null term."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, starts = word_hashes(batch.column(1).to_pylist())
            own = [np.unique(words[a:b]).view("i8") for a, b in zip(starts, starts[1:])]
            rows = [(part, [None] if not len(terms) else terms.tolist(), int(n))
                    for part, terms, n in zip(batch.column(0).to_pylist(), own, np.diff(starts))]
            yield pa.RecordBatch.from_pylist([{"part": p, "terms": t, "n_words": n} for p, t, n in rows], pa.schema(
                [("part", pa.int64()), ("terms", pa.list_(pa.int64())), ("n_words", pa.int64())]))

    return items.select("part", "text").mapInArrow(split, "part long, terms array<long>, n_words long")


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8,
                        output: str = "benchmark_hits", index_items: int = INDEX_ITEMS) -> DataFrame:
    """All rows and columns of ``docs`` plus the benchmark items that their texts hold."""
    docs = docs.drop(output)
    parts = max(1, -(-benchmark.count() // index_items))
    benchmark = benchmark.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).alias("part"))
    terms = item_terms(benchmark)
    n_items, mean_words = terms.agg(F.count("*"), F.avg("n_words")).first()
    spread = (terms.select("part", F.explode("terms").alias("term")).where(F.col("term").isNotNull())
              .groupBy("term").agg(F.count("*").alias("having"), F.collect_set("part").alias("parts")))
    names = [f"{output}_{k}" for k in range(parts)]
    found = docs
    for k, name in enumerate(names):
        items = benchmark.where(F.col("part") == k).select("item_id", "text").toPandas().sort_values(["item_id", "text"])
        if len(items):
            own = spread.where(F.array_contains("parts", k)).select("term", "having").toPandas()
            known, having = own["term"].to_numpy("i8").view("u8"), own["having"].to_numpy("i8")
            order = np.argsort(known)
            index = ItemIndex([None if i != i else int(i) for i in items["item_id"]], items["text"].tolist(),
                              (known[order], having[order]), n_items, mean_words)
            found = _with_hits(found, index, threshold, overlap, name)
        else:
            found = found.withColumn(name, F.array().cast(HIT))
    return found.withColumn(output, F.concat(*names)).drop(*names)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, table(spark, base_dir, "benchmark"), output="hits")
    return found.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")
