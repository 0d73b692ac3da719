"""Pack tokenised documents into fixed-length training sequences.

Long documents are cut into full windows first; what remains of each document
is a piece shorter than a window.  Combinations of two or three piece lengths
that fill a window exactly are enumerated, and non-negative least squares finds
how often to repeat each one so that together they use up the histogram of
lengths.  The counts are rounded down and clipped to the stock.  Pieces that no
combination takes are laid end to end and cut at window borders, so only the
very last sequence can be short.

Only the histogram (window x 256 counts, whatever the size of the corpus)
reaches the Spark driver.  A piece finds its place from its length and its rank
among the pieces of that length, so no task sees more than its own rows.

A null text is an empty one: its only id is the end mark.  Repeated rows and
null ids are packed like any other row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scopecast.llm.stages import slices, stage, table, tokenizer_file
from scopecast.llm.transducer import PIECE, pieces, transducer

WINDOW = 2048
END_ID = 1
SHARDS = 256
TRIPLE_LENGTHS = 96


def token_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Full windows and the remainder of every document, ids as unsigned 16 or 32 bit."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(tokenizer_path)
        narrow = machine.library.get_vocab_size() <= 1 << 16
        for batch in batches:
            for part in slices(batch, 1, PIECE):
                texts, rows = part.column(1).to_pylist(), []
                coded = (machine.encode(texts) if len(texts) > 1 else
                         [np.concatenate([machine.encode([p])[0] for p in pieces(texts[0] or "")])])
                for doc, ids in zip(part.column(0).to_pylist(), coded):
                    ids = np.append(ids, END_ID).astype("<u2" if narrow else "<u4")
                    rows += [(doc, s, min(WINDOW, len(ids) - s), len(ids), ids[s:s + WINDOW].tobytes())
                             for s in range(0, len(ids), WINDOW)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        part.schema.field(0).type, pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length int, doc_tokens long, ids binary")


def fill_patterns(stock: np.ndarray) -> list[tuple[int, ...]]:
    """Two or three lengths in stock that add up to a window.

    Triples take two of their lengths from the most frequent ones, so their
    number does not depend on the corpus.
    """
    held = stock > 0
    pairs = [(a, WINDOW - a) for a in range(1, WINDOW // 2 + 1) if held[a] and held[WINDOW - a]]
    common = sorted(int(a) for a in np.argsort(-stock, kind="stable")[:TRIPLE_LENGTHS] if held[a])
    triples = {tuple(sorted((a, b, WINDOW - a - b))) for i, a in enumerate(common) for b in common[i:]
               if a + b < WINDOW and held[WINDOW - a - b]}
    return pairs + sorted(triples)


def repeat_counts(patterns: list[tuple[int, ...]], stock: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Non-negative least squares by coordinate descent on the sparse pattern matrix."""
    repeats = np.zeros(len(patterns))
    rest = stock.astype(float).tolist()
    weights = [sum(p.count(a) ** 2 for a in set(p)) for p in patterns]
    for _ in range(sweeps):
        for k, pattern in enumerate(patterns):
            step = max(sum(rest[a] for a in pattern) / weights[k], -repeats[k])
            repeats[k] += step
            for a in pattern:
                rest[a] -= step
    return repeats


class Layout:
    """Where each piece goes, by its length and its rank among pieces of that length."""

    def __init__(self, counts: np.ndarray):
        """``counts[length, shard]`` is the number of pieces."""
        self.before = np.cumsum(counts, axis=1) - counts
        stock = counts.sum(axis=1)
        self.sequences = int(stock[WINDOW])
        rest = stock.copy()
        rest[WINDOW] = 0
        slots: dict[int, list[tuple[int, int, int]]] = {a: [] for a in range(1, WINDOW + 1)}
        slots[WINDOW].append((0, 0, 0))
        patterns = fill_patterns(rest)
        repeats = repeat_counts(patterns, rest)
        for k in np.argsort(-repeats, kind="stable"):
            pattern = patterns[k]
            n = int(min(repeats[k] + 1e-9, *(rest[a] // pattern.count(a) for a in pattern)))
            if n < 1:
                continue
            offset = 0
            for a in pattern:
                slots[a].append((int(stock[a] - rest[a]), self.sequences, offset))
                rest[a] -= n
                offset += a
            self.sequences += n
        self.taken = stock - rest
        self.slots = {a: np.array(s).reshape(-1, 3) for a, s in slots.items() if s}
        sizes = rest * np.arange(WINDOW + 1)
        self.line = np.cumsum(sizes) - sizes  # where the left-over pieces of a length begin
        self.left = int(sizes.sum())

    def places(self, length: int, shard: int, rank: int) -> list[tuple[int, int, int, int]]:
        """(first id, number of ids, sequence, offset) of each part of a piece."""
        rank += int(self.before[length, shard])
        if rank < self.taken[length]:
            own = self.slots[length]
            first, sequence, offset = own[np.searchsorted(own[:, 0], rank, side="right") - 1]
            return [(0, length, int(sequence) + rank - int(first), int(offset))]
        at = int(self.line[length]) + (rank - int(self.taken[length])) * length
        parts, done = [], 0
        while done < length:
            n = min(length - done, WINDOW - (at + done) % WINDOW)
            parts.append((done, n, self.sequences + (at + done) // WINDOW, (at + done) % WINDOW))
            done += n
        return parts

    def padded(self, sequence: int) -> int:
        """Length of a sequence with padding: none at a power of two."""
        n = min(WINDOW, self.left - (sequence - self.sequences) * WINDOW) if sequence >= self.sequences else WINDOW
        return n if n & (n - 1) == 0 else WINDOW


def packed_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece: its document, place and ids (little-endian unsigned 32 bit)."""
    shard = F.pmod(F.xxhash64("doc_id", "start", "doc_tokens"), F.lit(SHARDS)).cast("int")
    pieces = stage(token_pieces(docs, tokenizer_path).withColumn("shard", shard), "token-pieces")
    counts = np.zeros((WINDOW + 1, SHARDS), np.int64)
    seen = pieces.groupBy("length", "shard").count().toPandas()  # WINDOW * SHARDS rows at most
    counts[seen["length"], seen["shard"]] = seen["count"]
    layout = Layout(counts)
    order = Window.partitionBy("length", "shard").orderBy("doc_id", "start", "ids")
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.schema.get_field_index("ids"), PIECE):
                rows = []
                for r in zip(*(part.column(c).to_pylist() for c in (
                        "doc_id", "start", "length", "doc_tokens", "ids", "shard", "rank"))):
                    doc, start, length, total, raw, own, rank = r
                    ids = np.frombuffer(raw, "<u2" if len(raw) == 2 * length else "<u4").astype("<u4")
                    rows += [(doc, start + a, n, total, sequence, offset, layout.padded(sequence),
                              ids[a:a + n].tobytes()) for a, n, sequence, offset in layout.places(length, own, rank)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        batch.schema.field("doc_id").type, *[pa.int64()] * 6, pa.binary()))],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "padded_to", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, start long, length long, doc_tokens long, "
                                    "sequence_id long, offset long, padded_to long, ids binary")


def packing_plan(pieces: DataFrame) -> DataFrame:
    """The places with a checksum instead of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "padded_to")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return packing_plan(packed_pieces(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json")))
