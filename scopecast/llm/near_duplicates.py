"""Classes of near-duplicate documents.

A text is the weighted set of its five-word runs, weighted by frequency in the text
times rarity in the corpus.  Improved consistent weighted sampling draws
signatures that two texts share as often as their weighted Jaccard similarity.
Signatures are banded; texts in the same bucket are compared with the bucket's
most central text, and with its smallest, by exact weighted Jaccard similarity.
Pairs at 0.8 or more are links, and connected texts form a class.  Buckets whose texts
then belong to several classes are compared again with a few drawn texts.  The texts of
buckets that are still mixed are at last matched by their rarest runs: two texts of
different classes that reach the threshold always share one of those.

So a bucket of any size first gives a fixed number of pairs per member, and the last step
only pairs texts that could still be similar enough.  Equal texts are one node from the start.  Rarity comes from document counts in a hashed table
of fixed size that covers the whole corpus; only that table reaches the driver.

Null texts count as empty, and all empty texts are equal.  Texts under five words are
one run.  Rows with a repeated or null id each get a result row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.llm.stages import slices, stage, table
from scopecast.llm.words import STEP, mixed, shingles, word_hashes

SIMILARITY = 0.8
BANDS, ROWS = 12, 3
DRAWN = 16
TABLE_BITS, SLOTS = 18, 16
LEAST_SHARE = 0.005
# Ratio of the largest to the smallest total weight in a size class.
SIZE_RATIO = 1.05
SLICE_BYTES = 500_000


def _draw_tables(seed: int = 17) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shared random numbers: two gamma tables and one odd multiplier per sample."""
    rng = np.random.default_rng(seed)
    gamma = lambda: rng.permutation(np.sort(rng.gamma(2.0, 1.0, 1 << 14))).astype("f4")
    return gamma(), np.log(gamma()), rng.integers(1, 1 << 63, BANDS * ROWS, dtype="u8") * np.uint64(2) + np.uint64(1)


def weighted_runs(words: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of a text, sorted, with their weights."""
    runs, counts = np.unique(shingles(words), return_counts=True)
    return runs, counts * rarity[runs >> np.uint64(64 - TABLE_BITS)]


def signature(runs: np.ndarray, weights: np.ndarray, tables) -> np.ndarray:
    """One consistent weighted sample per multiplier, as a hash of the run and its level."""
    rates, log_sizes, multipliers = tables
    if not len(runs):
        return np.zeros(len(multipliers), "u8")
    log_weight = np.log(weights).astype("f4")[:, None]
    best = np.full(len(multipliers), np.inf, "f4")
    picked = np.zeros(len(multipliers), "u8")
    columns = np.arange(len(multipliers))
    for a in range(0, len(runs), 2000):
        drawn = runs[a:a + 2000, None] * multipliers
        rate = rates[drawn >> np.uint64(50)]
        shift = ((drawn >> np.uint64(12)) & np.uint64(0xFFFFFF)).astype("f4") / np.float32(1 << 24)
        level = np.floor(log_weight[a:a + 2000] / rate + shift)
        rank = log_sizes[(drawn >> np.uint64(36)) & np.uint64(0x3FFF)] - rate * (level - shift + 1)
        low = rank.argmin(axis=0)
        smaller = rank[low, columns] < best
        best = np.where(smaller, rank[low, columns], best)
        value = runs[a + low] * np.uint64(31) + level[low, columns].astype("i8").view("u8")
        picked = np.where(smaller, value, picked)
    return picked


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard: summed minima over summed maxima; 1 for two empty texts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 1.0


def holder_counts(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Per cell of hashed runs, how many texts hold one of its runs; and the number of texts."""
    slot_size = (1 << TABLE_BITS) // SLOTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, n = np.zeros(1 << TABLE_BITS, "i8"), 0
        for batch in batches:
            for part in slices(batch, 0, SLICE_BYTES):
                words, starts = word_hashes(part.column(0).to_pylist())
                for a, b in zip(starts, starts[1:]):
                    held = np.unique(shingles(words[a:b]) >> np.uint64(64 - TABLE_BITS)).astype(int)
                    cells[held] += 1
                n += part.num_rows
        if n:
            own = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLOTS), pa.int32()), pa.array([own // 100] * SLOTS, pa.int32()),
                 pa.array([n] * SLOTS, pa.int64()),
                 pa.array([c.tobytes() for c in cells.reshape(SLOTS, slot_size)], pa.binary())],
                names=["slot", "part", "n", "cells"])

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(slot_size, "i8")
        for cells in group["cells"]:
            total += np.frombuffer(cells.as_py(), "i8")
        return pa.table({"slot": group["slot"][:1], "part": group["part"][:1],
                         "n": pa.array([sum(group["n"].to_pylist())], pa.int64()),
                         "cells": pa.array([total.tobytes()], pa.binary())})

    schema = "slot int, part int, n long, cells binary"
    parts = texts.mapInArrow(count, schema).groupBy("slot", "part").applyInArrow(add, schema)
    slots = parts.groupBy("slot").applyInArrow(add, schema).toPandas().sort_values("slot")
    if slots.empty:
        return np.zeros(1 << TABLE_BITS, "i8"), 0
    return np.concatenate([np.frombuffer(c, "i8") for c in slots["cells"]]), int(slots["n"].iloc[0])


def rarity_table(texts: DataFrame) -> np.ndarray:
    """Weight factor of a run by the hashed number of texts that hold it, from 1 to 1.5.

    Runs in ``LEAST_SHARE`` of all texts or fewer get the most.  A cell's count errs by
    the runs that share the cell, a constant share of the texts at any size.
    """
    held, n = holder_counts(texts)
    share = held / max(n, 1)
    return 1 + 0.5 * np.log(np.clip(share, LEAST_SHARE, 1)) / np.log(LEAST_SHARE)


def buckets(texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """One row per text and band: node, band and bucket."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _draw_tables()
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                words, starts = word_hashes(part.column(1).to_pylist())
                drawn = np.array([signature(*weighted_runs(words[a:b], rarity), tables)
                                  for a, b in zip(starts, starts[1:])])
                bucket = shingles_of_rows(drawn.reshape(-1, ROWS))
                node = part.column(0).take(pa.array(np.repeat(np.arange(part.num_rows), BANDS)))
                yield pa.RecordBatch.from_arrays(
                    [node, pa.array(np.tile(np.arange(BANDS, dtype="i4"), part.num_rows)), pa.array(bucket.view("i8"))],
                    names=["node", "band", "bucket"])

    return texts.mapInArrow(sketch, "node binary, band int, bucket long")


def shingles_of_rows(values: np.ndarray) -> np.ndarray:
    """One hash per row."""
    return shingles(values.T.ravel(order="F"), values.shape[1])[::values.shape[1]]


def shared_buckets(placed: DataFrame) -> DataFrame:
    """The rows of buckets that hold more than one text."""
    sizes = placed.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    return placed.join(sizes, ["band", "bucket"])


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Each text with the most central and the smallest text of its buckets.

    A text is the more central the larger its buckets are in total.
    """
    weighted = shared.join(shared.groupBy("node").agg(F.sum("n").alias("weight")), "node")
    leaders = weighted.groupBy("band", "bucket").agg(
        F.max(F.struct("weight", "node"))["node"].alias("central"), F.min("node").alias("least"))
    return (weighted.join(leaders, ["band", "bucket"])
            .select("node", F.explode(F.array("central", "least")).alias("leader"))
            .where("node != leader").distinct())


def mixed_buckets(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Columns band, bucket, node and label of the buckets whose texts are still in several classes.

    Buckets of two texts need no second look: their only pair has been compared.
    """
    classed = (shared.where("n > 2").join(labels, "node", "left")
               .select("band", "bucket", "node", F.coalesce("label", "node").alias("label")))
    several = (classed.groupBy("band", "bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
               .where("low != high").select("band", "bucket"))
    return classed.join(several, ["band", "bucket"])


def drawn_pairs(classed: DataFrame) -> DataFrame:
    """Pairs of mixed buckets with a few drawn texts.

    The classes of such a bucket are dealt to ``DRAWN`` hands, and a text of each hand is
    paired with the bucket's texts of other classes.
    """
    hand = F.pmod(F.xxhash64("label", "band"), F.lit(DRAWN))
    drawn = F.min(F.struct(F.xxhash64("node", "band").alias("draw"),
                           F.col("node").alias("leader"), F.col("label").alias("leader_label")))
    leaders = (classed.groupBy("band", "bucket", hand.alias("hand")).agg(drawn.alias("drawn"))
               .select("band", "bucket", "drawn.leader", "drawn.leader_label"))
    return (classed.join(leaders, ["band", "bucket"]).where("label != leader_label")
            .select(F.least("node", "leader").alias("node"), F.greatest("node", "leader").alias("leader"))
            .distinct())


def match_keys(runs: np.ndarray, weights: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a text, of which it shares one with every text that is similar enough, and their sides.

    Runs are taken from the rarest on.  Two texts of total weights a and b reach the
    threshold t only if they share t / (1 + t) * (a + b), so their first common run comes
    before less than that is left of either.  How much that is depends on the other text's
    weight, so a key is a run with the size classes of both texts.  The side is -1 for the
    text of the smaller class, 1 for the larger and 0 in equal classes; opposite sides meet.
    """
    if not len(runs):
        return runs, np.zeros(0, "i4")
    order = np.lexsort((runs, held[runs >> np.uint64(64 - TABLE_BITS)]))
    left = np.cumsum(weights[order][::-1])[::-1]
    total, ratio = left[0], np.log(SIZE_RATIO)
    own = int(np.floor(np.log(total) / ratio))
    reach = int(np.ceil(-np.log(SIMILARITY) / ratio)) + 1
    keys, sides = [], []
    for other in range(own - reach, own + reach + 1):
        least = max(SIZE_RATIO ** other, SIMILARITY * total)
        needed = SIMILARITY / (1 + SIMILARITY) * (total + least) * (1 - 1e-9)
        n = np.searchsorted(-left, -needed, side="right")
        sizes = (min(own, other) * 4096 + max(own, other)) * STEP % (1 << 64)
        keys.append(mixed(runs[order[:n]] + np.uint64(sizes)))
        sides.append(np.full(n, np.sign(own - other), "i4"))
    return np.concatenate(keys), np.concatenate(sides)


def rare_run_keys(nodes: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Keys and sides by which the given texts find every text that could reach the threshold."""
    still_open = stage(texts.join(nodes.distinct(), "node", "left_semi").select("node", "text"), "open")
    held, _ = holder_counts(still_open.select("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                words, starts = word_hashes(part.column(1).to_pylist())
                keys = [match_keys(*weighted_runs(words[a:b], rarity), held) for a, b in zip(starts, starts[1:])]
                own = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k, _ in keys]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([k for k, _ in keys]).view("i8")),
                     pa.array(np.concatenate([side for _, side in keys])), part.column(0).take(own)],
                    names=["key", "side", "node"])

    return still_open.mapInArrow(find, "key long, side int, node binary")


def mixed_keys(keyed: DataFrame, labels: DataFrame) -> DataFrame:
    """Columns key, side, node and label of the keys under which texts of different classes still face."""
    classed = keyed.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    several = (classed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                          (F.min("side") + F.max("side")).alias("sides"))
               .where("low != high AND sides = 0").select("key"))
    return classed.join(several, "key")


def facing_classes(classed: DataFrame) -> DataFrame:
    """Pairs of classes under a key, with one text of each, drawn anew per key, as ``node`` and ``leader``."""
    drawn = F.min(F.struct(F.xxhash64("node", "key"), "node"))["node"]
    one = classed.groupBy("key", "side", "label").agg(drawn.alias("node"))
    other = one.select("key", (-F.col("side")).alias("side"), F.col("label").alias("leader_label"),
                       F.col("node").alias("leader"))
    return one.join(other, ["key", "side"]).where("label < leader_label")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("node", "leader").alias("node"), F.greatest("node", "leader").alias("leader")).distinct()


def all_facing_pairs(classed: DataFrame) -> DataFrame:
    """All pairs of texts of different classes that share a key."""
    others = classed.select("key", (-F.col("side")).alias("side"), F.col("label").alias("leader_label"),
                            F.col("node").alias("leader"))
    facing = facing_classes(classed).select("key", "side", "label", "leader_label")
    return ordered_pairs(classed.join(facing, ["key", "side", "label"]).join(others, ["key", "side", "leader_label"]))


def verified_links(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The pairs whose weighted Jaccard similarity reaches the threshold."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, leader = None, None
        for batch in batches:
            for part in slices(batch, 3, SLICE_BYTES):
                words, starts = word_hashes(part.column(2).to_pylist())
                keep = []
                for i, (a, b) in enumerate(zip(starts, starts[1:])):
                    name = part.column(1)[i].as_py()
                    if name != last:
                        own, ends = word_hashes([part.column(3)[i].as_py()])
                        last, leader = name, weighted_runs(own, rarity)
                    keep.append(similarity(weighted_runs(words[a:b], rarity), leader) >= SIMILARITY)
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(texts, "node")
            .join(texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text")), "leader")
            .select("node", "leader", "text", "leader_text"))
    return both.mapInArrow(check, "node binary, leader binary")


def connected(links: DataFrame) -> DataFrame:
    """Columns node and label; the label is the smallest node of the component.

    Every round takes the smallest label around a node and then that label's own label,
    so long chains shorten by half.
    """
    links = stage(links.unionByName(links.select(F.col("leader").alias("node"), F.col("node").alias("leader"))),
                  "links")
    labels = stage(links.groupBy("node").agg(F.least(F.min("leader"), F.col("node")).alias("label")), "labels")
    while True:
        around = (links.join(labels.withColumnRenamed("node", "leader"), "leader")
                  .groupBy("node").agg(F.min("label").alias("near")))
        near = labels.join(around, "node").select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        moved = stage(near.join(jump, "next", "left").select(
            "node", F.least("next", "beyond").alias("label"), (F.least("next", "beyond") != F.col("label")).alias("moved")),
            "labels")
        labels = moved.select("node", "label")
        if not moved.where("moved").limit(1).count():
            return labels


def linked_classes(shared: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Columns node and label of all linked texts.

    Leaders and drawn texts join most classes cheaply.  The texts of buckets that are still
    mixed meet by their rarest runs: first one text of each class per run, and then, once
    that has joined most classes, all that are still in different ones.
    """
    links = stage(verified_links(stage(candidate_pairs(shared), "pairs"), texts, rarity), "links")
    labels = connected(links)

    def with_links(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        found = stage(verified_links(stage(pairs, "pairs"), texts, rarity), "links")
        if found.isEmpty():
            return links, labels
        return links.unionByName(found), connected(links.unionByName(found))

    links, labels = with_links(drawn_pairs(mixed_buckets(shared, labels)))
    keyed = rare_run_keys(mixed_buckets(shared, labels).select("node"), texts, rarity)
    # Joining classes never mixes further keys, so the others can go for good.
    keyed = stage(mixed_keys(keyed, labels).drop("label"), "keys")
    links, labels = with_links(ordered_pairs(facing_classes(mixed_keys(keyed, labels))))
    return with_links(all_facing_pairs(mixed_keys(keyed, labels)))[1]


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, class_id (smallest id of its class), class_size and n_texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    named = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("node"), text.alias("text"))
    rarity = rarity_table(named.select("text"))
    placed = stage(buckets(named.select("node", "text"), rarity).distinct(), "buckets")
    shared = stage(shared_buckets(placed), "shared-buckets")
    texts = stage(named.select("node", "text").join(shared, "node", "left_semi").dropDuplicates(["node"]), "texts")
    labels = linked_classes(shared, texts, rarity)
    classed = (named.select("id", "node").join(labels, "node", "left")
               .select("id", "node", F.coalesce("label", "node").alias("label")))
    classes = classed.groupBy("label").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return classed.join(classes, "label").select(F.col("id").alias(id_col), "class_id", "class_size")


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicate_classes(table(spark, base_dir, "documents"))
