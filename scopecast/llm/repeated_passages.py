"""Remove passages that occur more than once in a corpus, by sorting suffixes.

A byte goes if a string of WINDOW bytes around it also starts anywhere else, in the
same document or another one.

Sorting every suffix is not needed.  Each window of the text picks one anchor inside
it, the short string with the smallest hash, so equal windows pick the same
anchor.  Suffixes are sorted only at anchors whose short string recurs, each
with the bytes before it:

1. anchors are counted by their short string, and those that recur are kept;
2. tasks sort their suffixes into runs and front-code them: each entry
   holds the length of the prefix shared with the entry before, and the rest.
   Entries that are equal throughout are one, with all their places;
3. runs of a shard are merged by a loser tree.  It keeps the known common prefix
   of each candidate with the last output, so no byte of it is compared again, and
   yields the common prefix lengths of the merged order as well;
4. those lengths, and the same for the bytes before the anchors, tell for each
   offset which windows are equal.

An anchor that recurs very often is split over several shards, each of which
covers a few offsets and is keyed by the bytes that all its windows share.

Null texts are empty.  Repeated rows count as separate documents, so their
passages are repeated.  Each row gets one result row, whatever its id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.llm.stages import slices, stage, table
from scopecast.llm.words import STEP, STEP_INVERSE, mixed

WINDOW, GRAM = 200, 50
REACH = WINDOW - GRAM
FREQUENT, BLOCK = 5_000, 10
SHARD_ENTRIES = 40_000
RUN_ENTRIES = 60_000
PLACE = np.dtype([("node", "S16"), ("at", "<i4")])
PLACE_BITS = np.uint64(30)


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, position and short-string hash of every anchor."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    raw = np.frombuffer(b"".join(texts), "u1")
    n = len(raw) - GRAM + 1
    if n <= REACH:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, "i8")
    up, down = (np.cumprod(np.concatenate([np.ones(1, "u8"), np.full(len(raw), s, "u8")])) for s in (STEP, STEP_INVERSE))
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((raw.astype("u8") + np.uint64(1)) * up[:len(raw)])])
    grams = mixed((sums[GRAM:] - sums[:n]) * down[:n])
    low = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(n, dtype="u8")
    width = 1
    while 2 * width <= REACH + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (REACH + 1 - width)], low[REACH + 1 - width:])
    # Windows that cross a border of two texts pick no anchor.
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(low)]
    inside = np.arange(len(low)) + WINDOW <= (starts + sizes)[owner]
    at = np.unique(low[inside] & np.uint64((1 << 30) - 1)).astype(int)
    own = np.searchsorted(starts, at, side="right") - 1
    return own, at - starts[own], grams[at].view("i8")


def anchor_rows(texts: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 1_000_000):
                own, at, gram = anchors(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(own)), pa.array(at, pa.int32()), pa.array(gram, pa.int64())],
                    names=["node", "at", "gram"])

    return texts.mapInArrow(find, "node binary, at int, gram long")


def common_prefixes(strings: list[bytes]) -> np.ndarray:
    """Length of the prefix that each string shares with the one before it."""
    sizes = np.array([len(s) for s in strings])
    shared = np.zeros(len(strings), int)
    for a in range(1, len(strings), 20_000):
        part = strings[a - 1:a + 20_000]
        width = max(map(len, part)) + 1
        rows = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in part), "u1").reshape(-1, width)
        differs = rows[1:] != rows[:-1]
        first = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        shared[a:a + len(first)] = np.minimum(first, np.minimum(sizes[a - 1:a + len(first) - 1], sizes[a:a + len(first)]))
    return shared


def sorted_runs(entries: dict[tuple[bytes, bytes], list[tuple[bytes, int]]], shards: int) -> Iterator[tuple]:
    """Front-coded runs, one per shard, from entries of (suffix, reversed bytes before).

    The first byte of a suffix is its reach, so only entries of equal reach meet.
    """
    by_shard: dict[int, list] = {}
    for key, places in entries.items():
        by_shard.setdefault(zlib.crc32(key[0][:1 + WINDOW - key[0][0]]) % shards, []).append((key, places))
    for shard, own in by_shard.items():
        own.sort(key=lambda e: e[0][0])
        suffixes = [k[0] for k, _ in own]
        shared = common_prefixes(suffixes)
        yield (shard, np.array(shared, "u1").tobytes(), [s[n:] for s, n in zip(suffixes, shared)], [k[1] for k, _ in own],
               np.array([len(p) for _, p in own], "<i4").tobytes(),
               np.array([x for _, p in own for x in p], PLACE).tobytes())


RUN_SCHEMA = pa.schema([("shard", pa.int32()), ("shared", pa.binary()), ("tails", pa.list_(pa.binary())),
                        ("before", pa.list_(pa.binary())), ("copies", pa.binary()), ("places", pa.binary())])


def suffix_runs(texts: DataFrame, shards: int) -> DataFrame:
    """``texts`` has columns node, raw and anchors, an array of (at, frequent)."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries: dict[tuple[bytes, bytes], list[tuple[bytes, int]]] = {}

        def flushed():
            for run in sorted_runs(entries, shards):
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(run, RUN_SCHEMA)], schema=RUN_SCHEMA)
            entries.clear()

        for batch in batches:
            for node, raw, found in zip(*batch.columns):
                node, raw = node.as_py(), raw.as_py()
                placed = set()  # blocks of two anchors can begin at the same place
                for anchor in found.as_py():
                    # A frequent anchor has one entry for every BLOCK offsets.
                    step = BLOCK if anchor["frequent"] else REACH + 1
                    for shift in range(0, REACH + 1, step):
                        at, reach = anchor["at"] - shift, min(step - 1, REACH - shift)
                        if at >= 0 and at + WINDOW - reach <= len(raw) and (at, reach) not in placed:
                            placed.add((at, reach))
                            key = (bytes([reach]) + raw[at:at + WINDOW], raw[max(0, at - reach):at][::-1])
                            entries.setdefault(key, []).append((node, at))
                if len(entries) > RUN_ENTRIES:
                    yield from flushed()
        yield from flushed()

    return texts.mapInArrow(sort, "shard int, shared binary, tails array<binary>, before array<binary>, "
                                  "copies binary, places binary")


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, given that ``known`` bytes are equal."""
    n = min(len(a), len(b))
    differs = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differs.bit_length() + 7) // 8


def merged(runs: list[tuple[bytes, list[bytes]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge front-coded runs: (run, entry) in sorted order, and common prefix lengths."""
    k = 1
    while k < len(runs):
        k *= 2
    current: list[bytes | None] = [tails[0] if tails else None for _, tails in runs] + [None] * (k - len(runs))
    entry = [0] * k
    losers: list[tuple[int, int]] = [(0, 0)] * k

    def play(i: int, known_i: int, j: int, known_j: int) -> tuple[int, int, int, int]:
        """Winner and loser, each with its common prefix with the last string above it."""
        a, b = current[i], current[j]
        if b is None or (a is not None and known_i > known_j):
            return i, known_i, j, known_j
        if a is None or known_i < known_j:
            return j, known_j, i, known_i
        both = shared_length(a, b, known_i)
        return (i, known_i, j, both) if a[both:both + 1] <= b[both:both + 1] else (j, known_j, i, both)

    winners = [(i, 0) for i in range(k)]
    node = k
    while len(winners) > 1:
        node //= 2
        following = []
        for p in range(node):
            i, known_i, *loser = play(*winners[2 * p], *winners[2 * p + 1])
            losers[node + p] = tuple(loser)
            following.append((i, known_i))
        winners = following
    (run, known), order, lengths = winners[0], [], []
    while (text := current[run]) is not None:
        order.append((run, entry[run]))
        lengths.append(known)
        entry[run] += 1
        shared, tails = runs[run]
        if entry[run] < len(tails):
            known = shared[entry[run]]
            current[run] = text[:known] + tails[entry[run]]
        else:
            current[run], known = None, 0
        p = (run + k) // 2
        while p:
            run, known, *loser = play(run, known, *losers[p])
            losers[p] = tuple(loser)
            p //= 2
    return order, lengths


def repeated_offsets(lengths: np.ndarray, sizes: np.ndarray, before: list[bytes], copies: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Per entry, the smallest and largest offset at which a repeated window begins before it.

    The largest is -1 if there is none.
    """
    n = len(lengths)
    by_before = np.array(sorted(range(n), key=before.__getitem__), int)
    shared_before = common_prefixes([before[i] for i in by_before])
    reach = np.array([len(b) for b in before])
    least, most = np.full(n, WINDOW), np.full(n, -1)
    alone = copies == 1
    for offset in range(int(reach.max(initial=-1)) + 1):
        fits = np.flatnonzero((reach >= offset) & (sizes >= WINDOW - offset))
        if not len(fits):
            continue
        after_class = np.cumsum(lengths < WINDOW - offset)
        before_class = np.empty(n, int)
        before_class[by_before] = np.cumsum(shared_before < offset)
        pair = after_class[fits] * (n + 1) + before_class[fits]
        order = np.argsort(pair)
        same = pair[order][1:] == pair[order][:-1]
        twice = ~alone[fits]
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        hit = fits[twice]
        least[hit] = np.minimum(least[hit], offset)
        most[hit] = offset
    return least, most


def merged_spans(group: pa.Table) -> pa.Table:
    """Repeated stretches (node, start, end) of one shard."""
    runs = [(s.as_py(), t.as_py()) for s, t in zip(group["shared"], group["tails"])]
    before = [b.as_py() for b in group["before"]]
    copies = [np.frombuffer(c.as_py(), "<i4") for c in group["copies"]]
    places = [np.frombuffer(p.as_py(), PLACE) for p in group["places"]]
    firsts = [np.cumsum(c) - c for c in copies]
    order, lengths = merged(runs)
    sizes = np.array([runs[r][0][e] + len(runs[r][1][e]) for r, e in order]) - 1  # without the reach
    count = np.array([copies[r][e] for r, e in order])
    least, most = repeated_offsets(np.array(lengths) - 1, sizes, [before[r][e] for r, e in order], count)
    hit = [(places[r][firsts[r][e]:firsts[r][e] + copies[r][e]], least[i], most[i])
           for i, (r, e) in enumerate(order) if most[i] >= 0]
    own = np.concatenate([h[0] for h in hit]) if hit else np.zeros(0, PLACE)
    times = [len(h[0]) for h in hit]
    start = own["at"] - np.repeat([h[2] for h in hit], times).astype(int)
    end = own["at"] - np.repeat([h[1] for h in hit], times).astype(int) + WINDOW
    nodes = [x.ljust(16, b"\0") for x in own["node"].tolist()]
    return pa.table({"node": pa.array(nodes, pa.binary()), "start": pa.array(start, pa.int32()),
                     "end": pa.array(end, pa.int32())})


def without_repeats(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_bytes, removed (array of start and end) and kept (the other bytes)."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.unhex(F.md5(raw)).alias("node"), raw.alias("raw"))
    found = anchor_rows(texts.where(F.length("raw") >= WINDOW).select("node", "raw"))
    recurring = found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    kept = stage(found.join(recurring, "gram").groupBy("node").agg(
        F.collect_set(F.struct("at", (F.col("n") > FREQUENT).alias("frequent"))).alias("anchors")), "anchors")
    entries = kept.agg(F.sum(F.size("anchors"))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), entries // SHARD_ENTRIES)
    runs = suffix_runs(texts.join(kept, "node").select("node", "raw", "anchors"), shards)
    spans = (runs.groupBy("shard").applyInArrow(merged_spans, "node binary, start int, end int")
             .groupBy("node").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                removed, left = [], []
                for text, found_spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    whole: list[list[int]] = []
                    for s in sorted((s["start"], s["end"]) for s in found_spans or []):
                        if whole and s[0] <= whole[-1][1]:
                            whole[-1][1] = max(whole[-1][1], s[1])
                        else:
                            whole.append(list(s))
                    ends = [0, *(x for s in whole for x in s), len(text)]
                    removed.append([{"start": a, "end": b} for a, b in whole])
                    left.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])))
                sizes = pa.array([len(t) for t in part.column(1).to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), sizes, pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array(left, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "node", "left").select("doc_id", "raw", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def repeat_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how much was removed and a digest of what is left."""
    return without_repeats(table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
