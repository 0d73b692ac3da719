"""Compress vectors to one code per part, with codebooks fitted by exact k-means.

Vectors are cut into equal consecutive parts.  For each part, the vectors of a block form a
tree of balls, built once: anchors far from each other first share out the points, each
group is built further down in the same way, and the groups are then joined upwards, the
tightest pair first.  Every ball caches the sum and number of its points.

A round passes the codebook's entries down each tree.  A ball drops the entries that can
be nearest to none of its points and hands the rest to its halves.  Once one entry is left it
owns the ball, whose cached sum is added without looking at its points; only where
several stay to the end are points compared, in whole numbers.  The result is that of comparing
all points with all entries, ties to the lower index included.

Blocks never exchange rows.  Per round, only sums per entry reach the Spark driver.

Vectors that are null, of an uncommon length, or hold null or non-finite components take no
part; an empty table gives an empty result.  The first codebook comes from the smallest ids; of
rows with the same id it takes the smallest vector.  Fewer ids than entries give fewer entries.
Components may reach 65,536; larger ones stop the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.llm.stages import stage, table

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
LARGEST = 1 << 28
LEAF = 96
BLOCK_VALUES = 4_000_000
# Allowance for rounding when a ball drops an entry.
SLACK = 1e-9


class Ball(NamedTuple):
    sum: np.ndarray
    count: int
    radius: float
    halves: tuple[Ball, Ball] | None
    rows: np.ndarray | None

    @property
    def centre(self) -> np.ndarray:
        return self.sum / self.count


def shared_out(points: np.ndarray, groups: int) -> np.ndarray:
    """Deal points to anchors; each new anchor is the point farthest from its own one."""
    anchors = [points[0]]
    owner = np.zeros(len(points), "i8")
    distance = np.linalg.norm(points - anchors[0], axis=1)
    while len(anchors) < groups and distance.max() > 0:
        new = points[distance.argmax()]
        gaps = np.linalg.norm(np.array(anchors) - new, axis=1)
        # A point closer to its anchor than half the way to the new one stays.
        near = np.flatnonzero(distance >= gaps[owner] / 2)
        to_new = np.linalg.norm(points[near] - new, axis=1)
        moved = to_new < distance[near]
        owner[near[moved]], distance[near[moved]] = len(anchors), to_new[moved]
        anchors.append(new)
    return owner


def joined(balls: list[Ball]) -> Ball:
    """Join balls pair by pair, the pair with the smallest common ball first."""
    n = 2 * len(balls) - 1
    sums, counts, radii = np.zeros((n, len(balls[0].sum))), np.ones(n), np.zeros(n)
    balls = [*balls]
    around = np.full((n, n), np.inf)

    def place(k: int) -> None:
        sums[k], counts[k], radii[k] = balls[k].sum, balls[k].count, balls[k].radius
        open_ = [i for i in range(k) if balls[i] is not None]
        if open_:
            centres = (sums[open_] + sums[k]) / (counts[open_] + counts[k])[:, None]
            reach = [np.linalg.norm(centres - sums[i] / counts[i][..., None], axis=1) + radii[i] for i in (open_, [k])]
            around[k, open_] = np.maximum(*reach)

    for k in range(len(balls)):
        place(k)
    while len(balls) < n:
        a, b = np.unravel_index(around.argmin(), around.shape)
        one, other = balls[a], balls[b]
        balls.append(Ball(one.sum + other.sum, one.count + other.count, float(around[a, b]), (one, other), None))
        balls[a] = balls[b] = None
        around[[a, b]], around[:, [a, b]] = np.inf, np.inf
        place(len(balls) - 1)
    return balls[-1]


def built(points: np.ndarray, rows: np.ndarray) -> Ball:
    own = points[rows]
    total = own.sum(axis=0)
    if len(rows) > LEAF:
        owner = shared_out(own.astype(float), int(len(rows) ** 0.5))
        if owner.any():
            order = np.argsort(owner, kind="stable")
            cuts = np.flatnonzero(np.diff(owner[order])) + 1
            return joined([built(points, group) for group in np.split(rows[order], cuts)])
    return Ball(total, len(rows), float(np.linalg.norm(own - total / len(rows), axis=1).max()), None, rows)


class BallTree(NamedTuple):
    """The balls of one part as arrays, parents before halves; each covers a stretch of ``order``."""

    sums: np.ndarray
    radii: np.ndarray
    halves: np.ndarray  # two places, -1 for none
    stretch: np.ndarray  # begin and end
    order: np.ndarray
    points: np.ndarray  # in that order

    @classmethod
    def of(cls, points: np.ndarray) -> BallTree:
        balls, halves, stretch, order, done = [built(points, np.arange(len(points)))], [], [], [], 0
        starts = [0]
        for k, ball in enumerate(balls):
            stretch.append((starts[k], starts[k] + ball.count))
            if ball.halves:
                halves.append((len(balls), len(balls) + 1))
                balls += ball.halves
                starts += [starts[k], starts[k] + ball.halves[0].count]
            else:
                halves.append((-1, -1))
                order.append((starts[k], ball.rows))
        rows = np.concatenate([r for _, r in sorted(order, key=lambda o: o[0])])
        return cls(np.array([b.sum for b in balls]), np.array([b.radius for b in balls]),
                   np.array(halves, "i4"), np.array(stretch, "i4"), rows.astype("i4"), points[rows].astype("i4"))

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls owned by one entry with that entry, and all other places in order with theirs."""
        between = np.linalg.norm((entries[:, None] - entries[None]).astype(float), axis=2)
        first = np.array([between[k, :k].min(initial=1) > 0 for k in range(len(entries))])  # equal entries: lowest
        level, wanted = np.array([0]), first[None]
        owned, owners, places, chosen = [], [], [], []
        while len(level):
            counts = np.diff(self.stretch[level], axis=1)
            far = ((self.sums[level] / counts)[:, None] - entries) ** 2
            far = np.where(wanted, far.sum(axis=2), np.inf)
            best = far.argmin(axis=1)
            least = far.min(axis=1, keepdims=True)
            reach = 2 * self.radii[level][:, None] * between[best]
            wanted = wanted & (far - least <= reach + SLACK * (far + least + 1))
            single = wanted.sum(axis=1) == 1
            owned.append(level[single])
            owners.append(best[single])
            leaf = ~single & (self.halves[level, 0] < 0)
            for ball, own in zip(level[leaf], wanted[leaf]):
                begin, end = self.stretch[ball]
                some = np.flatnonzero(own)
                gaps = self.points[begin:end, None].astype("i8") - entries[some]
                places.append(np.arange(begin, end))
                chosen.append(some[(gaps * gaps).sum(axis=2).argmin(axis=1)])
            down = ~single & ~leaf
            level, wanted = self.halves[level[down]].ravel(), np.repeat(wanted[down], 2, axis=0)
        none = [np.zeros(0, "i8")]
        return tuple(np.concatenate(x or none) for x in (owned, owners, places, chosen))

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Per entry the number and the sum of the points nearest to it."""
        owned, owners, places, chosen = self.nearest(entries)
        total = np.zeros((len(entries), 1 + entries.shape[1]), "i8")
        np.add.at(total, owners, np.column_stack([np.diff(self.stretch[owned], axis=1), self.sums[owned]]))
        np.add.at(total, chosen, np.column_stack([np.ones(len(places), "i8"), self.points[places]]))
        return total

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of each row and its squared distance."""
        owned, owners, places, chosen = self.nearest(entries)
        sorted_codes = np.zeros(len(self.order), "i8")
        for (begin, end), owner in zip(self.stretch[owned], owners):
            sorted_codes[begin:end] = owner
        sorted_codes[places] = chosen
        gaps = self.points - entries[sorted_codes]
        code, error = np.empty_like(sorted_codes), np.empty_like(sorted_codes)
        code[self.order], error[self.order] = sorted_codes, (gaps * gaps).sum(axis=1)
        return code, error


FIELDS = {"sums": "i8", "radii": "f8", "halves": "i4", "stretch": "i4", "order": "i4", "points": "i4"}


def packed(trees: list[BallTree]) -> list[bytes]:
    return [getattr(tree, name).tobytes() for tree in trees for name in FIELDS]


def unpacked(blobs: list[bytes], width: int) -> list[BallTree]:
    shapes = {"sums": (-1, width), "halves": (-1, 2), "stretch": (-1, 2), "points": (-1, width)}
    arrays = [np.frombuffer(blob, kind).reshape(shapes.get(name, -1))
              for blob, (name, kind) in zip(blobs, [*FIELDS.items()] * (len(blobs) // len(FIELDS)))]
    return [BallTree(*arrays[k:k + len(FIELDS)]) for k in range(0, len(arrays), len(FIELDS))]


def tree_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of rows: the columns before the last as lists, and the trees of the last one's parts."""
    names = vectors.columns[:-1]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = max(1, BLOCK_VALUES // max(1, len(batch.column(len(names))[0]))) if batch.num_rows else 1
            for start in range(0, batch.num_rows, size):
                block = batch.slice(start, size)
                values = block.column(len(names)).flatten().to_numpy().reshape(block.num_rows, -1)
                if np.abs(values).max() >= LARGEST:
                    raise ValueError("a component is too large to be coded")
                trees = [BallTree.of(np.ascontiguousarray(p)) for p in np.split(values, parts, axis=1)]
                one = pa.array([0, block.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(one, pa.concat_arrays([block.column(k)])) for k in range(len(names))),
                     pa.array([packed(trees)], pa.list_(pa.binary()))], names=[*names, "trees"])

    kept = ", ".join(f"`{n}` array<{vectors.schema[n].dataType.simpleString()}>" for n in names)
    return vectors.mapInArrow(build, f"{kept}, trees array<binary>")


def moved_entries(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry moves to the mean of its points, rounded down; unused ones stay."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), "i8")
        for batch in batches:
            for blobs in batch.column(0):
                for k, tree in enumerate(unpacked(blobs.as_py(), width)):
                    total[k] += tree.totals(books[k])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
                                         names=["cell", "total"])

    sums = blocks.select("trees").mapInArrow(add, "cell int, total long").groupBy("cell").agg(F.sum("total"))
    total = np.zeros(parts * entries * (width + 1), "i8")
    for cell, value in sums.collect():  # parts x entries x (width + 1)
        total[cell] = value
    total = total.reshape(parts, entries, width + 1)
    counts = total[:, :, :1]
    return np.where(counts > 0, total[:, :, 1:] // np.maximum(counts, 1), books)


class VectorCodes(NamedTuple):
    """The coded rows (kept columns, code and error) and the codebooks, parts x entries x width."""

    rows: DataFrame
    codebooks: np.ndarray


def coded_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  keep: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> VectorCodes:
    """Fit codebooks to all vectors and code every one; ``keep`` names further columns to carry along."""
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(c))
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE))
    usable = (vectors.where(finite & (F.size(vector_col) > 0))
              .select(id_col, *keep, whole.alias("whole_vector")))
    sizes = usable.groupBy(F.size("whole_vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    kept = ", ".join(f"`{n}` {vectors.schema[n].dataType.simpleString()}" for n in (id_col, *keep))
    schema = f"{kept}, code string, error long"
    if sizes is None:
        return VectorCodes(spark.createDataFrame([], schema), np.zeros((parts, 0, 0), "i8"))
    if sizes["size"] % parts:
        raise ValueError(f"vectors of {sizes['size']} components cannot be cut into {parts} equal parts")
    usable = usable.where(F.size("whole_vector") == sizes["size"])
    ids = [r[0] for r in usable.select(id_col).where(F.col(id_col).isNotNull()).distinct().orderBy(id_col)
           .limit(entries).collect()]
    first = (usable.where(F.col(id_col).isin(ids)).groupBy(id_col).agg(F.min("whole_vector").alias("v"))
             .orderBy(id_col).collect())
    books = np.array([r["v"] for r in first], "i8").reshape(len(first), parts, -1).swapaxes(0, 1)
    blocks = stage(tree_blocks(usable, parts), "vector-trees")
    for _ in range(rounds):
        books = moved_entries(blocks, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                trees = unpacked(batch.column(batch.num_columns - 1)[i].as_py(), books.shape[2])
                codes, errors = zip(*(tree.codes(book) for tree, book in zip(trees, books)))
                text = [row.tobytes().hex() for row in np.stack(codes, axis=1).astype("u1")]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k)[i].values for k in range(batch.num_columns - 1)),
                     pa.array(text, pa.string()), pa.array(np.sum(errors, axis=0))],
                    names=[*batch.schema.names[:-1], "code", "error"])

    return VectorCodes(blocks.mapInArrow(code, schema), books)


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings with the summed error of their label and a digest of the codebooks."""
    rows, books = coded_vectors(table(spark, base_dir, "embeddings"), keep=("label",))
    rows = stage(rows, "vector-codes")
    by_label = rows.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (rows.join(by_label, F.col("label").eqNullSafe(F.col("own")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
