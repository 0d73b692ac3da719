"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by its nearest pivots in order.  Each shard of the
collection posts its vectors under these pivots; a query reads the lists of its
own pivots, ranks the vectors by the footrule distance of the two orders, and
the best share of the shard is ranked again by exact cosine.

Equal vectors are one entry of the index, which knows the smallest ids that hold it.  They
are told apart only after the exact ranking, so copies never push each other or
different vectors out of the candidates.

Queries and vectors meet in blocks of bounded size, so neither side is ever
held whole.  Rows without an id, and vectors that are null, zero, of an uncommon
length or hold null or non-finite components take no part.  Ties go to the
smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scopecast.llm.stages import stage, table

PIVOTS = 256
ORDERED = 64
SAMPLE = 4096
SHARD_ROWS = 16_000
QUERY_ROWS = 4_000


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1).astype("f8")


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    near = vectors @ pivots.T
    m = min(ORDERED, len(pivots))
    top = np.argpartition(-near, m - 1, axis=1)[:, :m]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)


class PivotIndex:
    """Inverted files of one shard: for each pivot the vectors near it and its place there."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray):
        orders = pivot_orders(vectors, pivots)
        self.m = orders.shape[1]
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self.rows, self.places = by_pivot // self.m, by_pivot % self.m
        self.starts = np.searchsorted(flat[by_pivot], np.arange(len(pivots) + 1))
        self.size = len(vectors)

    def candidates(self, order: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` rows with the smallest footrule distance; absent pivots count as last."""
        shared = np.zeros(self.size)
        for place, pivot in enumerate(order):
            own = slice(self.starts[pivot], self.starts[pivot + 1])
            shared[self.rows[own]] += self.m - np.maximum(self.places[own], place)
        return np.argpartition(-shared, n - 1)[:n] if n < self.size else np.arange(self.size)


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = 5, share: float = 0.1,
                       least: int = 400) -> DataFrame:
    """Columns query_id, rank, vec_id and score for every query row.

    ``share`` of each shard, and ``least`` rows at least, are ranked exactly.
    """
    spark = vectors.sparkSession
    sound = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    usable = stage(vectors.where(sound & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull())
                   .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                           is_query.alias("is_query")), "vectors")
    sizes = (usable.groupBy(F.size("vector").alias("dim"))
             .agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"))
             .orderBy(F.desc("n"), "dim").first())
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == sizes["dim"])
    # A query may be among the ids of its own vector, so one more than k is kept.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = stage(usable.select("id", "vector").distinct().withColumn("place", place).where(F.col("place") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                     .withColumn("id", F.col("ids")[0]), "distinct-vectors")
    sample = distinct.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    drawn = unit(np.stack(sample["vector"]).astype("f8"))
    pivots = drawn[np.random.default_rng(5).permutation(len(drawn))[:PIVOTS]]
    shards, blocks = -(-distinct.count() // SHARD_ROWS), max(1, -(-sizes["queries"] // QUERY_ROWS))
    # Every shard meets every block of queries once.
    stored = (distinct.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (usable.where("is_query").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if left.num_rows and right.num_rows:
            ids, holders, own = left["id"].to_numpy(), left["ids"].to_pylist(), unit(matrix(left["vector"]))
            index = PivotIndex(own, pivots)
            wanted = unit(matrix(right["vector"]))
            n = max(least, int(share * len(own)))
            for query, vector, order in zip(right["id"].to_pylist(), wanted, pivot_orders(wanted, pivots)):
                rows = index.candidates(order, n)
                scores = own[rows] @ vector
                best = np.lexsort((ids[rows], -scores))[:k + 1]
                found += [(query, i, float(scores[b])) for b in best for i in holders[rows[b]] if i != query]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    near = stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every row whose id is divisible by 50."""
    return nearest_neighbours(table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
