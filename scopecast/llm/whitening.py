"""Whiten vectors with an exact covariance.

Components become integers.  Each distinct integer vector counts once in the fit.  To sum
the products of all pairs of dimensions, a batch shifts every dimension to begin at zero
and packs each of its binary digits, across the rows, into machine words.  The number of
bits that two such planes share, weighted by both digits' values, adds up to the exact sum
of products.  Only additions of whole numbers happen before the covariance is centred,
so neither the order of the rows nor their partitioning changes the result.

The covariance (dimensions x dimensions) is the only thing that reaches the Spark driver.
Its unit eigenvectors by falling eigenvalue, divided by the eigenvalue's root, whiten the
rows.  Dimensions in which the vectors do not differ give no component.

Vectors that are null, of an uncommon length, or hold null or non-finite components take no
part; an empty table gives an empty result.  Repeated rows each get their own result rows.
Components may reach 2 ** 35.  ``deviation`` is null where it exceeds 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.llm.stages import stage, table

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
# An eigenvalue below this share of the largest is a rounding error.
NOISE = 1e-12
SCHEMA = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


class Whitening(NamedTuple):
    """Fitted state: number of vectors, sums per dimension, directions and eigenvalues' shares."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray


def rows_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def product_sums(rows: np.ndarray) -> np.ndarray:
    """Exact sums over all rows of the products of each pair of columns, as Python integers."""
    low = rows.min(axis=0)
    shifted = (rows - low).astype("u8")
    depth = int(shifted.max()).bit_length()
    filled = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), "u8")
    filled[:len(rows)] = shifted
    filled = np.ascontiguousarray(filled.T)
    planes = [np.packbits((filled >> np.uint64(k) & np.uint64(1)).astype("u1"), axis=1).view("u8")
              for k in range(depth)]
    kind = "i8" if 2 * depth + len(rows).bit_length() < 63 else object
    total = np.zeros((rows.shape[1],) * 2, kind)
    for k, high in enumerate(planes):
        for m, other in enumerate(planes[:k + 1]):
            shared = np.stack([np.bitwise_count(row & other).sum(axis=1, dtype="i8") for row in high]).astype(kind)
            total += (shared if k == m else shared + shared.T) * (1 << k + m)
    # (u + low)(v + low') summed, from the sums of uv, u and v.
    low, sums = low.astype(object), shifted.sum(axis=0).astype(object)
    return total + np.outer(low, sums) + np.outer(sums, low) + len(rows) * np.outer(low, low)


def scatter(vectors: DataFrame) -> DataFrame:
    """Summed products by pair of dimensions; dimension -1 is the constant 1."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = rows_of(batch.column(0))
                total = total + product_sums(np.column_stack([np.ones(len(rows), "i8"), rows]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i - 1, pa.int32()), pa.array(j - 1, pa.int32()),
                 pa.array([Decimal(x) for x in total[i, j]], pa.decimal128(38, 0))], names=["i", "j", "total"])

    return (vectors.mapInArrow(add, "i int, j int, total decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("total").alias("total")))


def fitted(sums: DataFrame, components: int) -> Whitening:
    """Centre the summed products as integers, then find the main directions."""
    rows = sums.collect()  # dimensions squared
    size = max(r["j"] for r in rows) + 2
    product = np.zeros((size, size), object)
    for r in rows:
        product[r["i"] + 1, r["j"] + 1] = product[r["j"] + 1, r["i"] + 1] = int(r["total"])
    n, means = product[0, 0], product[0, 1:]
    centred = n * product[1:, 1:] - np.outer(means, means)
    covariance = np.array([[x / n ** 2 for x in row] for row in centred], float)
    values, vectors = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values)[:components] if values[k] > NOISE * values[-1]]
    return Whitening(n, means.tolist(), vectors[:, order] / np.sqrt(values[order]),
                     values[order] / max(np.trace(covariance), 1e-300))


def centred_rows(column: pa.Array, model: Whitening) -> np.ndarray:
    """n * x - sums as whole numbers."""
    rows = rows_of(column)
    narrow = int(np.abs(rows).max()) * model.n < 1 << 62
    return rows.astype("i8" if narrow else object) * model.n - np.array(model.sums, "i8" if narrow else object)


def squared_lengths(exact: np.ndarray) -> list[int | None]:
    """Exact sums of squares, null beyond 64 bits."""
    if int(np.abs(exact).max()) ** 2 * exact.shape[1] >= 1 << 63:
        exact = exact.astype(object)
    return [x if x < 1 << 63 else None for x in (exact * exact).sum(axis=1).tolist()]


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors misses the identity."""
    k = model.directions.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            if batch.num_rows:
                rows = centred_rows(batch.column(0), model).astype(float) / model.n @ model.directions
                rows = np.column_stack([np.ones(len(rows)), rows])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range((k + 1) ** 2), pa.int32()), pa.array(total.ravel())],
                                         names=["cell", "total"])

    sums = vectors.mapInArrow(add, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    total = np.array([r["total"] for r in sums.orderBy("cell").collect()]).reshape(k + 1, k + 1) / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: its whitened value and what the component explains."""
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(c))
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    usable = vectors.where(finite & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), whole.alias("x"))
    sizes = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, {SCHEMA}"
    if sizes is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("x") == sizes["size"])
    distinct = stage(usable.select("x").distinct(), "distinct-vectors")
    model = fitted(scatter(distinct), components)
    if not len(model.explained):
        return spark.createDataFrame([], schema)
    error, k = identity_error(distinct, model), len(model.explained)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            exact = centred_rows(batch.column(1), model)
            values, n = exact.astype(float) / model.n @ model.directions, batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(n), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), n)), pa.array(np.full(n * k, model.n)),
                 pa.array(squared_lengths(exact), pa.int64()).take(pa.array(np.repeat(np.arange(n), k))),
                 pa.array(values.ravel()), pa.array(np.tile(model.explained, n)), pa.array(np.full(n * k, error))],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(whiten, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    return whitened_vectors(table(spark, base_dir, "embeddings"))
