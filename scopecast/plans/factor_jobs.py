"""Emission factors per sector fitted to the reported emissions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.operators.entities import distinct_train
from scopecast.sources.tables import TARGETS, load_inputs

CODE = "nace_level_2_code"


def share_products(train: DataFrame, sectors: DataFrame) -> DataFrame:
    """Sums over companies for each pair of level-2 codes that a company combines.

    ``product`` adds up share times share, ``rhs_1`` and ``rhs_2`` share times
    emissions per million of revenue; ``n`` counts companies.  A company has at most
    one row per code, so the pairs of one company stay few.
    """
    cells = (sectors.where(F.col(CODE).isNotNull())
             .groupBy("entity_id", CODE).agg(F.sum(F.nanvl("revenue_pct", F.lit(None))).alias("pct")))
    companies = (cells.groupBy("entity_id")
                 .agg(F.sum("pct").alias("total"),
                      F.collect_list(F.struct(F.col(CODE).alias("code"), F.coalesce("pct", F.lit(0.0)).alias("pct")))
                      .alias("cells"))
                 .where("total != 0")
                 .join(distinct_train(train, ["entity_id", "revenue", *TARGETS]).where("revenue > 0"), "entity_id"))
    shares = F.transform("cells", lambda c: F.struct(c["code"].alias("code"), (c["pct"] / F.col("total")).alias("share")))
    per_million = [(F.col(t) / F.col("revenue") * 1e6).alias(f"y{i}") for i, t in enumerate(TARGETS, 1)]
    rows = companies.select(shares.alias("shares"), *per_million)
    pairs = (rows.select("shares", "y1", "y2", F.inline("shares"))
             .select("code", "share", "y1", "y2", F.explode("shares").alias("other")))
    return (pairs.groupBy("code", F.col("other.code").alias("other"))
            .agg(F.sum(F.col("share") * F.col("other.share")).alias("product"),
                 F.sum(F.col("share") * F.col("y1")).alias("rhs_1"),
                 F.sum(F.col("share") * F.col("y2")).alias("rhs_2"), F.count("*").alias("n")))


def smallest_solution(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Least-squares solution of least norm from the normal equations."""
    values, vectors = np.linalg.eigh(gram)
    kept = values > values.max() * len(values) * 10 * np.finfo(float).eps
    return (vectors[:, kept] / values[kept]) @ (vectors[:, kept].T @ rhs)


def fitted_sector_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factors per level-2 sector that best explain the reported emissions, beside the catalogue's.

    Least squares without intercept over the training companies, each counting once.
    Only sums per pair of codes leave the executors.
    """
    inputs = load_inputs(spark, base_dir)
    sums = share_products(inputs.train, inputs.sectors).toPandas()
    codes = sorted(sums["code"].unique())
    place = {c: i for i, c in enumerate(codes)}
    gram = np.zeros((len(codes), len(codes)))
    gram[sums["code"].map(place).astype(int), sums["other"].map(place).astype(int)] = sums["product"]
    own = sums[sums["code"] == sums["other"]].sort_values("code", key=lambda c: c.map(place))
    factors = smallest_solution(gram, own[["rhs_1", "rhs_2"]].to_numpy(float)) if codes else np.zeros((0, 2))
    fitted = spark.createDataFrame(
        [(c, int(n), float(a), float(b)) for c, n, (a, b) in zip(codes, own["n"], factors)],
        f"{CODE} string, n_companies bigint, fitted_scope_1 double, fitted_scope_2 double")
    catalogue = inputs.intensity.select(CODE, F.col("scope_1_factor").alias("catalogue_scope_1"),
                                        F.col("scope_2_factor").alias("catalogue_scope_2"))
    return fitted.join(catalogue, CODE, "left")
