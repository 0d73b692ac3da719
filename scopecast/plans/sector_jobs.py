"""Sector jobs: share pivots, level-2 exposure, concentration, dominant sector,
share-weighted intensity and the intensity-based emission estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.functions.expressions import round6
from scopecast.operators import sectors as sec
from scopecast.operators.encoding import fit_vocabulary
from scopecast.operators.entities import SPLIT, TRAIN, company_universe
from scopecast.plans.activity_jobs import COMPANIES_SQL
from scopecast.plans.features import LEVEL_1, LEVEL_2, sector_names
from scopecast.sources.tables import load_inputs, read_table

FACTORS = [("scope_1_factor", "scope_1_intensity"), ("scope_2_factor", "scope_2_intensity")]

SECTOR_SHARE_PIVOT_SQL = """
WITH vocab AS (SELECT DISTINCT nace_level_1_code AS code FROM sector_revenue
               WHERE nace_level_1_code IS NOT NULL),
ents AS (SELECT DISTINCT entity_id FROM sector_revenue WHERE nace_level_1_code IS NOT NULL),
sums AS (
  SELECT entity_id, nace_level_1_code AS code,
         SUM(CASE WHEN isnan(revenue_pct) THEN NULL ELSE revenue_pct END) AS s
  FROM sector_revenue WHERE nace_level_1_code IS NOT NULL GROUP BY 1, 2
)
SELECT e.entity_id, v.code AS nace_level_1_code, 'sect_' || v.code || '_pct' AS feature,
       ROUND(COALESCE(s.s, 0.0), 6) AS share_pct
FROM ents e CROSS JOIN vocab v
LEFT JOIN sums s ON s.entity_id = e.entity_id AND s.code = v.code
"""


def sector_share_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity x level-1 sector shares: level-2 rows rolled up, every code of
    the table present, empty cells 0, shares used as stored."""
    sectors = read_table(spark, base_dir, "sector_revenue")
    vocab = fit_vocabulary(sectors, LEVEL_1)
    return sec.share_pivot_long(sectors, vocab, sector_names(vocab)).select(
        "entity_id", LEVEL_1, "feature", "share_pct")


SECTOR_LEVEL2_SHARES_SQL = """
SELECT entity_id, nace_level_2_code, MIN(nace_level_1_code) AS nace_level_1_code,
       ROUND(COALESCE(SUM(CASE WHEN isnan(revenue_pct) THEN NULL ELSE revenue_pct END), 0.0), 6)
         AS share_pct,
       COUNT(*) AS n_rows
FROM sector_revenue WHERE nace_level_2_code IS NOT NULL GROUP BY 1, 2
"""


def sector_level2_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share per entity and level-2 code (text compared exactly), with its row
    count and lowest level-1 code."""
    sectors = read_table(spark, base_dir, "sector_revenue")
    return sec.level2_shares(sectors).select(
        "entity_id", LEVEL_2, LEVEL_1, "share_pct", "n_rows")


SECTOR_FEATURES_SQL = f"""
WITH {COMPANIES_SQL},
shares AS ({SECTOR_SHARE_PIVOT_SQL})
SELECT c.entity_id, c.split, p.feature, p.share_pct
FROM companies c JOIN shares p ON p.entity_id = c.entity_id
"""


def sector_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level-1 share features of train and holdout companies; companies
    without a classified sector row get no rows (inner join)."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    vocab = fit_vocabulary(inputs.sectors, LEVEL_1)
    names = sector_names(vocab)
    companies = company_universe(inputs.train, inputs.holdout, columns=[])
    # Join one wide row per entity, then expand: the shuffle carries
    # entities, not entity x code rows.
    wide = companies.join(sec.share_pivot_wide(inputs.sectors, vocab, names), "entity_id", "inner")
    return sec.pivot_to_long(wide, ["entity_id", SPLIT], vocab, names).select(
        "entity_id", SPLIT, "feature", "share_pct")


SECTOR_DIVERSIFICATION_SQL = """
WITH l AS (
  SELECT entity_id, 1 AS level, nace_level_1_code AS code, revenue_pct FROM sector_revenue
  WHERE nace_level_1_code IS NOT NULL
  UNION ALL
  SELECT entity_id, 2 AS level, nace_level_2_code AS code, revenue_pct FROM sector_revenue
  WHERE nace_level_2_code IS NOT NULL
),
c AS (
  SELECT entity_id, level, code,
         SUM(CASE WHEN isnan(revenue_pct) THEN NULL ELSE revenue_pct END) AS cs
  FROM l GROUP BY 1, 2, 3
),
t AS (SELECT *, SUM(cs) OVER (PARTITION BY entity_id, level) AS total FROM c)
SELECT entity_id, level, COUNT(*) AS n_sectors, ROUND(MIN(total), 6) AS total_pct,
       ROUND(CASE WHEN MIN(total) = 0 THEN NULL
                  ELSE SUM((cs / total) * (cs / total)) END, 6) AS hhi
FROM t GROUP BY 1, 2
"""


def sector_diversification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sector count, total share and Herfindahl concentration per entity, at
    level 1 and at level 2."""
    sectors = read_table(spark, base_dir, "sector_revenue")
    parts = [sec.diversification(sectors, code).withColumn("level", F.lit(level))
             for level, code in ((1, LEVEL_1), (2, LEVEL_2))]
    return parts[0].unionByName(parts[1]).select(
        "entity_id", "level", "n_sectors", "total_pct", "hhi")


DOMINANT_SECTOR_SQL = """
WITH s1 AS (
  SELECT entity_id, nace_level_1_code AS code,
         ROUND(SUM(CASE WHEN isnan(revenue_pct) THEN NULL ELSE revenue_pct END), 6) AS s
  FROM sector_revenue WHERE nace_level_1_code IS NOT NULL GROUP BY 1, 2
),
s2 AS (
  SELECT entity_id, nace_level_2_code AS code,
         ROUND(SUM(CASE WHEN isnan(revenue_pct) THEN NULL ELSE revenue_pct END), 6) AS s
  FROM sector_revenue WHERE nace_level_2_code IS NOT NULL GROUP BY 1, 2
),
d1 AS (SELECT entity_id, code, s FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY entity_id ORDER BY s DESC, code) AS rn FROM s1)
  WHERE rn = 1),
d2 AS (SELECT entity_id, code, s FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY entity_id ORDER BY s DESC, code) AS rn FROM s2)
  WHERE rn = 1)
SELECT d1.entity_id, d1.code AS dominant_level_1_code, d1.s AS dominant_level_1_pct,
       d2.code AS dominant_level_2_code, d2.s AS dominant_level_2_pct
FROM d1 LEFT JOIN d2 ON d2.entity_id = d1.entity_id
"""


def dominant_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Major contributing level-1 and level-2 sector of each classified entity."""
    sectors = read_table(spark, base_dir, "sector_revenue")
    d1 = sec.dominant(sectors, LEVEL_1, "dominant_level_1")
    d2 = sec.dominant(sectors, LEVEL_2, "dominant_level_2")
    return d1.join(d2, "entity_id", "left").select(
        "entity_id", "dominant_level_1_code", "dominant_level_1_pct",
        "dominant_level_2_code", "dominant_level_2_pct")


WEIGHTED_INTENSITY_RAW_SQL = """
WITH r AS (
  SELECT s.entity_id, CASE WHEN isnan(s.revenue_pct) THEN NULL ELSE s.revenue_pct END AS w,
         i.nace_level_2_code IS NOT NULL AS matched,
         CASE WHEN isnan(i.scope_1_factor) THEN NULL ELSE i.scope_1_factor END AS f1,
         CASE WHEN isnan(i.scope_2_factor) THEN NULL ELSE i.scope_2_factor END AS f2
  FROM sector_revenue s LEFT JOIN sector_intensity i ON i.nace_level_2_code = s.nace_level_2_code
)
SELECT entity_id,
       CASE WHEN SUM(CASE WHEN f1 IS NOT NULL THEN w END) = 0 THEN NULL
            ELSE SUM(CASE WHEN f1 IS NOT NULL THEN w * f1 END)
                 / SUM(CASE WHEN f1 IS NOT NULL THEN w END) END AS scope_1_intensity,
       CASE WHEN SUM(CASE WHEN f2 IS NOT NULL THEN w END) = 0 THEN NULL
            ELSE SUM(CASE WHEN f2 IS NOT NULL THEN w * f2 END)
                 / SUM(CASE WHEN f2 IS NOT NULL THEN w END) END AS scope_2_intensity,
       COALESCE(SUM(CASE WHEN matched THEN w END), 0.0) AS covered_pct
FROM r GROUP BY entity_id
"""

SECTOR_WEIGHTED_INTENSITY_SQL = f"""
SELECT entity_id, ROUND(scope_1_intensity, 6) AS scope_1_intensity,
       ROUND(scope_2_intensity, 6) AS scope_2_intensity, ROUND(covered_pct, 6) AS covered_pct
FROM ({WEIGHTED_INTENSITY_RAW_SQL})
"""


def weighted_intensity_of(sectors: DataFrame, intensity: DataFrame) -> DataFrame:
    return sec.weighted_intensity(sectors, intensity, FACTORS)


def sector_weighted_intensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue-share-weighted scope 1 and scope 2 emission factors per entity,
    with the share of revenue the factor catalogue covers."""
    inputs = load_inputs(spark, base_dir)
    out = weighted_intensity_of(inputs.sectors, inputs.intensity)
    return out.select("entity_id", *[round6(c).alias(c) for c in
                                     ("scope_1_intensity", "scope_2_intensity", "covered_pct")])


INTENSITY_BASED_ESTIMATE_SQL = f"""
WITH {COMPANIES_SQL},
rev AS (
  SELECT DISTINCT entity_id, revenue FROM company_train
  UNION ALL
  SELECT entity_id, revenue FROM company_holdout
  WHERE entity_id NOT IN (SELECT entity_id FROM company_train)
),
w AS ({WEIGHTED_INTENSITY_RAW_SQL})
SELECT c.entity_id, c.split,
       ROUND(r.revenue / 1000000.0 * w.scope_1_intensity, 6) AS est_scope_1,
       ROUND(r.revenue / 1000000.0 * w.scope_2_intensity, 6) AS est_scope_2
FROM companies c JOIN rev r ON r.entity_id = c.entity_id
LEFT JOIN w ON w.entity_id = c.entity_id
"""


def intensity_estimates(spark: SparkSession, base_dir: str, train_only: bool = False) -> DataFrame:
    inputs = load_inputs(spark, base_dir)
    cols = ["revenue", "target_scope_1", "target_scope_2"] if train_only else ["revenue"]
    companies = company_universe(inputs.train, inputs.holdout, columns=cols)
    if train_only:
        companies = companies.where(F.col(SPLIT) == TRAIN)
    w = weighted_intensity_of(inputs.sectors, inputs.intensity)
    out = companies.join(w, "entity_id", "left")
    millions = F.col("revenue") / F.lit(1_000_000.0)
    return out.withColumns({
        "est_scope_1": millions * F.col("scope_1_intensity"),
        "est_scope_2": millions * F.col("scope_2_intensity"),
    })


def intensity_based_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Physical estimate of both scopes: revenue in millions times the
    company's share-weighted intensity (NULL without sectors or factors)."""
    out = intensity_estimates(spark, base_dir)
    return out.select("entity_id", SPLIT, round6("est_scope_1").alias("est_scope_1"),
                      round6("est_scope_2").alias("est_scope_2"))


INTENSITY_ESTIMATE_RMSE_SQL = f"""
WITH t AS (SELECT DISTINCT entity_id, revenue, target_scope_1, target_scope_2 FROM company_train),
w AS ({WEIGHTED_INTENSITY_RAW_SQL}),
e AS (
  SELECT t.*, t.revenue / 1000000.0 * w.scope_1_intensity AS e1,
         t.revenue / 1000000.0 * w.scope_2_intensity AS e2
  FROM t LEFT JOIN w ON w.entity_id = t.entity_id
)
SELECT 'target_scope_1' AS target, COUNT(e1) AS n, COUNT(*) - COUNT(e1) AS n_missing,
       SQRT(AVG(CASE WHEN e1 IS NOT NULL THEN (target_scope_1 - e1) * (target_scope_1 - e1) END))
         AS rmse,
       AVG(CASE WHEN e1 IS NOT NULL THEN e1 - target_scope_1 END) AS bias
FROM e
UNION ALL
SELECT 'target_scope_2', COUNT(e2), COUNT(*) - COUNT(e2),
       SQRT(AVG(CASE WHEN e2 IS NOT NULL THEN (target_scope_2 - e2) * (target_scope_2 - e2) END)),
       AVG(CASE WHEN e2 IS NOT NULL THEN e2 - target_scope_2 END)
FROM e
"""


def intensity_estimate_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE and bias of the intensity estimate against reported emissions of
    the training companies, per target."""
    est = intensity_estimates(spark, base_dir, train_only=True)
    aggs = []
    for i, t in ((1, "target_scope_1"), (2, "target_scope_2")):
        e, y = F.col(f"est_scope_{i}"), F.col(t)
        aggs += [F.count(e).alias(f"n{i}"),
                 F.count_if(e.isNull()).alias(f"m{i}"),
                 F.sqrt(F.avg(F.when(e.isNotNull(), (y - e) * (y - e)))).alias(f"r{i}"),
                 F.avg(F.when(e.isNotNull(), e - y)).alias(f"b{i}")]
    one = est.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"n{i}").alias("n"),
                              F.col(f"m{i}").alias("n_missing"), F.col(f"r{i}").alias("rmse"),
                              F.col(f"b{i}").alias("bias"))
                     for i, t in ((1, "target_scope_1"), (2, "target_scope_2"))])
    return one.select(F.inline(rows))


SECTOR_REVENUE_EXPOSURE_SQL = f"""
WITH {COMPANIES_SQL},
rev AS (
  SELECT DISTINCT entity_id, revenue FROM company_train
  UNION ALL
  SELECT entity_id, revenue FROM company_holdout
  WHERE entity_id NOT IN (SELECT entity_id FROM company_train)
),
cs AS (
  SELECT entity_id, nace_level_1_code AS code,
         SUM(CASE WHEN isnan(revenue_pct) THEN NULL ELSE revenue_pct END) AS s
  FROM sector_revenue WHERE nace_level_1_code IS NOT NULL GROUP BY 1, 2
),
j AS (
  SELECT cs.code, c.split, r.revenue * cs.s / 100.0 AS alloc
  FROM cs JOIN companies c ON c.entity_id = cs.entity_id JOIN rev r ON r.entity_id = cs.entity_id
)
SELECT code AS nace_level_1_code, COUNT(*) AS n_companies, SUM(alloc) AS revenue_exposure,
       CASE WHEN SUM(alloc) = 0 THEN NULL
            ELSE SUM(CASE WHEN split = 'train' THEN alloc ELSE 0 END) / SUM(alloc) END
         AS split_train_share
FROM j GROUP BY code
"""


def sector_revenue_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company revenue allocated to each level-1 sector across all known
    companies, with the part coming from training companies."""
    inputs = load_inputs(spark, base_dir, with_intensity=False)
    companies = company_universe(inputs.train, inputs.holdout, columns=["revenue"])
    return sec.revenue_exposure(companies, inputs.sectors).select(
        LEVEL_1, "n_companies", "revenue_exposure", "split_train_share")


SHARE_TOTAL_MISMATCH_SQL = """
SELECT * FROM (
  SELECT entity_id,
         ROUND(COALESCE(SUM(CASE WHEN isnan(revenue_pct) THEN NULL ELSE revenue_pct END), 0.0), 6)
           AS total_pct,
         COUNT(*) AS n_rows
  FROM sector_revenue GROUP BY entity_id
) WHERE ABS(total_pct - 100) > 0.5
"""


def share_total_mismatch(spark: SparkSession, base_dir: str, total: float = 100.0,
                         tolerance: float = 0.5) -> DataFrame:
    """Entities whose shares (all rows, repeats and unclassified included)
    miss ``total`` by more than ``tolerance``."""
    sectors = read_table(spark, base_dir, "sector_revenue")
    return (sec.share_totals(sectors)
            .where(F.abs(F.col("total_pct") - F.lit(total)) > F.lit(tolerance))
            .select("entity_id", "total_pct", "n_rows"))
