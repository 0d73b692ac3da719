"""Sector revenue summaries: shares, concentration, dominant sector and
share-weighted emission intensity.

Everything is a two-level partial aggregate (first per entity and code, then
per entity), so a code that holds a large share of all rows, or an entity with
many rows, is pre-combined on the map side before any shuffle.  The emission
factor catalogue is joined by broadcast only after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopecast.functions.expressions import clean_number, round6, safe_ratio
from scopecast.functions.reshape import to_long
from scopecast.operators.aggregates import pivot_sum

KEY = "entity_id"
LEVEL_1 = "nace_level_1_code"
LEVEL_2 = "nace_level_2_code"
SHARE = "revenue_pct"


def code_sums(sectors: DataFrame, code: str, key: str = KEY,
              share: str = SHARE) -> DataFrame:
    """key, code, summed share and row count over rows with a non-null code."""
    return (sectors.where(F.col(code).isNotNull() & F.col(key).isNotNull())
            .groupBy(key, code)
            .agg(F.sum(clean_number(share)).alias("code_sum"),
                 F.count(F.lit(1)).alias("n_rows")))


def level2_shares(sectors: DataFrame) -> DataFrame:
    """Share per (entity, level-2 code), its row count and lowest level-1 code."""
    return (sectors.where(F.col(LEVEL_2).isNotNull() & F.col(KEY).isNotNull())
            .groupBy(KEY, LEVEL_2)
            .agg(F.min(LEVEL_1).alias(LEVEL_1),
                 round6(F.coalesce(F.sum(clean_number(SHARE)), F.lit(0.0))).alias("share_pct"),
                 F.count(F.lit(1)).alias("n_rows")))


def share_pivot_wide(sectors: DataFrame, vocab: Sequence[str],
                     names: Sequence[str]) -> DataFrame:
    """entity x level-1 code shares, one column per vocabulary code (named
    by ``names``), zero where an entity has no row for the code.  A
    conditional-sum pivot: one shuffle of map-side partial sums."""
    wide = pivot_sum(sectors, KEY, LEVEL_1, SHARE, vocab, names, require_category=True)
    return wide.withColumns({n: round6(n) for n in names})


def pivot_to_long(wide: DataFrame, keep: Sequence[str], vocab: Sequence[str],
                  names: Sequence[str]) -> DataFrame:
    """The wide share columns as (feature, code, share_pct) rows."""
    return to_long(wide, keep, names, name_col="feature", value_col="share_pct",
                   position_col=None, labels=list(vocab), label_col=LEVEL_1)


def share_pivot_long(sectors: DataFrame, vocab: Sequence[str],
                     names: Sequence[str]) -> DataFrame:
    """entity x level-1 code shares in long form, every vocabulary code present.

    Built as a conditional-sum pivot (one shuffle) and a per-row expansion, so
    zero cells need no cross join against the vocabulary.
    """
    return pivot_to_long(share_pivot_wide(sectors, vocab, names), [KEY], vocab, names)


def diversification(sectors: DataFrame, code: str) -> DataFrame:
    """Per entity: distinct codes, total share and Herfindahl index, the sum
    over codes of (code share / total share) squared.  Shares are normalised
    by the total, so percent and fraction storage give the same index.

    The index is sum(s^2) / (sum s)^2 over the per-(entity, code) sums, so
    one grouped aggregate over pre-combined rows gives all three values.
    """
    sums = code_sums(sectors, code)
    out = (sums.groupBy(KEY)
           .agg(F.count(F.lit(1)).alias("n_sectors"),
                F.sum("code_sum").alias("_total"),
                F.sum(F.col("code_sum") * F.col("code_sum")).alias("_sq")))
    return out.select(KEY, "n_sectors", round6("_total").alias("total_pct"),
                      round6(F.when(F.col("_total") != 0,
                                    safe_ratio(F.col("_sq"), F.col("_total") * F.col("_total"))))
                      .alias("hhi"))


def dominant(sectors: DataFrame, code: str, prefix: str) -> DataFrame:
    """Per entity, the code with the largest summed share; ties go to the
    lowest code in byte order.  Sums are compared after rounding to 6
    decimals so equal shares added in a different order still tie."""
    sums = code_sums(sectors, code).withColumn("code_sum", round6("code_sum"))
    order = F.struct(-F.col("code_sum"), F.col(code))
    return (sums.groupBy(KEY)
            .agg(F.min_by(F.struct(F.col(code).alias("c"), F.col("code_sum").alias("s")),
                          order).alias("_d"))
            .select(KEY, F.col("_d.c").alias(f"{prefix}_code"),
                    F.col("_d.s").alias(f"{prefix}_pct")))


def weighted_intensity(sectors: DataFrame, intensity: DataFrame,
                       factors: Sequence[tuple[str, str]]) -> DataFrame:
    """Share-weighted mean of per-code factors for every entity of ``sectors``.

    ``factors`` pairs each factor column with its output name.  A factor's
    mean uses only matched rows whose factor is non-null and is NULL when
    there is none or their weights sum to 0; ``covered_pct`` sums the shares
    of rows whose code is in the catalogue.  Values are left unrounded so
    estimates built on them keep full precision.
    """
    cat = intensity.select(LEVEL_2, *[f for f, _ in factors]).withColumn("_matched", F.lit(True))
    rows = (sectors.where(F.col(KEY).isNotNull())
            .select(KEY, LEVEL_2, clean_number(SHARE).alias(SHARE))
            .join(cat, LEVEL_2, "left"))
    w = F.col(SHARE)
    aggs = []
    for f, out in factors:
        fv = clean_number(f)
        aggs.append(F.sum(F.when(fv.isNotNull(), w * fv)).alias(f"_num_{out}"))
        aggs.append(F.sum(F.when(fv.isNotNull(), w)).alias(f"_den_{out}"))
    aggs.append(F.coalesce(F.sum(F.when(F.col("_matched"), w)), F.lit(0.0)).alias("covered_pct"))
    summed = rows.groupBy(KEY).agg(*aggs)
    return summed.select(
        KEY,
        *[safe_ratio(F.col(f"_num_{out}"), F.col(f"_den_{out}")).alias(out)
          for _, out in factors],
        "covered_pct")


def share_totals(sectors: DataFrame) -> DataFrame:
    """Per entity: total share over all its rows and the row count."""
    return (sectors.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(round6(F.coalesce(F.sum(clean_number(SHARE)), F.lit(0.0))).alias("total_pct"),
                 F.count(F.lit(1)).alias("n_rows")))


def classified_entities(sectors: DataFrame) -> DataFrame:
    """Entities having at least one row with a non-null level-1 code."""
    return (sectors.where(F.col(LEVEL_1).isNotNull() & F.col(KEY).isNotNull())
            .select(KEY).distinct())


def revenue_exposure(companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Company revenue allocated to each level-1 code.

    Shares are summed per (company, code) before the join, so the join is
    one-to-few and the final grouping runs on pre-combined rows.
    """
    per_company = code_sums(sectors, LEVEL_1)
    joined = per_company.join(companies.select(KEY, "split", "revenue"), KEY, "inner")
    alloc = F.col("revenue") * F.col("code_sum") / F.lit(100.0)
    total = F.sum(alloc)
    return (joined.groupBy(LEVEL_1)
            .agg(F.count(F.lit(1)).alias("n_companies"),
                 total.alias("revenue_exposure"),
                 F.sum(F.when(F.col("split") == "train", alloc).otherwise(F.lit(0.0)))
                 .alias("_train"))
            .select(LEVEL_1, "n_companies", "revenue_exposure",
                    safe_ratio(F.col("_train"), F.col("revenue_exposure"))
                    .alias("split_train_share")))
