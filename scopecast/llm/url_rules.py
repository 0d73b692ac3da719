"""Allow or block pages by their URL.

A written policy decides first.  The rest is judged by association rules:
FP-growth mines combinations of URL tokens that go with bad labels, rules below
a support or confidence are dropped, as are those that chance explains, and an inverted index (each rule posted
under its rarest token) finds the rules that hold for a URL.

Pages with the same token set share one lookup.  Null URLs and URLs without
``://`` have an empty host and path, no tokens and the verdict ``allow``.
Repeated rows are judged one by one.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.llm.stages import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK = "verdict=block"
# A rule needs this many labelled pages, and a share of bad ones that stays above the
# share among all pages when lowered by this many standard deviations.
MIN_PAGES = 20
DEVIATIONS = 4.0


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Columns page_id, url, host and path of every page."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.substr("url", at + 3)).otherwise("")
    return (pages.select("page_id", "url", F.coalesce(rest, F.lit("")).alias("_rest"))
            .select("page_id", "url",
                    F.translate(F.regexp_extract("_rest", r"^[^/?#]*", 0), UPPER, LOWER).alias("host"),
                    F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1).alias("path")))


def policy_rule(policy: list[tuple[str, str]]) -> Column:
    """The longest policy rule that fits host and path, as a struct of rule and verdict.

    A rule is a host, which covers its subdomains, and the start of a path.
    """
    fits = []
    for verdict, rule in sorted(policy, key=lambda x: (-len(x[1]), x[1])):
        host, slash, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == host) | F.endswith("host", F.lit("." + host)))
                           & F.startswith("path", F.lit(slash + path)),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def url_tokens() -> Column:
    """Every parent domain, directory, query key and the scheme; numbers count as one token."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(
        F.lit("host="), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    folders = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.concat(
        F.lit("path="), F.regexp_replace(s, r"[0-9]+", "#")))
    keys = F.transform(F.regexp_extract_all("url", F.lit(r"[?&]([^=&#]+)="), 1),
                       lambda k: F.concat(F.lit("key="), k))
    scheme = F.array(F.concat(F.lit("scheme="), F.substring_index("url", "://", 1)))
    return F.when(F.col("host") == "", F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_distinct(F.concat(domains, folders, keys, scheme))))


def surely_above(share: Column, n: Column, base: float) -> Column:
    """Whether the lower end of the Wilson interval of a share found in ``n`` rows exceeds ``base``."""
    z = DEVIATIONS ** 2 / n
    return (share + z / 2 - F.sqrt(z * share * (1 - share) + z * z / 4)) / (1 + z) > base


def mined_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that go with bad labels, each with its rarest token.

    ``labelled`` has columns tokens and bad.
    """
    items = F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BLOCK)))).otherwise(F.col("tokens"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        labelled.select(items.alias("items")))
    counts = (model.freqItemsets.where(F.size("items") == 1)
              .select(F.element_at("items", 1).alias("token"), "freq"))
    n, base = labelled.agg(F.count("*"), F.avg(F.col("bad").cast("double"))).first()
    pages = F.col("support") * n / F.col("confidence")
    return (model.associationRules.where(F.element_at("consequent", 1) == BLOCK)
            .where((F.round(pages) >= MIN_PAGES) & surely_above(F.col("confidence"), pages, base or 0.0))
            .select(F.array_sort("antecedent").alias("antecedent"), "confidence", "support")
            .withColumn("token", F.explode("antecedent")).join(counts, "token")
            .groupBy("antecedent", "confidence", "support")
            .agg(F.min(F.struct("freq", "token"))["token"].alias("token")))


def judged_urls(pages: DataFrame, labels: DataFrame, policy: list[tuple[str, str]],
                min_support: float = 0.002, min_confidence: float = 0.6) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and the mined rule, if one decided.

    A page shows the document that the number in its path names; that
    document's label (low quality or toxic) is the page's.
    """
    parts = with_url_parts(pages).withColumn("tokens", url_tokens())
    document = F.try_to_number(F.regexp_extract("path", r"/([0-9]{1,18})(?![0-9])", 1),
                               F.lit("9" * 18)).cast("long")
    bad = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    labelled = (parts.where(F.size("tokens") > 0).select("tokens", document.alias("doc_id"))
                .join(bad.where("bad is not null"), "doc_id"))
    rules = mined_rules(labelled, min_support, min_confidence)
    found = (parts.select("tokens").distinct().withColumn("token", F.explode("tokens")).join(rules, "token")
             .where(F.size(F.array_except("antecedent", "tokens")) == 0)
             .groupBy("tokens").agg(F.max(F.struct("confidence", "support", "antecedent")).alias("mined")))
    judged = parts.join(found, "tokens", "left").withColumn("policy", policy_rule(policy))
    return judged.select(
        "page_id", "host", "path", F.col("policy.rule").alias("rule"),
        F.coalesce("policy.verdict", F.when(F.col("mined").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("policy").isNull(), F.array_join("mined.antecedent", " ")).alias("mined_tokens"),
        F.when(F.col("policy").isNull(), F.col("mined.confidence")).alias("mined_confidence"))


def url_verdicts(spark: SparkSession, base_dir: str, policy: list[tuple[str, str]]) -> DataFrame:
    return judged_urls(table(spark, base_dir, "pages"), table(spark, base_dir, "labels"), policy)
