"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (value ranges, digit counts, Luhn) give the base
spans, which always stay.  Loose generators propose further, overlapping
candidates.  Gradient-boosted trees, trained on all candidates, judge
them by format and context; each kind has the lowest threshold that keeps a
given precision on all candidates, each judged by trees that have not seen it.  The trees learn from disguises:
known addresses and numbers, rewritten in the forms that the strict patterns miss, in the place
where they were found.

Everything runs inside Spark's SQL expressions.  The fitted trees become one
expression as well, so a document is read once and nothing is shuffled.
Offsets count characters from 0, ends are exclusive.  A null text is an empty
one.  Each row is judged by itself, whatever its id.  The time follows the length of
a text, also of one that consists of numbers.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scopecast.llm.stages import stage, table

KINDS = ["email", "ip", "card", "phone"]
# Strict patterns.  A search may only begin where a run of its characters begins
# or the last match ended, and runs give nothing back, so long runs stay linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    # Shorter runs of digits are no card numbers, and no longer match begins inside one.
    "card": r"[0-9](?:[\x20-]?+[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Loose patterns for the same kinds.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9A-Fa-f:.])(?:[0-9A-Fa-f]{1,4}+:){7}[0-9A-Fa-f]{1,4}+(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}([ ._/-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,7}+(?![0-9])",
    "phone": r"(?<![0-9+])(?:00[0-9]{1,3}[ .-])?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
}
CONTEXT = r"(?i)(mail|phone|tel|call|fax|card|visa|account|contact|address|mobile)[^\n]{0,20}$"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
SPANS = "array<struct<start:int,kind:int,end:int,found:string,before:string>>"


class Judge(NamedTuple):
    """The trees as (feature, threshold, left, right) or leaf values, and a threshold per kind."""

    trees: list
    weights: list[float]
    thresholds: list[float]


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What all earlier values combine to, from 0, for every value of an array.

    Works in blocks, as a fold over the whole array would copy its result for every value.
    """
    def fold(items: Column) -> Column:
        return F.aggregate(items, F.array(F.lit(0)), lambda found, x: F.concat(
            found, F.array(combine(F.element_at(found, -1), x))))

    size = 256
    blocks = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(size)), lambda i: fold(F.slice(values, i, size)))
    return bound(blocks, lambda own: F.flatten(F.zip_with(
        own, F.slice(fold(F.transform(own, lambda b: F.element_at(b, -1))), 1, F.size(own)),
        lambda block, before: F.transform(F.slice(block, 1, F.size(block) - 1), lambda x: combine(before, x)))))


def matches(text: Column, kind: int, pattern: str) -> Column:
    """All matches of a pattern as structs of start, kind, end, text and the 24 characters before."""
    empty = F.array().cast(SPANS)

    def spans(pair: Column) -> Column:
        gaps, found = pair["gaps"], pair["found"]
        # Gaps and matches take turns, so a match begins after all earlier lengths and its own gap.
        steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.length(g) + F.length(m))
        placed = F.zip_with(F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("found")),
                            running(steps, lambda x, y: x + y), lambda m, at: F.struct(
                                m["gap"].alias("gap"), m["found"].alias("found"), (at + F.length(m["gap"])).alias("start")))
        return F.when(F.size(found) > 0, F.transform(placed, lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), (m["start"] + F.length(m["found"])).alias("end"),
            m["found"].alias("found"), F.right(m["gap"], F.lit(24)).alias("before")))).otherwise(empty)

    return bound(F.struct(F.split(text, pattern, -1).alias("gaps"),
                          F.regexp_extract_all(text, F.lit(pattern), 0).alias("found")), spans)


def digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Every second digit from the right is doubled; the digit sums add up to a multiple of ten."""
    places = F.sequence(F.lit(1), F.length(number))

    def value(i: Column) -> Column:
        d = F.substr(number, i, F.lit(1)).cast("int")
        return F.when((F.length(number) - i) % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    number = digits(found)
    if kind == "ip":
        return F.rlike(found, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    if kind == "card":
        return F.when(F.length(number).between(12, 19), passes_luhn(number)).otherwise(False)
    if kind == "phone":
        return F.length(number).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Strict spans that pass their check, by start, then kind."""
    hint = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    none = F.array().cast(SPANS)

    def valid_spans(k: int, kind: str) -> Column:
        valid = F.filter(matches(text, k, STRICT[kind]), lambda s: is_valid(kind, s["found"]))
        return F.when(hint.get(kind, F.lit(True)), valid).otherwise(none)

    return F.array_sort(F.concat(*[valid_spans(k, kind) for k, kind in enumerate(KINDS)]))


def features(span: Column) -> Column:
    """Format and context of a candidate as an array of numbers."""
    found, before = span["found"], span["before"]
    number = digits(found)
    count = lambda pattern: F.length(F.regexp_replace(found, pattern, ""))
    flag = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    values = [span["kind"], F.length(found), F.length(number), count(r"[^ ]"), count(r"[^.]"), count(r"[^()-]"),
              count(r"[^A-Za-z]"), flag(F.length(number).between(12, 19) & passes_luhn(F.left(number, F.lit(19)))),
              flag(F.rlike(before, F.lit(CONTEXT))), flag(F.rlike(before, F.lit(r"[0-9][ .-]?$"))),
              flag(F.rlike(before, F.lit(r"\+[0-9]{0,3}[ .-]?$"))), flag(F.rlike(before, F.lit(r"(^|\s)$")))]
    return F.array(*[v.cast("double") for v in values])


def candidates(text: Column) -> Column:
    """Spans of the loose generators; they may overlap each other and the base spans."""
    none = F.array().cast(SPANS)
    marks = {"email": r"@|\((?:at)\)|\[(?:at)\]", "ip": r":[0-9A-Fa-f]{1,4}:", "card": r"[0-9]{4}", "phone": r"[0-9]{3}"}
    return F.concat(*[F.when(F.rlike(text, F.lit(marks[kind])), matches(text, k, LOOSE[kind])).otherwise(none)
                      for k, kind in enumerate(KINDS)])


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def parsed_tree(lines: list[str]):
    """A tree from its printed form: nested (feature, threshold, left, right) with leaf values."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    feature, threshold = re.search(r"feature (\d+) <= ([-0-9.eE]+)", line).groups()
    left = parsed_tree(lines)
    lines.pop(0)  # the matching Else
    return int(feature), float(threshold), left, parsed_tree(lines)


def disguised(span: Column) -> Column:
    """A known span in a form that the strict patterns miss, after the characters before it.

    ``@`` and dots are spelt out, an IP address becomes one of version 6, a card number gets
    other separators and a phone number loses its country code.
    """
    found, number = span["found"], digits(span["found"])
    even = F.pmod(F.xxhash64(found), F.lit(2)) == 0
    spelt = F.when(even, F.regexp_replace(F.replace(found, F.lit("@"), F.lit(" (at) ")), r"\.(?=[^.]*$)", " (dot) "))
    version_6 = F.regexp_replace(F.md5(found), r"(.{4})(?=.)", "$1:")
    national = F.regexp_replace(F.right(number, F.lit(10)), r"^(...)(...)", "$1-$2-")
    forms = (F.when(span["kind"] == 0, F.coalesce(spelt, F.replace(found, F.lit("@"), F.lit("[at]"))))
             .when(span["kind"] == 1, version_6)
             .when(span["kind"] == 2, F.regexp_replace(number, r"^(.{4})(.{4})(.{4})", "$1.$2.$3."))
             .otherwise(F.when(even, national).otherwise(F.replace(national, F.lit("-"), F.lit(" ")))))
    return F.concat(F.regexp_replace(span["before"], r"[+0-9]+$", ""), forms)


def mistyped(span: Column) -> Column:
    """A known card number with a wrong last digit, after the characters before it."""
    number = digits(span["found"])
    last = (F.right(number, F.lit(1)).cast("int") + 1) % 10
    return F.concat(F.regexp_replace(span["before"], r"[+0-9]+$", ""), F.left(number, F.length(number) - 1), last.cast("string"))


def precise_thresholds(judged: DataFrame, precision: float) -> list[float]:
    """Per kind, the lowest probability from which on the given share of candidates is personal data.

    ``judged`` has the columns kind, label, n and p.  Probabilities count by four decimals, so
    the candidates of each are summed in Spark; a kind that never reaches the precision gets 2.
    """
    found = (judged.groupBy("kind", F.round("p", 4).alias("p"))
             .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("personal")).toPandas())
    thresholds = []
    for k in range(len(KINDS)):
        own = found[found["kind"] == k].sort_values("p", ascending=False)
        good = own["p"][own["personal"].cumsum() / own["n"].cumsum() >= precision]
        # Halfway to the next lower probability, which keeps the same candidates.
        below = own["p"][own["p"] < good.min()].max() if len(good) else 0.0
        thresholds.append(max(0.5, (good.min() + (below if below == below else 0.0)) / 2) if len(good) else 2.0)
    return thresholds


def fit_judge(docs: DataFrame, precision: float = 0.98) -> Judge | None:
    """Train on all candidates, both classes weighing the same.

    Personal data are candidates that overlap a base span and disguised base spans.
    Others are mistyped card numbers and candidates that overlap no base span; those that may be personal data all the same are left
    out: spelt-out and version 6 addresses, card numbers with a right sum, and phone numbers after a word such as
    ``call``.  Candidates with the same features are one row with their number as its weight.  For the
    thresholds, trees fitted on each half of them judge the other.  Returns None if a half has only one class.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(text.alias("text")).where(F.rlike("text", F.lit(r"[0-9]{3}|@|\(at\)|\[at\]")))

    def rewritten(base: Column, form: Callable[[Column], Column], label: bool) -> Column:
        return F.flatten(F.transform(base, lambda b: bound(form(b), lambda passage: F.transform(
            F.filter(candidates(passage), lambda s: (s["kind"] == b["kind"]) & (s["end"] == F.length(passage))),
            lambda s: F.struct(s.alias("span"), F.lit(label).alias("label"))))))

    def examples(found: Column) -> Column:
        base, loose = found["base"], found["loose"]
        known = F.transform(loose, lambda s: F.struct(
            s.alias("span"), F.exists(base, lambda b: overlaps(b, s)).alias("label")))
        return F.concat(known, rewritten(base, disguised, True),
                        rewritten(F.filter(base, lambda b: b["kind"] == 2), mistyped, False))

    span = F.col("row.span")
    number = digits(span["found"])
    unsure = (F.when(span["kind"] <= 1, True)
              .when(span["kind"] == 2, F.length(number).between(12, 19) & passes_luhn(F.left(number, F.lit(19))))
              .otherwise(F.rlike(span["before"], F.lit(CONTEXT))))
    every = (rows.select(F.explode(bound(F.struct(
        base_spans(F.col("text")).alias("base"), candidates(F.col("text")).alias("loose")), examples)).alias("row")).where(F.col("row.label") | ~unsure)
             .select(features(span).alias("values"), span["kind"].alias("kind"), F.col("row.label").cast("double").alias("label"),
                     F.pmod(F.xxhash64(span["found"], span["before"], span["start"]), F.lit(2)).alias("half")))
    counted = stage(every.groupBy("kind", "label", "half", "values").agg(F.count("*").alias("n"))
                    .orderBy("kind", "label", "half", "values"), "candidates")
    totals = {(r["half"], r["label"]): r["n"] for r in counted.groupBy("half", "label").agg(F.sum("n").alias("n")).collect()}
    if len(totals) < 4:
        return None
    share = F.when(F.col("label") == 1, 1 / (totals[0, 1.0] + totals[1, 1.0])).otherwise(1 / (totals[0, 0.0] + totals[1, 0.0]))
    labelled = counted.withColumns({"features": array_to_vector("values"), "weight": F.col("n") * share * sum(totals.values())}).cache()
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=3, weightCol="weight")
    try:
        judged = [trees.fit(labelled.where(F.col("half") != half)).transform(labelled.where(F.col("half") == half))
                  .select("kind", "label", "n", vector_to_array("probability")[1].alias("p")) for half in (0, 1)]
        thresholds = precise_thresholds(judged[0].unionByName(judged[1]), precision)
        model = trees.fit(labelled)
    finally:
        labelled.unpersist()
    parsed = [parsed_tree([x for x in t.toDebugString.splitlines()[1:] if x.strip()]) for t in model.trees]
    return Judge(parsed, list(model.treeWeights), thresholds)


def probability(judge: Judge, values: Column) -> Column:
    """The boosted trees as one expression over the feature array."""
    def branch(node) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        feature, threshold, left, right = node
        return F.when(values[feature] <= threshold, branch(left)).otherwise(branch(right))

    margin = sum((branch(t) * w for t, w in zip(judge.trees, judge.weights)), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def with_spans(docs: DataFrame, judge: Judge | None) -> DataFrame:
    """All rows and columns plus ``_base`` and ``_spans``, arrays of structs by start, then kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.withColumn("_base", F.when(F.rlike(text, F.lit("[0-9@]")), base_spans(text)).otherwise(
        F.array().cast(SPANS)))
    if judge is None:
        return found.withColumn("_spans", F.col("_base"))
    limit = F.array(*[F.lit(t) for t in judge.thresholds])
    more = F.filter(candidates(text), lambda s: ~F.exists("_base", lambda b: overlaps(b, s))
                    & (probability(judge, features(s)) >= limit[s["kind"]]))
    return found.withColumn("_spans", F.array_sort(F.concat("_base", more)))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def add(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        piece = F.concat(F.substr(text, state["at"] + 1, s["start"] - state["at"]), names[s["kind"]])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(new, F.concat(state["parts"], F.array(piece))).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, add, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1, F.length(text)))))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def span_summary(found: DataFrame) -> DataFrame:
    count = lambda k: F.size(F.filter("_base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
                        F.sha2(written(F.col("_base")), 256).alias("base_sha256"), written(F.col("_spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return span_summary(with_spans(docs, fit_judge(docs)))
