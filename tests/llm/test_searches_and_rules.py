"""Benchmark search against plain BM25, fitted personal data trees and URL rules on made-up rows."""

import math
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from scopecast.llm import decontamination, personal_data, url_rules

rng = np.random.default_rng(11)
VOCABULARY = ["".join(rng.choice(list("abcdefghiklmnoprstu"), 5)) for _ in range(400)]


def sentence(n):
    return " ".join(rng.choice(VOCABULARY, n))


def test_scores_equal_plain_bm25_in_any_number_of_indexes(spark):
    items = [sentence(int(n)) for n in rng.integers(20, 40, 60)]
    texts = [items[k] if k % 3 == 0 else " ".join(items[k].split()[:-3]) for k in range(0, 60, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (100, None), (101, "")], "item_id long, text string")

    spread = Counter(w for item in items for w in set(item.split()))
    mean = sum(len(i.split()) for i in items) / (len(items) + 2)

    def weight(word, item):
        n = item.count(word)
        rarity = math.log(1 + (len(items) + 2 - spread[word] + 0.5) / (spread[word] + 0.5))
        return rarity * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / mean))

    results = []
    for size in (1000, 9):
        rows = decontamination.with_benchmark_hits(docs, benchmark, overlap=0.5, index_items=size).collect()
        results.append({(r["doc_id"], h["item_id"]): h["score"] for r in rows for h in r["benchmark_hits"]})
    assert results[0].keys() == results[1].keys() == {(i, 2 * i) for i in range(30)}
    for (doc, item), score in results[0].items():
        words, own = set(texts[doc].split()), items[item].split()
        plain = sum(weight(w, own) for w in set(own) & words) / sum(weight(w, own) for w in set(own))
        assert math.isclose(score, plain, rel_tol=1e-9) and math.isclose(score, results[1][doc, item], rel_tol=1e-9)
    assert decontamination.with_benchmark_hits(docs, benchmark.limit(0)).where(F.size("benchmark_hits") > 0).count() == 0


def card_number():
    number = "4" + "".join(map(str, rng.integers(0, 10, 14)))
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(number))
    return number + str(-total % 10)


def test_trees_find_what_the_patterns_miss(spark):
    # Made-up addresses and numbers of every kind; part numbers look like telephone numbers.
    rows = []
    for i in range(400):
        a, b, c = rng.integers(200, 999, 3)
        rows.append(f"{sentence(5)} write to {VOCABULARY[i]}@mail{i}.org or call +1 {a} {b} 0{c} from 10.{i % 250}.3.{c % 250} "
                    f"with card {card_number()} now, {sentence(3)} part {a}-{c}-0{b} and item {b} {a} 1{c}")
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    judge = personal_data.fit_judge(docs)
    text = ("jane (at) example (dot) org and call 202-555-0143 from 2001:0db8:0000:0000:0000:ff00:0042:8329 "
            f"about {VOCABULARY[0]} part 345-678-0912")
    found = personal_data.with_spans(spark.createDataFrame([(1, text)], docs.schema), judge).first()["_spans"]
    assert [text[s["start"]:s["end"]] for s in found] == [
        "jane (at) example (dot) org", "202-555-0143", "2001:0db8:0000:0000:0000:ff00:0042:8329"]


def test_every_candidate_sets_the_thresholds(spark, monkeypatch):
    # Made-up part numbers, 80 in each text, and an address.
    rows = [(i, f"a{i}@b.org; " + "; ".join(f"345-{100 + k}-{1000 + i}" for k in range(80))) for i in range(300)]
    seen, thresholds = [], personal_data.precise_thresholds

    def counting(judged, precision):
        seen.extend(judged.groupBy("label").agg(F.sum("n")).orderBy("label").collect())
        return thresholds(judged, precision)

    monkeypatch.setattr(personal_data, "precise_thresholds", counting)
    assert personal_data.fit_judge(spark.createDataFrame(rows, "doc_id long, text string")) is not None
    assert [tuple(r) for r in seen] == [(0.0, 300 * 80), (1.0, 300 * 2)]


def test_time_follows_the_length_of_a_text(spark):
    def seconds(n):
        text = " ".join(f"{10 + i % 90}," for i in range(n)) + " +1" * (n // 4) + " a@b.org" * (n // 8)
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.monotonic()
        row = personal_data.with_spans(docs, None).select(F.size("_base").alias("n")).first()
        assert row["n"] == n // 8
        return time.monotonic() - start

    seconds(100)
    assert seconds(80_000) < 15


def test_labels_that_ignore_the_url_give_no_rule(spark):
    rows = [(i, f"https://site{i % 40}.org/{'ab'[i % 2]}/{i}") for i in range(1200)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, int(rng.random() < 0.6), 0) for i in range(1200)], "doc_id long, quality int, toxic int")
    assert url_rules.judged_urls(pages, labels, []).where("verdict = 'block'").count() == 0
    site = labels.withColumn("quality", F.when(F.col("doc_id") % 40 == 7, 0).otherwise(1))
    blocked = url_rules.judged_urls(pages, site, []).where("verdict = 'block'").select("host").distinct().collect()
    assert [r["host"] for r in blocked] == ["site7.org"]
