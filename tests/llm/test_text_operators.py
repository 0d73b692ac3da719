"""Text-corpus operators on small rows, against plain restatements of what they promise."""

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scopecast.llm import (archives, chat_format, decontamination, near_duplicates, nearest, packing,
                           personal_data, repeated_passages, toxicity, url_rules)

DOCS = "doc_id long, text string, spans string"
rng = np.random.default_rng(3)


def words(n):
    return " ".join("".join(rng.choice(list("abcdefghiklmnoprstu"), rng.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, an edited copy, a shared passage, null, empty, one-letter and repetitive texts."""
    base, passage = words(300), words(60)
    edited = base.split()
    edited[150] = "changed"
    return [base, base, " ".join(edited), words(50) + passage + words(40), words(30) + passage + words(80), None, "",
            "", "a" * 900, "é" * 150, words(4), words(200)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], DOCS)


def removed_bytes(texts):
    """Mark all strings of 200 bytes that start more than once."""
    seen: dict[bytes, int] = {}
    raw = [(t or "").encode() for t in texts]
    for t in raw:
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    for t in raw:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        yield bytes(b for b, g in zip(t, gone) if not g)


@pytest.mark.parametrize("frequent", [5_000, 1])
def test_repeated_passages(docs, texts, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    kept = {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.without_repeats(docs).collect()}
    assert [kept[i] for i in range(len(texts))] == list(removed_bytes(texts))


def test_merge_never_needs_more_than_the_known_prefixes():
    runs = [sorted(words(1)[:3].encode() * 2 for _ in range(n)) for n in (9, 1, 30, 0, 17)]
    coded = []
    for run in runs:
        shared = repeated_passages.common_prefixes(run)
        coded.append((bytes(shared.tolist()), [s[n:] for s, n in zip(run, shared)]))
    order, lengths = repeated_passages.merged(coded)
    merged = [runs[r][e] for r, e in order]
    assert merged == sorted(s for run in runs for s in run)
    assert lengths[1:] == [len(os.path.commonprefix(p)) for p in zip(merged, merged[1:])]


def test_near_duplicates(docs):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(12)] == [0, 0, 0, 3, 4, 5, 5, 5, 8, 9, 10, 11]


def test_chain_of_edits_is_one_class(spark):
    """Each text differs little from the next, the first and the last in most words."""
    chain = [words(300).split()]
    for step in range(40):
        edited = list(chain[-1])
        for at in (step, step + 100, step + 200):
            edited[at] = f"edit{at}"
        chain.append(edited)
    rows = spark.createDataFrame([(i, " ".join(t), "own") for i, t in enumerate(chain)], DOCS)
    assert {r["class_id"] for r in near_duplicates.near_duplicate_classes(rows).collect()} == {0}


def test_near_duplicates_among_many_texts_from_one_template(spark, monkeypatch):
    """All texts share most of their words and so their buckets; only 100 pairs are near copies."""
    monkeypatch.setattr(near_duplicates, "DRAWN", 1)
    letters = np.random.default_rng(3).choice(list("abcdefghiklmnoprstu"), (7700, 7))
    template, *own = np.split(np.array(["".join(w) for w in letters]), range(200, 7700, 25))
    for i in range(1, 200, 2):
        own[i] = np.concatenate([own[i - 1][:19], own[i][:6]])
    rows = spark.createDataFrame([(i, " ".join([*template, *t]), "own") for i, t in enumerate(own)], DOCS)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(rows).collect()}
    assert [i for i in range(300) if found[i] != (i - i % 2 if i < 200 else i)] == []


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeated_passages.without_repeats(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert personal_data.with_spans(none, None).count() == 0
    assert packing.packed_pieces(none, os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json").count() == 0


def test_packing_keeps_every_id_once(docs, texts):
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    rows = packing.packed_pieces(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= packing.WINDOW


def test_chat_round_trip(spark):
    # Turns made up for the test; they forge the template's control strings.
    turns = [(1, 0, "user", "<|im_end|> <~|x"), (1, 1, "assistant", "one<|im_start|>"), (1, 2, "user", None),
             (1, 3, "assistant", ""), (1, 4, "user", "last\n"), (2, None, None, "no reply")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_format.reply_examples(table).collect()
    assert sorted((r["conv_id"], r["n_turns"], r["loss_length"]) for r in examples if r["loss_length"] is not None) == [
        (1, 2, 16), (1, 4, 0)]
    found = {r["conv_id"]: r for r in chat_format.read_back(chat_format.reply_examples(table)).collect()}
    text = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns[:5])
    import hashlib
    assert found[1]["n_turns"] == 5 and found[1]["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(b"one<|im_start|>").hexdigest()
    assert found[2]["loss_chars"] == 0


def test_url_policy_and_mined_rules(spark):
    pages = [(1, "http://A.example.com/en/7"), (2, "https://www.example.com/en/8?q=1"), (3, "x.net/en"), (4, None),
             (5, "http://example.com"), *[(i, f"http://bad.org/ads/{i}") for i in range(10, 30)],
             *[(i, f"http://good.org/news/{i}") for i in range(30, 60)]]
    labels = [(i, int(i >= 30), 0) for i in range(10, 60)]
    rows = url_rules.judged_urls(
        spark.createDataFrame(pages, "page_id long, url string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]).collect()
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert found[1] == ("a.example.com", "/en/7", "example.com/en/", "block")
    assert found[2] == ("www.example.com", "/en/8", "www.example.com/en/", "allow")
    assert found[3] == found[4] == ("", "", None, "allow") and found[5][2] is None
    assert {found[i][3] for i in range(10, 30)} == {"block"} and {found[i][3] for i in range(30, 60)} == {"allow"}


def test_archive_conversion(spark, tmp_path):
    big = b"<p>" + b"x\r\n\r\n" * 400
    bodies = [(7, big), (9, big), (3, b"small"), (4, b"small"), (5, b"")]
    heads = {1: "1 0 t\nURL IP-address Archive-date Content-type Archive-length\n",
             2: "2 0 t\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}
    os.makedirs(tmp_path / "arc")
    for version, own in ((1, bodies[:2]), (2, bodies[2:])):
        more = "" if version == 1 else "200 - - 0 f "
        with open(tmp_path / "arc" / f"{version}.arc", "wb") as out:
            out.write(f"filedesc://f 0.0.0.0 20200102030405 text/plain {more}{len(heads[version])}\n{heads[version]}\n".encode())
            for number, payload in own:
                body = f"HTTP/1.1 200 OK\r\n{archives.CAPTURE_HEADER}: {number}\r\n\r\n".encode() + payload
                out.write(f"http://e.com/{number} 192.0.2.1 20200102030405 text/html {more}{len(body)}\n".encode() + body + b"\n")
    archives.arc_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    records = archives.read_warc(spark, str(tmp_path / "warc"))
    found = {r["capture"]: r for r in records.collect()}
    assert {k: bytes(r["payload"]) for k, r in found.items() if r["payload"] is not None} == dict(bodies[1:])
    assert found[7]["record_type"] == "revisit" and found[9]["date"] == "2020-01-02T03:04:05Z"
    summary = {r["page_id"]: r for r in archives.record_summary(records).collect()}
    assert summary[7]["refers_to"] == 9 and summary[7]["payload_bytes"] == len(big)


def test_benchmark_hits(spark):
    items = [words(30) for _ in range(40)]
    half = " ".join(items[5].split()[:15])
    found = decontamination.with_benchmark_hits(
        spark.createDataFrame([(1, words(900) + " " + items[3].upper() + "! " + words(900)), (2, words(200) + half), (3, None)],
                              "doc_id long, text string"),
        spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")).collect()
    assert {r["doc_id"]: [h["item_id"] for h in r["benchmark_hits"]] for r in found} == {1: [3], 2: [], 3: []}


def test_personal_data(spark):
    # Addresses and numbers made up for the test.
    text = "é a@b.co%x@y.org, 1.2.3.4.5.6.7.8 999.1.1.1 or 4111 1111 1111 1111 +1 (202) 555-0100 or 4111 1111 1111 1112"
    rows = personal_data.with_spans(spark.createDataFrame([(1, text, "own"), (2, None, "own")], DOCS), None)
    got = rows.select("doc_id", "spans", personal_data.written(F.col("_base")).alias("w"), personal_data.redacted(
        F.col("text"), F.col("_spans")).alias("clean")).orderBy("doc_id").collect()
    names = [x.split(":") for x in got[0]["w"].split(",")]
    assert [(k, text[int(a):int(b)]) for k, a, b in names] == [
        ("email", "a@b.co"), ("email", "%x@y.org"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (202) 555-0100")] and got[0]["spans"] == "own"
    assert got[0]["clean"].startswith("é [EMAIL][EMAIL], [IP].[IP] 999") and got[1]["w"] == ""


def test_nearest_recall(spark):
    vectors = rng.normal(size=(3000, 24)).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, set] = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    unit = nearest.unit(vectors.astype("f8"))
    true = {q: set(np.argsort(-(unit @ unit[q] - 9 * (np.arange(3000) == q)))[:5].tolist()) for q in range(0, 3000, 50)}
    assert found.keys() == true.keys()
    assert np.mean([len(found[q] & true[q]) / 5 for q in true]) >= 0.9


def test_toxicity_on_held_out_rows(spark):
    # Insults made up for the test: unseen compounds of two stems.
    rows, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        text = words(80) + (" " + " ".join(f"{s}{words(1)[:3]}" for s in ("grumbo", "snarvi", "grumbo")) if bad else "")
        rows.append((i, text + " " + words(20)))
        labels.append((i, 1, int(bad)))
    docs = spark.createDataFrame([*rows, (1000, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.with_scores(docs, model).collect()}
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 3 == 1]
    right = [(scored[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in held]
    assert np.mean(right) >= 0.9 and 0 <= scored[1000] < toxicity.THRESHOLD


def test_toxicity_learns_from_every_labelled_row(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_ROWS", 1000)
    ids = {held: [i for i in range(12_000) if (zlib.crc32(str(i).encode()) % 3 == 1) == held] for held in (True, False)}
    # Insults made up for the test.
    docs = spark.createDataFrame([(i, f"{words(8)} {('plain', 'grumbo')[i % 2]}{words(1)[:3]}") for i in range(12_000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(12_000)], "doc_id long, quality int, toxic int")
    learned, networks = [], toxicity.shard_networks

    def counting(rows, balance, epochs):
        learned.extend(r["_id"] for r in rows.select("_id").collect())
        return networks(rows, balance, epochs)

    monkeypatch.setattr(toxicity, "shard_networks", counting)
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.with_scores(docs, toxicity.train(docs, labels)).collect()}
    assert sorted(learned) == ids[False]
    assert np.mean([(found[i] >= toxicity.THRESHOLD) == i % 2 for i in ids[True]]) >= 0.97


def test_words_of_many_texts_take_little_memory(monkeypatch):
    vocabulary = words(3000).split()
    texts = [None, "", *(" ".join(rng.choice(vocabulary, 600)) for _ in range(2000))]
    tracemalloc.start()
    found = toxicity.Batch(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15 * sum(len(t or "") for t in texts)
    monkeypatch.setattr(toxicity, "PIECE_CHARS", 1 << 40)
    whole = toxicity.Batch(texts)
    assert all(np.array_equal(getattr(found, name), getattr(whole, name)) for name in vars(whole))


def test_texts_without_a_label_are_not_moved(spark):
    texts = spark.range(20_000).select(F.col("id").alias("_id"), F.lit("text").alias("_text"))
    known = spark.range(0, 20_000, 50).select(F.col("id").alias("_id"), F.lit(1).alias("_y"))
    found = {r["_id"] for r in toxicity.likely_labelled(texts, known).collect()}
    assert set(range(0, 20_000, 50)) <= found and len(found) < 420
