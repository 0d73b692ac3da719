"""The pipeline over a small made-up corpus: what each stage does, odd columns, and going on after a stop."""

import numpy as np
import pytest

import corpus_pipeline

rng = np.random.default_rng(6)
# Made-up marker words stand for toxic language.
INSULTS = ["vilscum", "grobtrash", "hatemuck"]


def words(n):
    return " ".join("".join(rng.choice(list("abcdefghiklmnoprstu"), rng.integers(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    item = words(40)
    texts = [words(60) for _ in range(120)]
    for i in range(0, 40):
        texts[i] = " ".join([words(15), *INSULTS, words(15), *INSULTS, words(10)])
    texts[50] = texts[51]
    texts[60] = f"{words(30)} {item} {words(30)}"
    texts[70] = f"write to someone@example.org {words(40)}"
    texts += [None, "", ""]
    rows = [(i, t, "en", f"h{i}", i, len(t or "")) for i, t in enumerate(texts)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, _hits string, _place int, n_chars long")
     .write.parquet(f"{base}/documents.parquet"))
    spark.createDataFrame([(i, 1, int(i < 40)) for i in range(110)], "doc_id long, quality int, toxic int").write.parquet(
        f"{base}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_run_continues_after_the_last_complete_stage(spark, corpus, monkeypatch):
    stages, calls = list(corpus_pipeline.STAGES), []

    def counted(name, function, fail=False):
        def apply(*arguments):
            calls.append(name)
            if fail:
                raise RuntimeError("stopped")
            return function(*arguments)
        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, f, k == 3) for k, (n, f) in enumerate(stages)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, corpus)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, f) for n, f in stages])
    packed = corpus_pipeline.run(spark, corpus)
    assert calls == [n for n, _ in stages[:4]] + [n for n, _ in stages[3:]]
    kept = {r["doc_id"] for r in packed.select("doc_id").collect()}
    assert not kept & set(range(40)) and 60 not in kept  # toxic, benchmark item
    assert len(kept & {50, 51}) == 1 and len(kept & {120, 121, 122}) == 1  # copies, empty texts
    assert len(kept) == 123 - 40 - 1 - 1 - 2


def test_personal_data_goes_and_clashing_columns_stay(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    out = corpus_pipeline.redact_personal_data(spark, corpus_pipeline.drop_benchmark_leaks(spark, docs, corpus), corpus)
    assert out.columns == docs.columns
    rows = {r["doc_id"]: r for r in out.collect()}
    assert "someone@" not in rows[70]["text"] and rows[70]["n_chars"] == len(rows[70]["text"])
    assert all(r["_hits"] == f"h{i}" and r["_place"] == i for i, r in rows.items()) and len(rows) == 122
