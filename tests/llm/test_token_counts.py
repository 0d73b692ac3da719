"""Token counts against the tokenizer library, on ordinary and odd texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from scopecast.llm import token_counts, transducer
from scopecast.llm.stages import tokenizer_file

draw = random.Random(4)

# Made up for the test: endings, combining marks, wide spaces, special strings and endless runs.
ODD = ["", None, " \n", "don't 'sx ''s can'ts we're'll 'r 're' ''ll", "İstanbul ΣΑΣ Σ café é ̸x", "1234 ٣٤ ½",
       "<|endoftext|>a'<|startoftext|>s |≯", "　 x y\u0085z​q", "中文没有空格的文本" * 40,
       "\x00\x01 </w> a</w>", "🙂🙃", "a" * 20_000, "lala" * 5_000 + " x", "x" * 9_000 + "1" + "y" * 17_000,
       "".join(draw.choice("acgt") for _ in range(60_000))]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(path):
    library = Tokenizer.from_file(path)
    return lambda texts: [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_odd_texts(spark, path, expected):
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens long")
    rows = token_counts.with_token_counts(docs, path, limit=100).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == expected(ODD)
    assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in ODD]
    assert [r["over_limit"] for r in rows] == [n > 100 for n in expected(ODD)]


def test_random_strings_and_forgotten_states(path, expected, monkeypatch):
    monkeypatch.setattr(transducer, "MOST_STATES", 300)
    machine = transducer.TokenTransducer(path)
    letters = "aaaeeinnorstth'' .,!1éß\n"
    for _ in range(20):
        texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(400))) for _ in range(30)]
        assert machine.count(texts).tolist() == expected(texts)


def test_short_chunks_compose(path, expected, monkeypatch):
    monkeypatch.setattr(transducer, "CHUNK", 8)
    monkeypatch.setattr(transducer, "LONG_RUN", 5)
    texts = ["internationalization of counterrevolutionaries", "abab" * 60, "", "hahaha!!!!!! " * 9]
    assert transducer.TokenTransducer(path).count(texts).tolist() == expected(texts)


def test_very_long_text_in_pieces(expected, path):
    text = " ".join(draw.choice(["there", "thermal", "don't", "x" * 30]) for _ in range(3_000))
    parts = list(transducer.pieces(text, 1_000))
    assert "".join(parts) == text and len(parts) > 10
    assert sum(transducer.transducer(path).count(parts)) == expected([text])[0]


def test_empty_table_and_other_vocabularies(spark, path):
    assert token_counts.with_token_counts(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
    with pytest.raises(ValueError, match="byte-pair"):
        transducer.TokenTransducer(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"))
