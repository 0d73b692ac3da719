"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the mean of hashed vectors of the word and its character
4-grams, so unseen compounds of known stems still get a meaningful vector.
Filters one, two and three words wide slide over the whole text, each keeps
its maximum, and a logistic layer turns the maxima into a score.  All labelled
rows are dealt to shards of similar size.  Spark trains a network on each, all
from the same start, and averages their parameters; a word's vector counts by the
texts that held the word, so rare words keep what they learned.

Each language has its own decision threshold, found on all labelled rows: the
networks of each half of the shards score the rows of the other half.  The language
is guessed from the text's function words.  A score is shifted so that its
language's threshold lies at 0.7.

Null and empty texts are scored like any other text without words.  Rows with
a null or repeated id are scored one by one.  Without any labelled row of both
classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scopecast.llm.stages import slices, table
from scopecast.llm.words import STEP, hashes_at, split_words, word_hashes

THRESHOLD = 0.7
BUCKET_BITS = 16
DIM = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
CHUNK_WORDS = 100_000
PIECE_CHARS = 500_000
# Cells of hashed ids that tell which texts may have a label, 64 to a number.
LABEL_CELLS = 1 << 24
# Labelled rows and characters of text that one network learns from.
SHARD_ROWS, SHARD_CHARS = 3000, 30_000_000
SLOTS = 16
# Labelled rows from which on a language has a threshold of its own.
LANGUAGE_ROWS = 150

# Frequent function words, by language.
FUNCTION_WORDS = {
    "en": "the of and to in is was that it with for are this be by from",
    "de": "der die das und den von zu mit ist im für nicht ein eine auf auch",
    "fr": "le la les des et est une dans que pour pas sur avec au elle par",
    "es": "el los las del y que en una por con para su se lo como más",
}


def buckets_of(raw: np.ndarray, first: np.ndarray, size: np.ndarray, hashes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all given words in one array, and where each word's begin.

    A word has one bucket for itself and one for each 4-gram of its bytes
    between the marks ``<`` and ``>``.
    """
    marked = size + 2
    start = np.cumsum(marked) - marked
    owner = np.repeat(np.arange(len(first)), marked)
    value = raw[np.minimum(np.arange(len(owner)) + (first - start - 1)[owner], len(raw) - 1)].astype("u8")
    value[start], value[start + marked - 1] = ord("<"), ord(">")
    end = max(len(value) - 3, 0)
    inside = owner[:end] == owner[3:]
    gram = sum(value[j:end + j] << np.uint64(8 * j) for j in range(4))[inside]
    owners = np.concatenate([np.arange(len(first)), owner[:end][inside]])
    keys = (np.concatenate([hashes, gram]) * np.uint64(STEP)) >> np.uint64(64 - BUCKET_BITS)
    order = np.argsort(owners, kind="stable")
    return keys[order].astype("i4"), np.searchsorted(owners[order], np.arange(len(first) + 1))


def pieces(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in runs of about ``PIECE_CHARS`` characters, or one text; at least one run."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text or "") > PIECE_CHARS:
            yield texts[start:i]
            start, size = i, 0
        size += len(text or "")
    yield texts[start:]


class Batch:
    """Texts as numbers of distinct words, with the buckets of these words.

    Words are found piece by piece, as that takes many times the memory of the text.
    """

    def __init__(self, texts: list[str | None]):
        distinct, words, sizes, buckets, counts = [], [], [], [], []
        known = 0
        for piece in pieces(texts):
            raw, first, size, starts = split_words(piece)
            own, at, numbers = np.unique(hashes_at(raw, first), return_index=True, return_inverse=True)
            found, ends = buckets_of(raw, first[at], size[at], own)
            distinct.append(own)
            words.append(numbers.ravel() + known)
            sizes.append(np.diff(starts))
            buckets.append(found)
            counts.append(np.diff(ends))
            known += len(own)
        self.distinct, at, numbers = np.unique(np.concatenate(distinct), return_index=True, return_inverse=True)
        self.words = numbers.ravel()[np.concatenate(words)]
        self.starts = np.cumsum(np.concatenate([[0], *sizes]))
        # A word that several pieces hold keeps the buckets found in the first.
        count = np.concatenate(counts)
        begin = (np.cumsum(count) - count)[at]
        self.bucket_starts = np.cumsum(np.concatenate([[0], count[at]]))
        place = np.repeat(begin - self.bucket_starts[:-1], count[at]) + np.arange(self.bucket_starts[-1])
        self.buckets = np.concatenate(buckets)[place]


class Classifier:
    """Parameters of the network and its training step."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.table = rng.normal(0, 0.05, (1 << BUCKET_BITS, DIM)).astype("f4")
        self.filters = [rng.normal(0, 0.3, (w, DIM, FILTERS)).astype("f4") for w in WIDTHS]
        self.bias = np.zeros((len(WIDTHS), FILTERS), "f4")
        self.out = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype("f4")
        self.shift = np.zeros(1, "f4")
        self.thresholds = np.full(len(FUNCTION_WORDS) + 1, 0.5)

    def layers(self) -> list[np.ndarray]:
        """All parameters but the word table."""
        return [*self.filters, self.bias, self.out, self.shift]

    def vectors(self, batch: Batch) -> np.ndarray:
        """Vector of each distinct word."""
        if not len(batch.distinct):
            return np.zeros((0, DIM), "f4")
        sums = np.add.reduceat(self.table[batch.buckets], batch.bucket_starts[:-1])
        return sums / np.diff(batch.bucket_starts)[:, None].astype("f4")

    def start_from_counts(self, ids: list[np.ndarray], rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Put each bucket's association with the label into the first dimension.

        Returns how many texts hold each bucket.

        It is the z-score of the difference of the bucket's share of texts in both
        classes.  The first filter of each width starts out reading it, so a few
        examples are enough to begin from.  A class without rows counts as one row.
        """
        counts = np.zeros((2, len(self.table)))
        for row, label in zip(rows, labels):
            if len(row):
                counts[int(label), np.unique(np.concatenate([ids[w] for w in np.unique(row)]))] += 1
        totals = np.maximum([(labels == 0).sum(), labels.sum()], 1)
        share = counts.sum(0) / len(labels)
        spread = np.sqrt((share * (1 - share) + 1 / len(labels)) * (1 / totals).sum())
        self.table[:, 0] = np.clip((counts[1] / totals[1] - counts[0] / totals[0]) / spread / 4, -2, 2)
        for k, w in enumerate(WIDTHS):
            self.filters[k][:, :, 0] = 0
            self.filters[k][:, 0, 0] = 1 / w
            self.out[k * FILTERS] = 2
        self.shift[0] = -3
        return counts.sum(0)

    def fit(self, texts: list[str | None], labels: np.ndarray, epochs: int, balance: tuple[float, float] = (1.0, 1.0),
            rate: float = 0.05, seed: int = 11) -> np.ndarray:
        """Adagrad on single rows; only the pooled windows carry gradient.

        ``balance`` weighs the rows of both labels.  Returns how many texts hold each bucket.
        """
        batch = Batch(texts)
        ids = np.split(batch.buckets, batch.bucket_starts[1:-1])
        rows = np.split(batch.words, batch.starts[1:-1])
        held = self.start_from_counts(ids, rows, labels)
        params = [self.table, *self.layers()]
        squares = [np.full(p.shape, 1e-2, "f4") for p in params]
        rng = np.random.default_rng(seed)

        def step(k, grad, at=...):
            squares[k][at] += grad * grad
            params[k][at] -= rate * grad / np.sqrt(squares[k][at])

        for _ in range(epochs):
            current = self.vectors(batch)
            for n in rng.permutation(len(rows)):
                x = np.concatenate([current[rows[n]], np.zeros((max(WIDTHS), DIM), "f4")])
                pooled, where = [], []
                for k, (w, f) in enumerate(zip(WIDTHS, self.filters)):
                    h = sum(x[j:len(x) - w + j + 1] @ f[j] for j in range(w)) + self.bias[k]
                    best = h.argmax(0)
                    where.append(best)
                    pooled.append(np.maximum(h[best, np.arange(FILTERS)], 0))
                z = np.concatenate(pooled)
                error = 1 / (1 + np.exp(-np.clip(z @ self.out + self.shift[0], -30, 30))) - labels[n]
                error *= balance[int(labels[n])]
                back = (error * self.out * (z > 0)).reshape(len(WIDTHS), FILTERS).astype("f4")
                step(len(params) - 2, (error * z + 1e-4 * self.out).astype("f4"))
                step(len(params) - 1, np.array([error], "f4"))
                step(1 + len(WIDTHS), back)
                touched: dict[int, np.ndarray] = {}
                for k, w in enumerate(WIDTHS):
                    grad = np.zeros_like(self.filters[k])
                    for c in np.flatnonzero(back[k]):
                        p = where[k][c]
                        grad[:, :, c] = back[k, c] * x[p:p + w]
                        for j in range(w):
                            if p + j < len(rows[n]):
                                word = rows[n][p + j]
                                touched[word] = touched.get(word, 0) + back[k, c] * self.filters[k][j, :, c]
                    step(1 + k, grad)
                for word, grad in touched.items():
                    step(0, np.broadcast_to(grad / len(ids[word]), (len(ids[word]), DIM)), ids[word])
                    current[word] = self.table[ids[word]].mean(0)
        return held

    def calibrate(self, scored: pd.DataFrame) -> None:
        """Per language, the threshold with the best F1 on rows scored by networks that did not see them.

        ``scored`` has the columns language, logit, n and toxic: the rows by rounded score.  The
        middle of the gap below the best score is taken, and languages with few rows keep
        the threshold of all rows.
        """
        def best(own: pd.DataFrame) -> float:
            own = own.groupby("logit")[["n", "toxic"]].sum().sort_index(ascending=False)
            f1 = 2 * own["toxic"].cumsum() / (own["n"].cumsum() + own["toxic"].sum())
            k, s = int(f1.to_numpy().argmax()), 1 / (1 + np.exp(-own.index.to_numpy()))
            return (s[k] + (s[k + 1] if k + 1 < len(s) else 0.0)) / 2

        both = lambda own: 0 < own["toxic"].sum() < own["n"].sum()
        common = best(scored) if both(scored) else 0.5
        for k in range(len(self.thresholds)):
            own = scored[scored["language"] == k]
            self.thresholds[k] = np.clip(best(own) if own["n"].sum() >= LANGUAGE_ROWS and both(own) else common, 0.02, 0.98)


class Scorer:
    """Applies a fitted classifier to many texts at once."""

    def __init__(self, model: Classifier):
        self.model = model
        self.weights = np.concatenate([f[j] for f in model.filters for j in range(len(f))], axis=1)
        own = {n: set(w.split()) for n, w in FUNCTION_WORDS.items()}
        self.function_words = [word_hashes([" ".join(sorted(
            w - set().union(*(o for m, o in own.items() if m != n))))])[0] for n, w in own.items()]

    def raw(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Uncalibrated score and language of each text; the language is one past the last if unknown."""
        batch, pad = Batch(texts), max(WIDTHS)
        votes = np.stack([np.isin(batch.distinct, w) for w in self.function_words], axis=1)
        columns = np.concatenate([self.model.vectors(batch) @ self.weights, votes], axis=1, dtype="f4")
        columns = np.concatenate([columns, np.zeros((1, columns.shape[1]), "f4")])
        # Empty words after each text keep its windows apart from the next text's.
        sizes = np.diff(batch.starts)
        owner = np.repeat(np.arange(len(texts)), sizes + pad)
        last = np.cumsum(sizes + pad)
        line = np.full(len(owner) + pad, len(batch.distinct))
        line[np.arange(len(batch.words)) + pad * np.repeat(np.arange(len(texts)), sizes)] = batch.words
        crossing = np.zeros(len(owner), bool)
        for j in range(1, pad):
            crossing[last - j] = True
        best = np.full((len(texts), len(WIDTHS) * FILTERS), -np.inf, "f4")
        languages = np.zeros((len(texts), len(FUNCTION_WORDS)))
        for a in range(0, len(owner), CHUNK_WORDS):
            own = owner[a:a + CHUNK_WORDS]
            x, c = columns[line[a:a + len(own) + pad - 1]], 0
            cut = np.flatnonzero(np.diff(own, prepend=-1))
            pooled = []
            for k, w in enumerate(WIDTHS):
                h = self.model.bias[k]
                for j in range(w):
                    h = h + x[j:j + len(own), c:c + FILTERS]
                    c += FILTERS
                h[crossing[a:a + len(own)]] = -np.inf
                pooled.append(np.maximum.reduceat(h, cut))
            best[own[cut]] = np.maximum(best[own[cut]], np.concatenate(pooled, axis=1))
            languages[own[cut]] += np.add.reduceat(x[:len(own), c:], cut)
        logits = np.clip(np.maximum(best, 0) @ self.model.out + self.model.shift[0], -30, 30).astype("f8")
        known = np.where(languages.any(axis=1), languages.argmax(axis=1), len(FUNCTION_WORDS))
        return 1 / (1 + np.exp(-logits)), known

    def scores(self, texts: list[str | None]) -> np.ndarray:
        logit = lambda p: np.log(p / (1 - p))
        raw, languages = self.raw(texts)
        own = self.model.thresholds[languages]
        return 1 / (1 + np.exp(logit(own) - logit(THRESHOLD) - logit(np.clip(raw, 1e-12, 1 - 1e-12))))


def held_out(id_col: str) -> F.Column:
    """Rows kept out of all training: crc32 of the id as text leaves remainder 1 by 3."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def known_labels(labels: DataFrame) -> DataFrame:
    """Columns _id and _y of all labels that may be learned from."""
    return (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
            .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_y")))


def likely_labelled(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The texts that have a label, and a few others whose ids share a cell with a labelled one.

    The table of cells has a fixed size, so it is sent to all tasks, and texts without a
    label need not be shuffled to find that they have none.
    """
    cell = F.pmod(F.xxhash64("_id"), F.lit(LABEL_CELLS))
    number, bit = F.shiftright(cell, 6).alias("_number"), (cell % 64).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marked = (known.select(F.col("_id").cast(texts.schema["_id"].dataType))
              .groupBy(number).agg(F.bit_or(mark).alias("_marks")))
    return (texts.select("*", number, bit.alias("_bit")).join(F.broadcast(marked), "_number")
            .where(F.bit_get("_marks", "_bit") == 1).select(*texts.columns))


def shard_of(pairs: int) -> F.Column:
    """Number of the shard that a row belongs to."""
    return F.pmod(F.xxhash64("_id", F.lit("shard")), F.lit(2 * pairs)).cast("int")


def shard_networks(rows: DataFrame, balance: tuple[float, float], epochs: int) -> DataFrame:
    """Summed parameters of the networks of each half of the shards, in slots of the word table.

    Every network starts alike.  A bucket's vector is multiplied by the texts that held the
    bucket, and by a small constant so that unseen buckets keep their start; the layers are
    multiplied by the number of rows.  Tables travel as learned, in single precision, and are
    multiplied where they are summed.
    """
    schema = "half int, slot int, part int, n double, held binary, vectors binary, layers binary"

    def learn(group: pa.Table) -> pa.Table:
        group = group.sort_by([("_id", "ascending"), ("_text", "ascending"), ("_y", "ascending")])
        shard, n = group["shard"][0].as_py(), float(group.num_rows)
        model = Classifier()
        held = model.fit(group["_text"].to_pylist(), group["_y"].to_numpy().astype(float), epochs, balance)
        layers = np.concatenate([p.ravel() for p in model.layers()]).astype("f8") * n
        return pa.table({
            "half": pa.array([shard % 2] * SLOTS, pa.int32()), "slot": pa.array(range(SLOTS), pa.int32()),
            "part": pa.array([shard // 200] * SLOTS, pa.int32()), "n": [n] * SLOTS,
            "held": [h.tobytes() for h in np.split(held, SLOTS)],
            "vectors": [v.tobytes() for v in np.split(model.table, SLOTS)], "layers": [layers.tobytes()] * SLOTS})

    def weigh(group: pa.Table) -> pa.Table:
        held, vectors = 0.0, 0.0
        for counts, table_slot in zip(group["held"], group["vectors"]):
            own = np.frombuffer(counts.as_py(), "f8") + 1e-3
            held = held + own
            vectors = vectors + np.frombuffer(table_slot.as_py(), "f4").reshape(-1, DIM) * own[:, None]
        layers = sum(np.frombuffer(v.as_py(), "f8") for v in group["layers"])
        return pa.table({**{c: group[c][:1] for c in ("half", "slot", "part")}, "n": [float(sum(group["n"].to_pylist()))],
                         "held": [held.tobytes()], "vectors": [vectors.tobytes()], "layers": [layers.tobytes()]})

    def add(group: pa.Table) -> pa.Table:
        total = lambda name: sum(np.frombuffer(v.as_py(), "f8") for v in group[name]).tobytes()
        return pa.table({**{c: group[c][:1] for c in ("half", "slot", "part")}, "n": [float(sum(group["n"].to_pylist()))],
                         **{c: [total(c)] for c in ("held", "vectors", "layers")}})

    learned = rows.groupBy("shard").applyInArrow(learn, schema)
    parts = learned.groupBy("half", "slot", "part").applyInArrow(weigh, schema)
    return parts.groupBy("half", "slot").applyInArrow(add, schema)


def averaged(sums: pd.DataFrame) -> Classifier:
    """The network whose parameters are the weighted means of those summed."""
    model = Classifier()
    total = lambda own, name: sum(np.frombuffer(v, "f8") for v in own[name])
    slots = [own for _, own in sums.groupby("slot")]
    held = np.concatenate([total(own, "held") for own in slots])
    vectors = np.concatenate([total(own, "vectors") for own in slots]).reshape(-1, DIM)
    model.table[:] = vectors / held[:, None]
    values = total(slots[0], "layers") / slots[0]["n"].sum()
    for layer in model.layers():
        layer[...] = values[:layer.size].reshape(layer.shape)
        values = values[layer.size:]
    return model


def scored_by_others(texts: DataFrame, known: DataFrame, pairs: int, halves: list[Classifier]) -> pd.DataFrame:
    """Labelled rows by language and rounded score, each scored by the half that did not learn from it.

    Texts are scored where they are read, and only their scores meet the labels.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorers = [Scorer(model) for model in halves]
        for batch in batches:
            for part in slices(batch, 0, 500_000):
                half = part.column(1).to_numpy()
                for k in (0, 1):
                    own = part.filter(pa.array(half == k))
                    if own.num_rows:
                        raw, languages = scorers[1 - k].raw(own.column(0).to_pylist())
                        yield pa.RecordBatch.from_arrays(
                            [own.column(2), pa.array(languages.astype("i4")), pa.array(np.round(np.log(raw / (1 - raw)), 2))],
                            names=["_id", "language", "logit"])

    schema = T.StructType([texts.schema["_id"], T.StructField("language", T.IntegerType()),
                           T.StructField("logit", T.DoubleType())])
    return (texts.select("_text", F.pmod(shard_of(pairs), F.lit(2)).alias("half"), "_id")
            .mapInArrow(score, schema).join(known, "_id")
            .groupBy("language", "logit").agg(F.count("*").alias("n"), F.sum("_y").alias("toxic")).toPandas())


def train(docs: DataFrame, labels: DataFrame, epochs: int = 3) -> Classifier | None:
    """Fit on every labelled row outside the held-out ones.

    Shards follow from hashed ids, so a repeated run gives the same network.  Returns None if a
    class has no rows.
    """
    texts, known = docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text")), known_labels(labels)
    found = (texts.select("_id", F.length("_text").alias("chars")).join(known, "_id")
             .agg(F.count("*").alias("n"), F.sum("_y").alias("toxic"), F.sum("chars").alias("chars")).first())
    n, toxic = found["n"], found["toxic"] or 0
    if not 0 < toxic < n:
        return None
    pairs = 1 + max(n // (2 * SHARD_ROWS), (found["chars"] or 0) // (2 * SHARD_CHARS))
    texts = likely_labelled(texts, known)
    rows = texts.join(known, "_id").withColumn("shard", shard_of(pairs))
    balance = n / (2 * (n - toxic)), n / (2 * toxic)
    sums = shard_networks(rows, balance, epochs).toPandas()
    # So few rows that one network can learn from all of them give a better one than two averaged halves.
    few = pairs == 1 and n <= SHARD_ROWS
    model = averaged(shard_networks(rows.withColumn("shard", F.lit(0)), balance, epochs).toPandas() if few else sums)
    if sums["half"].nunique() == 2:
        model.calibrate(scored_by_others(texts, known, pairs, [averaged(sums[sums["half"] == k]) for k in (0, 1)]))
    return model


def with_scores(docs: DataFrame, model: Classifier | None, text_col: str = "text",
                output: str = "toxicity") -> DataFrame:
    """All rows and columns of ``docs`` plus their score in column ``output``."""
    if model is None:
        return docs.withColumn(output, F.lit(0.0))
    at = docs.columns.index(text_col)
    fields = [f for f in docs.schema.fields if f.name != output]
    kept = [docs.columns.index(f.name) for f in fields]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for part in slices(batch, at, 500_000):
                scores = pa.array(scorer.scores(part.column(at).to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), scores],
                                                 names=[*(f.name for f in fields), output])

    return docs.mapInArrow(score, T.StructType([*fields, T.StructField(output, T.DoubleType())]))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per document: its score, whether it is toxic, and if it was held out."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    scored = with_scores(docs, train(docs, table(spark, base_dir, "labels")), output="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
