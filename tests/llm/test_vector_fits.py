"""Vector codes and whitening against plain numpy over all pairs of points."""

import numpy as np
import pytest

from scopecast.llm import vector_codes, whitening

rng = np.random.default_rng(8)
NAN, INF = float("nan"), float("inf")


def odd_rows():
    """Clusters, a third of equal vectors, repeated rows and ids, and vectors that take no part."""
    centres = rng.normal(0, 1, (7, 16))
    vectors = (centres[rng.integers(0, 7, 600)] + rng.normal(0, 0.05, (600, 16))).astype("f4")
    vectors[::3] = vectors[0]
    rows = [(i + 5, v, i % 4 or None) for i, v in enumerate(vectors.tolist())]
    unfit = [(0, None, 1), (1, [NAN] + [0.0] * 15, 1), (2, [None] + [0.0] * 15, 1), (3, [INF] + [0.0] * 15, 1),
             (4, [1.0, 2.0], 1)]
    return [*rows, rows[3], rows[3], *unfit], [*rows, rows[3], rows[3]]


SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(points, first, entries, rounds):
    book = points[first[:entries]].copy()
    for _ in range(rounds):
        owner = ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
        for k in set(owner.tolist()):
            book[k] = points[owner == k].sum(axis=0) // (owner == k).sum()
    far = ((points[:, None] - book) ** 2).sum(axis=2)
    return far.argmin(axis=1), far.min(axis=1), book


def test_codes_equal_a_search_of_all_entries(spark):
    given, fit = odd_rows()
    rows, books = vector_codes.coded_vectors(spark.createDataFrame(given, SCHEMA).repartition(3), keep=("label",),
                                             parts=4, entries=9)
    points = np.floor(np.array([v for _, v, _ in fit], "f4").astype("f8") * 4096).astype("i8").reshape(len(fit), 4, 4)
    plain = [plain_codes(points[:, p], range(600), 9, 6) for p in range(4)]
    assert (books == np.stack([b for _, _, b in plain])).all()
    expected = sorted((i, "".join(f"{c[k]:02x}" for c, _, _ in plain), sum(int(e[k]) for _, e, _ in plain), label or 0)
                      for k, (i, _, label) in enumerate(fit))
    assert sorted((r["vec_id"], r["code"], r["error"], r["label"] or 0) for r in rows.collect()) == expected


def test_equal_entries_go_to_the_lower_index():
    points = rng.integers(-9, 9, (200, 3))
    book = np.array([[1, 1, 1], [4, 0, 2], [1, 1, 1], [-3, 2, 2]])
    far = ((points[:, None] - book) ** 2).sum(axis=2)
    codes, errors = vector_codes.BallTree.of(points).codes(book)
    assert (codes == far.argmin(axis=1)).all() and (errors == far.min(axis=1)).all()


def test_tight_balls_are_owned_whole():
    points = np.concatenate([c + rng.integers(-5, 5, (400, 4)) for c in (0, 9_000, -7_000)])
    book = points[[0, 400, 800]]
    _, _, places, _ = vector_codes.BallTree.of(points).nearest(book)
    assert len(places) == 0


def test_whitening_equals_numpy(spark):
    given, fit = odd_rows()
    rows = whitening.whitened_vectors(spark.createDataFrame(given, SCHEMA).repartition(3), components=5).toPandas()
    x = np.floor(np.array([v for _, v, _ in fit], "f4").astype("f8") * 64).astype("i8") + 1_000_000
    unique = np.unique(x, axis=0)
    n, sums = len(unique), unique.sum(axis=0)
    covariance = np.cov((unique - 1_000_000.0).T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert len(rows) == 5 * len(fit) and (rows["n"] == n).all() and rows["identity_error"].max() < 1e-9
    for c in range(1, 6):
        own = rows[rows["component"] == c].sort_values(["vec_id"])
        order = np.argsort([i for i, _, _ in fit], kind="stable")
        plain = ((x - sums / n) @ directions[:, -c] / np.sqrt(values[-c]))[order]
        sign = np.sign(plain @ own["whitened"])
        assert np.allclose(own["whitened"], sign * plain, atol=1e-7)
        assert np.allclose(own["explained"], values[-c] / np.trace(covariance))
        assert own["deviation"].tolist() == ((x * n - sums) ** 2).sum(axis=1)[order].tolist()


@pytest.mark.parametrize("span", [1, 3, 1 << 20, 1 << 40])
def test_bit_planes_give_exact_products(span):
    rows = rng.integers(-span, span + 1, (131, 5))
    exact = rows.astype(object)
    assert (whitening.product_sums(rows) == exact.T @ exact).all()


def test_tables_without_usable_or_different_vectors(spark):
    for rows in ([], [(1, None, 1)]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert vector_codes.coded_vectors(df).rows.count() == 0
        assert whitening.whitened_vectors(df).count() == 0
    equal = spark.createDataFrame([(k, [1.0] * 8, 1) for k in range(3)], SCHEMA)
    assert {r["code"] for r in vector_codes.coded_vectors(equal).rows.collect()} == {"00" * 8}
    assert whitening.whitened_vectors(equal).count() == 0
