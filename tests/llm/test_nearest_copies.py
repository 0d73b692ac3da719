"""Nearest vectors when a third of all are equal, against a search of all rows."""

import numpy as np
from pyspark.sql import functions as F

from scopecast.llm import nearest


def test_copies_keep_the_smallest_ids_and_hide_nothing(spark):
    rng = np.random.default_rng(12)
    centres = rng.normal(0, 1, (30, 24))
    vectors = (centres[rng.integers(0, 30, 3000)] + rng.normal(0, 0.4, (3000, 24))).astype("f4")
    vectors[::3] = vectors[0]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest.nearest_neighbours(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    own = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        scores = np.round(own @ own[q], 12)
        scores[q] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5].tolist()
        hits += len(set(best) & set(found[q]))
        if q % 3 == 0:
            assert found[q] == best
    assert len(found) == 60 and hits >= 0.9 * 300
