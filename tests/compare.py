"""Helpers comparing a Spark result with reference SQL run in DuckDB.

Outputs are rounded to 6 decimals; two engines summing in a different order
can land on either side of a rounding boundary, so the default absolute
tolerance is one and a half units of the sixth decimal.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from tests.conftest import TABLES


def duck_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _close(a, b, rel=1e-9, abs_tol=1.5e-6) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _norm(v):
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str],
                     rel: float = 1e-9, abs_tol: float = 1.5e-6) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
    expected = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
    bad = []
    for i in range(len(got)):
        for c in got.columns:
            a, b = _norm(got.at[i, c]), _norm(expected.at[i, c])
            if not _close(a, b, rel, abs_tol):
                bad.append((i, c, a, b))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, bad
