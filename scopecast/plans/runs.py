"""Run folders for jobs that write stages.

A run folder lives under the session's output root and is named after the
job, its parameters, the input files and the library code, so rerunning the
same job on the same inputs resumes the same run, while changed inputs or
changed code start a fresh one.
"""

from __future__ import annotations

import hashlib
import pathlib
from functools import lru_cache

from pyspark.sql import SparkSession

from scopecast.session import output_root
from scopecast.sources.storage import StageStore, fingerprint


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    root = pathlib.Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for p in sorted(root.rglob("*.py")):
        h.update(p.relative_to(root).as_posix().encode())
        h.update(p.read_bytes())
    return h.hexdigest()[:12]


def run_store(spark: SparkSession, job: str, base_dir: str, tables: list[str],
              params: dict | None = None) -> StageStore:
    base = base_dir.rstrip("/")
    inputs = [f"{base}/{t}.{kind}" for t in tables for kind in ("parquet", "csv")]
    key = fingerprint(spark, job, {"base": base, "code": code_fingerprint(), **(params or {})},
                      inputs)
    return StageStore(spark, f"{output_root(spark)}/{job}/{key}")
