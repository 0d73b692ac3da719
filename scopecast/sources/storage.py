"""Committed stage storage on any Hadoop-compatible file system.

A job writes each stage (typed tables, feature tables, reports, the
submission file) into a fresh attempt folder and then commits it by creating
a small marker that names the attempt.  Readers only ever see committed
attempts, so:

* a restart after a stop finds the committed stages and resumes after them,
  with the same result;
* a stage that was cut off mid-write is never read, and a rerun writes a new
  attempt instead of appending to or doubling the old one;
* nothing is deleted: superseded attempts stay until an operator removes
  them.

The run folder is keyed by a fingerprint of the job, its parameters and the
input files (path, size, modification time), so changed inputs start a new
run rather than resuming an old one.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


class FileSystem:
    """Thin access to the JVM's Hadoop FileSystem for markers and listings."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def read_text(self, p: str) -> str:
        stream = self._fs(p).open(self._path(p))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write_text_atomic(self, p: str, text: str) -> bool:
        """Create ``p`` holding ``text`` unless it exists; True if this call made it."""
        fs = self._fs(p)
        tmp = f"{p}.tmp-{uuid.uuid4().hex}"
        out = fs.create(self._path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return bool(fs.rename(self._path(tmp), self._path(p)))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def list_names(self, p: str) -> list[str]:
        fs = self._fs(p)
        if not fs.exists(self._path(p)):
            return []
        return [str(s.getPath().getName()) for s in fs.listStatus(self._path(p))]

    def file_stats(self, p: str) -> list[tuple[str, int, int]]:
        """(path, length, modification time) of every file under ``p``."""
        fs = self._fs(p)
        path = self._path(p)
        if not fs.exists(path):
            return []
        it = fs.listFiles(path, True)
        out = []
        while it.hasNext():
            s = it.next()
            out.append((str(s.getPath()), int(s.getLen()), int(s.getModificationTime())))
        return sorted(out)


def fingerprint(spark: SparkSession, job: str, params: dict, inputs: list[str]) -> str:
    """Stable key of a job run: job name, parameters and input file stats."""
    fs = FileSystem(spark)
    h = hashlib.sha1()
    h.update(job.encode())
    h.update(json.dumps(params, sort_keys=True, default=str).encode())
    for p in inputs:
        for stat in fs.file_stats(p):
            h.update(repr(stat).encode())
    return h.hexdigest()[:16]


class StageStore:
    """Committed stages under one run folder."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.fs = FileSystem(spark)

    def stage_dir(self, stage: str) -> str:
        return f"{self.run_dir}/{stage}"

    def committed(self, stage: str) -> str | None:
        """Folder of the committed attempt of ``stage``, or None."""
        marker = f"{self.stage_dir(stage)}/{MARKER}"
        if not self.fs.exists(marker):
            return None
        attempt = json.loads(self.fs.read_text(marker))["attempt"]
        return f"{self.stage_dir(stage)}/{attempt}"

    def _new_attempt(self, stage: str) -> tuple[str, str]:
        name = f"attempt-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        return name, f"{self.stage_dir(stage)}/{name}"

    def _commit(self, stage: str, attempt: str, extra: dict | None = None) -> str:
        marker = f"{self.stage_dir(stage)}/{MARKER}"
        body = json.dumps({"attempt": attempt, **(extra or {})})
        if not self.fs.write_text_atomic(marker, body):
            # Another writer committed first; its attempt wins.
            return self.committed(stage)
        return f"{self.stage_dir(stage)}/{attempt}"

    def parquet(self, stage: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Committed parquet table of ``stage``; ``build()`` makes it when absent."""
        done = self.committed(stage)
        if done is None:
            attempt, path = self._new_attempt(stage)
            writer = build().write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            done = self._commit(stage, attempt)
        return self.spark.read.parquet(done)

    def single_text_file(self, stage: str, file_name: str, build, order: str) -> str:
        """Committed single text file of ``stage``; returns its path.

        ``build()`` gives the lines as ``value``; the one writing task sorts
        them by the column ``order``.
        """
        done = self.committed(stage)
        if done is None:
            attempt, path = self._new_attempt(stage)
            lines = build().repartition(1).sortWithinPartitions(order)
            lines.select("value").write.mode("errorifexists").text(path)
            parts = [n for n in self.fs.list_names(path) if n.startswith("part-")]
            if len(parts) != 1:
                raise RuntimeError(f"expected one part file in {path}, found {parts}")
            self.fs.rename(f"{path}/{parts[0]}", f"{path}/{file_name}")
            done = self._commit(stage, attempt)
        return f"{done}/{file_name}"
