"""Records of CSV files whose quoted fields may run over several lines.

Files are read as lines in parallel splits, however large a file is.  A line begins a
record if an even number of quotes comes before it in its file, so each split only
needs two facts from the ones before it: the parity of their quotes and where their
last record began.  Those are found in a table of one row per split.  A task then puts
the records of its splits together where it reads them; only records that cross
splits are shuffled.

Line feeds end lines; a carriage return before one stays for the caller to strip.  A
quote that never closes makes everything up to the end of the file one record, whose
quotes are odd in number.  A record has to fit into one task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# A comma and the field after it.  Quoted sections may hold commas; runs give nothing
# back, so a field of any length needs no recursion.
FIELD_PATTERN = r',(?:[^,"]++|"[^"]*+(?:"|$))*+'


def quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def record_fields(text: Column) -> Column:
    """Fields of a record as an array of strings.

    A field in quotes loses them, and its doubled quotes become single; quotes
    elsewhere are part of the text.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), F.lit(0))

    def plain(field: Column) -> Column:
        value = F.substr(field, F.lit(2))
        inner = F.replace(F.substr(value, F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"'))
        quoted = F.startswith(value, F.lit('"')) & F.endswith(value, F.lit('"')) & (F.length(value) > 1)
        return F.when(quoted, inner).otherwise(value)

    return F.transform(found, plain)


def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Consecutive lines of one split, with its file (first column) and place (second column)."""
    for batch in batches:
        if batch.num_rows:
            file, split = batch.column(0).dictionary_encode().indices.to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(split) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                yield (batch.column(0)[a].as_py(), int(split[a])), batch.slice(a, b - a)


def split_facts(lines: DataFrame) -> DataFrame:
    """Per split: its lines, its quotes, and the last line with an even and with an odd number of quotes before it."""
    names = ["file_name", "split", "n", "quotes", "last_even", "last_odd"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, list] = {}
        for key, run in split_runs(batches):
            own = found.setdefault(key, [0, 0, None, None])
            total = own[1] + np.cumsum(run.column(2).to_numpy())
            before = np.concatenate([[own[1]], total[:-1]]) % 2
            for side in (0, 1):
                at = np.flatnonzero(before == side)
                own[2 + side] = own[0] + int(at[-1]) + 1 if len(at) else own[2 + side]
            own[:2] = own[0] + run.num_rows, int(total[-1])
        columns = zip(*((*key, *own) for key, own in found.items())) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(columns)], names=names)

    return lines.select("file_name", "split", quote_count(F.col("value")).cast("long")).mapInArrow(
        count, "file_name string, split long, n long, quotes long, last_even long, last_odd long")


def joined_lines(lines: DataFrame) -> DataFrame:
    """Records of each split, from lines with the facts of their split; records that cross splits come in parts.

    ``split`` is null for whole records.
    """
    def rows(key: tuple, numbers, line: pa.Array, part) -> pa.RecordBatch:
        n = len(line)
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]] * n, pa.string()), pa.array(numbers, pa.int64()),
             pa.array([key[1] if p else None for p in part] if any(part) else [None] * n, pa.int64()), line],
            names=["file_name", "line_no", "split", "line"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, n, odd, expected = None, 0, False, 0
        begun, left, crosses = 0, [], False  # the record that is still open: its first line, its texts, begun in an earlier split

        def rest() -> Iterator[pa.RecordBatch]:
            if n != expected:
                raise ValueError(f"{key}: {n} lines instead of {expected}; the file was split in another way")
            if left:
                yield rows(key, [begun], pa.array(["\n".join(left)]), [crosses or odd])

        for own, run in split_runs(batches):
            if own != key:
                yield from rest()
                before, odd, begun, expected = (run.column(i)[0].as_py() for i in range(2, 6))
                key, n, left, crosses = own, 0, [], odd
            total = int(odd) + np.cumsum(run.column(6).to_numpy())
            starts = np.flatnonzero(np.concatenate([[int(odd)], total[:-1]]) % 2 == 0)
            value = run.column(7)
            left += value.slice(0, starts[0] if len(starts) else len(value)).to_pylist()
            if len(starts):
                if left:
                    yield rows(key, [begun], pa.array(["\n".join(left)]), [crosses])
                if len(starts) > 1:
                    inner = value.slice(starts[0], starts[-1] - starts[0])
                    lists = pa.ListArray.from_arrays(pa.array(starts - starts[0], pa.int32()), pa.concat_arrays([inner]))
                    yield rows(key, before + n + starts[:-1] + 1, pc.binary_join(lists, "\n"), [False])
                begun, left, crosses = before + n + int(starts[-1]) + 1, value.slice(starts[-1]).to_pylist(), False
            n, odd = n + len(value), bool(total[-1] % 2)
        yield from rest()

    return lines.select("file_name", "split", "lines_before", "starts_odd", "open_since", "n",
                        quote_count(F.col("value")).cast("long"), "value").mapInArrow(
        join, "file_name string, line_no long, split long, line string")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no (of the record's first line, from 1) and line (the whole record)."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"), "value"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts_odd = F.coalesce(F.sum("quotes").over(earlier) % 2 == 1, F.lit(False))
    splits = (split_facts(lines)
              .withColumns({"lines_before": F.coalesce(F.sum("n").over(earlier), F.lit(0)), "starts_odd": starts_odd})
              .withColumn("last_start", F.col("lines_before")
                          + F.when(F.col("starts_odd"), F.col("last_odd")).otherwise(F.col("last_even")))
              .select("file_name", "split", "n", "lines_before", "starts_odd",
                      (F.col("starts_odd") != (F.col("quotes") % 2 == 1)).alias("ends_odd"),
                      F.max("last_start").over(earlier).alias("open_since")))

    def joined(own: DataFrame) -> DataFrame:
        return joined_lines(lines.join(F.broadcast(own), ["file_name", "split"]))

    parts = F.array_sort(F.collect_list(F.struct("split", "line")))
    crossing = (joined(splits.where("starts_odd OR ends_odd")).where("split IS NOT NULL").groupBy("file_name", "line_no")
                .agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("line")))
    return joined(splits).where("split IS NULL").select("file_name", "line_no", "line").unionByName(crossing)
