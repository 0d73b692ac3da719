"""Parse delivered CSV files, stored one line per row, into typed tables.

A delivery is a set of files whose name suffix (``_companies``, ``_holdout``,
``_sectors``, ``_activities``, ``_goals``) selects a declared layout: fixed
column names and types, never inferred.  Line 1 of a file is its header; it
decides where each declared column sits.  Every other non-blank line is a
data line that either loads into the layout's typed table or goes to a
quarantine table with the first reason it failed.

The work is one narrow pass: one pattern splits each line at the commas outside
quotes, which gives both the fields and their number, and strict regexes
validate the number fields before they are cast.  Headers (one row per file)
are joined by file name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scopecast.sources.records import quote_count, record_fields
from scopecast.sources.tables import (ACTIVITY_COLUMNS, COMPANY_COLUMNS, GOAL_COLUMNS,
                                      SECTOR_COLUMNS, TARGET_COLUMNS)

# Declared layout of each delivered file kind, selected by its name suffix.
LAYOUTS: dict[str, list[tuple[str, T.DataType]]] = {
    "companies": COMPANY_COLUMNS + TARGET_COLUMNS,
    "holdout": COMPANY_COLUMNS,
    "sectors": SECTOR_COLUMNS,
    "activities": ACTIVITY_COLUMNS,
    "goals": GOAL_COLUMNS,
}
# Tables the layouts stand in for when a delivery feeds the feature jobs.
LAYOUT_ROLES = {"companies": "company_train", "holdout": "company_holdout",
                "sectors": "sector_revenue", "activities": "env_activities",
                "goals": "sdg_commitments"}

ALL_NAMES = sorted({name for cols in LAYOUTS.values() for name, _ in cols})

# Text of valid numbers: integers, decimals, scientific notation; NaN.
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NAN_PATTERN = r"^NaN$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
LAYOUT_PATTERN = r"_(companies|holdout|sectors|activities|goals)\.csv$"


def _text(line: Column) -> Column:
    """The line without its trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def split_lines(deliveries: DataFrame) -> DataFrame:
    """file_name, line_no, layout, kind (header/blank/data) and text.

    A ``layout`` column decides the layout; without one the file's name does.
    """
    layout = (F.col("layout") if "layout" in deliveries.columns
              else F.regexp_extract("file_name", LAYOUT_PATTERN, 1))
    text = _text(F.col("line"))
    kind = (F.when(F.col("line_no") == 1, F.lit("header"))
            .when(F.regexp_like(text, F.lit(r"^\s*$")), F.lit("blank"))
            .otherwise(F.lit("data")))
    return deliveries.select(
        "file_name", "line_no",
        layout.alias("layout"),
        kind.alias("kind"), text.alias("text"))


def _headers(lines: DataFrame) -> DataFrame:
    """One row per file: header field count and the position of every
    declared column name (0 when the header lacks it)."""
    head = lines.where(F.col("kind") == "header").select(
        "file_name", record_fields(F.col("text")).alias("_h"), F.size(record_fields(F.col("text"))).alias("_hn"))
    return head.select("file_name", "_hn", *[
        F.array_position(F.col("_h"), F.lit(n)).cast("int").alias(f"_pos_{n}") for n in ALL_NAMES])


def _value(name: str) -> Column:
    pos = F.col(f"_pos_{name}")
    return F.when(pos > 0, F.try_element_at(F.col("_f"), pos))


def _missing(name: str) -> Column:
    v = _value(name)
    return v.isNull() | (v == "")


def _reason(layout: str) -> Column:
    """First failure of a data line of ``layout``, NULL when it loads."""
    cols = LAYOUTS[layout]
    checks = [(F.col("_q") % 2 == 1, F.lit("unterminated quote")),
              (F.col("_hn").isNull(), F.lit("file has no header line"))]
    for name, _ in cols:
        checks.append((F.col(f"_pos_{name}") == 0, F.lit(f"header lacks {name}")))
    checks.append((F.col("_n") != F.col("_hn"),
                   F.format_string("expected %d fields, found %d", F.col("_hn"), F.col("_n"))))
    for name, dtype in cols:
        v = _value(name)
        present = v.isNotNull() & (v != "")
        if name == "entity_id":
            checks.append((~present, F.lit("empty entity_id")))
        if isinstance(dtype, (T.LongType, T.IntegerType)):
            bad = present & (~F.regexp_like(v, F.lit(INTEGER_PATTERN))
                             | v.try_cast(dtype.simpleString()).isNull())
            checks.append((bad, F.lit(f"non-integer {name}")))
        elif isinstance(dtype, T.DoubleType):
            bad = present & ~(F.regexp_like(v, F.lit(DOUBLE_PATTERN))
                              | F.regexp_like(v, F.lit(NAN_PATTERN)))
            checks.append((bad, F.lit(f"bad number in {name}")))
    expr = None
    for cond, msg in reversed(checks):
        expr = F.when(cond, msg) if expr is None else F.when(cond, msg).otherwise(expr)
    return expr


def data_lines(deliveries: DataFrame, layouts: Sequence[str] | None = None, few_files: bool = False) -> DataFrame:
    """Data lines of the chosen layouts with their fields, header positions
    and the reason they are rejected (NULL when they load).

    With ``few_files`` the headers go to every task, so the lines stay where they are."""
    lines = split_lines(deliveries)
    if layouts is not None:
        lines = lines.where(F.col("layout").isin(list(layouts)))
    headers = _headers(lines)
    data = lines.where(F.col("kind") == "data").select(
        "file_name", "line_no", "layout", "text", record_fields(F.col("text")).alias("_f"),
        F.size(record_fields(F.col("text"))).alias("_n"), quote_count(F.col("text")).alias("_q"))
    data = data.join(F.broadcast(headers) if few_files else headers, "file_name", "left")
    reason = F.lit("unknown file layout")
    for layout in reversed(list(LAYOUTS)):
        reason = F.when(F.col("layout") == layout, _reason(layout)).otherwise(reason)
    return data.withColumn("reason", reason)


def typed_columns(layout: str) -> list[Column]:
    """The declared columns of a data line's fields; text that does not fit its type is NULL."""
    cols = []
    for name, dtype in LAYOUTS[layout]:
        v = F.when(_value(name) != "", _value(name))
        cols.append(v.try_cast(dtype.simpleString()).alias(name) if not isinstance(dtype, T.StringType)
                    else v.alias(name))
    return cols


def typed_rows(checked: DataFrame, layout: str) -> DataFrame:
    """Loaded lines of ``layout`` as typed rows: file_name, line_no, columns."""
    return (checked.where((F.col("layout") == layout) & F.col("reason").isNull())
            .select("file_name", "line_no", *typed_columns(layout)))


def rejected_lines(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("text").alias("line"), "reason")


def line_report(deliveries: DataFrame, checked: DataFrame) -> DataFrame:
    """Per file: data lines, loaded, rejected and blank lines."""
    lines = split_lines(deliveries)
    blanks = (lines.groupBy("file_name")
              .agg(F.count_if(F.col("kind") == "blank").alias("blank_lines")))
    outcome = (checked.groupBy("file_name")
               .agg(F.count(F.lit(1)).alias("data_lines"),
                    F.count_if(F.col("reason").isNull()).alias("loaded"),
                    F.count_if(F.col("reason").isNotNull()).alias("rejected")))
    out = blanks.join(outcome, "file_name", "left")
    return out.select("file_name",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("data_lines", "loaded", "rejected")],
                      F.col("blank_lines").cast("bigint").alias("blank_lines"))
