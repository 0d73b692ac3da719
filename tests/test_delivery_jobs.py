"""Delivered-CSV ingest against a brute-force parse with Python's csv module.

The brute force applies the ingest rules line by line: line 1 is the
header, a trailing carriage return is dropped, blank lines are skipped, an
odd number of quotes or a field count other than the header's rejects the
line, entity_id must be a non-empty integer and number fields must parse.
"""

import csv
import math
import os
import re

import pytest

from scopecast.plans import delivery_jobs as dj
from scopecast.sources import csv_lines
from scopecast.sources.tables import DELIVERY_COLUMNS, struct_of
from tests.conftest import data_root

DOUBLE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
LIMITS = {"bigint": 2 ** 63, "int": 2 ** 31}


def _layout(file_name):
    m = re.search(csv_lines.LAYOUT_PATTERN, file_name)
    return m.group(1) if m else None


def _convert(text, dtype):
    """(ok, value) of one field under its declared type."""
    if text == "":
        return True, None
    name = dtype.simpleString()
    if name == "string":
        return True, text
    if name in LIMITS:
        if not INTEGER.match(text) or not -LIMITS[name] <= int(text) < LIMITS[name]:
            return False, None
        return True, int(text)
    if text == "NaN":
        return True, float("nan")
    if not DOUBLE.match(text):
        return False, None
    return True, float(text)


def brute_force(lines):
    """lines: (file_name, line_no, line).  Returns typed rows per layout,
    rejected (file_name, line_no) and the per-file report."""
    files = {}
    for f, n, text in lines:
        files.setdefault(f, []).append((n, text))
    typed = {k: [] for k in csv_lines.LAYOUTS}
    rejected, report = set(), {}
    for f, rows in files.items():
        rows.sort()
        layout = _layout(f)
        header = None
        counts = [0, 0, 0, 0]  # data, loaded, rejected, blank
        for n, raw in rows:
            text = raw[:-1] if raw.endswith("\r") else raw
            if n == 1:
                header = next(csv.reader([text]))
                continue
            if re.fullmatch(r"\s*", text):
                counts[3] += 1
                continue
            counts[0] += 1
            ok = layout is not None and header is not None and text.count('"') % 2 == 0
            values = {}
            if ok:
                fields = next(csv.reader([text]))
                ok = len(fields) == len(header)
            if ok:
                for name, dtype in csv_lines.LAYOUTS[layout]:
                    if name not in header:
                        ok = False
                        break
                    good, v = _convert(fields[header.index(name)], dtype)
                    if not good or (name == "entity_id" and v is None):
                        ok = False
                        break
                    values[name] = v
            if ok:
                counts[1] += 1
                typed[layout].append((f, n, *[values[c] for c, _ in csv_lines.LAYOUTS[layout]]))
            else:
                counts[2] += 1
                rejected.add((f, n))
        report[f] = tuple(counts)
    return typed, rejected, report


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _check(spark, base, deliveries):
    typed, rejected, report = brute_force(
        [(r.file_name, r.line_no, r.line) for r in deliveries.collect()])
    jobs = {"companies": dj.csv_company_rows, "holdout": dj.csv_holdout_rows,
            "sectors": dj.csv_sector_rows, "activities": dj.csv_activity_rows,
            "goals": dj.csv_goal_rows}
    for layout, job in jobs.items():
        got = sorted((tuple(r) for r in job(spark, base).collect()), key=lambda r: (r[0], r[1]))
        want = sorted(typed[layout], key=lambda r: (r[0], r[1]))
        assert len(got) == len(want), layout
        bad = [(g, w) for g, w in zip(got, want) if not all(map(_same, g, w))]
        assert not bad, bad[:3]
    got_rejected = {(r.file_name, r.line_no) for r in dj.csv_rejected_lines(spark, base).collect()}
    assert got_rejected == rejected
    got_report = {r.file_name: (r.data_lines, r.loaded, r.rejected, r.blank_lines)
                  for r in dj.ingest_csv_delivery(spark, base).collect()}
    assert got_report == report


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    _check(spark, base, dj._deliveries(spark, base))


def test_odd_lines(spark, tmp_path):
    # Made-up delivery lines covering each rule.
    lines = [
        ("d1_goals.csv", 1, "sdg_name,entity_id,sdg_id\r"),
        ("d1_goals.csv", 2, '"Clean water, sanitation",1,6\r'),
        ("d1_goals.csv", 3, '"He said ""go""",2,7'),
        ("d1_goals.csv", 4, "   "),
        ("d1_goals.csv", 5, '"unterminated,3,8'),
        ("d1_goals.csv", 6, "Energy,,7"),
        ("d1_goals.csv", 7, "Energy,4,seven"),
        ("d1_goals.csv", 8, "Energy,5"),
        ("d1_goals.csv", 9, "NA,6,13"),
        ("d2_companies.csv", 1, "entity_id,region_code,region_name,country_code,country_name,"
                                "revenue,overall_score,environmental_score,social_score,"
                                "governance_score,target_scope_1,target_scope_2"),
        ("d2_companies.csv", 2, "1,NA,North America,US,USA,1.67E+09,3,3,3,3,NaN,5000000000"),
        ("d2_companies.csv", 3, '2,EU,Europe,DE,Germany,"1,5",3,3,3,3,1,2'),
        ("d2_companies.csv", 4, "3,EU,Europe,DE,Germany,n/a,3,3,3,3,1,2"),
        ("d2_companies.csv", 5, "4,EU,Europe,DE,Germany,,3,3,3,3,1,2"),
        ("d3_other.csv", 1, "a,b"),
        ("d3_other.csv", 2, "1,2"),
    ]
    df = spark.createDataFrame(lines, struct_of(DELIVERY_COLUMNS))
    base = str(tmp_path)
    df.write.parquet(f"{base}/csv_deliveries.parquet")
    _check(spark, base, df)
    goals = {r.line_no: r for r in dj.csv_goal_rows(spark, base).collect()}
    assert sorted(goals) == [2, 3, 9]
    assert goals[2].sdg_name == "Clean water, sanitation"
    assert goals[3].sdg_name == 'He said "go"'
    assert goals[9].sdg_name == "NA"
    companies = {r.line_no: r for r in dj.csv_company_rows(spark, base).collect()}
    assert sorted(companies) == [2, 5]
    assert companies[2].revenue == 1.67e9 and math.isnan(companies[2].target_scope_1)
    assert companies[2].target_scope_2 == 5e9 and companies[5].revenue is None
