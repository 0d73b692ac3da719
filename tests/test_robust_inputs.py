"""Odd inputs: many categories, repeated companies, quotes and header orders."""

import pytest

from scopecast.operators.encoding import fit_vocabulary
from scopecast.operators.entities import company_universe, distinct_train
from scopecast.sources.csv_lines import data_lines, typed_rows
from scopecast.sources.sinks import write_submission
from scopecast.sources.storage import StageStore
from scopecast.sources.tables import SCHEMAS, read_csv


def test_every_category_is_kept(spark):
    codes = spark.range(1001).selectExpr("lpad(id, 4, '0') AS code")
    assert len(fit_vocabulary(codes, "code")) == 1001


def test_repeated_companies_count_once(spark):
    columns = "entity_id long, revenue double, target_scope_1 double, target_scope_2 double"
    train = spark.createDataFrame([(1, 2.0, 3.0, 4.0)] * 2, columns)
    holdout = spark.createDataFrame([(5, 1.0), (5, 1.0), (1, 2.0)], "entity_id long, revenue double")
    rows = company_universe(train, holdout, ["revenue"]).collect()
    assert sorted((r["entity_id"], r["split"]) for r in rows) == [(1, "train"), (5, "holdout")]


def test_companies_stay_in_small_shares(spark):
    """Company rows are not merged into one share per core before features join them."""
    train = spark.createDataFrame([(i % 40, 1.0) for i in range(80)], "entity_id long, revenue double")
    companies = distinct_train(train, ["entity_id", "revenue"])
    assert companies.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert companies.count() == 40


def test_quotes_in_delivered_lines(spark):
    # Lines made up for the test: an inch mark, a doubled quote, a comma and a long quoted name.
    long = "x, " * 3000
    lines = ["entity_id,sdg_id,sdg_name", '1,7,6" pipe, 5" rod', '2,7,"a ""b"", c"', f'3,7,"{long}"', '4,7,"open', "5,7,a,b"]
    rows = [("delivery_001_goals.csv", i + 1, line + "\r") for i, line in enumerate(lines)]
    checked = data_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    loaded = {r["entity_id"]: r["sdg_name"] for r in typed_rows(checked, "goals").collect()}
    assert loaded == {1: '6" pipe, 5" rod', 2: 'a "b", c', 3: long}
    reasons = {r["line_no"]: r["reason"] for r in checked.where("reason is not null").collect()}
    assert reasons == {5: "unterminated quote", 6: "expected 3 fields, found 4"}


def test_differing_headers_stop_the_job(spark, tmp_path):
    (tmp_path / "a.csv").write_text("entity_id,sdg_id,sdg_name\n1,2,x\n")
    (tmp_path / "b.csv").write_text("sdg_id,entity_id,sdg_name\n13,200,y\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, str(tmp_path), SCHEMAS["sdg_commitments"]).collect()


def test_submission_lines_are_in_order(spark, tmp_path):
    rows = spark.range(5000).repartition(7).selectExpr("id * 3 AS entity_id", "id / 2 AS s1_predictions")
    path = write_submission(StageStore(spark, str(tmp_path)), rows)
    lines = open(path.removeprefix("file:")).read().splitlines()
    assert lines[0] == ",entity_id,s1_predictions"
    assert [x.split(",")[:2] for x in lines[1:]] == [[str(i), str(3 * i)] for i in range(5000)]
