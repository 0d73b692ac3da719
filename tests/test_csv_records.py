"""CSV records that run over several lines, in files read in many splits."""

import csv

import pytest

from scopecast.plans.delivery_jobs import load_csv_files
from scopecast.sources.records import csv_records
from scopecast.sources.tables import SCHEMAS, read_csv

HEADER = "entity_id,nace_level_1_code,nace_level_1_name,nace_level_2_code,nace_level_2_name,revenue_pct\n"


@pytest.fixture()
def small_splits(spark):
    """Splits of 64 bytes, so records and quoted fields cross them."""
    keys = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_records_equal_a_plain_reader(spark, tmp_path, small_splits):
    # Made-up rows with quotes, commas, empty lines and both kinds of line ends in their fields.
    rows = [[str(i), ["a", 'b "c", d', "x\ny", "long\n\n" + "z\n" * 50, "e\r\nf", ""][i % 6], " s "] for i in range(200)]
    for name in ("one.csv", "two.csv"):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator="\n").writerows(rows)
    found = csv_records(spark, str(tmp_path)).orderBy("file_name", "line_no").collect()
    assert len(found) == 400 and found[0]["line_no"] == 1
    for part in (found[:200], found[200:]):
        assert [next(csv.reader([r["line"]], strict=True)) if "\n" not in r["line"] else
                next(csv.reader(r["line"].splitlines(keepends=True))) for r in part] == rows


def test_only_records_that_cross_splits_are_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + '1,01,"Crops,\nanimals",NA,x,12.5\n' * 1000)
    records = csv_records(spark, str(tmp_path))
    assert records.count() == 1001
    whole = records._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "MapInArrow" in whole.splitlines()[1] + whole.splitlines()[2] and "collect_list" not in whole


def test_open_quote_costs_only_its_record(spark, tmp_path, small_splits):
    (tmp_path / "a.csv").write_text(HEADER + '1,01,"Crops,\nanimals",NA, x ,12.5\n1,01,"Crops,\nanimals",NA, x ,12.5\n'
                                    '2,,"",B,"say ""hi""",1e-3\n3,C,"never closed\n4,C,c,C1,c1,5\n')
    (tmp_path / "b.csv").write_text(HEADER.replace("\n", "\r\n") + "5,D,d,D1,d1,7\r\n")
    typed, quarantine = load_csv_files(spark, str(tmp_path), "sectors")
    rows = [tuple(r) for r in typed.drop("file_name", "line_no").orderBy("entity_id").collect()]
    assert rows == [(1, "01", "Crops,\nanimals", "NA", " x ", 12.5)] * 2 + [
        (2, None, None, "B", 'say "hi"', 0.001), (5, "D", "d", "D1", "d1", 7.0)]
    bad = quarantine.collect()
    assert len(bad) == 1 and bad[0]["file_name"].endswith("a.csv") and bad[0]["line_no"] == 7
    assert bad[0]["reason"] == "unterminated quote"


def test_tables_load_line_breaks_and_reject_faults(spark, tmp_path):
    schema = SCHEMAS["sector_revenue"]
    good = tmp_path / "good.csv"
    good.write_text(HEADER + '1,01,"Crops,\nanimals",NA,x,12.5\n\n')
    assert [tuple(r) for r in read_csv(spark, str(good), schema).collect()] == [(1, "01", "Crops,\nanimals", "NA", "x", 12.5)]
    for k, (line, reason) in enumerate([('1,A,a,A1,a1,"5\n', "never closes"), ("1,A,a,A1,5\n", "not 6 fields")]):
        bad = tmp_path / f"bad{k}.csv"
        bad.write_text(HEADER + line)
        with pytest.raises(Exception, match=reason):
            read_csv(spark, str(bad), schema).collect()
    other = tmp_path / "folder"
    other.mkdir()
    (other / "a.csv").write_text("entity_id,sdg_id,sdg_name\n1,7,Energy\n")
    (other / "b.csv").write_text("sdg_id,entity_id,sdg_name\n7,1,Energy\n")
    with pytest.raises(Exception, match="header differs"):
        read_csv(spark, str(other), SCHEMAS["sdg_commitments"]).collect()
