import os

import pytest

from scopecast.plans import activity_jobs
from scopecast.sources.tables import SCHEMAS, read_csv, read_table


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_columns_by_header_name_and_strict_types(spark, tmp_path):
    # Made-up companies; columns deliberately out of declared order.
    path = _write(str(tmp_path), "company_holdout.csv",
                  "region_code,entity_id,revenue,overall_score,environmental_score,"
                  "social_score,governance_score,region_name,country_code,country_name\n"
                  'NA,1,1.67E+09,3.1,2.0,3.0,4.0,"North America, East",US,United States\n'
                  "EU,2,250000,2.5,,3.0,1.0,Europe,DE,Germany\n")
    rows = sorted(read_csv(spark, path, SCHEMAS["company_holdout"]).collect())
    assert [r.entity_id for r in rows] == [1, 2]
    assert rows[0].revenue == 1.67e9 and rows[0].region_code == "NA"
    assert rows[0].region_name == "North America, East"
    assert rows[1].environmental_score is None


def test_csv_bad_number_raises(spark, tmp_path):
    path = _write(str(tmp_path), "goals.csv", "entity_id,sdg_id,sdg_name\n1,seven,Energy\n")
    with pytest.raises(Exception, match="sdg_id"):
        read_csv(spark, path, SCHEMAS["sdg_commitments"]).collect()


def test_csv_missing_column_is_an_error(spark, tmp_path):
    path = _write(str(tmp_path), "goals.csv", "entity_id,sdg_name\n1,Energy\n")
    with pytest.raises(ValueError, match="sdg_id"):
        read_csv(spark, path, SCHEMAS["sdg_commitments"])


def test_jobs_run_on_a_csv_folder(spark, tmp_path):
    base = str(tmp_path)
    header = ("entity_id,region_code,region_name,country_code,country_name,revenue,"
              "overall_score,environmental_score,social_score,governance_score")
    _write(base, "company_train.csv", header + ",target_scope_1,target_scope_2\n"
           "1,EU,Europe,DE,Germany,100,3,3,3,3,10,20\n")
    _write(base, "company_holdout.csv", header + "\n2,EU,Europe,DE,Germany,100,3,3,3,3\n")
    _write(base, "env_activities.csv",
           "entity_id,activity_type,activity_code,env_score_adjustment\n"
           "1,Disposal ,D1,0.5\n1,Recycling,R1,-0.25\n")
    _write(base, "sector_revenue.csv", "entity_id,nace_level_1_code,nace_level_1_name,"
           "nace_level_2_code,nace_level_2_name,revenue_pct\n")
    _write(base, "sdg_commitments.csv", "entity_id,sdg_id,sdg_name\n")
    got = {r.entity_id: r.env_score_adjustment
           for r in activity_jobs.net_activity_adjustment(spark, base).collect()}
    assert got == {1: 0.25, 2: 0.0}
    assert read_table(spark, base, "company_train").schema == SCHEMAS["company_train"]
