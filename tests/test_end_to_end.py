"""End-to-end jobs: the delivery pipeline against the same model run on its
typed tables, restart behaviour, and the forest's held-out accuracy."""

import os

import numpy as np
import pytest

from scopecast.plans import delivery_jobs as dj
from scopecast.plans import submission_jobs as sj
from scopecast.sources.storage import StageStore


def test_delivery_to_submission_equals_model_on_typed_tables(spark, sf001, tmp_path):
    typed = {"company_train": dj.csv_company_rows, "company_holdout": dj.csv_holdout_rows,
             "sector_revenue": dj.csv_sector_rows, "env_activities": dj.csv_activity_rows,
             "sdg_commitments": dj.csv_goal_rows}
    base = str(tmp_path)
    for name, job in typed.items():
        job(spark, sf001).drop("file_name", "line_no").write.parquet(f"{base}/{name}.parquet")
    want = sj.validate_and_predict(spark, base).toPandas().sort_values("entity_id")
    got = dj.delivery_to_submission(spark, sf001).toPandas().sort_values("entity_id")
    assert list(got.entity_id) == list(want.entity_id)
    for c in ("s1_predictions", "s2_predictions"):
        np.testing.assert_allclose(got[c].to_numpy(), want[c].to_numpy(), rtol=1e-9, atol=1e-6)


def test_delivery_rerun_reads_committed_stages(spark, sf001):
    first = dj.delivery_to_submission(spark, sf001).toPandas().sort_values("entity_id")
    store = dj.delivery_store(spark, sf001)
    assert store.committed("typed_companies") is not None
    again = dj.delivery_to_submission(spark, sf001).toPandas().sort_values("entity_id")
    assert first.reset_index(drop=True).equals(again.reset_index(drop=True))
    assert dj.delivery_store(spark, sf001).committed("typed_companies") == \
        store.committed("typed_companies")


def test_half_written_stage_is_never_read(spark, tmp_path):
    store = StageStore(spark, str(tmp_path / "run"))
    calls = []

    def failing():
        calls.append(1)
        raise RuntimeError("stopped mid-write")

    with pytest.raises(RuntimeError):
        store.parquet("stage", failing)
    assert store.committed("stage") is None
    df = store.parquet("stage", lambda: spark.range(3))
    assert sorted(r.id for r in df.collect()) == [0, 1, 2]
    assert sorted(r.id for r in store.parquet("stage", failing).collect()) == [0, 1, 2]
    assert len(calls) == 1
    assert os.path.basename(store.committed("stage")).startswith("attempt-")
