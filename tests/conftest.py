import os
import tempfile

import pytest

from scopecast.session import build_session

TABLES = ["company_train", "company_holdout", "sector_revenue", "env_activities",
          "sdg_commitments", "sector_intensity", "csv_deliveries"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="scopecast-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scopecast-test-ckpt-"))
    s.conf.set("scopecast.output.dir", tempfile.mkdtemp(prefix="scopecast-test-out-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
