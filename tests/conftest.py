import os

import pytest

from airside.distributed import broadcast, skew
from airside.session import build_session
from tests.awkward_data import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC with daylight saving to catch time-zone-dependent results.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset of 30,000 realistic flights and related tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def small_limits(monkeypatch):
    """Lower the skew and broadcast thresholds so that small inputs exercise hot-key splitting."""
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 6)
    monkeypatch.setattr(skew, "HOT_JOIN_ROWS", 6)
    monkeypatch.setattr(skew, "BLOCK", 4)
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
