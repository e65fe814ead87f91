from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.market import write_edge_case_market
from tidepanel.scaling.limits import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from tidepanel.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # The tables are too small for the JVM's optimising compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Shanghai",
    }
    session = build_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("Set TEST_DATA_DIR to the folder with the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_tasks(spark):
    """Lower the task size and broadcast limits so small tables use the large-table code paths."""
    spark.conf.set(ROWS_PER_TASK_KEY, "7")
    spark.conf.set(BROADCAST_BYTES_KEY, "0")
    yield
    spark.conf.unset(ROWS_PER_TASK_KEY)
    spark.conf.unset(BROADCAST_BYTES_KEY)
