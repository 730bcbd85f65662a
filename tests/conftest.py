import os
from pathlib import Path

import pytest

from spendlink.session import build_session
from spendlink.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_sources
from tests.helpers import LARGE_DATA_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow two attempts per task so that tests can inject a failure into the first.
        "local[*,2]",
        {
            "spark.driver.memory": "8g",
            # A small JVM young generation reuses memory instead of faulting in new pages, which is slow on VMs.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_sources(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield
