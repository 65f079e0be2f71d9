"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
import time
from pathlib import Path

import pytest

from sanmetrics.session import build_session
from sanmetrics.sources.warehouse import Warehouse
from tests.awkward import awkward_tables
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark():
    # PySpark converts naive datetimes to timestamps using the process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_external_data_root():
    """Return the external dataset root, or skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


class Datasets(dict):
    """Dataset paths by name. Missing names resolve to external datasets in ``TEST_DATA_DIR``."""

    def __missing__(self, name):
        return str(get_external_data_root() / name)


@pytest.fixture(scope="session")
def data_root():
    return get_external_data_root()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory):
    """Return the paths of the external, edge-case and empty datasets, keyed by name."""
    return Datasets(
        awkward=write_dataset(tmp_path_factory.mktemp("awkward"), awkward_tables()),
        empty=write_dataset(tmp_path_factory.mktemp("empty"), {}),
    )
