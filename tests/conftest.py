import os

import pytest
from pyspark.sql import SparkSession

from churnwatch.session import apply_job_conf


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("churnwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(shared))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_job_conf(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{_data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{_data_root()}/odd"
