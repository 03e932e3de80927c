import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="chemsift-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("chemsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    """The sf0.01 tables, from the folder named by TEST_DATA_DIR."""
    return os.path.join(_tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables_dir():
    return os.path.join(_tables_root(), "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="chemsift-test-")
