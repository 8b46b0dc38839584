import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from quibble.session import prepare


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("quibble-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="quibble-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    prepare(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    # The odd set sits beside the scale folders and repeats their tables with
    # NULLs, repeated rows and repeated keys.
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch(spark):
    from quibble.session import new_run_dir

    return new_run_dir(spark, "test")
