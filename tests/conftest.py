import os

import pytest
from pyspark.sql import SparkSession

from tests.building import STRESS_SETTINGS, create_session
from tillflow.session import JOB_SETTINGS
from tillflow.streaming.runner import LOCAL_DISK_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=JOB_SETTINGS | LOCAL_DISK_SETTINGS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        # Disable the C2 JIT compiler; its overhead outweighs the speedup on tiny inputs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def strained(spark):
    """Return a session configured to exercise large-scale code paths with only a few dozen rows."""
    return create_session(spark, STRESS_SETTINGS)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]
