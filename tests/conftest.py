import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from bar_rows import BAR_SCHEMA, CLEAN_ROWS, NULL_ROWS

@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .appName("candela-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def tables_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def clean_bars(spark):
    return spark.createDataFrame(CLEAN_ROWS, BAR_SCHEMA)


@pytest.fixture()
def null_bars(spark):
    return spark.createDataFrame(NULL_ROWS, BAR_SCHEMA)
