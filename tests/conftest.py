import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from effectlab.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("effectlab-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.config("spark.sql.shuffle.partitions", "8").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # a core setting: it is set before start-up or not at all, so an unset folder is registered directly
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder holding the sf0.001, sf0.01 and sf0.1 tables (and the odd copy)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
