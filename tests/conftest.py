import os
import tempfile

import pytest

from gridlytics.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {}
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is None:
        probe = build_session("local[4]", "gridlytics-tests", 4)
        if not probe.conf.get("spark.checkpoint.dir", None):
            folder = tempfile.mkdtemp(prefix="gridlytics-ckpt-")
            probe.conf.set("spark.checkpoint.dir", folder)
            probe.sparkContext.setCheckpointDir(folder)
        probe.sparkContext.setLogLevel("ERROR")
        return probe
    return active


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")
