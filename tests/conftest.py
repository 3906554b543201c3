import os
import tempfile

import pytest

from tidemark.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[4]", app_name="tidemark-tests", shuffle_partitions=8,
                          extra={"spark.driver.memory": "4g"})
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tidemark-test-")
