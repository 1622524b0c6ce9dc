import os
import tempfile

import pytest


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from shardline.session import local_session
    s = local_session(cores=8, shuffle_partitions=8, app="shardline-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        d = tempfile.mkdtemp(prefix="shardline-test-ckpt-")
        s.sparkContext.setCheckpointDir(d)
        s.conf.set("spark.checkpoint.dir", d)
    yield s


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_dir(), "odd")) else os.path.join(data_dir(), "odd")
