import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from eventide.session import build_session

    s = build_session(
        "eventide-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "4g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        ck = str(tmp_path_factory.mktemp("checkpoints"))
        s.sparkContext.setCheckpointDir(ck)
        s.conf.set("spark.checkpoint.dir", ck)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    from tests.helpers import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    from tests.helpers import duck

    return duck(sf001)
