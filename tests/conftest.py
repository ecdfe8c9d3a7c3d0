import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tierline.session import build_session

    checkpoint_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", "tierline-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoint_root})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from oracle import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
