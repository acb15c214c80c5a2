import os

import pytest

from wattline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    chk = tmp_path_factory.mktemp("checkpoints")
    s = build_session("local[4]", "wattline-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(chk),
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(chk))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the landed tables at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
