import os

import pytest

from postmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark-work")
    session = build_session(
        "postmart-tests",
        master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": str(work)},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
