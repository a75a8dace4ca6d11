import os
import tempfile

import pytest

from tierwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tierwise-tables-"), "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine, so a local checkpoint folder is shared by every task.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tierwise-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf_small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tierwise-test-")
