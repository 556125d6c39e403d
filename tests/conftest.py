import os
import tempfile

import pytest

from jsonflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app_name="jsonflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="jsonflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="jsonflow-test-")
