import os
import tempfile

import pytest

from qalens.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=work)
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
