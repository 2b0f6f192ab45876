import os
import tempfile

import pytest

from stridewise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app="stridewise-tests",
        shuffle_partitions=8,
        spark__checkpoint__dir=tempfile.mkdtemp(prefix="stridewise-test-ckpt-"),
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]
