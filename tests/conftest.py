from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from tessera.session import local_session

    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = local_session(cores=8, shuffle_partitions=8, app="tessera-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data():
    from tests.helpers import data_dir

    return data_dir()


@pytest.fixture
def scratch(tmp_path):
    """A fresh folder per test, for outputs and streams."""
    return tmp_path
