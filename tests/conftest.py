from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / name)


@pytest.fixture(scope="session")
def spark():
    from cardauth.session import local_session

    session = local_session(
        "cardauth-tests",
        cores=4,
        partitions=4,
        checkpoint_dir=tempfile.mkdtemp(prefix="cardauth-tests-"),
    )
    yield session
    session.stop()
