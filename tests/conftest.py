"""One local Spark session for all tests."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

import pytest

from caseloom.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [str(Path(__file__).parent.parent), os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="caseloom-tests", shuffle_partitions=4,
                            extra={"caseloom.asOf": "2025-01-01T00:00:00"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caseloom-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
