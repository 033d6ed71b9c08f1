"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from tripflow.session import build_session

TABLES = ["bike_trips", "landing_lines", "landing_files", "metric_files", "bucket_notices", "station_stats",
          "day_figures"]


def data_root(scale: str) -> str:
    """Folder of one scale factor (``sf0.01``, ``odd``, ...) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tripflow-test-checkpoints-")
    session = build_session(master="local[4]", shuffle_partitions=8, extra={
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
