from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.session import local_session
from tests.support.tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(test_data, tmp_path_factory) -> str:
    """Return a directory containing the smallest test tables with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(test_data / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small shuffles span many partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
