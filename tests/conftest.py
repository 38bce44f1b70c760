"""Session-scoped fixtures for the SparkSession and shared marketplace datasets."""

from __future__ import annotations

import pytest

from quitanda import build_session
from tests.odd_rows import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "4",
            # This zone had DST transitions at midnight, which exposes time zone dependencies.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
