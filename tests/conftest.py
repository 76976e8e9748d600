import os
from pathlib import Path

import pytest

from tests.awkward import edge_case_rows, synthetic_reports, write_tables
from yieldframe.models import trainer as training_module
from yieldframe.runtime import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    """The smallest sample tables with edge-case rows appended."""
    return write_tables(
        Path(small_data),
        tmp_path_factory.mktemp("odd"),
        edge_case_rows(),
        keep_sample=True,
    )


@pytest.fixture(scope="session")
def empty_data(small_data, tmp_path_factory) -> str:
    empty_tables = {name: [] for name in (*edge_case_rows(), "fallback_panel")}
    return write_tables(
        Path(small_data),
        tmp_path_factory.mktemp("empty"),
        empty_tables,
        keep_sample=False,
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def planted_data(small_data, tmp_path_factory) -> str:
    """A synthetic panel with a known signal and some invalid and duplicate reports, plus edge-case requests."""
    rows = edge_case_rows() | {"crop_panel": synthetic_reports()}
    return write_tables(
        Path(small_data), tmp_path_factory.mktemp("planted"), rows, keep_sample=False
    )


@pytest.fixture
def fits(monkeypatch) -> list:
    """Record the settings of every model fitted during a test."""
    recorded_settings = []
    original_grow = training_module.grow

    def grow_spy(rows, bins, settings, part):
        recorded_settings.extend([settings] if part.start == 0 else [])
        return original_grow(rows, bins, settings, part)

    monkeypatch.setattr(training_module, "grow", grow_spy)
    return recorded_settings
