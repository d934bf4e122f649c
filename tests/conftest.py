"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from marketlens.session import build_session
from marketlens.sources.warehouse import Warehouse
from tests import odd_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session in a time zone where some test timestamps fall in the DST gap."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Path:
    """Write the five input tables of the synthetic edge-case dataset and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_market.write_tables(data_dir, seed=1)
    return data_dir


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse whose path requires escaping."""
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for one test, then restore the original values."""
    original_values = {}

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_values.items():
        spark.conf.set(key, value)
