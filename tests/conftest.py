import os
from contextlib import contextmanager
from pathlib import Path
from random import Random

import pytest

from quotemill.session import create_session
from tests.odd_tables import write_edge_case_tables
from tests.support import read_input, write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # The tests run the same plans repeatedly, so cache their generated code.
            "spark.sql.codegen.cache.maxEntries": "5000",
            # This zone's past DST changes skipped midnight, which exposes time zone dependencies.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(scale: str) -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(base_dir) / scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["tiny_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the tiny dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def spiky_dir(small_dir, tmp_path_factory) -> str:
    """Write the small tables with synthetic outliers: 2% of recent prices scaled by 0.1 or 10."""
    rng = Random(3)
    quotes = read_input(small_dir, "recent_quotes")
    for row in rng.sample(quotes, len(quotes) // 50):
        row["buy_price"] = row["buy_price"] and row["buy_price"] * rng.choice([0.1, 10])
    model_tables = {
        name: read_input(small_dir, name) for name in ("model_runs", "model_versions")
    }
    return write_tables(
        tmp_path_factory.mktemp("spiky"), recent_quotes=quotes, **model_tables
    )


@pytest.fixture(scope="session", params=["small_dir", "spiky_dir"])
def market_dir(request) -> str:
    """Provide enough series to measure accuracy, with and without injected price outliers."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark session config value."""

    @contextmanager
    def override_conf(key: str, value):
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, str(value))
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)

    return override_conf
