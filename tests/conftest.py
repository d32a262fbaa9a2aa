from __future__ import annotations

import os
from pathlib import Path

import pytest

from greensward import runtime
from greensward.operators import keys
from tests.support.jts import JtsConverter


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Retry failed tasks, as a cluster would.
    session = runtime.build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def jts(spark) -> JtsConverter:
    return JtsConverter(spark)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs stay partitioned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Plan joins as for large inputs: disable broadcast joins and salt skewed keys."""
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(keys, "ROWS_PER_SALT", 20)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_strategy(request):
    """Run a test once with broadcast joins enabled and once with ``no_broadcasts``."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
