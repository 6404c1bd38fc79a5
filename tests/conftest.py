from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfspark import create_session
from tests.shop import ShopBuilder, make_edge_case_shop


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def wide_session(spark) -> Callable[[], SparkSession]:
    """Return a factory for sessions that plan small tables as a cluster would plan large ones.

    Automatic broadcast joins and partition coalescing are disabled. The time zone observes DST.
    """

    def make_session() -> SparkSession:
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", "3")
        session.conf.set("spark.sql.session.timeZone", "America/New_York")
        return session

    return make_session


@pytest.fixture
def wide_spark(wide_session) -> SparkSession:
    return wide_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data path: 15 months of history, 400 products and four weeks of feeds."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return make_edge_case_shop().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return ShopBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop() -> ShopBuilder:
    """Return a builder with one supplier 's' (five-day lead time) and one product 'p'."""
    return ShopBuilder().supplier("s").product("p")


@pytest.fixture
def new_dir(tmp_path_factory) -> Callable[[], str]:
    return lambda: str(tmp_path_factory.mktemp("data"))
