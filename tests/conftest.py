"""Shared Spark session and input directory fixtures."""

import pytest
from pyspark.sql import SparkSession

from panelwise.session import build_session
from panelwise.sources import schemas
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    CONSTRAINED_SETTINGS,
    fixture_tables_path,
    session_with,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests compile thousands of plans, which would fill the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("panelwise tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session whose limits prevent broadcasts and treat keys with a few rows as hot."""
    return session_with(spark, CONSTRAINED_SETTINGS)


@pytest.fixture(scope="session")
def given() -> str:
    """Return the path to the pre-generated fixture tables."""
    return fixture_tables_path("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to small tables with nulls, duplicates, ties, hot keys and extreme values."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to an empty copy of every table."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.TABLES, ())
    )
