"""Shared fixtures for the local SparkSession and the input data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marginlens.operators import joins
from marginlens.orders.sql import CLEAN_ORDERS
from marginlens.session import local_session
from marginlens.sources.tables import INPUT_SCHEMAS
from marginlens.sources.warehouse import Warehouse
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.builders import make_arrow_table
from tests.comparison import connect_duckdb

# The tests run thousands of tiny jobs, which finish before the optimizing JIT compiler pays off.
SHORT_RUN_JVM = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": SHORT_RUN_JVM,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with local_session(4, settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(medium_dir, tmp_path_factory) -> str:
    """Return a directory containing the medium dataset with the edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, schema in INPUT_SCHEMAS.items():
        edge_cases = make_arrow_table(EDGE_CASE_ROWS[name], schema)
        base_table = (
            pq.read_table(Path(medium_dir) / f"{name}.parquet")
            .select(schema.names)
            .cast(edge_cases.schema)
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]),
            data_dir / f"{name}.parquet",
            row_group_size=5_000,
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def known_orders(medium_dir):
    """Return the medium dataset's clean orders as a pandas DataFrame, computed independently of Spark."""
    with connect_duckdb(medium_dir) as connection:
        orders = connection.sql(CLEAN_ORDERS).df()
    return orders.assign(age=(orders.order_date.max() - orders.order_date).dt.days)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-data query plans: disable partition coalescing and broadcast joins, and lower the hot-key threshold."""
    no_broadcast_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        joins.BROADCAST_SETTING: -1,
    }
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            **no_broadcast_settings,
        }
    )
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "HOT_ROWS", 20)
