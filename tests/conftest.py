from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from cytolake.runtime import create_local_dataframe
from cytolake.session import get_session
from tests.made_up import write_study
from tests.plans import capture_plan


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_study() -> str:
    """Return the path to a study with about 100 cells."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_study() -> str:
    """Return the path to a study with about 1,000 cells."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_study() -> str:
    """Return the path to a study with about 10,000 cells."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_study(tmp_path_factory) -> str:
    """Write a small synthetic study with many edge-case rows and return its path."""
    return write_study(tmp_path_factory.mktemp("odd-study"))


@pytest.fixture
def table(spark):
    """Return a DataFrame factory, called as ``table(schema, row, row, ...)``."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate lookup tables that are too large to broadcast."""
    monkeypatch.setattr("cytolake.runtime.MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every table written during the test."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(capture_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "saveAsTable", "text"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans
