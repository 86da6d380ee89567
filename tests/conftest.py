"""Shared pytest fixtures, including one local Spark session for all tests."""

import pytest

from lendlake.operators.ordered import ROWS_PER_CHUNK_SETTING
from lendlake.session import build_session
from lendlake.sources.scratch import ship_package
from lendlake.sources.warehouse import Warehouse
from tests.support import changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        # Use a fractional-hour UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "5",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    ship_package(session)
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(params=[3, 1_000_000], ids=["many pieces", "one piece"])
def any_piece_size(request, spark):
    """Run a test twice: with ordered groups split into small chunks, and with one chunk per group."""
    with changed_settings(spark, {ROWS_PER_CHUNK_SETTING: request.param}):
        yield
