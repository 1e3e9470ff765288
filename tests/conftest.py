"""Fixtures. ``TEST_DATA_DIR`` names the folder that holds the warehouses of several scales."""

import os

import pytest

from tillwatch.queries.warehouse import Warehouse
from tillwatch.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tillwatch tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small(spark):
    return _create_warehouse(spark, "sf0.001")


@pytest.fixture(scope="session")
def medium(spark):
    return _create_warehouse(spark, "sf0.01")


def _create_warehouse(spark, scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return Warehouse(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
