"""Shared fixtures for the Spark session and the test data folders."""

import os

import pytest
from pyspark import SparkContext
from pyspark.sql import SparkSession

from starlex.runtime import BLOCK_TOKENS, BROADCAST_BYTES, TILE_ROWS
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_folder():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["medium", "odd"])
def folder(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    overridden_keys = set()

    def set_conf(key, value):
        overridden_keys.add(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def beyond_limits(configure):
    """Lower the size limits to disable broadcasting and force very small blocks and tiles."""
    configure(BROADCAST_BYTES.setting, 0)
    configure(BLOCK_TOKENS.setting, 300)
    configure(TILE_ROWS.setting, 16)


@pytest.fixture
def pretend_cores(configure, monkeypatch):
    """Return a function that makes the session plan as if the cluster had the given number of cores."""

    def set_parallelism(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        configure("spark.sql.shuffle.partitions", cores)

    return set_parallelism
