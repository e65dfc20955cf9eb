"""The shared Spark session and the folders of test tables."""

import functools
import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kassebog.operators import skew
from kassebog.queries.catalog import build_catalog
from kassebog.session import RECOMMENDED_SETTINGS
from kassebog.sources import deliveries, tables
from tests import odd_tables
from tests.helpers import assert_expected_schema

# The tables are too small to repay the JVM's optimising compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("kassebog-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Far from UTC, so that a result that depends on the time zone shows.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def checked_columns():
    """Hold the result of every query that a test runs to the columns and types that it promises."""

    def checked(query):
        @functools.wraps(query)
        def run(*arguments, **options):
            result = query(*arguments, **options)
            assert_expected_schema(query.__name__, result)
            return result

        return run

    with pytest.MonkeyPatch.context() as patch:
        for name, query in build_catalog().items():
            patch.setattr(sys.modules[query.__module__], name, checked(query))
        yield


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["small_dir", "odd_dir"])
def data_dir(request):
    """First the ordinary tables, then the odd ones."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_limits(monkeypatch):
    """Shrink every size limit, so that small data takes the paths meant for huge data."""
    monkeypatch.setattr(skew, "BLOCK_ROWS", 3)
    monkeypatch.setattr(skew, "HOT_ROWS", 4)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(deliveries, "WHOLE_FILE_BYTES", 60)
    monkeypatch.setattr(tables, "SMALLEST_TASK_BYTES", 1)


@pytest.fixture(params=["usual_limits", "tiny_limits"])
def any_limits(request):
    """Run a test on the paths for ordinary data, and again on those for huge data."""
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")
