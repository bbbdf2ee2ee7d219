import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mirqam.operators.cleaning import MAX_INLINE_STOP_WORDS
from mirqam.sources.catalog import SCHEMAS, table_path
from mirqam.sources.tables import create_small_dataframe
from tests.awkward_data import build_edge_case_tables
from tests.support import write_parquet

# The tests run many tiny jobs, for which the JVM's optimizing compiler costs more than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a non-UTC zone to catch dates mistakenly computed in the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Riyadh")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables with 1,000 records."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of small edge-case tables."""
    return _write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session")
def long_stop_list_dir(spark, tmp_path_factory):
    """Return a directory of edge-case tables with too many stop words to collect to the driver."""
    tables = build_edge_case_tables()
    tables["stop_words"] += [(f"filler{i}",) for i in range(MAX_INLINE_STOP_WORDS)]
    return _write_tables(tmp_path_factory.mktemp("long-stop-list"), tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory of empty tables."""
    return _write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


def _write_tables(folder, tables):
    for name, rows in tables.items():
        write_parquet(table_path(str(folder), name), rows, SCHEMAS[name])
    return str(folder)
