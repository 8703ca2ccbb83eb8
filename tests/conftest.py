import os

import pytest
from pyspark.sql import SparkSession

from coopwatch.runtime import BROADCAST_ROWS, ROWS_PER_TASK
from coopwatch.sources.tables import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The tests run thousands of tiny jobs, where compilation overhead outweighs the speedup.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a time zone with DST to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
    )
    # Start Spark from a temp directory so that, as on a cluster, workers cannot import the package.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("session"))
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark session config for a single test."""
    overridden_keys = []

    def apply_overrides(settings: dict) -> None:
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(configure):
    """Lower the size thresholds so that a few hundred rows exercise the large-table code paths."""
    configure(
        {
            ROWS_PER_TASK: 60,
            BROADCAST_ROWS: 2,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
        }
    )


@pytest.fixture
def database_url(spark, request) -> str:
    """Return the JDBC URL of an empty in-memory Derby database in the driver JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:db{abs(hash(request.node.nodeid))};create=true"
