import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_data import generate_edge_case_tables
from tests.support import run_queries_concurrently, write_inputs
from ticketmart.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC, whose workers cannot import from the working directory.

    Results must not depend on the time zone or on workers importing the library. The JVM's slower C2 JIT
    compiler is disabled because its overhead outweighs the benefit on small tables.
    """
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.session.timeZone", "Pacific/Marquesas")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    tables = generate_edge_case_tables()
    if request.param == "empty":
        tables |= {"parking_tickets_raw": [], "ticket_batches": [], "source_files": []}
    return write_inputs(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Run the queries listed in the test module's ``QUERIES`` and return a lookup of their results."""
    return run_queries_concurrently(spark, data_dir, request.module.QUERIES)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
