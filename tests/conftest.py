"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from armwise import Store
from armwise.queries.catalogue import REPORTS
from armwise.scratch import materialize
from armwise.session import session_builder
from armwise.sources.tables import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import make_arrow_table

# Tests run many plans over few rows, where the JVM's optimising compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a large UTC offset to expose time zone dependencies."""
    return (
        session_builder("armwise-tests")
        .master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(
    spark: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a directory of the smallest test tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    for table in SCHEMAS:
        edge_cases = make_arrow_table(EDGE_CASE_ROWS[table], table)
        base_table = pq.read_table(
            data_root / "sf0.001" / f"{table}.parquet", columns=edge_cases.column_names
        )
        pq.write_table(
            pa.concat_tables([base_table.cast(edge_cases.schema), edge_cases]),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def reports(spark: SparkSession, data_dir: str) -> Iterator:
    """Yield a function that returns reports by name, computing each only once.

    Reports run concurrently because query planning dominates the runtime on such small inputs.
    """

    @cache
    def submit_report(name: str) -> Future:
        return pool.submit(lambda: materialize(REPORTS[name](spark, data_dir)))

    pool = ThreadPoolExecutor(6)
    yield lambda *names: [future.result() for future in list(map(submit_report, names))]
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Create an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
