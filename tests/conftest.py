"""Shared pytest fixtures for the Spark session and input tables."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from helixrisk.session import build_session
from helixrisk.sources.tables import Inputs
from tests.odd_rows import generate_edge_case_tables
from tests.support import write_input_tables, sample_dir, read_table_rows


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "helixrisk tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset so that tests catch dates derived in the session time zone instead of UTC.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample tables, each with a second file of edge-case rows, and return their directory."""
    tables_dir = tmp_path_factory.mktemp("tables")
    edge_case_tables = generate_edge_case_tables()
    write_input_tables(
        tables_dir,
        **{
            table: read_table_rows(sample_dir("sf0.001"), table)
            for table in edge_case_tables
        }
    )
    return write_input_tables(tables_dir, **edge_case_tables)


@pytest.fixture
def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable partition coalescing so that small shuffles span multiple partitions, as they would on a cluster."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
