"""Shared fixtures: a local Spark session and test data archives."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterroll.session import build_session
from musterroll.sources.literals import create_dataframe
from tests.deliveries import InputFolders
from tests.tangled import generate_random_tables, write_archive

# The tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session that uses a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "musterroll-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema (StructType or DDL) and rows."""

    def create_df(schema: StructType | str, *rows: tuple) -> DataFrame:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return create_dataframe(spark, parsed_schema, *rows)

    return create_df


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder that holds the sample archives, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    """Return the path of a realistic sample archive."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small archive with many nulls, ties, duplicates and conflicts."""
    return write_archive(
        tmp_path_factory.mktemp("tangled"), generate_random_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an archive of empty tables."""
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def deliver(spark: SparkSession, tmp_path: Path) -> InputFolders:
    """Set up empty landing folders and an empty warehouse."""
    return InputFolders(spark, tmp_path)
