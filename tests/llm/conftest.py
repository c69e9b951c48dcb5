"""Fixtures for building small corpora and running tests with both broadcast and shuffle joins."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import DOCS_SCHEMA, with_clashing_columns
from tests.support import settings


@pytest.fixture
def docs_of(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds a multi-partition DataFrame from (doc_id, text) rows.

    The DataFrame has extra columns whose names collide with those the operators use.
    """
    return lambda *rows: with_clashing_columns(frame(DOCS_SCHEMA, *rows).repartition(3))


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield
