"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and gives
the planner accurate size statistics for choosing a join strategy.
"""

import tempfile
from itertools import count
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from musterroll.sources.storage import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="musterroll-"))
    return context.getCheckpointDir()


class ScratchFolder:
    """A new scratch folder. As a context manager, it is deleted with its contents on exit.

    Set ``dictionaries=False`` to disable Parquet dictionary encoding, which speeds up writes of
    high-cardinality values such as hashes.
    """

    def __init__(
        self, spark: SparkSession, label: str, *, dictionaries: bool = True
    ) -> None:
        self._spark = spark
        self._options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
        self._folder = ManagedFolder(spark, get_checkpoint_folder(spark), label)
        self._numbers = count(1)
        self.path = self._folder.path

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads them back."""
        path = f"{self.path}/{next(self._numbers)}"
        rows.write.options(**self._options).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def save_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `save`, but also return the aggregate ``metrics`` observed during the write."""
        rows, observation = observe_metrics(rows, **metrics)
        return self.save(rows), observation.get

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the dataset ``name`` and return the full dataset."""
        rows.write.mode("append").parquet(f"{self.path}/{name}")
        return self._spark.read.schema(rows.schema).parquet(f"{self.path}/{name}")


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects aggregate ``metrics`` in the next action on ``rows``."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_cols), observation


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Save rows that a returned DataFrame depends on; like a checkpoint, they are not cleaned up."""
    return ScratchFolder(rows.sparkSession, label).save(rows)
