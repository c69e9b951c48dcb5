"""Open a query's input tables and run jobs on them in a new scratch warehouse."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from numpy import array_split
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from musterroll.config import Config, Rules, Source, load_config
from musterroll.jobs.workspace import Workspace
from musterroll.queries.live import LiveArchive
from musterroll.session import run_concurrently
from musterroll.sources import files, storage
from musterroll.sources.archive import Archive
from musterroll.sources.scratch import ScratchFolder

# An archive is evaluated as of the day after the quarter that it covers.
ARCHIVE_RULES = Rules(run_date=date(2024, 4, 1), extract_since=date(2023, 11, 30))

# Archived files are replayed in this many batches, with a stream restart for each batch.
NUM_REPLAY_BATCHES = 3


def open_archive(spark: SparkSession, location: str) -> Archive:
    """Open an archive folder, or the live inputs and tables configured in a ``.toml`` file."""
    if str(location).endswith(".toml"):
        return LiveArchive(Workspace(spark, load_config(location)))
    return Archive(spark, str(location), ARCHIVE_RULES)


def create_workspace(
    spark: SparkSession,
    location: str,
    inputs: Sequence[str] = (),
    stored: Sequence[str] = (),
) -> Workspace:
    """Create a workspace with the archive's ``inputs`` as landing files and its ``stored`` tables."""
    archive = open_archive(spark, location)
    base_dir = ScratchFolder(spark, "replay").path
    exports = (
        partial(archive.export, name, f"{base_dir}/landing/{name}") for name in inputs
    )
    sources = dict(zip(inputs, run_concurrently(spark, exports), strict=True))
    workspace = Workspace(
        spark, Config(f"{base_dir}/warehouse", sources, archive.rules)
    )
    for name in stored:
        archive.copy_table(name, workspace.table(name))
    return workspace


def with_inputs(workspace: Workspace, **sources: Source) -> Workspace:
    """Return a workspace with the same warehouse and additional input sources."""
    config = replace(workspace.config, inputs={**workspace.config.inputs, **sources})
    return Workspace(workspace.spark, config)


def replay_stream(
    spark: SparkSession,
    location: str,
    job: Callable[[Workspace], StreamingQuery],
    streams: Sequence[str],
    inputs: Sequence[str] = (),
    stored: Sequence[str] = (),
) -> Workspace:
    """Land the inputs named in ``streams`` in batches of months, running ``job`` after each batch.

    Each run resumes from the previous run's checkpoint. Returns the workspace containing the
    job's tables; the replayed files are deleted before returning.
    """
    archive = open_archive(spark, location)
    workspace = create_workspace(spark, location, inputs, stored)
    with ScratchFolder(spark, "deliveries") as scratch:
        staging = f"{scratch.path}/outbox"
        landing = f"{scratch.path}/landing"
        sources = {
            name: files.build_csv_output_source(f"{landing}/{name}") for name in streams
        }

        exports = (
            partial(archive.export_by_month, name, f"{staging}/{name}")
            for name in streams
        )
        months = dict(zip(streams, run_concurrently(spark, exports), strict=True))
        for batch_index in range(NUM_REPLAY_BATCHES):
            for name in streams:
                for month in array_split(months[name], NUM_REPLAY_BATCHES)[batch_index]:
                    storage.publish(
                        spark, f"{staging}/{name}/{month}", f"{landing}/{name}/{month}"
                    )
            job(with_inputs(workspace, **sources)).awaitTermination()
    return workspace
