"""Compact appended table parts and find folders that no table references any more.

The library deletes only folders that it wrote in the same run. Unused folders from earlier runs
are reported so that the storage owner can delete them while no job is running.
"""

import logging

from pyspark.sql import DataFrame

from musterroll.jobs.workspace import Workspace
from musterroll.schemas import TEXT, build_schema
from musterroll.sources.literals import create_dataframe
from musterroll.sources.stored_table import StoredTable
from musterroll.streaming import keyed

_log = logging.getLogger(__name__)


def run(workspace: Workspace, versions_kept: int = 2) -> DataFrame:
    """Compact every table and delete this run's folders unused by the latest ``versions_kept``.

    Each table is compacted in one atomic commit, so a failure leaves it intact, and the job is
    idempotent. Returns every remaining ``unused_folder``, whether superseded or never committed.
    """
    owned_folders = {folder.path: folder for folder in workspace.made}
    remaining = []
    for name in workspace.table_names():
        table = workspace.table(name)
        compact_table(table)
        for path in table.unused_folders(versions_kept):
            if path in owned_folders:
                owned_folders[path].discard()
            else:
                remaining.append((name, path))
    return create_dataframe(
        workspace.spark, build_schema(table_name=TEXT, unused_folder=TEXT), *remaining
    )


def compact_table(table: StoredTable) -> None:
    """Compact each part that spans multiple folders into one folder of well-sized files."""
    if len(table.folders(keyed.CHANGES)) > 1:
        keyed.compact(table)
    if fragmented := [part for part in table.parts() if len(table.folders(part)) > 1]:
        _log.info("packing %s of %s", fragmented, table.path)
        table.commit(
            replace={part: table.read(part).hint("rebalance") for part in fragmented}
        )
