"""Crash recovery test: fail an incremental job at its two critical commits and restart it.

Run it on copies of the tables, for example to validate a new storage backend.
"""

from collections.abc import Callable
from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame

from musterroll.jobs.workspace import Workspace
from musterroll.sources.stored_table import StoredTable


class InjectedFailureError(RuntimeError):
    """Raised to simulate a job failure."""


class _FaultInjectingTable(StoredTable):
    """A table whose commits write their data but fail before publishing the new version."""

    def _publish(self, version: dict[str, Any]) -> None:
        raise InjectedFailureError(
            f"stopped before version {version['number']} of {self.path}"
        )


class FaultInjectingWorkspace(Workspace):
    """A workspace that fails the job on its first commit to the given table."""

    def __init__(self, workspace: Workspace, table_name: str) -> None:
        super().__init__(workspace.spark, workspace.config)
        self._table_name = table_name

    def table(self, name: str) -> StoredTable:
        table = super().table(name)
        return (
            _FaultInjectingTable(self.spark, table.path)
            if name == self._table_name
            else table
        )


def simulate_restarts(
    workspace: Workspace,
    job: Callable[[Workspace], DataFrame],
    table: str,
    history: str,
) -> DataFrame:
    """Fail ``job`` while it writes ``table``, then again before it records the run in ``history``.

    The job then runs to completion twice. Attempts share only persisted state. The returned
    table should match the result of a single uninterrupted run.
    """
    for failing_table in (table, history):
        with suppress(InjectedFailureError):
            job(FaultInjectingWorkspace(workspace, failing_table))
    job(workspace)
    return job(workspace)
