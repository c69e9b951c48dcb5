"""Extract jobs that export new caregiver and disability records to the partner."""

from functools import partial

from pyspark.sql import DataFrame

from musterroll.jobs.workspace import CAREGIVER, DISABILITY, Workspace
from musterroll.plans import eligibility
from musterroll.session import run_concurrently
from musterroll.sources.publication import publish_rows
from musterroll.sources.stored_table import ROWS

# Maps each extract to its source table.
EXTRACTS = {"caregiver_extract": CAREGIVER, "disability_extract": DISABILITY}

# Metadata key under which a change log stores the last source version it processed.
_SOURCE_VERSION_KEY = "source_version"


def run(workspace: Workspace) -> DataFrame:
    """Extract the rows created since the configured time and return the combined extracts.

    Each extract is published to its own output folder with the schema of its source table.
    """
    publish_tasks = (
        partial(publish_rows, df, workspace.config.output(extract_name))
        for extract_name, df in get_changed_rows(workspace).items()
    )
    return eligibility.combine_extracts(
        *run_concurrently(workspace.spark, publish_tasks)
    )


def get_changed_rows(workspace: Workspace) -> dict[str, DataFrame]:
    """Return the changed rows for each entry in `EXTRACTS`, keyed by extract name."""
    since = eligibility.parse_since(workspace.rules.extract_since)
    return {
        extract_name: eligibility.filter_changed_since(
            workspace.table(source_name).read(), since
        )
        for extract_name, source_name in EXTRACTS.items()
    }


def log_changes(
    workspace: Workspace, source_name: str, first_after: int = 0
) -> DataFrame:
    """Append the rows added and removed since the last call to ``<source_name>_changes``.

    Changes are captured by diffing table versions, because filtering on creation time misses
    deletes and rows overwritten by older, late-arriving records. The first call starts after
    version ``first_after`` (by default it logs the whole table). Returns the full change log.
    """
    source = workspace.table(source_name)
    change_log = workspace.table(f"{source_name}_changes")
    checkpoint = change_log.notes().get(_SOURCE_VERSION_KEY, first_after)
    version = source.version()
    if version > checkpoint or not change_log.exists():
        current_df = source.read(version=version)
        previous_df = source.read(version=checkpoint, or_empty=current_df.schema)
        changes_df = eligibility.diff_versions(previous_df, current_df, version)
        change_log.commit(
            append={ROWS: changes_df}, notes={_SOURCE_VERSION_KEY: version}
        )
    return change_log.read()
