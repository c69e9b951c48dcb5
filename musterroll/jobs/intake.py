"""Jobs that cast and validate the monthly disability files before a merge.

Each job takes the raw, untyped fields of the files and defaults to the configured input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from musterroll.jobs.workspace import Workspace
from musterroll.plans import disability, disability_files
from musterroll.plans.disability_files import VERDICT_ACCEPTED
from musterroll.sources.scratch import ScratchFolder
from musterroll.sources.stored_table import QUARANTINE, ROWS

TYPED = "monthly_typed"
VALIDATED = "monthly_validated"
LATEST_RATINGS = "monthly_latest_ratings"


def type_monthly_files(
    workspace: Workspace, fields: DataFrame | None = None
) -> DataFrame:
    """Cast all rows to the declared types, then write and return the table."""
    typed_df = disability_files.cast_monthly_rows(
        _resolve_monthly_fields(fields, workspace)
    )
    return workspace.table(TYPED).overwrite(typed_df)


def validate_monthly_files(
    workspace: Workspace, fields: DataFrame | None = None
) -> DataFrame:
    """Write valid rows, quarantine invalid rows with their verdict, and return counts per file."""
    df = disability_files.with_verdict(_resolve_monthly_fields(fields, workspace))
    is_valid = col("verdict") == VERDICT_ACCEPTED
    table = workspace.table(VALIDATED)
    table.commit(
        replace={
            ROWS: df.filter(is_valid).drop("verdict"),
            QUARANTINE: df.filter(~is_valid),
        }
    )
    valid_df = table.read().withColumn("verdict", lit(VERDICT_ACCEPTED))
    return disability_files.count_verdicts(valid_df.unionByName(table.read(QUARANTINE)))


def select_latest_ratings(
    workspace: Workspace, fields: DataFrame | None = None
) -> DataFrame:
    """Write each participant's latest rating per file and quarantine ties. Returns the table."""
    table = workspace.table(LATEST_RATINGS)
    with ScratchFolder(workspace.spark, "ratings") as scratch:
        df = scratch.save(
            disability.parse_monthly_ratings(_resolve_monthly_fields(fields, workspace))
        )
        accepted_df = disability.get_accepted_ratings(df)
        tied_df = disability.get_tied_ratings(df)
        table.commit(replace={ROWS: accepted_df, QUARANTINE: tied_df})
    return table.read()


def _resolve_monthly_fields(
    fields: DataFrame | None, workspace: Workspace
) -> DataFrame:
    return workspace.monthly_fields() if fields is None else fields
