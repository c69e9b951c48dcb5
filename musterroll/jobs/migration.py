"""Migrate existing tables and run histories from another system."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from musterroll import schemas
from musterroll.jobs import caregiver, identity
from musterroll.jobs.workspace import CAREGIVER, DISABILITY, IDENTITY, Workspace
from musterroll.operators.conform import align, conform, require_columns

ADOPTABLE_SCHEMAS = {
    IDENTITY: schemas.IDENTITY_TABLE,
    CAREGIVER: schemas.CAREGIVER_TABLE,
    DISABILITY: schemas.DISABILITY_TABLE,
    identity.HISTORY: schemas.RUN_HISTORY,
    caregiver.HISTORY: schemas.RUN_HISTORY,
}

_JOB_BY_HISTORY_TABLE = {
    identity.HISTORY: identity.JOB,
    caregiver.HISTORY: caregiver.JOB,
}


def adopt(
    workspace: Workspace, table_name: str, data_format: str = "parquet"
) -> DataFrame:
    """Import the input ``table_name`` into a table of the same name, which must not exist yet.

    A run history only requires run dates and watermarks; the job resumes from the last watermark.
    """
    table = workspace.table(table_name)
    source = workspace.config.source(table_name)
    if table.exists():
        raise FileExistsError(f"{table.path} already holds a table")
    column_mapping = {
        source_col: target_col for target_col, source_col in source.columns.items()
    }
    df = workspace.spark.read.load(source.path, data_format).withColumnsRenamed(
        column_mapping
    )
    if table_name in _JOB_BY_HISTORY_TABLE:
        require_columns(df.columns, ["run_date", "watermark_ms"], source.path)
        df = conform(
            df, schemas.RUN_HISTORY, job=lit(_JOB_BY_HISTORY_TABLE[table_name])
        )
    return table.overwrite(align(df, ADOPTABLE_SCHEMAS[table_name]))
