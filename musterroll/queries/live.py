"""Expose the configured inputs and stored tables through the Archive interface without copying."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, row_number, struct

from musterroll.config import Source
from musterroll.jobs import caregiver, identity
from musterroll.jobs.workspace import Workspace
from musterroll.operators.joins import join_on
from musterroll.sources.archive import TABLES, Archive
from musterroll.sources.landing import AssociationFolder, CaregiverFolder
from musterroll.sources.stored_table import StoredTable


class LiveArchive(Archive):
    """Read-only access to a workspace, so that every report can run on current data."""

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace.spark, workspace.config.warehouse, workspace.rules)
        self._workspace = workspace

    def __getitem__(self, name: str) -> DataFrame:
        workspace = self._workspace
        readers = {
            "site_associations": lambda: self.association_folder().read(),
            "institutions": workspace.institutions,
            "landing_files": self._landing_files,
            "run_history": self._run_history,
            "caregiver_roster": workspace.caregiver_roster,
            "caregiver_feed": lambda: self.caregiver_folder().read(),
            "disability_roster": workspace.disability_roster,
            "rating_lines": self._rating_lines,
            "disability_monthly": workspace.monthly_fields,
        }
        if name in readers:
            return readers[name]()
        return workspace.table(name).read(or_empty=TABLES[name])

    def association_folder(self) -> AssociationFolder:
        return self._workspace.associations()

    def caregiver_folder(self) -> CaregiverFolder:
        return self._workspace.caregiver_feed()

    def copy_table(self, name: str, target: StoredTable) -> None:
        table = self._workspace.table(name)
        if name == "run_history":
            target.overwrite(self._run_history())
        elif table.exists():
            target.adopt_table(table)

    def export(self, name: str, folder: str) -> Source:
        return self._workspace.config.source(name)

    def _landing_files(self) -> DataFrame:
        return (
            self.association_folder().listing().union(self.caregiver_folder().listing())
        )

    def _run_history(self) -> DataFrame:
        identity_runs_df, caregiver_runs_df = (
            job.history_in(self._workspace.table(job.HISTORY)).read()
            for job in (identity, caregiver)
        )
        return identity_runs_df.union(caregiver_runs_df)

    def _rating_lines(self) -> DataFrame:
        """Number the lines from 1 across all files in order, regardless of Spark's file splits."""
        split = struct("_metadata.file_path", "_metadata.file_block_start").alias(
            "split"
        )
        lines_df = self._workspace.rating_lines().select("line", split)
        row_offset = F.sum("count").over(Window.orderBy("split")) - col("count")
        offsets_df = (
            lines_df.groupBy("split")
            .count()
            .select("split", row_offset.alias("earlier"))
        )
        split_row_number = row_number().over(
            Window.partitionBy("split").orderBy("position")
        )
        line_no = (col("earlier") + split_row_number).alias("line_no")
        indexed_df = lines_df.withColumn("position", monotonically_increasing_id())
        return join_on(indexed_df, offsets_df, ["split"]).select(line_no, "line")
