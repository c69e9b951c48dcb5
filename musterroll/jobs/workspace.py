"""Access to the configured inputs and warehouse tables used by the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from musterroll import schemas
from musterroll.config import Config
from musterroll.sources import files, storage
from musterroll.sources.landing import AssociationFolder, CaregiverFolder
from musterroll.sources.scratch import ScratchFolder
from musterroll.sources.stored_table import StoredTable

IDENTITY = "identity_correlations"
CAREGIVER = "caregiver_staging"
DISABILITY = "disability_staging"


class Workspace:
    """Opens the configured inputs and tables. Input columns are validated on read.

    ``made`` tracks the data folders written through this workspace instance.
    """

    def __init__(self, spark: SparkSession, config: Config) -> None:
        self.spark = spark
        self.config = config
        self.rules = config.rules
        self.made: list[storage.ManagedFolder] = []

    def table(self, name: str) -> StoredTable:
        """Return a handle to a warehouse table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.config.warehouse}/{name}", self.made)

    def table_names(self) -> list[str]:
        """List the tables that exist in the warehouse."""
        names = storage.list_names(self.spark, self.config.warehouse)
        return [name for name in names if self.table(name).exists()]

    def associations(self) -> AssociationFolder:
        """Return the landing folder for the association log."""
        return AssociationFolder(self.spark, self.config.source("site_associations"))

    def institutions(self) -> DataFrame:
        """Read the lookup table that maps sites to institution codes."""
        source = self.config.source("institutions")
        return files.read_parquet(self.spark, source, schemas.INSTITUTION)

    def caregiver_feed(self, scratch: ScratchFolder | None = None) -> CaregiverFolder:
        """Return the landing folder for the caregiver feed."""
        return CaregiverFolder(
            self.spark, self.config.source("caregiver_feed"), scratch
        )

    def caregiver_roster(self) -> DataFrame:
        """Read the care cases for the initial load."""
        source = self.config.source("caregiver_roster")
        return files.read_csv_by_name(self.spark, source, schemas.CAREGIVER_ROSTER)

    def disability_roster(self) -> DataFrame:
        """Read the participants for the initial load."""
        source = self.config.source("disability_roster")
        return files.read_csv_by_name(self.spark, source, schemas.DISABILITY_ROSTER)

    def rating_lines(self) -> DataFrame:
        """Read the rating file into a ``line`` column, one row per line."""
        lines_df = files.read_lines(self.spark, self.config.source("rating_lines"))
        return lines_df.select(col("value").alias("line"))

    def monthly_fields(self) -> DataFrame:
        """Read the raw, untyped fields of the monthly files and add their ``file_date``.

        The date comes from ``file_date=yyyy-mm-dd`` partitions or the source's ``month_pattern``.
        Otherwise, the input is treated as the file for the configured month.
        """
        source = self.config.source("disability_monthly")
        raw_df = files.read_csv_by_position(self.spark, source, schemas.MONTHLY_FILE)
        file_date = files.file_month(source, self.rules.monthly_file_date)
        return raw_df.withColumn("file_date", file_date)
