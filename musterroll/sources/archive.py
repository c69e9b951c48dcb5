"""Archives: folders with one Parquet dataset, ``<name>.parquet``, per input and stored table.

Reports query an archive directly. To run the jobs against one, inputs that originally arrive as
text are exported back to files, row for row.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    last_day,
    lit,
    md5,
    pmod,
    row_number,
    spark_partition_id,
    to_date,
    when,
)

from musterroll import schemas
from musterroll.config import Rules, Source
from musterroll.schemas import (
    DATE,
    LONG,
    TEXT,
    to_string_schema,
    extend_schema,
    build_schema,
)
from musterroll.session import run_concurrently
from musterroll.sources import files, storage
from musterroll.sources.landing import AssociationFolder, CaregiverFolder
from musterroll.sources.scratch import ScratchFolder
from musterroll.sources.stored_table import StoredTable

TABLES = {
    "site_associations": extend_schema(schemas.ASSOCIATION, file_path=TEXT),
    "institutions": schemas.INSTITUTION,
    "landing_files": schemas.LISTING,
    "run_history": schemas.RUN_HISTORY,
    "caregiver_roster": schemas.CAREGIVER_ROSTER,
    "caregiver_feed": extend_schema(schemas.CAREGIVER_FEED, file_path=TEXT),
    "disability_roster": schemas.DISABILITY_ROSTER,
    "rating_lines": build_schema(line_no=LONG, line=TEXT),
    "disability_monthly": extend_schema(
        to_string_schema(schemas.MONTHLY_FILE), file_date=DATE
    ),
    "identity_correlations": schemas.IDENTITY_TABLE,
    "caregiver_staging": schemas.CAREGIVER_TABLE,
    "disability_staging": schemas.DISABILITY_TABLE,
}

# Arrival timestamp column of each daily input; monthly files already have a file date.
_DATE_COLUMN_BY_TABLE = {
    "site_associations": "ingested_at",
    "caregiver_feed": "created_date",
}

# Above 32 subfolders, Spark runs one listing task per subfolder, so deliveries are hash-bucketed.
_NUM_FOLDER_BUCKETS = 16

# Rating lines can contain embedded newlines, so the line separator uses a Unicode noncharacter.
_RATING_LINE_END = "\uffff\n"


class ArchivedCaregiverFolder(CaregiverFolder):
    """Reader for the archived caregiver feed, which is already parsed and stored as Parquet."""

    def _read(self, scan_filter: files.ScanFilter) -> DataFrame:
        return files.read_parquet(
            self.spark, self.source, schemas.CAREGIVER_FEED, scan_filter
        )


class Archive:
    """Read-only access to the archive in ``folder``, with the business rules that apply to it."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rules = rules

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet dataset."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def association_folder(self) -> AssociationFolder:
        """Return the archived association log as a landing folder."""
        return AssociationFolder(
            self.spark, self._listed(self.path("site_associations"))
        )

    def caregiver_folder(self) -> CaregiverFolder:
        """Return the archived caregiver feed as a landing folder."""
        return ArchivedCaregiverFolder(
            self.spark, self._listed(self.path("caregiver_feed"))
        )

    def copy_table(self, name: str, target: StoredTable) -> None:
        """Initialize ``target`` from an archived table. All jobs share one archived run history."""
        archived_name = "run_history" if name.endswith("run_history") else name
        target.adopt([self.path(archived_name)], TABLES[archived_name])

    def export(self, name: str, folder: str) -> Source:
        """Return an input in its source format, exporting it to the new ``folder`` if needed."""
        match name:
            case "site_associations" if storage.exists(
                self.spark, self.path("landing_files")
            ):
                return self._listed(self.path(name))
            case "site_associations" | "institutions":
                return Source(self.path(name))
            case "rating_lines":
                self[name].select("line").write.text(folder, lineSep=_RATING_LINE_END)
                return Source(folder, line_end=_RATING_LINE_END)
            case "caregiver_roster" | "disability_roster":
                files.write_csv(self[name], folder, header=True)
                return files.build_csv_output_source(folder)
            case "disability_monthly":
                files.write_csv(
                    self[name], folder, header=False, apart_by=["file_date"]
                )
                return files.build_csv_output_source(folder)
            case "caregiver_feed":
                return self._export_feed(folder)
        raise ValueError(f"'{name}' is not a delivered input")

    def export_by_month(self, name: str, folder: str) -> list[str]:
        """Export a streaming input in its source format and list the monthly partition folders.

        An empty input is written as a single empty file.
        """
        df = self[name].drop("file_path")
        if name in _DATE_COLUMN_BY_TABLE:
            df = df.withColumn(
                "file_date", last_day(to_date(_DATE_COLUMN_BY_TABLE[name]))
            )

        def write(df: DataFrame, path: str, *partition_cols: str) -> None:
            if name == "site_associations":
                df.write.partitionBy(*partition_cols).parquet(path)
            else:
                files.write_csv(
                    df, path, header=name == "caregiver_feed", apart_by=partition_cols
                )

        write(df, folder, "file_date")
        partitions = [
            entry for entry in storage.list_names(self.spark, folder) if "=" in entry
        ]
        if not partitions:
            partitions = [f"file_date={self.rules.run_date}"]
            write(df.drop("file_date"), f"{folder}/{partitions[0]}")
        return partitions

    def export_in_layouts(self, folder: str, scratch: ScratchFolder) -> DataFrame:
        """Export association deliveries, cycling through file, folder and nested folder layouts.

        Returns each delivery's ``entry`` in the new ``folder`` and its original ``file_path``.
        """
        spark = self.spark
        log_df = self["site_associations"]
        staging_path = f"{scratch.path}/outbox"
        file_index = row_number().over(Window.orderBy("file_path")) - 1
        numbered_df = scratch.save(
            log_df.select("file_path").distinct().withColumn("number", file_index)
        )
        # Single-file deliveries are not salted, because each must be written by one task.
        salt = when(col("number") % 3 > 0, spark_partition_id())
        df = log_df.join(numbered_df, "file_path").drop("file_path")
        df.repartition(
            _get_shuffle_partitions(spark), "number", salt
        ).write.partitionBy("number").parquet(staging_path)

        storage.make_folder(spark, folder)
        for partition in (
            name for name in storage.list_names(spark, staging_path) if "=" in name
        ):
            number = int(partition.removeprefix("number="))
            partition_path = f"{staging_path}/{partition}"
            entry_path = f"{folder}/{number}.parquet"
            if number % 3 == 0:
                [part_file] = storage.list_names(spark, partition_path)
                storage.publish(spark, f"{partition_path}/{part_file}", entry_path)
            else:
                storage.publish(
                    spark,
                    partition_path,
                    entry_path if number % 3 == 1 else f"{entry_path}/data",
                )
                storage.write_text_atomic(spark, f"{entry_path}/_SUCCESS", "")
        return numbered_df.select(
            concat("number", lit(".parquet")).alias("entry"), "file_path"
        )

    def _listed(self, path: str) -> Source:
        return Source(path, listing=self.path("landing_files"))

    def _export_feed(self, folder: str) -> Source:
        """Write each delivery to its own partition folder, plus an inventory if one is archived.

        Small deliveries share a task, while large ones are split across tasks.
        """
        source = files.build_csv_output_source(
            f"{folder}/files", listing=f"{folder}/inventory"
        )
        partition_cols = _build_safe_partition_columns(col("file_path"))
        feed_df = self["caregiver_feed"].withColumns(partition_cols).drop("file_path")
        feed_df = feed_df.repartition(
            _get_shuffle_partitions(self.spark), *partition_cols, spark_partition_id()
        )
        segments = (
            concat(lit(f"{name}="), value) for name, value in partition_cols.items()
        )
        entry_path = concat_ws("/", lit(CaregiverFolder.name), *segments)
        write = partial(
            files.write_csv, header=True, apart_by=list(partition_cols), suffix="txt"
        )
        write_actions = [partial(write, feed_df, source.path)]
        if storage.exists(self.spark, self.path("landing_files")):
            inventory_df = (
                self.caregiver_folder().listing().withColumn("file_path", entry_path)
            )
            write_actions.append(partial(inventory_df.write.parquet, source.listing))
        else:
            source = replace(source, listing=None)
        run_concurrently(self.spark, write_actions)
        return source


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _build_safe_partition_columns(path: Column) -> dict[str, Column]:
    """Build partition columns that avoid hidden folder names and preserve the data file marker."""
    marker = CaregiverFolder.marker
    return {
        "shelf": pmod(F.hash(path), lit(_NUM_FOLDER_BUCKETS)),
        "delivery": concat_ws(".", md5(path), when(path.contains(marker), marker)),
    }
