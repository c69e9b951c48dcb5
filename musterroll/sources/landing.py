"""Incremental readers for landing folders, based on file modification times."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    lit,
    substring_index,
    unix_millis,
    when,
)

from musterroll import schemas
from musterroll.config import Source
from musterroll.sources import files
from musterroll.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class Backlog:
    """The data files that landed after one watermark, up to and including the next.

    ``until_ms`` is the latest modification time of any file in the folder, or None if it is empty.
    Reads stop at that watermark, so a file that lands mid-run is left for the next run.
    """

    after_ms: int | None
    until_ms: int | None
    file_count: int


class LandingFolder(ABC):
    """A folder that receives files from a source system. Timestamps are epoch milliseconds.

    A file is identified by its ``file_path``: either the folder's ``name`` plus its relative path,
    or the inventory entry that contains it. It is a data file if that path contains the folder's
    ``marker``.
    """

    name: str
    marker = ""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self.source = source

    def listing(self) -> DataFrame:
        """List each file's ``file_path``, ``folder`` and ``modification_time`` without opening it."""
        if self.source.listing:
            inventory_df = self.spark.read.schema(schemas.LISTING).parquet(
                self.source.listing
            )
            return inventory_df.filter(col("folder") == self.name)
        return self.found_files()

    def found_files(self) -> DataFrame:
        """Build the `listing` from the file system, ignoring any inventory."""
        files_df = (
            files.create_recursive_reader(self.spark)
            .format("binaryFile")
            .load(self.source.path)
        )
        return files_df.select(
            self.own_path().alias("file_path"),
            lit(self.name).alias("folder"),
            _file_modification_time().alias("modification_time"),
        )

    def data_files(
        self, after_ms: int | None = None, until_ms: int | None = None
    ) -> DataFrame:
        """List the data files that landed in the given time range."""
        return self.listing().filter(
            self._wanted(col("modification_time"), after_ms, until_ms)
        )

    def backlog(self, after_ms: int | None) -> Backlog:
        """Return the backlog after a watermark. With no watermark, it covers all data files."""
        modified_ms = col("modification_time")
        # Filter out older files so that Spark does not schedule a task for each one.
        recent_df = (
            self.listing()
            if after_ms is None
            else self.listing().filter(modified_ms >= after_ms)
        )
        stats_df = recent_df.agg(
            F.max(modified_ms), count_if(self._wanted(modified_ms, after_ms, None))
        )
        until_ms, file_count = stats_df.first()
        if until_ms is None and after_ms is not None:
            until_ms = self.backlog(None).until_ms
        return Backlog(after_ms, until_ms, file_count)

    def read(self, backlog: Backlog | None = None) -> DataFrame:
        """Read a backlog, or all data files if none is given, with each row's ``file_path``."""
        time_range = (backlog.after_ms, backlog.until_ms) if backlog else (None, None)

        @cache
        def collect_entries() -> list[str]:
            """Collect one path per delivery; the result is smaller than Spark's own file index."""
            return [row.file_path for row in self.data_files(*time_range).collect()]

        @cache
        def resolve_entry() -> Column:
            return _find_enclosing_entry(self.own_path(), collect_entries())

        def filter_scan(scan_df: DataFrame) -> DataFrame:
            if not self.source.listing:
                scan_df = scan_df.withColumn("file_path", self.own_path())
                return scan_df.filter(
                    self._wanted(_file_modification_time(), *time_range)
                )
            if "file_path" in scan_df.columns:
                return scan_df.filter(
                    col("file_path").isin(collect_entries())
                    if backlog
                    else self.is_data()
                )
            if backlog:
                return scan_df.withColumn("file_path", resolve_entry()).filter(
                    isnotnull("file_path")
                )
            path = coalesce(resolve_entry(), self.own_path())
            return scan_df.withColumn("file_path", path).filter(self.is_data())

        return self._read(filter_scan)

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the files whose `own_path` is in ``paths``, adding that path as ``file_path``."""
        is_selected = col("file_path").isin(list(paths))
        return self._read(
            lambda scan_df: scan_df.withColumn("file_path", self.own_path()).filter(
                is_selected
            )
        )

    def read_all(self, backlog: Backlog) -> DataFrame:
        """Read the initial backlog, including any files missing from the inventory."""
        return self.read(None if self.source.listing else backlog)

    def own_path(self) -> Column:
        """Return each file's relative path in a raw scan, prefixed with the folder's name."""
        return concat(
            lit(f"{self.name}/"), files.relative_path(self.spark, self.source)
        )

    def is_data(self) -> Column:
        """Return a predicate that is true when ``file_path`` refers to a data file."""
        return col("file_path").contains(self.marker) if self.marker else lit(True)

    def _wanted(
        self, modified_ms: Column, after_ms: int | None, until_ms: int | None
    ) -> Column:
        predicate = self.is_data()
        if after_ms is not None:
            predicate &= modified_ms > after_ms
        if until_ms is not None:
            predicate &= modified_ms <= until_ms
        return predicate

    @abstractmethod
    def _read(self, scan_filter: files.ScanFilter) -> DataFrame:
        """Read the files selected by ``scan_filter``, after validating their columns."""


class AssociationFolder(LandingFolder):
    """Daily Parquet files of the association log."""

    name = "associations"

    def read(self, backlog: Backlog | None = None) -> DataFrame:
        if backlog and backlog.file_count and not self.source.listing:
            self._check_newest_file(backlog.until_ms)
        return super().read(backlog)

    def _check_newest_file(self, modified_ms: int) -> None:
        """Check the latest file for schema drift, since Spark infers columns from the first."""
        modified_after = datetime.fromtimestamp(
            modified_ms // 1000 - 1, UTC
        ).isoformat()
        reader = files.create_recursive_reader(self.spark).options(
            modifiedAfter=modified_after, timeZone="UTC"
        )
        files.validate_columns(
            reader.format("parquet"), self.source, schemas.ASSOCIATION
        )

    def _read(self, scan_filter: files.ScanFilter) -> DataFrame:
        return files.read_parquet(
            self.spark, self.source, schemas.ASSOCIATION, scan_filter
        )


class CaregiverFolder(LandingFolder):
    """Daily CSV files of caregiver cases, mixed with manifests and other non-data files.

    Reading them requires a small lookup table of column positions, saved in ``scratch`` if given.
    """

    name = "caregivers"
    marker = "csv"

    def __init__(
        self, spark: SparkSession, source: Source, scratch: ScratchFolder | None = None
    ) -> None:
        super().__init__(spark, source)
        self._scratch = scratch

    def read_inferred(self, scratch: ScratchFolder) -> DataFrame:
        """Read all data files with the source's column names and inferred types.

        Spark infers types by position, so the columns are first aligned in ``scratch``.
        """

        def filter_data_files(scan_df: DataFrame) -> DataFrame:
            return scan_df.filter(self.own_path().contains(self.marker))

        string_schema = schemas.to_string_schema(schemas.CAREGIVER_FEED)
        raw_df = files.read_csv_by_name(
            self.spark, self.source, string_schema, filter_data_files, scratch
        )
        aligned_source = files.build_csv_output_source(f"{scratch.path}/aligned")
        source_cols = files.to_source_schema(string_schema, self.source).names
        files.write_csv(raw_df.toDF(*source_cols), aligned_source.path, header=True)
        return files.read_csv_inferred(self.spark, aligned_source)

    def _read(self, scan_filter: files.ScanFilter) -> DataFrame:
        schema = schemas.CAREGIVER_FEED
        return files.read_csv_by_name(
            self.spark, self.source, schema, scan_filter, self._scratch
        )


def _file_modification_time() -> Column:
    return unix_millis("_metadata.file_modification_time")


def _find_enclosing_entry(path: Column, entries: Sequence[str]) -> Column:
    """Return the entry matching ``path`` or its nearest ancestor, or null if there is none."""
    matches = []
    for depth in sorted({entry.count("/") for entry in entries}, reverse=True):
        prefix = substring_index(path, "/", depth + 1)
        matches.append(
            when(prefix.isin([e for e in entries if e.count("/") == depth]), prefix)
        )
    return coalesce(*matches, lit(None).cast(schemas.TEXT))
