"""Consolidate association log deliveries, both files and folders, into one archive table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    split,
    substring_index,
    when,
)

from musterroll.jobs.workspace import Workspace
from musterroll.operators.joins import join_on, lookup, missing_from
from musterroll.schemas import ASSOCIATION, TEXT, build_schema
from musterroll.sources.stored_table import ROWS

ARCHIVE = "association_archive"

# Table part holding the manifest of ingested ``part`` files, with their delivery and layout.
PARTS = "parts"

_PART_SCHEMA = build_schema(part=TEXT, file_path=TEXT, layout=TEXT)


def run(workspace: Workspace, names: DataFrame | None = None) -> DataFrame:
    """Append new files to the archive and return its control totals per delivery.

    Each entry of the landing folder is one delivery, with files at any depth. Rows and the file
    manifest are committed atomically, so reruns never ingest a file twice, and the next run picks
    up the rest of a partially delivered folder. Source files are never modified.

    ``names`` optionally maps each ``entry`` to the ``file_path`` it is archived under, which
    defaults to the entry's own path.
    """
    folder = workspace.associations()
    table = workspace.table(ARCHIVE)
    landed_files = folder.found_files().select(col("file_path").alias("part"))
    new_files = missing_from(
        landed_files, table.read(PARTS, or_empty=_PART_SCHEMA), ["part"]
    )
    # Safe to collect: one path per new file is less than Spark's own file index holds.
    paths = [row.part for row in new_files.collect()]
    if paths or not table.exists():
        manifest = table.draft(_with_delivery_metadata(new_files, names))
        rows = folder.read_files(paths).withColumnRenamed("file_path", "part")
        rows = join_on(rows, manifest.rows, ["part"]).select(
            *ASSOCIATION.names, "file_path"
        )
        table.commit(append={ROWS: rows, PARTS: manifest})

    totals = (
        table.read()
        .groupBy("file_path")
        .agg(
            count("*").alias("row_count"),
            count_distinct("icn").alias("person_count"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
        )
    )
    layouts = (
        table.read(PARTS).groupBy("file_path").agg(F.max("layout").alias("layout"))
    )
    return layouts.join(totals, "file_path", "left").fillna(0)


def _with_delivery_metadata(
    part_files: DataFrame, names: DataFrame | None
) -> DataFrame:
    segments = split("part", "/")
    depth = array_size(segments) - 1
    layout = when(depth == 1, "file").when(depth == 2, "folder").otherwise("nested")
    path = substring_index("part", "/", 2)
    if names is not None:
        part_files = lookup(
            part_files.withColumn("entry", segments[1]), names, ["entry"]
        )
        path = coalesce("file_path", path)
    return part_files.select("part", path.alias("file_path"), layout.alias("layout"))
