"""Publish plain Parquet folders that any consumer can read by path."""

from pyspark.sql import DataFrame

from musterroll.sources import storage

# Readers skip names that start with an underscore.
_PUBLISHED_MARKER = "_PUBLISHED"


def publish_rows(rows: DataFrame, folder: str) -> DataFrame:
    """Replace the contents of ``folder`` with ``rows`` and read back the published data.

    The rows are written to a staging folder and renamed into place, so ``folder`` never mixes two
    versions. The previous version is kept under `get_archive_path`. Raises if the folder has
    content that was not published by this function.
    """
    spark = rows.sparkSession
    existing_names = storage.list_names(spark, folder)
    if existing_names and _PUBLISHED_MARKER not in existing_names:
        raise FileExistsError(f"{folder} holds files that were not published there")
    staging = storage.ManagedFolder(spark, get_archive_path(folder), "publication")
    rows.write.parquet(staging.path)
    storage.write_text_atomic(spark, f"{staging.path}/{_PUBLISHED_MARKER}", "")
    if storage.exists(spark, folder):
        storage.publish(
            spark, folder, f"{get_archive_path(folder)}/before-{staging.name}"
        )
    storage.publish(spark, staging.path, folder)
    return spark.read.parquet(folder)


def get_archive_path(folder: str) -> str:
    """Return the path that keeps a folder's previous versions for its owner to inspect or delete."""
    parent, separator, name = folder.rpartition("/")
    return f"{parent}{separator}_earlier/{name}"
