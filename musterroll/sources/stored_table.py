"""A versioned Parquet table with atomic commits.

Spark cannot overwrite a Parquet folder that it is reading, and an interrupted overwrite loses the
table. Each commit therefore writes its data to new folders, then publishes a small numbered JSON
manifest that lists the current folders. Readers use the manifest with the highest number.

Besides its main rows, a table may have named parts, such as a quarantine, and metadata (``notes``),
such as the run or micro-batch that produced it. All of these are committed together, so a restarted
job can tell whether its work was committed. A table supports only one writer at a time.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterroll.session import run_concurrently
from musterroll.sources import storage
from musterroll.sources.literals import create_dataframe

ROWS = "rows"
QUARANTINE = "quarantine"

_DATA_LABEL = "data"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Draft:
    """Rows that are staged in a table's folder but not yet committed."""

    folder: str
    rows: DataFrame

    def without(self, *columns: str) -> "Draft":
        """Return a draft backed by the same files, with ``columns`` dropped from its schema."""
        return Draft(self.folder, self.rows.drop(*columns))


Parts = Mapping[str, DataFrame | Draft]


class StoredTable:
    """A versioned table stored at ``path``, which need not exist yet.

    If ``created_folders`` is given, every data folder this instance writes is appended to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        created_folders: list[storage.ManagedFolder] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._made = [] if created_folders is None else created_folders
        self._written: list[storage.ManagedFolder] = []

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version() > 0

    def version(self) -> int:
        """The number of the current version, counting from 1; 0 if there is none.

        Versions have no gaps, so a few probes find the last without listing them all.
        """

        def is_unpublished(version: int) -> bool:
            return not storage.exists(self.spark, self._version_path(version))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )

    def notes(self) -> dict[str, Any]:
        """Return the merged metadata of all commits, with later commits taking precedence."""
        return self._contents()["notes"]

    def read(
        self,
        part: str = ROWS,
        *,
        or_empty: StructType | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read a part at the current version, or at an earlier ``version`` whose files still exist.

        If the part does not exist, return an empty DataFrame with the schema ``or_empty``, or raise
        ``FileNotFoundError`` if no schema is given.
        """
        entry = self._contents(version)["parts"].get(part)
        if entry is None:
            if or_empty is None:
                raise FileNotFoundError(f"no {part} stored in {self.path}")
            return create_dataframe(self.spark, or_empty)
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.parquet(*self._paths(entry))

    def parts(self) -> list[str]:
        """Return the names of the committed parts."""
        return list(self._contents()["parts"])

    def folders(self, part: str = ROWS) -> list[str]:
        """Return the Parquet folders that hold a part's current rows."""
        return self._paths(self._contents()["parts"].get(part, {}))

    def unused_folders(self, versions_kept: int) -> list[str]:
        """Return the data folders not referenced by the latest ``versions_kept`` versions.

        These are left over from earlier runs and interrupted writes. The table's owner is
        responsible for deleting them, and must do so only while no job is writing.
        """
        if versions_kept < 1:
            raise ValueError("the current version is always needed")
        latest_version = self.version()
        retained_versions = range(
            latest_version, max(latest_version - versions_kept, 0), -1
        )
        referenced_folders = _get_referenced_folders(
            *map(self._contents, retained_versions)
        )
        return [
            f"{self.path}/{name}"
            for name in storage.list_names(self.spark, self.path)
            if name.startswith(_DATA_LABEL) and name not in referenced_folders
        ]

    def adopt(self, folders: Sequence[str], schema: StructType) -> None:
        """Initialise a new table that references existing Parquet data without rewriting it.

        The source data is never modified, and must stay in place until the rows are next replaced.
        """
        entry = {"schema": schema.jsonValue(), "folders": [], "adopted": list(folders)}
        self._publish({"number": 1, "parts": {ROWS: entry}, "notes": {}})

    def adopt_table(self, source_table: "StoredTable") -> None:
        """Shallow-clone all parts and metadata of another table; see `adopt`."""
        manifest = source_table._contents()
        parts = {
            part: {**entry, "folders": [], "adopted": source_table._paths(entry)}
            for part, entry in manifest["parts"].items()
        }
        self._publish({**manifest, "number": 1, "parts": parts})

    def draft(self, df: DataFrame) -> Draft:
        """Stage rows for a later `commit`, so that other parts can be derived from them first."""
        folder = storage.ManagedFolder(self.spark, self.path, _DATA_LABEL)
        self._written.append(folder)
        self._made.append(folder)
        df.write.parquet(folder.path)
        return Draft(
            folder.name, self.spark.read.schema(df.schema).parquet(folder.path)
        )

    def overwrite(self, df: DataFrame, remarks: Sequence[str] = ()) -> DataFrame:
        """Replace the table's rows with ``df`` and read them back. ``df`` may read from this table.

        ``remarks`` names columns that describe this change. They are included in the returned
        DataFrame but excluded from the table's schema.
        """
        draft = self.draft(df)
        self.commit(replace={ROWS: draft.without(*remarks)})
        return draft.rows

    def commit(
        self,
        *,
        replace: Parts | None = None,
        append: Parts | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace some parts, append to others and update the metadata."""
        replace, append = replace or {}, append or {}
        old_manifest = self._contents()
        changes = {**replace, **append}
        drafts = run_concurrently(
            self.spark, (partial(self._drafted, c) for c in changes.values())
        )

        parts = {
            part: entry
            for part, entry in old_manifest["parts"].items()
            if part not in replace
        }
        for part, draft in zip(changes, drafts, strict=True):
            entry = parts.get(
                part, {"schema": draft.rows.schema.jsonValue(), "folders": []}
            )
            parts[part] = {**entry, "folders": [*entry["folders"], draft.folder]}
        notes = {**old_manifest["notes"], **(notes or {})}
        new_manifest = {
            "number": old_manifest["number"] + 1,
            "parts": parts,
            "notes": notes,
        }
        self._publish(new_manifest)
        self._discard_own_folders(
            keep=_get_referenced_folders(old_manifest, new_manifest)
        )

    def _drafted(self, change: DataFrame | Draft) -> Draft:
        return change if isinstance(change, Draft) else self.draft(change)

    def _contents(self, version: int | None = None) -> dict[str, Any]:
        version = self.version() if version is None else version
        if version == 0:
            return {"number": 0, "parts": {}, "notes": {}}
        return json.loads(storage.read_text(self.spark, self._version_path(version)))

    def _version_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _paths(self, entry: Mapping[str, Any]) -> list[str]:
        managed_paths = [f"{self.path}/{name}" for name in entry.get("folders", [])]
        return managed_paths + entry.get("adopted", [])

    def _publish(self, manifest: dict[str, Any]) -> None:
        version = manifest["number"]
        storage.write_text_atomic(
            self.spark, self._version_path(version), json.dumps(manifest)
        )
        _log.info(
            "published version %d of %s %s", version, self.path, manifest["notes"]
        )

    def _discard_own_folders(self, keep: set[str]) -> None:
        """Delete folders written by this instance, except those in ``keep``.

        This stops a long-running stream from accumulating obsolete files.
        """
        for folder in self._written:
            if folder.name not in keep:
                folder.discard()
        self._written = [folder for folder in self._written if folder.name in keep]


def _get_referenced_folders(*manifests: Mapping[str, Any]) -> set[str]:
    entries = (entry for manifest in manifests for entry in manifest["parts"].values())
    return {name for entry in entries for name in entry["folders"]}
