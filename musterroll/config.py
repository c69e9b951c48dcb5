"""Shared job configuration: paths, sites, codes and dates."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time


def _today() -> date:
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class Rules:
    """Business parameters."""

    # As-of date used to evaluate benefit end dates and to record runs.
    run_date: date = field(default_factory=_today)

    # The sites that issue EDIPIs, participant ids and profile ids, in that order; the identity
    # column that each institution code maps to; and the authoritative site for EDIPI ownership.
    identity_sites: Sequence[int] = (5667, 6061, 6722)
    identifier_codes: Mapping[str, str] = field(
        default_factory=lambda: {
            "200CORP": "participant_id",
            "200DOD": "edipi",
            "200VETS": "profile_id",
        }
    )
    edipi_site: int = 5667

    # Case statuses that are eligible regardless of end date, and the applicant type to filter on.
    eligible_statuses: Sequence[str] = ("Approved", "Pending Revocation/Discharge")
    primary_applicant: str = "Primary Caregiver"

    # As-of dates of the two rosters and the current monthly disability file.
    caregiver_roster_date: date = date(2023, 10, 31)
    disability_roster_date: date = date(2023, 11, 29)
    monthly_file_date: date = date(2023, 12, 31)

    # Fail the job on conflicting updates to an existing EDIPI instead of quarantining them.
    fail_on_conflict: bool = False
    # Rows without an EDIPI never match in later merges, so they accumulate if inserted.
    insert_without_edipi: bool = True

    # The partner extract includes rows created at or after this time. Required by the extract.
    extract_since: datetime | date | str | None = None

    @property
    def caregiver_start_ms(self) -> int:
        """Initial watermark of the caregiver table; the roster covers everything up to it."""
        return (
            int(datetime.combine(self.caregiver_roster_date, time.min, UTC).timestamp())
            * 1000
        )


@dataclass(frozen=True)
class Source:
    """Location and format options of one input.

    Attributes:
        path: A file, or a folder to read recursively, on any storage that Spark can read.
        columns: Mapping from canonical to source column names, where they differ.
        listing: A Parquet manifest of a landing folder, used instead of file system timestamps.
            An entry is a file or a folder of files. Parquet rows may instead identify their
            entry in a ``file_path`` column.
        multiline: Whether quoted CSV values may contain line breaks. Spark cannot split such
            files, so leave it off for very large ones.
        line_end: The CSV line separator. By default Spark auto-detects it, which can go wrong
            if a value in the first line contains a line break.
        month_pattern: For monthly files, a regular expression whose two groups capture the year
            and the month from the file name.
    """

    path: str
    columns: Mapping[str, str] = field(default_factory=dict)
    listing: str | None = None
    multiline: bool = False
    line_end: str | None = None
    month_pattern: str | None = None

    def name_of(self, column: str) -> str:
        """Return the source column name for ``column``."""
        return self.columns.get(column, column)


@dataclass(frozen=True)
class Config:
    """Top-level job configuration. Inputs are required only for the jobs being run.

    ``outputs`` maps each table or extract name to the plain folder it is published to.
    """

    warehouse: str
    inputs: Mapping[str, Source] = field(default_factory=dict)
    rules: Rules = field(default_factory=Rules)
    outputs: Mapping[str, str] = field(default_factory=dict)

    def source(self, name: str) -> Source:
        """Return the input called ``name``, or raise if it is not configured."""
        if name not in self.inputs:
            raise ValueError(f"the configuration has no input '{name}'")
        return self.inputs[name]

    def output(self, name: str) -> str:
        """Return the output path for ``name``, defaulting to a folder in the warehouse."""
        return self.outputs.get(name, f"{self.warehouse}/published/{name}").rstrip("/")


def load_config(path: str) -> Config:
    """Read a TOML file whose keys are the fields of `Config`, `Source` and `Rules`."""
    with open(path, "rb") as file:
        settings = tomllib.load(file)
    inputs = {
        name: Source(**entry) for name, entry in settings.pop("inputs", {}).items()
    }
    return Config(inputs=inputs, rules=Rules(**settings.pop("rules", {})), **settings)
