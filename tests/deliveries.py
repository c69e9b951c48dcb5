"""Helpers that build synthetic test rows and write them to files in landing folders."""

import csv
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from musterroll import schemas
from musterroll.config import load_config
from musterroll.jobs.workspace import Workspace
from tests.tangled import write_parquet

DEFENCE, BENEFITS, PROFILES = 5667, 6061, 6722

INPUTS = (
    "site_associations",
    "institutions",
    "caregiver_roster",
    "caregiver_feed",
    "disability_roster",
    "rating_lines",
    "disability_monthly",
)


def day(day_of_month: int) -> datetime:
    """Return midnight on the given day of December 2023."""
    return datetime(2023, 12, day_of_month)


def to_epoch_millis(timestamp: datetime) -> int:
    return int(timestamp.replace(tzinfo=UTC).timestamp() * 1000)


def link(
    icn: str | None, site: int, identifier: str | None, on: int = 1, **other
) -> dict:
    """Build an active association row, modified and ingested on day ``on``."""
    return {
        "icn": icn,
        "site_sid": site,
        "site_identifier": identifier,
        "op_code": "I",
        "modified_at": day(on),
        "edipi": identifier if site == DEFENCE else None,
        "ingested_at": day(on),
        **other,
    }


def case(icn: str, status: str = "Approved", on: int = 1, **other) -> dict:
    """Build a row for an open primary caregiver case, created on day ``on``."""
    return {
        "caregiver_icn": icn,
        "applicant_type": "Primary Caregiver",
        "caregiver_status": status,
        "veteran_icn": "veteran",
        "created_date": day(on),
        **other,
    }


def rating(
    participant_id: str | None, percentage: int, rated_on: int = 20230101
) -> dict:
    """Build a row for a monthly disability rating file."""
    return {
        "ptcpnt_id": participant_id,
        "cmbned_degree_dsblty": percentage,
        "dsbl_dtr_dt": rated_on,
    }


class InputFolders:
    """One landing folder per input, plus a configuration file that points to them."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.root = root
        self.config_file = str(root / "config.toml")
        lines = [f"warehouse = '{root}/warehouse'"]
        lines += ["[rules]", "run_date = 2024-04-01", "extract_since = 2023-12-01"]
        Path(self.config_file).write_text("\n".join(lines))
        for name in INPUTS:
            (root / name).mkdir()
            self.add_input(name)
        self.workspace = Workspace(spark, load_config(self.config_file))
        self.institutions({DEFENCE: "200DOD", BENEFITS: "200CORP", PROFILES: "200VETS"})

    def add_input(self, name: str, *settings: str) -> None:
        lines = [f"[inputs.{name}]", f"path = '{self.root / name}'", *settings]
        with open(self.config_file, "a") as file:
            file.writelines(f"\n{line}" for line in lines)

    def institutions(self, codes_by_site: dict[int, str]) -> None:
        rows = [
            {"site_sid": site, "institution_code": code}
            for site, code in codes_by_site.items()
        ]
        write_parquet(self.root / "institutions/all.parquet", schemas.INSTITUTION, rows)

    def associations(self, arrival_day: int, *rows: dict) -> None:
        """Write an association file atomically, so a running stream never sees a partial file."""
        staging_path = self.root / "upload.parquet"
        write_parquet(staging_path, schemas.ASSOCIATION, rows)
        set_modification_date(staging_path, arrival_day)
        staging_path.replace(self.root / f"site_associations/{arrival_day}.parquet")

    def association_part(
        self, relative_path: str, arrival_day: int, *rows: dict
    ) -> None:
        """Write an association file at ``relative_path``, which may include subfolders."""
        path = self.root / "site_associations" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        write_parquet(path, schemas.ASSOCIATION, rows)
        set_modification_date(path, arrival_day)

    def feed(self, arrival_day: int, *rows: dict) -> None:
        path = self.csv(
            f"caregiver_feed/{arrival_day}.csv", schemas.CAREGIVER_FEED.names, rows
        )
        set_modification_date(path, arrival_day)

    def caregiver_roster(self, *rows: dict) -> None:
        self.csv("caregiver_roster/all.csv", schemas.CAREGIVER_ROSTER.names, rows)

    def disability_roster(self, percentages: dict[str, int]) -> None:
        """Write the roster and rating files from a mapping of participant ID to percentage."""
        rows = [
            {
                "ptcpnt_vet_id": participant_id,
                "participant_id": participant_id,
                "combnd_degree_pct": percentage,
            }
            for participant_id, percentage in percentages.items()
        ]
        self.csv("disability_roster/all.csv", schemas.DISABILITY_ROSTER.names, rows)
        self.csv("rating_lines/all.csv", schemas.RATING_FILE.names, rows)

    def monthly(self, month_end: date, name: str, *rows: dict) -> None:
        path = f"disability_monthly/file_date={month_end}/{name}.csv"
        self.csv(path, schemas.MONTHLY_FILE.names, rows, header=False)

    def csv(
        self,
        relative_path: str,
        columns: Sequence[str],
        rows: Sequence[dict],
        header=True,
    ) -> Path:
        path = self.root / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, columns, extrasaction="ignore")
            if header:
                writer.writeheader()
            writer.writerows(rows)
        return path


def set_modification_date(path: Path, arrival_day: int) -> None:
    epoch_seconds = to_epoch_millis(day(arrival_day)) // 1000
    os.utime(path, (epoch_seconds, epoch_seconds))
