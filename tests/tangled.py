"""Synthetic test archives. All persons, identifiers and names are fictitious.

Values are sampled from small pools so that nulls, ties, duplicates, shared identifiers and
boundary dates, which are rare in production data, occur frequently and in combination.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterroll.sources.archive import TABLES

ROSTER_TIMESTAMP_MS = 1_698_710_400_000
DAY_MS = 86_400_000

PERSON_ICNS = [f"70000000{number:02d}" for number in range(60)]
PARTICIPANT_IDS = [str(number) for number in range(1, 41)]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "  ",
    "007",
    " 8 ",
    "+9",
    "-5",
    "12X",
    "3.0",
    "\t4",
    "٣",
    "1" + "0" * 19,
]
STATUSES = [
    "Approved",
    "Pending Revocation/Discharge",
    "Revoked",
    "Denied",
    "approved",
    'On Hold, "Später"\n\\',
    " ",
    "",
    None,
]
NAMES = ["ANNA", "anna ", "ANNE", "ANÑA", "HANNA", "AN", "JOHANNA", "", "𠀀NNA", None]

# Includes a month boundary, timestamps a microsecond apart, and one in the New York DST gap.
TIMES = [
    datetime(2023, 10, 5, 8),
    datetime(2023, 10, 31),
    datetime(2023, 11, 30),
    datetime(2023, 12, 1),
    datetime(2023, 12, 1, 0, 0, 0, 1),
    datetime(2023, 12, 1, 1),
    datetime(2023, 12, 8),
    datetime(2024, 1, 20, 12),
    datetime(2024, 3, 3, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 11, 2, 45),
    None,
]
DAYS = [
    date(2024, 4, 1) + timedelta(days) for days in (-40, -21, -20, -18, -1, 0, 1)
] + [None]


def write_parquet(path: Path, schema: StructType, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_archive(archive_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write an archive and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(archive_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(archive_dir)


def generate_random_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every archive table, keyed by table name."""
    generator = _RandomRowGenerator(seed)
    landing_files = generator.landing_files()
    return {
        "institutions": [
            {"site_sid": site, "institution_code": code}
            for site, code in [(5667, "200DOD"), (6061, "200CORP"), (6722, "200VETS")]
            + [(9, "200CORP"), (10, None)]
        ],
        "landing_files": landing_files,
        "run_history": generator.run_history(landing_files),
        "site_associations": generator.rows(900, generator.association),
        "caregiver_roster": generator.rows(60, generator.case),
        "caregiver_feed": generator.rows(400, generator.case),
        "disability_roster": generator.rows(
            50, lambda: {"ptcpnt_vet_id": generator.participant()}
        ),
        "rating_lines": [
            {"line_no": 3 * index, "line": generator.line()} for index in range(90)
        ],
        "disability_monthly": generator.rows(200, generator.monthly),
        "identity_correlations": generator.rows(60, generator.identity),
        "caregiver_staging": generator.rows(25, generator.stored_caregiver),
        "disability_staging": generator.rows(40, generator.stored_disability),
    }


class _RandomRowGenerator(Random):
    def rows(self, count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + self.sample(rows, count // 10)

    def mostly(self, default, edge_cases, default_probability=0.85):
        return (
            default if self.random() < default_probability else self.choice(edge_cases)
        )

    def person(self):
        return self.mostly(
            self.choice(PERSON_ICNS), [None, None, "", "70", "7000000001 "], 0.93
        )

    def participant(self):
        return self.mostly(self.choice(PARTICIPANT_IDS), EDGE_CASE_NUMBERS, 0.8)

    def percentage(self):
        return self.mostly(
            self.choice(["0", "5", "100"]), [*EDGE_CASE_NUMBERS, "1000", "2147483648"]
        )

    def edipi(self):
        return self.mostly(
            f"8{self.choice(PERSON_ICNS)[-2:]}", [None, None, None, ""], 0.7
        )

    def landing_files(self):
        paths = [f"associations/{number}.parquet" for number in range(7)]
        paths += [f"caregivers/{number}.csv" for number in range(8)]
        paths += [
            "caregivers/8.CSV",
            "caregivers/9.csv.bak",
            "caregivers/manifest.json",
        ]
        return [
            {
                "file_path": path,
                "folder": path.split("/")[0],
                "modification_time": ROSTER_TIMESTAMP_MS + DAY_MS * self.randint(-1, 6),
            }
            for path in paths
        ]

    def run_history(self, landing_files):
        runs = [
            (job, run_date, ROSTER_TIMESTAMP_MS + DAY_MS * offset)
            for job in ("identity", "caregiver", "other")
            for run_date, offset in [
                (date(2024, 4, 1), 0),
                (date(2024, 4, 1), 1),
                (date(2024, 1, 1), 2),
            ]
        ]
        return [
            {
                "job": job,
                "run_date": run_date,
                "watermark_ms": watermark,
                "file_count": len(landing_files),
            }
            for job, run_date, watermark in self.sample(runs, 6)
        ]

    def association(self):
        icn = self.person()
        other_id = self.choice(PERSON_ICNS)[-2:]
        own_id = (icn or "")[-2:] or self.choice(["97", "98", "99"])
        return {
            "icn": icn,
            "site_sid": self.mostly(self.choice([5667, 6061, 6722]), [9, 10, 11, None]),
            "site_identifier": self.mostly(
                own_id, [other_id, other_id, other_id, None, "UNKNOWN", "é|="], 0.9
            ),
            "active_code": self.mostly(
                self.choice(["A", None]), ["M", "M", "D", "a"], 0.75
            ),
            "op_code": self.mostly(self.choice("IU"), ["D", "u", None]),
            "pow_flag": self.choice(["Y", "N", "N", "y", None]),
            "modified_at": self.choice(TIMES),
            "edipi": self.mostly(f"8{own_id}", [self.edipi()], 0.6),
            "ingested_at": self.choice(TIMES),
            "file_path": f"associations/{self.choice('1234567')}.parquet",
        }

    def case(self):
        icn = self.person()
        return {
            "caregiver_icn": icn and icn + self.choice(["", "V123456"]),
            "veteran_icn": self.choice(
                ["7100000000V1", "7100000000V2", "7200000000", None]
            ),
            "applicant_type": self.mostly(
                "Primary Caregiver", ["Secondary Caregiver", None]
            ),
            "caregiver_status": self.mostly(self.choice(STATUSES[:4]), STATUSES, 0.7),
            "dispositioned_date": self.choice(DAYS),
            "benefits_end_date": self.choice(DAYS),
            "created_date": self.choice(TIMES),
            "file_path": "caregivers/"
            + self.mostly(
                f"{self.choice('1234567')}.csv", ["8.CSV", "9.csv.bak", "unlisted.csv"]
            ),
        }

    def line(self):
        fields = [
            self.choice(["", "x", " x ", '""', '"a,b"', '"a ""b"""', "7"])
            for _ in range(16)
        ]
        fields[11] = self.choice(["Y", "N", '"Y"', "", '""'])
        fields[12], fields[15] = self.percentage() or "", self.participant() or ""
        malformed_lines = [
            "",
            "   ",
            "-- page break --",
            ",".join(fields[:13]),
            ",".join([*fields, "more"]),
        ]
        return self.mostly(",".join(fields), malformed_lines)

    def monthly(self):
        return {
            "ptcpnt_id": self.mostly(self.participant(), ["PTCPNT_ID"], 0.97),
            "file_nbr": self.choice(
                ["1", "1.5", " 2.5E3 ", "1e999", "NaN", ".5", "1d", None]
            ),
            "last_nm": self.choice(NAMES),
            "first_nm": self.choice(NAMES),
            "sta_nbr": self.mostly("1", ["3000000000", "9" * 20, " "], 0.97),
            "branch_of_serv": self.choice(["A", "N", None]),
            "date_of_birth": self.choice(["19500101", "19600101", "19700101", None]),
            "date_of_death": self.choice(
                ["20231105", " 20240229", "20230229", "0", None, None]
            ),
            "vet_ssn_nbr": self.choice(["900000001", "900000002", "900000003", None]),
            "addrs_one_text": self.choice(STATUSES),
            "addrs_st_cd": self.choice(["QA", "QB", None]),
            "addrs_zip_prefix_nbr": self.choice(["00100", "100", None]),
            "cmbned_degree_dsblty": self.percentage(),
            "dsbl_dtr_dt": self.choice(
                ["20230101", "020240229", "20230229", "9990101", "x", None]
            ),
            "dsbl_typ_cd": self.choice(["Y", "N", "N", "", None]),
            "file_date": self.choice(
                [date(2023, 12, 31), date(2024, 1, 31), date(2024, 3, 10)]
            ),
        }

    def identity(self):
        icn = self.person()
        return {
            "icn": icn,
            "participant_id": self.participant(),
            "edipi": self.edipi(),
            "profile_id": self.choice([icn and icn[-2:], None]),
        }

    def stored_caregiver(self):
        return {
            "edipi": self.edipi(),
            "icn": self.choice(PERSON_ICNS),
            "batch_cd": "CG",
            "sc_combined_disability_percentage": self.choice([5, None]),
            "status_begin_date": self.choice(DAYS),
            "status_termination_date": self.choice(DAYS),
            "status": self.choice(STATUSES),
            "sdp_event_created_timestamp": self.choice(TIMES),
        }

    def stored_disability(self):
        return {
            "edipi": self.mostly(self.edipi(), [None], 0.7),
            "icn": self.mostly(self.person(), [None]),
            "batch_cd": "SCD",
            "sc_combined_disability_percentage": self.choice(
                ["000", "005", "100", None]
            ),
            "pt_indicator": self.choice(["Y", "N", None]),
            "status_last_update": self.choice(["20230101", None]),
            "sdp_event_created_timestamp": self.choice(TIMES[1:4]),
        }
