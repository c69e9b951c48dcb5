"""Test batch job modes, side effects, restarts and input validation on real landing folders."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from musterroll.config import Source
from musterroll.jobs import (
    all_jobs,
    caregiver,
    disability,
    extract,
    identity,
    intake,
    maintenance,
)
from musterroll.jobs.drill import InjectedFailureError, FaultInjectingWorkspace
from musterroll.jobs.history import Run
from musterroll.jobs.merging import MergeConflictError
from musterroll.jobs.workspace import CAREGIVER, DISABILITY, IDENTITY, Workspace
from musterroll.operators.conform import MissingColumnsError
from musterroll.plans.eligibility import parse_since
from musterroll.plans.identity import DuplicateInstitutionCodeError
from musterroll.queries.caregivers import caregiver_quarantine_release
from musterroll.queries.replay import open_archive, with_inputs, create_workspace
from musterroll.schemas import (
    CAREGIVER_TABLE,
    DISABILITY_TABLE,
    MONTHLY_FILE,
    PERCENTAGE_COLUMN,
)
from musterroll.sources.stored_table import QUARANTINE
from tests.deliveries import (
    BENEFITS,
    DEFENCE,
    PROFILES,
    case,
    day,
    link,
    to_epoch_millis,
    rating,
)
from tests.support import to_multiset

RUN_DATE = date(2024, 4, 1)
DECEMBER = date(2023, 12, 31)
JANUARY = date(2024, 1, 31)


def with_rules(workspace, **overrides):
    config = replace(workspace.config, rules=replace(workspace.rules, **overrides))
    return Workspace(workspace.spark, config)


def stop(job, workspace, at):
    with pytest.raises(InjectedFailureError):
        job(FaultInjectingWorkspace(workspace, at))


def versions(workspace, *table_names):
    return [workspace.table(name).version() for name in table_names]


class TestIdentityJob:
    @pytest.fixture
    def workspace(self, deliver):
        """Rebuild the table, then land a file with a delete, a conflict and two new links."""
        deliver.associations(
            1,
            link("ann", DEFENCE, "e1"),
            link("ann", BENEFITS, "p1"),
            link("bob", DEFENCE, "e2"),
        )
        initial_df = identity.run(
            with_rules(deliver.workspace, run_date=date(2024, 3, 1))
        )
        assert to_multiset(initial_df) == to_multiset(
            [("ann", "p1", "e1", None), ("bob", None, "e2", None)]
        )
        deliver.associations(
            2,
            link("bob", DEFENCE, "e2", on=2, op_code="D"),
            link("cy", BENEFITS, "p1", on=2),
            link("ann", PROFILES, "v1", on=2),
            link(None, PROFILES, "v2", on=2),
        )
        return deliver.workspace

    def test_incremental_update_recovers_from_failures_and_applies_file_once(
        self, workspace
    ):
        before = to_multiset(workspace.table(IDENTITY).read())
        stop(identity.run, workspace, at=IDENTITY)
        assert to_multiset(workspace.table(IDENTITY).read()) == before
        stop(identity.run, workspace, at=identity.HISTORY)
        assert versions(workspace, IDENTITY, identity.HISTORY) == [2, 1]

        identity.run(workspace)
        result_df = identity.run(workspace)

        assert versions(workspace, IDENTITY, identity.HISTORY) == [2, 2]
        assert to_multiset(result_df) == to_multiset(
            [
                ("ann", "p1", "e1", "v1"),
                ("bob", None, "e2", None),
                ("cy", "p1", None, None),
                (None, None, None, "v2"),
            ]
        )
        assert to_multiset(workspace.table(identity.HISTORY).read()) == to_multiset(
            [
                ("identity", date(2024, 3, 1), to_epoch_millis(day(1)), 1, None, None),
                ("identity", RUN_DATE, to_epoch_millis(day(2)), 1, None, None),
            ]
        )

    def test_update_with_deletes_matches_rebuild_and_is_idempotent(self, workspace):
        expected = to_multiset([("ann", None, "e1", "v1"), ("cy", None, None, None)])
        history = workspace.table(identity.HISTORY)
        previous_runs_df = history.read()
        assert to_multiset(identity.run(workspace, with_deletes=True)) == expected

        history.overwrite(previous_runs_df)
        assert to_multiset(identity.run(workspace, with_deletes=True)) == expected
        assert workspace.table(IDENTITY).version() == 3

    def test_forced_rebuild_advances_watermark(self, workspace):
        expected = [
            ("ann", None, "e1", "v1"),
            ("cy", None, None, None),
            (None, None, None, None),
        ]
        assert to_multiset(identity.run(workspace, rebuild=True)) == to_multiset(
            expected
        )
        assert identity.history_in(
            workspace.table(identity.HISTORY)
        ).watermark() == to_epoch_millis(day(2))

    def test_ingests_files_from_nested_directories(self, deliver):
        deliver.association_part("batch1/part-0.parquet", 1, link("ann", DEFENCE, "e1"))
        assert to_multiset(identity.run(deliver.workspace).select("icn")) == {
            ("ann",): 1
        }
        deliver.association_part(
            "batch2/data/part-0.parquet", 2, link("bob", DEFENCE, "e2")
        )
        assert to_multiset(
            identity.run(deliver.workspace).select("icn")
        ) == to_multiset([("ann",), ("bob",)])

    def test_duplicate_institution_code_fails_before_write(self, deliver):
        deliver.institutions({DEFENCE: "200CORP", BENEFITS: "200CORP"})
        with pytest.raises(DuplicateInstitutionCodeError, match="200CORP"):
            identity.run(deliver.workspace)
        assert not deliver.workspace.table(IDENTITY).exists()

    def test_site_without_known_code_populates_no_column(self, deliver):
        deliver.institutions({DEFENCE: "200VETS", BENEFITS: "other"})
        deliver.associations(
            1, *(link("ann", site, str(site)) for site in (DEFENCE, BENEFITS, PROFILES))
        )
        assert to_multiset(identity.run(deliver.workspace)) == {
            ("ann", None, None, str(DEFENCE)): 1
        }


class TestCaregiverJob:
    @pytest.fixture
    def workspace(self, deliver):
        edipi_by_icn = {"ann": "e1", "bob": "e2", "cy": None, "dee": "e4"}
        deliver.associations(
            1, *(link(icn, DEFENCE, edipi) for icn, edipi in edipi_by_icn.items())
        )
        deliver.caregiver_roster(
            case("ann", "roster", applicant_type="Secondary Caregiver"),
            case("bob", "roster"),
            case("dee", "Revoked", benefits_end_date=date(2024, 3, 31)),
        )
        deliver.feed(
            1, case("ann", "old"), case("cy"), case("bob", "one"), case("bob", "other")
        )
        deliver.feed(
            2, case("ann", "new", on=2), case("dee", "one"), case("dee", "other")
        )
        return deliver.workspace

    MERGED = to_multiset(
        [
            ("e1", "new"),
            ("e2", "roster"),
            (None, "Approved"),
            ("e4", "one"),
            ("e4", "other"),
        ]
    )

    def test_applies_each_file_exactly_once_after_failures(self, workspace):
        stop(caregiver.run, workspace, at=CAREGIVER)
        stop(caregiver.run, workspace, at=caregiver.HISTORY)

        caregiver.run(workspace)
        result_df = caregiver.run(workspace)

        assert result_df.schema == CAREGIVER_TABLE
        assert to_multiset(result_df.select("edipi", "status")) == self.MERGED
        quarantined_df = workspace.table(CAREGIVER).read(QUARANTINE)
        assert to_multiset(quarantined_df.select("edipi", "status")) == to_multiset(
            [("e2", "one"), ("e2", "other")]
        )
        history_df = workspace.table(caregiver.HISTORY).read()
        assert to_multiset(history_df) == {
            ("caregiver", RUN_DATE, to_epoch_millis(day(2)), 2, 7, 6): 1
        }

    def test_rebuild_interrupted_after_roster_load_ignores_stale_watermark(
        self, workspace
    ):
        history = caregiver.history_in(workspace.table(caregiver.HISTORY))
        history.record(Run("caregiver", date(2024, 1, 1), to_epoch_millis(day(2)), 9))
        caregiver.load_roster(workspace)

        assert (
            to_multiset(caregiver.run(workspace).select("edipi", "status"))
            == self.MERGED
        )
        assert to_multiset(history.read().select("run_date", "file_count")) == {
            (RUN_DATE, 2): 1
        }

    def test_fail_on_conflict_raises_before_merge(self, workspace):
        with pytest.raises(MergeConflictError, match="2 updates"):
            caregiver.run(with_rules(workspace, fail_on_conflict=True))

        assert to_multiset(workspace.table(CAREGIVER).read().select("status")) == {
            ("roster",): 2
        }
        assert not workspace.table(caregiver.HISTORY).exists()

    def test_skips_updates_without_edipi_when_configured(self, workspace):
        result_df = caregiver.run(with_rules(workspace, insert_without_edipi=False))
        assert to_multiset(
            result_df.select("edipi", "status")
        ) == self.MERGED - to_multiset([(None, "Approved")])

    def test_release_resolves_and_archives_quarantined_rows_once(self, workspace):
        caregiver.run(workspace)
        table = workspace.table(CAREGIVER)
        for _ in range(2):
            resolved_df = caregiver.release_quarantine(workspace).filter("edipi = 'e2'")
            assert to_multiset(resolved_df.select("status")) == {("other",): 1}
            assert table.read(QUARANTINE).isEmpty()
            assert table.read(caregiver.RELEASED).count() == 2

    def test_release_dry_run_reads_stored_quarantine(self, spark, workspace, deliver):
        before = to_multiset(caregiver.run(workspace))
        dry_run = to_multiset(caregiver_quarantine_release(spark, deliver.config_file))
        assert before != dry_run == to_multiset(caregiver.release_quarantine(workspace))

    def test_revocation_is_written_only_when_no_case_remains_open(self, deliver):
        def make_revoked_case(icn):
            return case(icn, "Revoked", on=2, benefits_end_date=date(2023, 12, 2))

        deliver.associations(
            1, *(link(icn, DEFENCE, icn) for icn in ("ann", "bob", "cy"))
        )
        deliver.caregiver_roster(case("cy", veteran_icn="second"))
        deliver.feed(
            1, case("ann"), case("ann", veteran_icn="second"), case("bob"), case("cy")
        )
        caregiver.run(deliver.workspace)
        deliver.feed(
            2,
            make_revoked_case("ann"),
            make_revoked_case("bob"),
            make_revoked_case("cy"),
        )

        result_df = caregiver.run(deliver.workspace, with_endings=True).select(
            "icn", "status"
        )

        assert set(to_multiset(result_df)) == {
            ("ann", "Approved"),
            ("bob", "Revoked"),
            ("cy", "Approved"),
        }

    def test_merge_if_newer_is_idempotent(self, workspace):
        caregiver.load_roster(workspace)
        first_df = caregiver.merge_if_newer(workspace)
        second_df = caregiver.merge_if_newer(workspace)

        assert to_multiset(first_df.select("outcome")) == {
            ("updated",): 2,
            ("inserted",): 1,
        }
        assert to_multiset(second_df.select("outcome")) == {("kept",): 3}
        assert to_multiset(workspace.table(CAREGIVER).read()) == to_multiset(
            first_df.drop("outcome")
        )


def test_recording_a_run_is_idempotent_and_replaces_same_day_run(deliver):
    history = identity.history_in(deliver.workspace.table(identity.HISTORY))
    assert history.watermark(default=5) == 5
    for watermark in (10, 10, 20):
        history.record(Run("identity", RUN_DATE, watermark, 1))
        assert to_multiset(history.read()) == {
            ("identity", RUN_DATE, watermark, 1, None, None): 1
        }


class TestAllJobs:
    @pytest.fixture
    def workspace(self, deliver):
        deliver.associations(
            1,
            link("ann", DEFENCE, "e1"),
            link("ann", BENEFITS, "007", pow_flag="Y"),
            link("bob", DEFENCE, "e2", pow_flag="Y"),
        )
        deliver.caregiver_roster(case("ann"))
        deliver.feed(1, case("bob"))
        deliver.disability_roster({"7": 10, "8": 20})
        deliver.monthly(DECEMBER, "all", rating("7", 30), rating("9", 40))
        return deliver.workspace

    def test_full_run_writes_all_outputs_and_later_months_are_merged_once(
        self, workspace, deliver
    ):
        assert to_multiset(all_jobs.run(workspace)) == to_multiset(
            [
                ("identity", 2, 2),
                ("caregiver", 2, 2),
                ("disability", 3, 1),
                ("pow_gap", 1, 1),
                ("extract", 3, 2),
            ]
        )
        assert versions(workspace, identity.HISTORY, caregiver.HISTORY) == [1, 1]
        output_paths = map(workspace.config.output, extract.EXTRACTS)
        schemas = [workspace.spark.read.parquet(path).schema for path in output_paths]
        assert schemas == [CAREGIVER_TABLE, DISABILITY_TABLE]

        december_rows = [("e1", "030"), (None, "020"), (None, "040")]
        assert to_multiset(
            disability.run(workspace).select("edipi", PERCENTAGE_COLUMN)
        ) == to_multiset(december_rows)

        deliver.monthly(JANUARY, "all", rating("7", 50), rating(None, 60))
        for _ in range(2):
            result_df = disability.backfill(workspace).select(
                "edipi", PERCENTAGE_COLUMN
            )
            assert to_multiset(result_df) == to_multiset(
                [("e1", "050"), *december_rows[1:], (None, "060")]
            )

    def test_backfills_month_missing_during_initial_run(self, workspace, deliver):
        identity.run(workspace)
        disability.run(with_rules(workspace, monthly_file_date=JANUARY))
        deliver.monthly(JANUARY, "all", rating("7", 50))
        assert ("e1", "050") in to_multiset(
            disability.backfill(workspace).select("edipi", PERCENTAGE_COLUMN)
        )

    def test_late_arriving_month_is_merged_once_without_overwriting_newer_data(
        self, workspace, deliver
    ):
        deliver.associations(2, link("bob", BENEFITS, "8"))
        identity.run(workspace)
        disability.run(workspace)
        deliver.monthly(date(2024, 2, 29), "all", rating("7", 70))
        disability.backfill(workspace)
        deliver.monthly(
            JANUARY, "all", rating("7", 50), rating("8", 90), rating(None, 60)
        )

        for _ in range(2):
            result_df = disability.backfill(workspace).select(
                "edipi", PERCENTAGE_COLUMN
            )
            assert to_multiset(result_df) == to_multiset(
                [("e1", "070"), ("e2", "090"), (None, "040"), (None, "060")]
            )

    def test_parses_month_from_file_names_in_flat_directory(self, workspace, deliver):
        def ingest_file(name, *rows):
            deliver.csv(f"flat/{name}.csv", MONTHLY_FILE.names, rows, header=False)
            return disability.take_months(
                with_inputs(workspace, disability_monthly=source)
            )

        source = Source(f"{deliver.root}/flat", month_pattern=r"_(\d{4})(\d\d)\.")
        identity.run(workspace)
        disability.load_roster(workspace)
        ingest_file("ratings_202401", rating("7", 50))

        months_df = ingest_file(
            "ratings_202312", rating("7", 30), rating("7", 5, 20220101), rating("9", 40)
        )

        assert to_multiset(months_df) == to_multiset(
            [(JANUARY, 1, 1, 0, 0, 0, 1, 1), (DECEMBER, 2, 3, 1, 1, 0, 0, 1)]
        )
        with pytest.raises(
            SparkRuntimeException, match="does not fit the file undated"
        ):
            ingest_file("undated", rating("7", 99))

    def test_invalid_input_for_downstream_job_fails_before_any_write(
        self, workspace, deliver
    ):
        deliver.csv("disability_roster/all.csv", ["some_other_column"], [])
        with pytest.raises(MissingColumnsError, match="ptcpnt_vet_id"):
            all_jobs.run(workspace)
        assert not (deliver.root / "warehouse").exists()


def test_release_selects_latest_rating_and_keeps_conflicting_ties_quarantined(
    deliver, frame
):
    def make_row(edipi, percentage, rated_on=None, on=2):
        return (
            edipi,
            "icn",
            "SCD",
            percentage,
            None,
            None,
            None,
            rated_on,
            None,
            day(on),
        )

    stored = [
        make_row(edipi, "old", on=1)
        for edipi in ("latest", "tied", "copies", "quiet", None)
    ]
    tied = [
        make_row("tied", "a", "5"),
        make_row("tied", "b", "5"),
        make_row("tied", "older", "9", on=1),
    ]
    resolved = [
        make_row("latest", "won", "10"),
        make_row("latest", "lost", "9"),
        make_row("latest", "undated"),
    ]
    resolved += [make_row("copies", "same"), make_row("newer", "late")] * 2
    table = deliver.workspace.table(DISABILITY)
    table.overwrite(frame(DISABILITY_TABLE, *stored, make_row("newer", "old", on=3)))
    table.commit(append={QUARANTINE: frame(DISABILITY_TABLE, *tied, *resolved)})

    first_df, second_df = (
        disability.release_quarantine(deliver.workspace) for _ in range(2)
    )

    assert to_multiset(
        first_df.select("edipi", PERCENTAGE_COLUMN, "outcome")
    ) == to_multiset(
        [
            ("latest", "won", "released"),
            ("copies", "same", "released"),
            ("tied", "old", "held"),
        ]
        + [
            ("newer", "old", "superseded"),
            ("quiet", "old", "kept"),
            (None, "old", "kept"),
        ]
    )
    assert (
        to_multiset(second_df.drop("outcome"))
        == to_multiset(first_df.drop("outcome"))
        == to_multiset(table.read())
    )
    assert to_multiset(table.read(QUARANTINE)) == to_multiset(tied)
    assert to_multiset(table.read(disability.RELEASED)) == to_multiset(resolved)


@pytest.mark.parametrize("since", [None, "", "  ", "last week"])
def test_extract_rejects_missing_or_invalid_start_time(deliver, since):
    with pytest.raises(ValueError):
        extract.run(with_rules(deliver.workspace, extract_since=since))


def test_change_log_records_added_and_removed_rows_once(deliver, frame):
    def overwrite_caregivers(*edipis):
        deliver.workspace.table(CAREGIVER).overwrite(
            frame("edipi string", *zip(edipis))
        )

    overwrite_caregivers("a", None, None, None)
    initial_changes = [(1, "added", 1, "a"), (1, "added", 3, None)]
    assert to_multiset(
        extract.log_changes(deliver.workspace, CAREGIVER)
    ) == to_multiset(initial_changes)

    overwrite_caregivers("never logged")
    overwrite_caregivers("a", "b", None)

    for _ in range(2):
        log_df = extract.log_changes(deliver.workspace, CAREGIVER)
        assert to_multiset(log_df) == to_multiset(
            [*initial_changes, (3, "added", 1, "b"), (3, "removed", 2, None)]
        )


def test_extract_start_time_is_converted_to_utc():
    assert parse_since("2023-11-30T01:00:00+02:00") == datetime(2023, 11, 29, 23)
    assert parse_since(date(2023, 11, 30)) == datetime(2023, 11, 30)


def test_validation_writes_every_row_unchanged_to_table_or_quarantine(spark, tangled):
    workspace = create_workspace(spark, tangled)
    monthly_df = open_archive(spark, tangled)["disability_monthly"]
    intake.validate_monthly_files(workspace, monthly_df)

    table = workspace.table(intake.VALIDATED)
    assert to_multiset(table.read()) + to_multiset(
        table.read(QUARANTINE).drop("verdict")
    ) == to_multiset(monthly_df)
    assert ("ok",) not in to_multiset(table.read(QUARANTINE).select("verdict"))


def test_tied_ratings_are_quarantined_and_older_ones_are_not(deliver):
    older_rating = rating("1", 5, rated_on=20220101)
    deliver.monthly(
        DECEMBER,
        "all",
        older_rating,
        rating("1", 10),
        rating("01", 20),
        rating("2", 30),
    )

    accepted_df = intake.select_latest_ratings(deliver.workspace)

    rejected_df = deliver.workspace.table(intake.LATEST_RATINGS).read(QUARANTINE)
    assert to_multiset(accepted_df.select("participant_id", "percentage")) == {
        (2, 30): 1
    }
    assert to_multiset(
        rejected_df.select("participant_id", "percentage")
    ) == to_multiset([(1, 10), (1, 20)])


def test_key_repair_is_idempotent(spark, sample):
    workspace = create_workspace(spark, sample, stored=[IDENTITY, DISABILITY])
    first_df = maintenance.repair_disability_keys(workspace)
    second_df = maintenance.repair_disability_keys(workspace)

    assert ("repaired",) in to_multiset(first_df.select("outcome"))
    assert ("repaired",) not in to_multiset(second_df.select("outcome"))
    assert to_multiset(workspace.table(DISABILITY).read()) == to_multiset(
        first_df.drop("outcome")
    )


def test_deduplication_archives_exactly_the_removed_rows(spark, tangled):
    workspace = create_workspace(spark, tangled, stored=[DISABILITY])
    table = workspace.table(DISABILITY)
    before = to_multiset(table.read())
    stop(maintenance.deduplicate_disability, workspace, at=DISABILITY)
    assert to_multiset(table.read()) == before

    maintenance.deduplicate_disability(workspace)

    archived = {
        row[:-1]: row.removed_copies
        for row in table.read(maintenance.REMOVED).collect()
    }
    assert archived and archived == before - to_multiset(table.read())
