"""Check reports against hand-computed results on small archives with ties, nulls and boundaries."""

from datetime import date, timedelta

import pytest

from musterroll.queries import caregiver_reports, checks, deliveries, disability, links
from musterroll.schemas import EVENT_TIME_COLUMN, PERCENTAGE_COLUMN
from tests.deliveries import BENEFITS, DEFENCE, case, day, link
from tests.support import to_multiset
from tests.tangled import write_archive

DECEMBER = date(2023, 12, 31)
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
INSTITUTION_CODES = [
    {"site_sid": DEFENCE, "institution_code": "200DOD"},
    {"site_sid": BENEFITS, "institution_code": "200CORP"},
]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, **tables):
        return to_multiset(
            query(
                spark,
                write_archive(tmp_path, {"institutions": INSTITUTION_CODES, **tables}),
            )
        )

    return run_report


def ended(icn, on=1, **other):
    return case(icn, "Revoked", on, benefits_end_date=date(2024, 3, 31), **other)


def stored(edipi, icn, on=1, percentage=None, **other):
    return {
        "edipi": edipi,
        "icn": icn,
        EVENT_TIME_COLUMN: day(on),
        PERCENTAGE_COLUMN: percentage,
        **other,
    }


def rated(participant_id, percentage, file_date=DECEMBER, **other):
    return dict(
        other,
        ptcpnt_id=participant_id,
        cmbned_degree_dsblty=percentage,
        file_date=file_date,
    )


def make_rating_line(line_no, participant_id, percentage, flag=""):
    return {
        "line_no": line_no,
        "line": f"{',' * 11}{flag},{percentage},,,{participant_id}",
    }


def listed(file_path, modification_time):
    return {
        "file_path": file_path,
        "folder": "associations",
        "modification_time": modification_time,
    }


def test_reconciliation_counts_each_row_at_first_failed_filter(report):
    rows = [case("ann", applicant_type=None), ended("ann", 9), case("bob"), case("ann")]
    rows += [
        case("ann", on=2),
        case("ann", "Revoked", 2, benefits_end_date=date(2024, 4, 1)),
    ]
    assert report(
        caregiver_reports.caregiver_feed_reconciliation,
        caregiver_feed=[{**row, "file_path": "a.csv"} for row in rows],
        site_associations=[link("ann", DEFENCE, "e1"), link("bob", DEFENCE, None)],
    ) == {("a.csv", 6, 1, 1, 1, 1, 2): 1}


def test_caregivers_without_edipi_reports_reason(report):
    unknown_icn, former_owner_icn, no_edipi_icn, owner_icn = (
        digit * 10 for digit in "1234"
    )
    log = [
        link(former_owner_icn, DEFENCE, "e1"),
        link(owner_icn, DEFENCE, "e1", on=2),
        link(no_edipi_icn, 1, "x"),
    ]
    feed = [
        case(icn)
        for icn in (None, unknown_icn, former_owner_icn, no_edipi_icn, owner_icn)
    ] + [case(former_owner_icn, on=3)]
    assert report(
        caregiver_reports.caregivers_without_edipi,
        caregiver_feed=feed,
        site_associations=log,
    ) == to_multiset(
        [(None, "malformed_icn", 1, day(1)), (unknown_icn, "unknown_person", 1, day(1))]
        + [
            (former_owner_icn, "edipi_taken", 2, day(3)),
            (no_edipi_icn, "no_edipi", 1, day(1)),
        ]
    )


def test_missed_revocation_requires_strictly_later_timestamp(report):
    assert report(
        caregiver_reports.caregiver_missed_revocations,
        caregiver_feed=[
            case("ann"),
            ended("ann", 2),
            case("tie"),
            ended("tie"),
            ended("never"),
        ],
        caregiver_staging=[stored("e1", "ann", status="Approved")],
    ) == {("ann", "veteran", day(1), day(2), "Revoked", date(2024, 3, 31), True): 1}


def test_edipi_as_of_join_includes_equal_timestamps(report):
    log = [
        link("ann", DEFENCE, edipi, on) for edipi, on in [("a", 2), ("b", 2), ("c", 3)]
    ]
    assert report(
        caregiver_reports.caregiver_edipi_as_of,
        caregiver_feed=[case("ann"), case("ann", on=2), case("ann", on=2), case(None)],
        site_associations=log,
    ) == to_multiset(
        [("ann", day(1), None, None, "c"), ("ann", day(2), "b", day(2), "c")]
    )


def test_eligibility_intervals_merge_when_adjacent_and_split_on_one_day_gap(report):
    def make_period(veteran_icn, start_day, end_date, status="Approved"):
        dates = {
            "dispositioned_date": date(2024, 3, start_day),
            "benefits_end_date": end_date,
        }
        return case("ann", status, veteran_icn=veteran_icn, **dates)

    feed = [
        make_period("a", 1, date(2024, 3, 5)),
        make_period(None, 6, date(2024, 3, 7)),
    ]
    feed += [make_period("b", 9, None), make_period("c", 8, None, "Denied")]
    assert report(
        caregiver_reports.caregiver_eligibility_spells, caregiver_feed=feed
    ) == to_multiset(
        [
            ("ann", date(2024, 3, 1), date(2024, 3, 7), 7, 2),
            ("ann", date(2024, 3, 9), date(2024, 4, 1), 24, 1),
        ]
    )


def test_transition_duration_starts_at_first_record_of_status(report):
    feed = [
        case("ann"),
        case("ann", on=2),
        ended("ann", 4),
        case("bob"),
        ended("bob", 2),
    ]
    feed += [case("bob", None, on=3), case("bob", on=2)]
    assert report(
        caregiver_reports.caregiver_status_transitions, caregiver_feed=feed
    ) == {("Approved", "Revoked", 2, 2, 2.0): 1}


def test_veteran_coverage_counts_cases_whose_latest_record_is_open(report):
    feed = [
        case("ann"),
        case("bob"),
        ended("bob", 2),
        case(None),
        ended("dee", veteran_icn="x"),
    ]
    feed += [ended("tie"), case("tie", applicant_type="Secondary Caregiver")]
    ratings = [
        stored("e", "veteran", *rating)
        for rating in [(1, "100"), (2, "030"), (2, None)]
    ]
    assert report(
        caregiver_reports.veteran_care_coverage,
        caregiver_feed=feed,
        caregiver_roster=[case("cy", veteran_icn="unrated")],
        disability_staging=ratings,
    ) == to_multiset([("veteran", 2, 1, True, "030"), ("unrated", 1, 1, False, None)])


def test_join_fanout_is_product_of_row_counts_per_participant(report):
    assert report(
        disability.disability_join_fanout,
        disability_roster=[
            {"ptcpnt_vet_id": raw_id} for raw_id in ("1", "2", "02", "3", "x")
        ],
        identity_correlations=[
            {"participant_id": raw_id} for raw_id in ("1", "2", " 2", None)
        ],
        rating_lines=[
            make_rating_line(line_no, raw_id, 10)
            for line_no, raw_id in enumerate("1222")
        ],
    ) == to_multiset([(2, 2, 2, 3, 12), (3, 1, 0, 0, 1), (None, 1, 0, 0, 1)])


def test_merge_preview_classifies_all_five_outcomes(report):
    edipis = {"1": "same", "2": "other", "3": "shared", "4": "shared", "5": "new"}
    target_rows = [
        stored("same", "a", 1, "010"),
        stored("shared", "a"),
        stored("other", "a", 1, "010"),
    ]
    preview = report(
        disability.disability_merge_preview,
        disability_monthly=[rated(participant_id, "10") for participant_id in "123456"],
        identity_correlations=[
            {"participant_id": n, "edipi": edipis[n]} for n in edipis
        ],
        disability_staging=[*target_rows, stored("other", "a", 1, "020")],
    )
    outcomes = [
        "unchanged",
        "update",
        "conflict",
        "conflict",
        "insert",
        "insert_without_key",
    ]
    assert [row[2:4] for row in sorted(preview)] == list(
        zip(outcomes, [1, 2, 1, 1, 0, 0])
    )


def test_rating_changes_compare_against_previous_unambiguous_month(report):
    rows = [rated("1", "10"), rated("1", "20", JANUARY), rated("1", "30", JANUARY)]
    rows += [rated("1", None, FEBRUARY), rated("2", None), rated("2", "N/A", JANUARY)]
    assert report(disability.disability_rating_changes, disability_monthly=rows) == {
        (1, FEBRUARY, DECEMBER, None, 10, None, None): 1
    }


def test_source_disagreement_ignores_nulls(report):
    values = [(20, "N"), ("", "Y"), ("", "N")]
    lines = [
        make_rating_line(line_no, "1", *value)
        for line_no, value in enumerate(values, 1)
    ]
    assert report(
        disability.disability_source_disagreement,
        disability_monthly=[rated("1", "10", dsbl_typ_cd="Y")],
        rating_lines=lines,
    ) == to_multiset(
        [(1, 1, 20, 10, "N", "Y", "both"), (3, 1, None, 10, "N", "Y", "indicator")]
    )


def test_deceased_status_uses_only_latest_file(report):
    rows = [
        rated(participant_id, "10", date_of_death="20231224") for participant_id in "12"
    ]
    rows += [rated("2", "10", JANUARY), rated("3", "10", date_of_death="20230230")]
    assert report(
        disability.deceased_participants_listed,
        disability_monthly=rows,
        identity_correlations=[
            {"participant_id": person_id, "icn": person_id} for person_id in "123"
        ],
        disability_staging=[stored(None, icn) for icn in "1123"],
    ) == {(1, "1", DECEMBER, date(2023, 12, 24), 2): 1}


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(report):
    rows = [stored("clash", "b"), stored("clash", "c"), stored(None, "d")]
    rows += [stored("copy", "a")] * 3
    audit = report(checks.stored_key_audit, disability_staging=rows)
    assert ("disability_staging", "edipi", 6, 1, 2, 2, 1, 3) in audit
    assert ("caregiver_staging", "icn", 0, 0, 0, 0, 0, 0) in audit


def test_eligibility_uses_latest_records_from_each_table(report):
    revoked = {"status": "Revoked", "status_termination_date": date(2024, 3, 31)}
    assert report(
        checks.eligibility_by_edipi,
        caregiver_staging=[
            stored("a", "old"),
            stored("a", "ann", 2, **revoked),
            stored("b", "bo"),
        ],
        disability_staging=[
            stored("a", "al", 3, "050"),
            stored("a", "al", 3),
            stored(None, "cy"),
        ],
    ) == to_multiset(
        [
            ("a", False, True, "050", None, 2, day(3)),
            ("b", True, False, None, None, 1, day(1)),
        ]
    )


def test_stale_edipis_reports_current_owner_and_current_edipi(report):
    assert report(
        checks.stale_edipis,
        disability_staging=[stored("e1", "ann")] * 2
        + [stored("e1", "bob"), stored(None, "cy")],
        identity_correlations=[
            {"icn": "ann", "edipi": "e2"},
            {"icn": "bob", "edipi": "e1"},
        ],
    ) == {("disability_staging", "e1", "ann", 2, "bob", "e2"): 1}


def test_site_quality_total_counts_distinct_persons(report):
    log = [link("ann", DEFENCE, "e1")] * 2 + [
        link("bob", DEFENCE, "e1"),
        link("ann", 9, None),
    ]
    log += [link("cy", DEFENCE, "e3", op_code="D")]
    assert report(links.site_quality_report, site_associations=log) == to_multiset(
        [
            (False, DEFENCE, "200DOD", 4, 3, 2, 2, 0, 2),
            (False, 9, None, 1, 1, 1, 0, 1, 1),
            (True, None, None, 5, 4, 3, 2, 1, 2),
        ]
    )


def test_crosswalk_sorts_sites_numerically_and_identifiers_lexicographically(report):
    log = [link("ann", 10, "abcd"), link("ann", 10, "ab"), link("ann", 9, "z", on=2)]
    log += [link("ann", 9, None, on=3), link("ann", 9, "gone", on=4, active_code="M")]
    assert report(links.person_crosswalk, site_associations=log) == {
        ("ann", 3, 2, "9=z|10=ab|10=abcd", day(2)): 1
    }


def test_stale_and_resent_rows_are_detected_only_against_earlier_files(report):
    def make_link_version(file_path, on, **other):
        return link("ann", DEFENCE, None, on, file_path=file_path, **other)

    log = [
        make_link_version("a", 2, ingested_at=day(3)),
        make_link_version("b", 1),
        make_link_version("c", 2),
    ]
    log += [make_link_version("c", 1, ingested_at=day(2) + timedelta(seconds=1))]
    assert report(
        deliveries.late_rows_by_file,
        site_associations=log,
        landing_files=[
            listed("a", 1),
            listed("b", 1),
            listed("c", 2),
            listed("empty", 3),
        ],
    ) == to_multiset(
        [("a", 1, 0, 0, 0), ("b", 1, 0, 0, 0), ("c", 2, 1, 1, 1), ("empty", 0, 0, 0, 0)]
    )


def test_file_volume_is_anomalous_only_below_one_third_or_above_twice_median(report):
    row_counts = {
        f"{index:02}": count for index, count in enumerate([6] * 14 + [2, 1, 12, 13])
    }
    result = report(
        deliveries.file_volume_anomalies,
        site_associations=[
            {"file_path": name} for name in row_counts for _ in range(row_counts[name])
        ],
        landing_files=[listed(name, int(name)) for name in row_counts],
    )
    assert [row[3:] for row in sorted(result)] == [(None, "unknown")] * 14 + [
        (6.0, status) for status in ("ok", "low", "ok", "high")
    ]
