"""Test streams across micro-batches: corrections from later files and idempotent restarts."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from musterroll.jobs import cleanup
from musterroll.jobs.drill import FaultInjectingWorkspace
from musterroll.jobs.workspace import DISABILITY
from musterroll.plans.identity import DuplicateInstitutionCodeError
from musterroll.schemas import CAREGIVER_FEED, PERCENTAGE_COLUMN
from musterroll.streaming import changes, edipi_match, keyed, monitors, tables
from musterroll.streaming.runner import Pace
from tests.deliveries import BENEFITS, DEFENCE, case, day, link, rating
from tests.support import to_multiset


@pytest.fixture
def catch_up(deliver):
    """Provide a helper that streams all available files and returns the output table."""

    def run_stream(job, table_name, trigger=Pace()):
        job(deliver.workspace, trigger).awaitTermination()
        return deliver.workspace.table(table_name)

    return run_stream


def remove_last_checkpoint_commit(table):
    """Delete the last checkpoint commit to simulate a crash right after the table commit."""
    for commit_file in Path(table.path, "_stream", "commits").glob(
        f"*{table.notes()['batch']}*"
    ):
        commit_file.unlink()


def test_later_batches_clear_restore_and_delete_identities(deliver, catch_up):
    def refresh_identities():
        table = catch_up(tables.maintain_identities, tables.LIVE_IDENTITIES)
        return to_multiset(keyed.read(table).select("icn", "edipi"))

    deliver.associations(20, link("ann", DEFENCE, "e1", on=5))
    assert refresh_identities() == {("ann", "e1"): 1}
    deliver.associations(21, link("bob", DEFENCE, "e1", on=6))
    assert refresh_identities() == {("ann", None): 1, ("bob", None): 1}
    # This file is dated weeks before the others, and its delete event for ann is stale.
    deliver.associations(
        1,
        link("bob", DEFENCE, "e1", on=7, op_code="D"),
        link("ann", DEFENCE, "e1", op_code="D"),
    )
    assert refresh_identities() == {("ann", "e1"): 1}


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (tables.maintain_identities, tables.LIVE_IDENTITIES),
        (tables.maintain_caregivers, tables.LIVE_CAREGIVERS),
        (tables.maintain_ratings, tables.LIVE_RATINGS),
    ],
)
def test_single_row_batch_writes_incrementally_and_compaction_preserves_rows(
    spark, deliver, catch_up, job, name
):
    for arrival_day, icns in {
        1: [str(number) for number in range(200)],
        2: ["7"],
    }.items():
        deliver.associations(
            arrival_day,
            *(link(icn, DEFENCE, f"e{icn}", on=arrival_day) for icn in icns),
        )
        deliver.feed(arrival_day, *(case(icn, on=arrival_day) for icn in icns))
        deliver.monthly(
            date(2023, 12, 31),
            arrival_day,
            *(rating(icn, 10, arrival_day) for icn in icns),
        )
        table = catch_up(job, name)

    _, second_batch_folder = table.folders(keyed.CHANGES)
    assert spark.read.parquet(second_batch_folder).count() <= 2
    expected_rows = to_multiset(keyed.read(table))
    cleanup.compact_table(table)
    assert to_multiset(keyed.read(table)) == expected_rows
    assert table.read(keyed.CHANGES).count() == len(expected_rows) == 200


def test_identity_stream_fails_to_start_on_duplicate_institution_code(deliver):
    deliver.institutions({DEFENCE: "200DOD", BENEFITS: "200DOD"})
    with pytest.raises(DuplicateInstitutionCodeError):
        tables.maintain_identities(deliver.workspace)


def test_out_of_order_record_does_not_overwrite_newer_record(deliver, catch_up):
    deliver.associations(1, link("ann", DEFENCE, "e1"))
    deliver.feed(1, case("ann", "newer", on=9))
    deliver.feed(2, case("ann", "older", on=3))
    deliver.csv("caregiver_feed/manifest.json", ["{}"], [])

    table = catch_up(
        tables.maintain_caregivers, tables.LIVE_CAREGIVERS, Pace(files_per_batch=1)
    )

    assert table.version() == 2
    assert to_multiset(keyed.read(table).select("edipi", "status")) == {
        ("e1", "newer"): 1
    }


def test_each_feed_file_is_parsed_using_its_own_header(deliver, catch_up):
    deliver.associations(1, *(link(icn, DEFENCE, icn.upper()) for icn in "abc"))
    deliver.csv(
        "caregiver_feed/1.csv", ["case_id", *CAREGIVER_FEED.names[::-1]], [case("a")]
    )
    catch_up(tables.maintain_caregivers, tables.LIVE_CAREGIVERS)
    deliver.feed(2, case("b", "two"))
    deliver.csv(
        "caregiver_feed/late/3.csv", CAREGIVER_FEED.names[::-1], [case("c", "three")]
    )

    table = catch_up(tables.maintain_caregivers, tables.LIVE_CAREGIVERS)
    matches_table = catch_up(edipi_match.match_edipi_reports, edipi_match.EDIPI_MATCHES)

    statuses_df = keyed.read(table).select("edipi", "status")
    assert to_multiset(statuses_df) == to_multiset(
        [("A", "Approved"), ("B", "two"), ("C", "three")]
    )
    assert to_multiset(matches_table.read().select("edipi")) == to_multiset("ABC")


@pytest.mark.parametrize(
    "job", [tables.maintain_caregivers, edipi_match.match_edipi_reports]
)
def test_stream_fails_on_feed_file_with_missing_column(deliver, job):
    deliver.csv("caregiver_feed/1.csv", CAREGIVER_FEED.names[:-1], [case("ann")])
    with pytest.raises(
        StreamingQueryException, match=r"1\.csv lacks the columns created_date"
    ):
        job(deliver.workspace).awaitTermination()


def test_processing_time_trigger_ingests_new_files_while_running(deliver):
    query = changes.deduplicate(deliver.workspace, Pace(every="1 second"))
    try:
        for arrival_day in (1, 2):
            deliver.associations(
                arrival_day, link("ann", 1, "x"), link(f"new {arrival_day}", 1, "y")
            )
            query.processAllAvailable()
    finally:
        query.stop()
    deduplicated_df = deliver.workspace.table(changes.DISTINCT_CHANGES).read()
    assert to_multiset(deduplicated_df.select("icn")) == to_multiset(
        [("ann",), ("new 1",), ("new 2",)]
    )


def test_conflicting_tie_in_later_batch_invalidates_rating(deliver, catch_up):
    def refresh_ratings():
        catch_up(tables.maintain_ratings, tables.LIVE_RATINGS)
        return to_multiset(
            tables.get_current_ratings(deliver.workspace).select(
                "participant_id", PERCENTAGE_COLUMN
            )
        )

    december = date(2023, 12, 31)
    january = date(2024, 1, 31)
    deliver.monthly(december, "a", rating("1", 10))
    deliver.monthly(january, "a", rating("1", 20), rating("2", 30))
    assert refresh_ratings() == to_multiset([(1, "020"), (2, "030")])
    deliver.monthly(january, "b", rating("1", 20), rating("2", 40))
    assert refresh_ratings() == to_multiset([(1, "010")])
    deliver.monthly(january, "c", rating("2", 50, rated_on=20240101))
    assert refresh_ratings() == to_multiset([(1, "010"), (2, "050")])


def test_change_is_emitted_exactly_once_despite_failures_before_and_after_commit(
    deliver, catch_up
):
    first = link("ann", DEFENCE, None, modified_at=None)
    second = link("bob", DEFENCE, "e2")
    deliver.associations(1, first, first)
    with pytest.raises(StreamingQueryException, match="stopped before version 1"):
        failing_workspace = FaultInjectingWorkspace(
            deliver.workspace, changes.DISTINCT_CHANGES
        )
        changes.deduplicate(failing_workspace).awaitTermination()
    remove_last_checkpoint_commit(
        catch_up(changes.deduplicate, changes.DISTINCT_CHANGES)
    )
    deliver.associations(2, {**first, "ingested_at": day(30)}, second)

    table = catch_up(changes.deduplicate, changes.DISTINCT_CHANGES)

    assert to_multiset(table.read().select("icn")) == to_multiset([("ann",), ("bob",)])


def test_replayed_batch_is_not_double_counted(deliver, catch_up):
    deliver.associations(1, link("ann", DEFENCE, "e1"))
    remove_last_checkpoint_commit(
        catch_up(monitors.count_site_activity, monitors.SITE_ACTIVITY)
    )
    deliver.associations(
        2, link("bob", DEFENCE, "e2"), link("bob", DEFENCE, "e2", op_code=None)
    )

    table = catch_up(monitors.count_site_activity, monitors.SITE_ACTIVITY)

    assert to_multiset(keyed.read(table)) == {
        (DEFENCE, day(1).date(), 2, 0, 0, 1, day(1)): 1
    }


def test_alert_is_emitted_immediately_and_never_retracted(deliver, catch_up, frame):
    def refresh_alerts():
        return to_multiset(
            keyed.read(catch_up(monitors.raise_pow_alerts, monitors.POW_ALERTS))
        )

    deliver.workspace.table(DISABILITY).overwrite(
        frame("icn string", ("bob",), (None,))
    )
    flagged_links = (
        link(icn, 1, "x", on=5, pow_flag="Y") for icn in ("ann", "bob", None)
    )
    deliver.associations(1, *flagged_links)
    assert refresh_alerts() == {("ann", day(5), day(5), 1): 1}
    delete_event = link("ann", 1, "x", on=9, op_code="D")
    late_event = link("ann", 2, "y", pow_flag="Y")
    deliver.associations(2, delete_event, late_event)
    assert refresh_alerts() == {("ann", day(1), day(5), 2): 1}


def test_pair_is_matched_exactly_once_regardless_of_arrival_order(deliver, catch_up):
    deliver.feed(1, case("ann", on=8))
    deliver.associations(1, link("bob", DEFENCE, "e2", on=15))
    assert (
        catch_up(edipi_match.match_edipi_reports, edipi_match.EDIPI_MATCHES)
        .read()
        .isEmpty()
    )
    deliver.feed(2, case("ann", on=8), case("bob", on=8), case("bob", on=7))
    deliver.associations(
        2, link("ann", DEFENCE, "e1", on=1), link("bob", DEFENCE, "e2", on=15)
    )
    with pytest.raises(StreamingQueryException, match="stopped before version 2"):
        failing_workspace = FaultInjectingWorkspace(
            deliver.workspace, edipi_match.EDIPI_MATCHES
        )
        edipi_match.match_edipi_reports(failing_workspace).awaitTermination()

    table = catch_up(edipi_match.match_edipi_reports, edipi_match.EDIPI_MATCHES)

    assert to_multiset(table.read()) == to_multiset(
        [("ann", day(8), "e1", day(1)), ("bob", day(8), "e2", day(15))]
    )


def test_batch_prunes_week_partitions_outside_join_window(deliver, catch_up):
    june = datetime(2023, 6, 1)
    october = datetime(2023, 10, 1)
    deliver.feed(1, case("ann", created_date=june), case("bob", created_date=october))
    table = catch_up(edipi_match.match_edipi_reports, edipi_match.EDIPI_MATCHES)
    # Add a corrupt file to the October week partition so that scanning it would fail.
    (
        max(Path(table.path, edipi_match.EVENTS).glob("week=*")) / "broken.parquet"
    ).write_text("no")
    deliver.associations(
        1, link("ann", DEFENCE, "e1", ingested_at=june), link("cy", DEFENCE, "e3")
    )

    catch_up(edipi_match.match_edipi_reports, edipi_match.EDIPI_MATCHES)

    assert to_multiset(table.read()) == {("ann", june, "e1", june): 1}


@pytest.mark.parametrize("companions", [0, 2])
def test_future_dated_row_does_not_make_on_time_rows_late(
    deliver, catch_up, companions
):
    future_time = datetime(2024, 12, 1)
    future_event = link(
        "stray", 1, "x", modified_at=future_time, ingested_at=future_time
    )
    deliver.associations(1, future_event, *[link("ann", 1, "x")] * companions)
    if companions:
        (deliver.root / "site_associations/1.parquet").touch()
    catch_up(changes.route_late_rows, changes.TIMELY_CHANGES)
    deliver.associations(2, link("bob", 1, "y", on=2))

    table = catch_up(changes.route_late_rows, changes.TIMELY_CHANGES)

    assert table.read(changes.SET_ASIDE).isEmpty()


def test_expired_changes_are_evicted_from_state_and_their_duplicates_routed_as_late(
    deliver, catch_up
):
    early_event = link("early", 1, "x", on=1)
    recent_event = link("recent", 1, "x", on=20)
    deliver.associations(1, early_event, link("undated", 1, "x", modified_at=None))
    deliver.associations(
        20, recent_event, link("postdated", 1, "x", on=20, modified_at=day(28))
    )
    deliver.associations(27, early_event, {**recent_event, "ingested_at": day(27)})

    table = catch_up(
        changes.route_late_rows, changes.TIMELY_CHANGES, Pace(files_per_batch=1)
    )

    assert to_multiset(table.read().select("icn")) == to_multiset(
        [("early",), ("recent",)]
    )
    assert to_multiset(table.read(changes.RECENT).select("icn")) == to_multiset(
        [("recent",)]
    )
    assert to_multiset(
        table.read(changes.SET_ASIDE).select("icn", "route")
    ) == to_multiset(
        [("undated", "undated"), ("postdated", "postdated"), ("early", "late")]
    )
