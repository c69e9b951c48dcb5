"""Check that every query with an exact result returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from musterroll.queries import (
    caregiver_reports,
    caregivers,
    checks,
    deliveries,
    disability,
    disability_files,
    links,
    matching,
    person_graph,
    storage,
    streams,
)
from tests.support import to_multiset, run_sql

SQL_BY_QUERY = {
    links.current_links: links.CURRENT_LINKS_SQL,
    links.last_active_links: links.LAST_ACTIVE_LINKS_SQL,
    links.persons_with_many_identifiers: links.PERSONS_WITH_MANY_IDENTIFIERS_SQL,
    links.identifiers_with_many_persons: links.IDENTIFIERS_WITH_MANY_PERSONS_SQL,
    links.unambiguous_links: links.UNAMBIGUOUS_LINKS_SQL,
    links.person_crosswalk: links.PERSON_CROSSWALK_SQL,
    links.association_log_compaction: links.ASSOCIATION_LOG_COMPACTION_SQL,
    links.link_validity_intervals: links.LINK_VALIDITY_INTERVALS_SQL,
    links.site_quality_report: links.SITE_QUALITY_REPORT_SQL,
    links.edipi_owner_ranking: links.EDIPI_OWNER_RANKING_SQL,
    links.edipi_source_disagreement: links.EDIPI_SOURCE_DISAGREEMENT_SQL,
    caregivers.caregiver_feed_read: caregivers.STAGED_FEED_SQL,
    caregivers.caregiver_latest_per_pair: caregivers.LATEST_PER_PAIR_SQL,
    caregivers.caregiver_updates: caregivers.CAREGIVER_UPDATES_SQL,
    caregivers.caregiver_initial_load: caregivers.INITIAL_CAREGIVERS_SQL,
    caregivers.caregiver_rebuild_job: caregivers.REBUILT_CAREGIVERS_SQL,
    caregivers.caregiver_update_job: caregivers.UPDATED_CAREGIVERS_SQL,
    caregivers.caregiver_update_restart: caregivers.UPDATED_CAREGIVERS_SQL,
    caregivers.caregiver_file_replay: caregivers.CAREGIVERS_FILE_BY_FILE_SQL,
    caregivers.caregiver_merge_if_newer: caregivers.CAREGIVERS_MERGED_IF_NEWER_SQL,
    caregivers.caregiver_update_with_endings: caregivers.CAREGIVERS_WITH_ENDINGS_SQL,
    caregivers.caregiver_quarantine_release: caregivers.RELEASED_CAREGIVERS_SQL,
    caregivers.caregiver_change_log: caregivers.CAREGIVER_CHANGES_SQL,
    caregiver_reports.caregiver_feed_reconciliation: caregiver_reports.FEED_RECONCILIATION_SQL,
    caregiver_reports.caregiver_merge_conflicts: caregiver_reports.MERGE_CONFLICTS_SQL,
    caregiver_reports.caregivers_without_edipi: caregiver_reports.CAREGIVERS_WITHOUT_EDIPI_SQL,
    caregiver_reports.caregiver_missed_revocations: caregiver_reports.MISSED_REVOCATIONS_SQL,
    caregiver_reports.caregiver_edipi_as_of: caregiver_reports.EDIPI_AS_OF_SQL,
    caregiver_reports.caregiver_eligibility_spells: caregiver_reports.ELIGIBILITY_SPELLS_SQL,
    caregiver_reports.caregiver_status_transitions: caregiver_reports.STATUS_TRANSITIONS_SQL,
    disability.disability_initial_load: disability.INITIAL_DISABILITY_SQL,
    disability.disability_job: disability.REBUILT_DISABILITY_SQL,
    disability.disability_monthly_backfill: disability.BACKFILLED_DISABILITY_SQL,
    disability.disability_latest_unambiguous: disability.LATEST_UNAMBIGUOUS_SQL,
    disability.disability_join_fanout: disability.JOIN_FANOUT_SQL,
    disability.disability_merge_preview: disability.MERGE_PREVIEW_SQL,
    disability.disability_rating_changes: disability.RATING_CHANGES_SQL,
    disability.disability_source_disagreement: disability.SOURCE_DISAGREEMENT_SQL,
    disability.deceased_participants_listed: disability.LISTED_DECEASED_SQL,
    disability.disability_key_repair: disability.KEY_REPAIR_SQL,
    disability.disability_table_dedup: disability.DEDUPLICATED_DISABILITY_SQL,
    disability_files.rating_file_read: disability_files.TYPED_RATING_LINES_SQL,
    disability_files.monthly_file_read: disability_files.TYPED_MONTHLY_ROWS_SQL,
    disability_files.monthly_file_validation: disability_files.MONTHLY_VERDICTS_SQL,
    disability_files.monthly_type_inference: disability_files.INFERRED_TYPES_SQL,
    checks.pow_gap_check_job: checks.POW_GAP_COUNTS_SQL,
    checks.pow_gap_persons: checks.POW_GAP_PERSONS_SQL,
    checks.changed_rows_extract_job: checks.CHANGED_ROWS_SQL,
    checks.eligibility_by_edipi: checks.ELIGIBILITY_BY_EDIPI_SQL,
    checks.stored_key_audit: checks.STORED_KEY_AUDIT_SQL,
    checks.stale_edipis: checks.STALE_EDIPIS_SQL,
    checks.all_jobs_entry_point: checks.OUTPUT_SIZES_SQL,
    deliveries.pending_files: deliveries.PENDING_FILES_SQL,
    deliveries.run_history_upsert: deliveries.RECORDED_RUNS_SQL,
    deliveries.late_rows_by_file: deliveries.LATE_ROWS_BY_FILE_SQL,
    deliveries.file_volume_anomalies: deliveries.FILE_VOLUME_ANOMALIES_SQL,
    streams.stream_identity_table: streams.LIVE_IDENTITIES_SQL,
    streams.stream_caregiver_merge: streams.LIVE_CAREGIVERS_SQL,
    streams.stream_disability_ratings: streams.LIVE_RATINGS_SQL,
    streams.stream_association_dedup: streams.DISTINCT_CHANGES_SQL,
    streams.stream_late_row_routing: streams.ROUTED_CHANGES_SQL,
    streams.stream_site_activity: streams.SITE_ACTIVITY_SQL,
    streams.stream_pow_alerts: streams.POW_ALERTS_SQL,
    streams.stream_caregiver_edipi_match: streams.EDIPI_MATCHES_SQL,
    person_graph.person_clusters: person_graph.PERSON_CLUSTERS_SQL,
    person_graph.merged_person_survivors: person_graph.MERGE_SURVIVORS_SQL,
    person_graph.pow_gap_alias_distance: person_graph.ALIAS_DISTANCES_SQL,
    matching.duplicate_participant_candidates: matching.DUPLICATE_PARTICIPANTS_SQL,
    caregiver_reports.veteran_care_coverage: caregiver_reports.VETERAN_COVERAGE_SQL,
    disability.disability_quarantine_release: disability.RELEASED_DISABILITY_SQL,
    disability.monthly_folder_intake_job: disability.MONTH_COUNTS_SQL,
    storage.association_delivery_archive_job: storage.DELIVERY_TOTALS_SQL,
    storage.plain_folder_publish_job: storage.PUBLICATION_MANIFEST_SQL,
    storage.storage_cleanup_job: storage.TABLE_CONTENTS_SQL,
}

CASES = [
    (query, archive)
    for query in SQL_BY_QUERY
    for archive in ("sample", "tangled", "empty")
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, yielding futures for their dtypes and rows."""

    def run_query(query, archive):
        result_df = query(spark, archive)
        return result_df.dtypes, to_multiset(result_df)

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["archive"])
        for item in selected
    ]
    with ThreadPoolExecutor(6) as executor:
        yield {
            (query, archive): executor.submit(
                run_query, query, request.getfixturevalue(archive)
            )
            for query, archive in cases
        }
        executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "archive"), CASES)
def test_query_matches_reference_sql(results, request, query, archive):
    expected_dtypes, expected_rows = run_sql(
        request.getfixturevalue(archive), SQL_BY_QUERY[query]
    )

    actual_dtypes, actual_rows = results[query, archive].result()

    assert expected_rows or archive == "empty", "the archive should exercise this query"
    assert actual_dtypes == expected_dtypes
    assert actual_rows == to_multiset(expected_rows)
