"""Test the delivery archiving, folder publishing and warehouse cleanup jobs on a real filesystem."""

from dataclasses import replace
from pathlib import Path

import pytest

from musterroll.jobs import archiving, cleanup, extract, publish
from musterroll.jobs.drill import InjectedFailureError, FaultInjectingWorkspace
from musterroll.jobs.workspace import CAREGIVER, DISABILITY, IDENTITY, Workspace
from musterroll.schemas import EVENT_TIME_COLUMN
from musterroll.sources.publication import get_archive_path, publish_rows
from musterroll.sources.stored_table import QUARANTINE, ROWS
from tests.deliveries import DEFENCE, day, link
from tests.support import to_multiset


def test_part_files_are_archived_exactly_once_including_late_arrivals(deliver):
    deliver.association_part(
        "a.parquet", 1, link("ann", DEFENCE, "1"), link("ann", DEFENCE, "1")
    )
    deliver.association_part("b/part-0.parquet", 1, link("bob", DEFENCE, "2", on=2))
    deliver.association_part(
        "c/data/part-0.parquet", 1, link(None, 1, "3", modified_at=None)
    )
    (deliver.root / "site_associations/c/_SUCCESS").touch()
    with pytest.raises(InjectedFailureError):
        archiving.run(FaultInjectingWorkspace(deliver.workspace, archiving.ARCHIVE))
    archiving.run(deliver.workspace)
    deliver.association_part("b/part-1.parquet", 1, link("cy", DEFENCE, "4", on=5))

    for _ in range(2):
        assert to_multiset(archiving.run(deliver.workspace)) == to_multiset(
            [
                ("associations/a.parquet", "file", 2, 1, day(1), day(1)),
                ("associations/b", "folder", 2, 2, day(2), day(5)),
                ("associations/c", "nested", 1, 0, None, None),
            ]
        )


def test_output_path_contains_only_latest_published_rows(spark, deliver, frame):
    def make_extract_workspace(since_day):
        rules = replace(deliver.workspace.rules, extract_since=day(since_day))
        outputs = {"caregiver_extract": f"{deliver.root}/partner/caregivers/"}
        return Workspace(
            spark, replace(deliver.workspace.config, rules=rules, outputs=outputs)
        )

    schema = f"edipi string, icn string, {EVENT_TIME_COLUMN} timestamp_ntz"
    df = frame(
        schema, ("e1", "ann", day(1)), (None, "bob", day(2)), (None, "bob", day(2))
    )
    deliver.workspace.table(IDENTITY).overwrite(df.drop(EVENT_TIME_COLUMN))
    deliver.workspace.table(CAREGIVER).overwrite(df)
    deliver.workspace.table(DISABILITY).overwrite(df.filter("icn = 'ann'"))
    extract.run(make_extract_workspace(1))

    manifest_df = publish.run(make_extract_workspace(2))

    published_df = spark.read.parquet(f"{deliver.root}/partner/caregivers")
    assert to_multiset(published_df) == {(None, "bob", day(2)): 2}
    assert to_multiset(manifest_df) == to_multiset(
        [
            ("identity", 3, 2, 1, 2, None, None),
            ("caregiver", 3, 2, 1, 2, day(1), day(2)),
            ("disability", 1, 0, 1, 1, day(1), day(1)),
            ("caregiver_extract", 2, 2, 0, 1, day(2), day(2)),
            ("disability_extract", 0, 0, 0, 0, None, None),
        ]
    )


def test_publish_archives_previous_output_and_rejects_folder_with_unrelated_files(
    spark, tmp_path
):
    output_path = f"{tmp_path}/out"
    for row_count in (3, 2):
        assert publish_rows(spark.range(row_count), output_path).count() == row_count
    [archived_path] = Path(get_archive_path(output_path)).iterdir()
    assert spark.read.parquet(str(archived_path)).count() == 3
    with pytest.raises(FileExistsError):
        publish_rows(spark.range(1), str(tmp_path))


def test_cleanup_compacts_and_deletes_own_unused_folders_but_only_lists_others(
    spark, deliver
):
    previous_workspace = Workspace(spark, deliver.workspace.config)
    current_workspace = deliver.workspace
    for workspace in (previous_workspace, current_workspace, current_workspace):
        table = workspace.table("any")
        table.commit(
            replace={ROWS: spark.range(2)}, append={QUARANTINE: spark.range(1)}
        )
    with pytest.raises(InjectedFailureError):
        cleanup.run(FaultInjectingWorkspace(current_workspace, "any"))

    for _ in range(2):
        unused_folders = {
            row.unused_folder
            for row in cleanup.run(current_workspace, versions_kept=1).collect()
        }

        assert table.version() == 4 and len(unused_folders) == 3
        active_folders = {*table.folders(), *table.folders(QUARANTINE)}
        assert len(active_folders) == 2
        assert (
            set(map(str, Path(table.path).glob("data-*")))
            == active_folders | unused_folders
        )
        assert (table.read().count(), to_multiset(table.read(QUARANTINE))) == (
            2,
            {(0,): 3},
        )
