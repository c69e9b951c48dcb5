"""Check that incrementally updated summaries match a full recomputation from the log."""

from pathlib import Path

import pytest

from musterroll.jobs import identity, summaries
from musterroll.plans import links
from musterroll.queries import links as link_queries
from musterroll.queries import shared_sql as sql
from musterroll.queries.replay import create_workspace
from tests.support import to_multiset, run_sql


@pytest.fixture
def summarise_first_half(deliver, tangled):
    """Provide a helper that runs a job on half the log, empties that file and delivers the rest."""

    def run_job(job):
        dtypes, rows = run_sql(tangled, "FROM site_associations")
        log = [dict(zip(dict(dtypes), row, strict=True)) for row in rows]
        deliver.associations(1, *log[::2])
        job(deliver.workspace)
        deliver.associations(1)
        deliver.associations(2, *log[1::2])
        return deliver.workspace

    return run_job


def test_edipi_lookup_updates_incrementally_from_new_files_only(
    summarise_first_half, tangled
):
    workspace = summarise_first_half(summaries.edipi_owners)
    for _ in range(2):
        owners_df = summaries.edipi_owners(workspace).select("edipi", "icn")
        assert to_multiset(owners_df) == to_multiset(
            run_sql(tangled, f"FROM {sql.EDIPI_OWNERS}")[1]
        )
    assert workspace.table(summaries.EDIPI_OWNERS).version() == 2


def test_log_compaction_preserves_current_links_and_is_idempotent(spark, tangled):
    workspace = create_workspace(spark, tangled, ["site_associations"])
    log_df = workspace.associations().read()
    compacted_df = summaries.compact_log(workspace)

    assert to_multiset(links.current_links(compacted_df)) == to_multiset(
        links.current_links(log_df)
    )
    assert to_multiset(links.compacted(compacted_df)) == to_multiset(compacted_df)


def test_log_compaction_requires_only_association_log(spark, tangled, tmp_path):
    file_name = "site_associations.parquet"
    (tmp_path / file_name).write_bytes(Path(tangled, file_name).read_bytes())
    compacted_df = link_queries.association_log_compaction(spark, str(tmp_path))
    assert to_multiset(compacted_df) == to_multiset(
        run_sql(tangled, link_queries.ASSOCIATION_LOG_COMPACTION_SQL)[1]
    )
