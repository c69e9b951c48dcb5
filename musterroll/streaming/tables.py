"""Streaming jobs that maintain the identity, caregiver and rating tables.

Each job retains enough state that its table depends only on the rows received so far, regardless
of arrival order or batch boundaries. Each batch writes only the rows that it changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from musterroll.functions.records import pad_percentage
from musterroll.jobs import summaries
from musterroll.jobs.workspace import Workspace
from musterroll.operators.latest import get_max_row_per_key
from musterroll.plans import caregivers, disability, identity, links
from musterroll.plans.disability import PARTICIPANT_COLUMN, RATING_KEY
from musterroll.schemas import PERCENTAGE_COLUMN
from musterroll.sources.scratch import ScratchFolder
from musterroll.streaming import keyed, runner
from musterroll.streaming.runner import Change, Pace

LIVE_IDENTITIES = "live_identities"
LIVE_CAREGIVERS = "live_caregivers"
LIVE_RATINGS = "live_ratings"

# The part of `LIVE_IDENTITIES` that accumulates the link states from every batch.
LINK_STATES = "link_states"


def maintain_identities(workspace: Workspace, trigger: Pace = Pace()) -> StreamingQuery:
    """Incrementally maintain a `keyed` identity table that matches a full rebuild.

    A changed link affects other persons sharing its identifier, which a state store keyed by link
    cannot look up. Link states are therefore stored with the table and searched for those affected.
    """
    table = workspace.table(LIVE_IDENTITIES)
    sites = identity.resolve_identifier_sites(workspace.institutions(), workspace.rules)

    def process_batch(batch_df: DataFrame, scratch: ScratchFolder) -> Change:
        changed_draft = table.draft(links.link_states(batch_df))
        states_df = table.read(
            LINK_STATES, or_empty=changed_draft.rows.schema
        ).unionByName(changed_draft.rows)
        affected_df, identities_df = identity.rebuild_affected_persons(
            states_df, changed_draft.rows, sites, scratch
        )
        change = keyed.upsert(table, identities_df, ["icn"], touched=affected_df)
        return Change(
            append={**change.append, LINK_STATES: changed_draft}, notes=change.notes
        )

    associations_df = links.filter_identity_sites(
        runner.read_association_stream(workspace, trigger), workspace.rules
    )
    return runner.start(associations_df, table, process_batch, trigger)


def maintain_caregivers(workspace: Workspace, trigger: Pace = Pace()) -> StreamingQuery:
    """Maintain the latest eligible caregiver record per EDIPI in a `keyed` table.

    Batches never read the target table. The EDIPI lookup is refreshed when the stream starts.
    """
    table = workspace.table(LIVE_CAREGIVERS)
    owners_table = workspace.table(summaries.EDIPI_OWNERS)
    summaries.edipi_owners(workspace)

    def process_batch(batch_df: DataFrame, scratch: ScratchFolder) -> Change | None:
        if not (paths := runner.collect_feed_file_paths(batch_df)):
            return None
        feed_df = workspace.caregiver_feed(scratch).read_files(paths)
        eligible_df = caregivers.eligible_records(feed_df, workspace.rules)
        updates_df = caregivers.build_deduplicated_updates(
            eligible_df, owners_table.read()
        )
        return keyed.upsert(
            table, updates_df, ["edipi"], precedence=caregivers.PRECEDENCE_COLUMNS
        )

    return runner.start(
        runner.read_caregiver_file_stream(workspace, trigger),
        table,
        process_batch,
        trigger,
    )


def maintain_ratings(workspace: Workspace, trigger: Pace = Pace()) -> StreamingQuery:
    """Maintain the latest rating per participant and month, unless tied; see `get_current_ratings`.

    A row in a later batch may tie with a rating and invalidate it, in which case the participant
    falls back to an earlier month. To detect ties, the state holds each month's latest row twice,
    ordered by a random tiebreaker in opposite directions. The two match only if there is no tie.
    """
    table = workspace.table(LIVE_RATINGS)
    percentage = pad_percentage(col("percentage")).alias(PERCENTAGE_COLUMN)
    high_tiebreak = struct("rating_date", "lot", percentage, "pt_indicator")
    low_tiebreak = struct("rating_date", bitwise_not("lot").alias("lot"))
    latest_ratings_df = (
        disability.parse_monthly_ratings(runner.read_monthly_stream(workspace, trigger))
        .dropna(subset=PARTICIPANT_COLUMN)
        .withColumn("lot", xxhash64(expr("uuid()")))
        .groupBy(*RATING_KEY)
        .agg(F.max(high_tiebreak).alias("last"), F.max(low_tiebreak).alias("first"))
    )

    def process_batch(batch_df: DataFrame, scratch: ScratchFolder) -> Change:
        changed_df = scratch.save(batch_df)
        unambiguous_df = changed_df.filter("last.lot = ~first.lot")
        updates_df = unambiguous_df.select(*RATING_KEY, "last.*").drop("lot")
        return keyed.upsert(table, updates_df, RATING_KEY, touched=changed_df)

    return runner.start(latest_ratings_df, table, process_batch, trigger)


def get_current_ratings(workspace: Workspace) -> DataFrame:
    """Return each participant's streamed rating from the latest month with an unambiguous one."""
    monthly_df = keyed.read(workspace.table(LIVE_RATINGS))
    return get_max_row_per_key(
        monthly_df, [PARTICIPANT_COLUMN], monthly_df.drop(PARTICIPANT_COLUMN).columns
    )
