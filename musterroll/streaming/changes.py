"""Streaming jobs that deduplicate the association log, emitting each distinct change once."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    percentile_approx,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from musterroll.functions.times import interval_literal, timestamp_literal, to_utc_ntz
from musterroll.jobs.workspace import Workspace
from musterroll.operators.latest import get_new_rows
from musterroll.schemas import ASSOCIATION
from musterroll.sources.scratch import ScratchFolder, observe_metrics
from musterroll.sources.stored_table import ROWS
from musterroll.streaming import runner
from musterroll.streaming.runner import Change, Pace

DISTINCT_CHANGES = "distinct_changes"
TIMELY_CHANGES = "timely_changes"

# Parts of `TIMELY_CHANGES`: rows deferred to the next rebuild, and the deduplication state.
SET_ASIDE, RECENT = "set_aside", "recent"

ON_TIME = "on_time"

CHANGE_COLUMNS = [name for name in ASSOCIATION.names if name != "ingested_at"]


def deduplicate(workspace: Workspace, trigger: Pace = Pace()) -> StreamingQuery:
    """Append each distinct change once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side first. A change is new when its earliest and latest batch times match.
    """
    new_changes_df = (
        runner.read_association_stream(workspace, trigger)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*CHANGE_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    table = workspace.table(DISTINCT_CHANGES)
    return runner.start(
        new_changes_df, table, lambda df, _: Change(append={ROWS: df}), trigger
    )


def route_late_rows(
    workspace: Workspace,
    trigger: Pace = Pace(),
    lateness: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Like `deduplicate`, but bound the state by retaining each change only for ``lateness``.

    Rows that cannot be checked against the state are deferred intact to the next rebuild, tagged
    with a ``route``: 'undated', 'late', or 'postdated' if they would stay in state too long. A
    Spark watermark would silently drop such rows, so a custom watermark is stored with the table.

    The watermark follows each batch's median ingestion time, using only rows ingested before their
    file arrived. This prevents a future-dated outlier from making on-time rows look late.
    """
    table = workspace.table(TIMELY_CHANGES)
    modified_at = col("modified_at")
    ingested_at = col("ingested_at")
    max_delay = interval_literal(lateness)

    def process_batch(batch_df: DataFrame, scratch: ScratchFolder) -> Change:
        last_load = datetime.fromisoformat(table.notes().get("last_load", "0001-01-01"))
        route = (
            when(modified_at.isNull() | ingested_at.isNull(), "undated")
            .when(
                modified_at
                < greatest(ingested_at, timestamp_literal(last_load)) - max_delay,
                "late",
            )
            .when(modified_at > ingested_at + max_delay, "postdated")
            .otherwise(ON_TIME)
        )
        routed_df = batch_df.withColumn("route", route)
        is_on_time = col("route") == ON_TIME
        valid_ingested_at = when(
            is_on_time & (ingested_at <= col("landed")), ingested_at
        )
        observed_df, metrics = observe_metrics(
            routed_df, last_load=percentile_approx(valid_ingested_at, 0.5)
        )
        deferred_draft = table.draft(observed_df.filter(~is_on_time).drop("landed"))
        last_load = max(last_load, metrics.get["last_load"] or last_load)

        changes_df = routed_df.filter(is_on_time).select(*CHANGE_COLUMNS)
        recent_df = table.read(RECENT, or_empty=changes_df.schema)
        new_draft = table.draft(get_new_rows(changes_df, recent_df))
        return Change(
            replace={
                RECENT: recent_df.union(new_draft.rows).filter(
                    modified_at >= timestamp_literal(last_load) - max_delay
                )
            },
            append={ROWS: new_draft, SET_ASIDE: deferred_draft},
            notes={"last_load": last_load.isoformat()},
        )

    arrival_time = to_utc_ntz(col("_metadata.file_modification_time")).alias("landed")
    return runner.start(
        runner.read_association_stream(workspace, trigger, arrival_time),
        table,
        process_batch,
        trigger,
    )
