"""The disability job: load the table from the roster and ratings, then upsert monthly files."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, collect_set, count, count_if, lit

from musterroll.functions.times import timestamp_literal
from musterroll.jobs.merging import KEY, merge_by_edipi
from musterroll.jobs.workspace import DISABILITY, IDENTITY, Workspace
from musterroll.operators.joins import found_in, missing_from
from musterroll.operators.merge import CONFLICT, INSERT, OVERWRITE, SUPERSEDED
from musterroll.plans import disability
from musterroll.plans.disability_files import split_rating_fields
from musterroll.schemas import (
    DISABILITY_TABLE,
    EVENT_TIME_COLUMN,
    MERGED_MONTH,
    MONTHLY_FILE,
    RATING_FILE,
)
from musterroll.session import run_concurrently
from musterroll.sources import files
from musterroll.sources.scratch import ScratchFolder
from musterroll.sources.stored_table import QUARANTINE, ROWS

JOB = "disability"

# Table metadata key that lists the months already merged.
MERGED_MONTHS = "merged_months"

# Table parts: the counts for each month merged after the initial load, and the updates released
# from quarantine.
MONTH_LOG, RELEASED = "months", "released"

_OUTDATED = "outdated"


def check_inputs(workspace: Workspace) -> None:
    """Raise if the roster lacks its column, or the rating or monthly file has too few fields."""
    workspace.disability_roster()
    for name, schema in {
        "rating_lines": RATING_FILE,
        "disability_monthly": MONTHLY_FILE,
    }.items():
        files.check_csv_width(workspace.spark, workspace.config.source(name), schema)


def run(workspace: Workspace) -> DataFrame:
    """Reload the table and upsert the configured month. Returns the table.

    Every run rebuilds from the roster, so a rerun produces the same table and quarantine.
    """
    table = workspace.table(DISABILITY)
    month = workspace.rules.monthly_file_date
    fields = workspace.monthly_fields().filter(col("file_date") == month)
    with ScratchFolder(workspace.spark, JOB) as scratch:
        steps = [
            partial(_parse_ratings, fields, scratch),
            partial(load_roster, workspace),
        ]
        (ratings, months), initial_rows = run_concurrently(workspace.spark, steps)

        merge = merge_by_edipi(
            initial_rows, _build_updates(workspace, ratings), workspace.rules, scratch
        )
        parts = {ROWS: merge.rows, QUARANTINE: merge.conflicts}
        table.commit(replace=parts, notes={MERGED_MONTHS: months})
    return table.read()


def load_roster(workspace: Workspace) -> DataFrame:
    """Overwrite the table with the roster joined to identities and ratings. Returns the table."""
    table = workspace.table(DISABILITY)
    with ScratchFolder(workspace.spark, JOB) as scratch:
        rows = disability.build_initial_rows(
            disability.get_roster_participants(workspace.disability_roster()),
            _read_identified_participants(workspace),
            scratch.save(
                disability.parse_file_ratings(
                    split_rating_fields(workspace.rating_lines())
                )
            ),
            workspace.rules,
        )
        table.commit(replace={ROWS: rows}, notes={MERGED_MONTHS: []})
    return table.read()


def backfill(workspace: Workspace) -> DataFrame:
    """Upsert all unmerged months, oldest first, in a single write. Returns the table.

    Merged months must be skipped, or their updates without an EDIPI would be inserted again. A
    late-arriving month does not overwrite rows from later months.
    """
    merged_months = workspace.table(DISABILITY).notes().get(MERGED_MONTHS)
    is_late = (
        col(EVENT_TIME_COLUMN)
        < timestamp_literal(date.fromisoformat(max(merged_months)))
        if merged_months
        else None
    )
    with ScratchFolder(workspace.spark, JOB) as scratch:
        ratings, months = _parse_ratings(_read_unmerged_fields(workspace), scratch)
        if months:
            _merge_months(workspace, ratings, months, is_late, scratch)
    return workspace.table(DISABILITY).read()


def take_months(workspace: Workspace) -> DataFrame:
    """Upsert like `backfill`, but one month at a time and without ever overwriting a newer row.

    This also protects a table that was adopted without `MERGED_MONTHS` metadata. Returns the
    `MONTH_LOG` with ``surviving_rows``, the number of each month's rows still in the table.
    """
    table = workspace.table(DISABILITY)
    with ScratchFolder(workspace.spark, JOB) as scratch:
        ratings, months = _parse_ratings(_read_unmerged_fields(workspace), scratch)
        for month in months:
            month_ratings = ratings.filter(
                col("file_date") == date.fromisoformat(month)
            )
            _merge_months(workspace, month_ratings, [month], lit(True), scratch)
    month_log = table.read(MONTH_LOG, or_empty=MERGED_MONTH)
    row_counts = (
        table.read().groupBy(EVENT_TIME_COLUMN).agg(count("*").alias("surviving_rows"))
    )
    log_with_ts = month_log.withColumn(
        EVENT_TIME_COLUMN, col("file_date").cast("timestamp_ntz")
    )
    return (
        log_with_ts.join(row_counts, EVENT_TIME_COLUMN, "left")
        .drop(EVENT_TIME_COLUMN)
        .fillna(0)
    )


def release_quarantine(workspace: Workspace) -> DataFrame:
    """Resolve quarantined updates with `disability.release_quarantined_ratings`.

    Updates for an EDIPI with a ``held`` row stay in quarantine for review; all others move to
    `RELEASED`. Returns the table with the ``outcome`` of each row.
    """
    table = workspace.table(DISABILITY)
    quarantined = table.read(QUARANTINE, or_empty=DISABILITY_TABLE)
    staged = table.draft(
        disability.release_quarantined_ratings(table.read(), quarantined)
    )
    held = staged.rows.filter(col("outcome") == "held")
    table.commit(
        replace={
            ROWS: staged.without("outcome"),
            QUARANTINE: found_in(quarantined, held, [KEY]),
        },
        append={RELEASED: missing_from(quarantined, held, [KEY])},
    )
    return staged.rows


def _read_unmerged_fields(workspace: Workspace) -> DataFrame:
    merged_months = workspace.table(DISABILITY).notes().get(MERGED_MONTHS, [])
    is_merged = col("file_date").isin(
        [date.fromisoformat(month) for month in merged_months]
    )
    return workspace.monthly_fields().filter(~is_merged)


def _parse_ratings(
    fields: DataFrame, scratch: ScratchFolder
) -> tuple[DataFrame, list[str]]:
    """Return the monthly ratings, materialized to avoid reparsing, and their sorted months."""
    ratings, metrics = scratch.save_measured(
        disability.parse_monthly_ratings(fields),
        months=collect_set(col("file_date").cast("string")),
    )
    return ratings, sorted(metrics["months"])


def _merge_months(
    workspace: Workspace,
    ratings: DataFrame,
    months: list[str],
    skip_if_outdated: Column | None,
    scratch: ScratchFolder,
) -> None:
    """Merge the months and log their counts, skipping outdated updates in ``skip_if_outdated``."""
    table = workspace.table(DISABILITY)
    updates = _build_updates(workspace, ratings)
    outcomes = [ratings.select("file_date", lit(None))]
    month = col(EVENT_TIME_COLUMN).cast("date")
    if skip_if_outdated is not None:
        flagged = scratch.save(disability.flag_outdated(updates, table.read()))
        is_outdated = skip_if_outdated & col("outdated")
        updates = flagged.filter(~is_outdated)
        outcomes.append(flagged.filter(is_outdated).select(month, lit(_OUTDATED)))
    batch_column = EVENT_TIME_COLUMN if len(months) > 1 else None
    merge = merge_by_edipi(
        table.read(), updates, workspace.rules, scratch, batch_column
    )

    merged_months = table.notes().get(MERGED_MONTHS, [])
    outcome = col("fate")
    run_number = array_position(
        lit(merged_months + months), col("file_date").cast("string")
    )
    month_log = (
        reduce(
            DataFrame.union,
            outcomes,
            merge.updates.select(month.alias("file_date"), "fate"),
        )
        .groupBy("file_date", run_number.cast("int").alias("run_number"))
        .agg(
            count_if(outcome.isNull()).alias("row_count"),
            count_if(outcome == INSERT).alias("inserted"),
            count_if(outcome == _OUTDATED).alias("outdated"),
            count_if(outcome == CONFLICT).alias("quarantined"),
            count_if(outcome.isin(OVERWRITE, SUPERSEDED)).alias("applied"),
        )
    )
    table.commit(
        replace={ROWS: merge.rows},
        append={QUARANTINE: merge.conflicts, MONTH_LOG: month_log},
        notes={MERGED_MONTHS: merged_months + months},
    )


def _read_identified_participants(workspace: Workspace) -> DataFrame:
    return disability.get_identified_participants(workspace.table(IDENTITY).read())


def _build_updates(workspace: Workspace, ratings: DataFrame) -> DataFrame:
    return disability.updates(
        disability.get_accepted_ratings(ratings),
        _read_identified_participants(workspace),
    )
