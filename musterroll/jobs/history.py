"""Run history that lets the incremental jobs process each file exactly once.

A job commits its table together with the run metadata, then records the run in the history. A
failure before the commit changes nothing. After a failure between the two steps, the next run
recovers the history record from the commit metadata, so the same files are not merged twice.
"""

from dataclasses import asdict, astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from musterroll.schemas import RUN_HISTORY
from musterroll.sources.literals import create_dataframe
from musterroll.sources.stored_table import QUARANTINE, ROWS, StoredTable


@dataclass(frozen=True)
class Run:
    """A run's new watermark, file count, and row counts before and after deduplication."""

    job: str
    run_date: date
    watermark_ms: int | None
    file_count: int
    upsert_rows: int | None = None
    deduped_upsert_rows: int | None = None

    def to_note(self) -> dict:
        """Serialize the run to a JSON-compatible dict."""
        return {**asdict(self), "run_date": self.run_date.isoformat()}

    @classmethod
    def from_note(cls, metadata: dict) -> "Run":
        """Deserialize a run from the output of `to_note`."""
        return cls(**{**metadata, "run_date": date.fromisoformat(metadata["run_date"])})


class RunHistory:
    """Table-backed run history for ``job``, with runs identified by the ``key`` column."""

    def __init__(self, table: StoredTable, job: str, key: str) -> None:
        self.table = table
        self.job = job
        self.key = key

    def read(self) -> DataFrame:
        """Return all recorded runs, or an empty DataFrame if the table does not exist yet."""
        return self.table.read(or_empty=RUN_HISTORY)

    def watermark(self, default: int | None = None) -> int | None:
        """Return the timestamp of the latest file seen by a recorded run."""
        return last_watermark(self.read(), self.job, default)

    def record(self, run: Run) -> None:
        """Upsert a run, creating the table if needed. Runs on an empty folder are skipped."""
        if run.watermark_ms is None:
            return
        history_df, values = self.read(), asdict(run)
        is_match = (col("job") == self.job) & (col(self.key) == values[self.key])
        updated_df = history_df.withColumns(
            {
                name: when(is_match, value).otherwise(col(name))
                for name, value in values.items()
            }
        )
        run_df = create_dataframe(self.table.spark, RUN_HISTORY, astuple(run))
        inserted_df = run_df.join(history_df.filter(is_match), "job", "left_anti")
        # The table has only one row per run, so a single file is enough.
        merged_df = updated_df.unionByName(inserted_df).coalesce(1)
        self.table.commit(replace={ROWS: merged_df}, notes={self.job: run.to_note()})

    def commit_run(
        self,
        target: StoredTable,
        run: Run,
        df: DataFrame,
        conflicts_df: DataFrame | None = None,
    ) -> None:
        """Overwrite ``target`` with ``df`` and quarantine ``conflicts_df``, then record the run."""
        quarantined = {} if conflicts_df is None else {QUARANTINE: conflicts_df}
        target.commit(
            replace={ROWS: df}, append=quarantined, notes={self.job: run.to_note()}
        )
        self.record(run)

    def catch_up(self, target: StoredTable) -> None:
        """Recover the last run committed to ``target`` if it is missing from the history."""
        metadata = target.notes().get(self.job)
        if metadata and metadata != self.table.notes().get(self.job):
            self.record(Run.from_note(metadata))


def last_watermark(
    runs_df: DataFrame, job: str, default: int | None = None
) -> int | None:
    """Return the job's highest watermark in ``runs_df``, or ``default`` if it has no runs."""
    latest_run = runs_df.filter(col("job") == job).orderBy(desc("watermark_ms")).first()
    return latest_run.watermark_ms if latest_run else default
