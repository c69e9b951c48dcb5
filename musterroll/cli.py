"""Run batch jobs, streaming jobs, named queries or ad hoc SQL, and manage the stored tables."""

import argparse
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from musterroll import queries
from musterroll.config import load_config
from musterroll.jobs import (
    all_jobs,
    archiving,
    caregiver,
    cleanup,
    disability,
    extract,
    gap_check,
    identity,
    intake,
    maintenance,
    migration,
    publish,
    summaries,
)
from musterroll.jobs.workspace import CAREGIVER, DISABILITY, Workspace
from musterroll.queries.replay import open_archive
from musterroll.session import build_session
from musterroll.sources.archive import TABLES
from musterroll.streaming import changes, edipi_match, monitors, tables
from musterroll.streaming.runner import Pace

JOBS = {
    "all": all_jobs.run,
    "identity": identity.run,
    "identity-with-deletes": partial(identity.run, with_deletes=True),
    "identity-rebuild": partial(identity.run, rebuild=True),
    "caregiver": caregiver.run,
    "caregiver-with-endings": partial(caregiver.run, with_endings=True),
    "caregiver-file-by-file": partial(caregiver.run, file_by_file=True),
    "caregiver-if-newer": caregiver.merge_if_newer,
    "release-caregiver-quarantine": caregiver.release_quarantine,
    "disability": disability.run,
    "disability-backfill": disability.backfill,
    "disability-intake": disability.take_months,
    "release-disability-quarantine": disability.release_quarantine,
    "gap-check": gap_check.run,
    "extract": extract.run,
    "publish": publish.run,
    "log-caregiver-changes": partial(extract.log_changes, source_name=CAREGIVER),
    "log-disability-changes": partial(extract.log_changes, source_name=DISABILITY),
    "type-monthly-files": intake.type_monthly_files,
    "validate-monthly-files": intake.validate_monthly_files,
    "select-latest-ratings": intake.select_latest_ratings,
    "compact-log": summaries.compact_log,
    "edipi-lookup": summaries.edipi_owners,
    "sketch-persons": summaries.sketch_persons,
    "link-history": maintenance.write_link_history,
    "repair-disability-keys": maintenance.repair_disability_keys,
    "deduplicate-disability": maintenance.deduplicate_disability,
    "archive-deliveries": archiving.run,
    "clean-up": cleanup.run,
}

# Jobs that return a summary. The others return personal data, which must not be logged.
_SUMMARISING_JOBS = (
    "all",
    "disability-intake",
    "gap-check",
    "publish",
    "validate-monthly-files",
    "archive-deliveries",
    "clean-up",
)

STREAMS = {
    "identities": tables.maintain_identities,
    "caregivers": tables.maintain_caregivers,
    "ratings": tables.maintain_ratings,
    "deduplicate": changes.deduplicate,
    "route-late-rows": changes.route_late_rows,
    "site-activity": monitors.count_site_activity,
    "pow-alerts": monitors.raise_pow_alerts,
    "edipi-matches": edipi_match.match_edipi_reports,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find every ``(spark, location) -> DataFrame`` function in `musterroll.queries`."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            signature = {"spark": SparkSession, "location": str, "return": DataFrame}
            if inspect.get_annotations(function) == signature:
                queries_by_name[name] = function
    return queries_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("musterroll").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="musterroll", description=__doc__)
    parser.set_defaults(run_date=None, since=None, month=None)
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser("run", help="run a batch job on the configured tables")
    run.add_argument("job", choices=JOBS)
    run.add_argument("--since", help="the time from which the extract takes rows")
    run.add_argument(
        "--month", type=date.fromisoformat, help="the date of the monthly file"
    )
    run.set_defaults(command=_run_job)

    stream = commands.add_parser(
        "stream", help="run a streaming job on the configured folders"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running, and look for files this often: '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.set_defaults(command=_run_stream)

    for command in (run, stream):
        command.add_argument("config", help="a TOML configuration file")
        command.add_argument(
            "--run-date", type=date.fromisoformat, help="today by default"
        )

    query = commands.add_parser(
        "query", help="run a named query; nothing stored is changed"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.set_defaults(command=_run_query)

    sql = commands.add_parser(
        "sql", help="run Spark SQL, with inputs and stored tables as views"
    )
    sql.add_argument("statement")
    sql.set_defaults(command=_run_sql)

    for command in (query, sql):
        command.add_argument(
            "location", help="an archive folder or a TOML configuration file"
        )
        command.add_argument(
            "--output", help="a new Parquet folder; without it, rows are shown"
        )

    adopt = commands.add_parser(
        "adopt", help="start a stored table from an existing one"
    )
    adopt.add_argument("table", choices=migration.ADOPTABLE_SCHEMAS)
    adopt.add_argument(
        "config", help="a TOML configuration file that has the table as an input"
    )
    adopt.add_argument(
        "--format", default="parquet", help="any format that the session can read"
    )
    adopt.set_defaults(command=_adopt_table)

    status = commands.add_parser(
        "tables", help="describe each stored table in a line of JSON"
    )
    status.add_argument("config", help="a TOML configuration file")
    status.add_argument(
        "--keep", type=int, default=2, help="versions whose folders count as used"
    )
    status.set_defaults(command=_describe_tables)

    commands.add_parser("list", help="list the named queries").set_defaults(
        command=_list_queries
    )
    return parser


def _workspace(options: argparse.Namespace) -> Workspace:
    config = load_config(options.config)
    cli_values = {
        "run_date": options.run_date,
        "extract_since": options.since,
        "monthly_file_date": options.month,
    }
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    config = replace(config, rules=replace(config.rules, **overrides))
    return Workspace(build_session("musterroll"), config)


def _run_job(options: argparse.Namespace) -> None:
    result = JOBS[options.job](_workspace(options))
    if options.job in _SUMMARISING_JOBS:
        _write_or_show(result, output=None)


def _run_stream(options: argparse.Namespace) -> None:
    trigger = Pace(options.every, options.files_per_batch)
    STREAMS[options.stream](_workspace(options), trigger).awaitTermination()


def _run_query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    _write_or_show(query(build_session("musterroll"), options.location), options.output)


def _run_sql(options: argparse.Namespace) -> None:
    archive = open_archive(build_session("musterroll"), options.location)
    for name in TABLES.keys() & re.findall(r"\w+", options.statement.lower()):
        archive[name].createOrReplaceTempView(name)
    _write_or_show(archive.spark.sql(options.statement), options.output)


def _adopt_table(options: argparse.Namespace) -> None:
    migration.adopt(_workspace(options), options.table, options.format)


def _describe_tables(options: argparse.Namespace) -> None:
    workspace = _workspace(options)
    for name in workspace.table_names():
        table = workspace.table(name)
        description = {
            "table": name,
            "version": table.version(),
            "notes": table.notes(),
            "folders": table.folders(),
            "unused_folders": table.unused_folders(options.keep),
        }
        print(json.dumps(description))


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name}:", *inspect.getdoc(query).split())


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(100, truncate=False)
