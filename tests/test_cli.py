import json
from dataclasses import asdict
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from musterroll import cli
from musterroll.config import Rules, load_config
from musterroll.jobs.identity import HISTORY
from musterroll.jobs.workspace import IDENTITY
from musterroll.queries.replay import open_archive
from musterroll.sources.archive import TABLES
from musterroll.streaming import keyed, monitors
from tests.deliveries import DEFENCE, day, link, to_epoch_millis
from tests.support import to_multiset

PROJECT_ROOT = Path(__file__).parent.parent


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_stream_processes_available_files_and_terminates(deliver):
    deliver.associations(1, link("ann", DEFENCE, "e1"))
    cli.main(["stream", "site-activity", deliver.config_file])
    assert keyed.read(deliver.workspace.table(monitors.SITE_ACTIVITY)).count() == 1


def test_job_resumes_from_adopted_tables(deliver, frame, capsys):
    legacy_tables = {
        IDENTITY: frame(
            "Person string, participant_id long, edipi string", ("ann", 7, "e1")
        ),
        HISTORY: frame(
            "run_date date, watermark_ms long", (day(1).date(), to_epoch_millis(day(1)))
        ),
    }
    for name, df in legacy_tables.items():
        df.withColumn("profile_id", lit("v1")).write.parquet(f"{deliver.root}/{name}")
        deliver.add_input(name, "columns = { icn = 'Person' }")
        cli.main(["adopt", name, deliver.config_file])
    deliver.associations(1, link("read by the earlier system", DEFENCE, "e9"))
    deliver.associations(2, link("bob", DEFENCE, "e2"))

    cli.main(["run", "identity", deliver.config_file])
    cli.main(["tables", deliver.config_file, "--keep", "1"])

    table = deliver.workspace.table(IDENTITY)
    assert to_multiset(table.read()) == to_multiset(
        [("ann", "7", "e1", "v1"), ("bob", None, "e2", None)]
    )
    table_metadata = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert {entry["table"]: entry["version"] for entry in table_metadata} == {
        IDENTITY: 2,
        HISTORY: 2,
    }
    assert (
        table_metadata[0]["folders"] == table.folders()
        and len(table_metadata[0]["unused_folders"]) == 1
    )
    with pytest.raises(FileExistsError):
        cli.main(["adopt", IDENTITY, deliver.config_file])


def test_rejects_blank_since_argument_even_with_configured_default(deliver):
    with pytest.raises(ValueError, match="since"):
        cli.main(["run", "extract", deliver.config_file, "--since", ""])


def test_live_data_matches_all_archive_table_schemas(spark, deliver):
    live_tables = open_archive(spark, deliver.config_file)
    assert {name: live_tables[name].schema.simpleString() for name in TABLES} == {
        name: schema.simpleString() for name, schema in TABLES.items()
    }


def test_example_config_matches_default_rules():
    def normalize_rules(rules):
        values = asdict(rules) | {"extract_since": None}
        return {
            name: list(v) if isinstance(v, tuple) else v for name, v in values.items()
        }

    assert normalize_rules(
        load_config(str(PROJECT_ROOT / "config.example.toml")).rules
    ) == normalize_rules(Rules())
