from dataclasses import replace
from datetime import date, datetime

import pytest

from musterroll import schemas
from musterroll.config import Source
from musterroll.operators.conform import MissingColumnsError
from musterroll.queries.deliveries import caregiver_feed_profile
from musterroll.queries.replay import open_archive, create_workspace
from musterroll.schemas import DATE, INT, TEXT, TIME, build_schema
from musterroll.sources import files
from musterroll.sources.landing import AssociationFolder, Backlog
from tests.deliveries import (
    DEFENCE,
    case,
    day,
    link,
    to_epoch_millis,
    set_modification_date,
)
from tests.support import to_multiset, get_non_adaptive_plan, run_sql, settings
from tests.tangled import write_archive, write_parquet

PERSON_SCHEMA = build_schema(name=TEXT, born=DATE)


def create_source_folder(tmp_path, **file_contents):
    for name, text in file_contents.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    return Source(str(tmp_path))


def test_csv_round_trip_preserves_special_characters_and_microseconds(
    spark, frame, tmp_path
):
    schema = build_schema(text=TEXT, day=DATE, time=TIME)
    texts = [
        None,
        "",
        " a ",
        'a,"b"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "#é𠀀",
        "x" * 100_000,
    ]
    texts += ["two\r\nlines", "carriage\rreturn", "\t", "nul\x00"]
    rows = [(text, date(1, 1, 1), datetime(2024, 3, 10, 2, 30, 0, 1)) for text in texts]
    rows.append((None, None, None))
    source = Source(str(tmp_path / "out"), multiline=True)

    files.write_csv(frame(schema, *rows), source.path, header=True)

    assert to_multiset(files.read_csv_by_name(spark, source, schema)) == to_multiset(
        rows
    )


def test_line_break_in_first_value_is_not_detected_as_line_separator(
    spark, frame, tmp_path
):
    schema = build_schema(one=TEXT, other=TEXT)
    rows = [("a\rb", "c"), ("d", "e\r\nf")]
    source = files.build_csv_output_source(str(tmp_path / "out"))
    files.write_csv(frame(schema, *rows).coalesce(1), source.path, header=False)
    assert to_multiset(
        files.read_csv_by_position(spark, source, schema)
    ) == to_multiset(rows)


def test_single_column_csv_round_trip_preserves_blank_rows(spark, frame, tmp_path):
    schema = build_schema(id=TEXT)
    source = Source(str(tmp_path / "out"))
    files.write_csv(frame(schema, (None,), ("  ",), ("7",)), source.path, header=True)
    df = files.read_csv_by_name(spark, source, schema)
    assert to_multiset(df.fillna("")) == to_multiset([("",), ("  ",), ("7",)])


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    source = create_source_folder(
        tmp_path,
        plain="Full. Name,born\nann,2001-01-01\n",
        reordered='﻿"BORN",note,full. name\r\n2002-02-02,"born, name",bob\r\nsoon,,cy\r\n',
        header_only="\nFull. Name,born\n",
        empty="",
    )
    df = files.read_csv_by_name(
        spark, replace(source, columns={"name": "Full. Name"}), PERSON_SCHEMA
    )
    assert to_multiset(df) == to_multiset(
        [("ann", date(2001, 1, 1)), ("bob", date(2002, 2, 2)), ("cy", None)]
    )


def test_multi_split_file_uses_first_line_as_header(spark, tmp_path):
    source = create_source_folder(
        tmp_path, large="born,name\n" + "2001-01-01,name\n" * 200
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = files.read_csv_by_name(spark, source, PERSON_SCHEMA)
        assert to_multiset(df) == {("name", date(2001, 1, 1)): 200}


@pytest.mark.parametrize("text", ["name\nbob\n", "bob,2002-02-02\nname,born\n"])
def test_missing_columns_error_includes_file_name(spark, tmp_path, text):
    source = create_source_folder(
        tmp_path, good="name,born\nann,2001-01-01\n", bad=text
    )
    with pytest.raises(MissingColumnsError, match=r"bad\.csv lacks the columns .*born"):
        files.read_csv_by_name(spark, source, PERSON_SCHEMA)


def test_reading_by_position_keeps_headers_and_malformed_lines(spark, tmp_path):
    source = create_source_folder(
        tmp_path, any='NAME,BORN\nshort\nlong,1,2\n"open,3\nnext,4\n'
    )
    rows = files.read_csv_by_position(spark, source, PERSON_SCHEMA).collect()
    assert len(rows) == 5
    assert {("NAME", "BORN"), ("short", None), ("long", "1"), ("next", "4")} < set(
        to_multiset(rows)
    )


def test_width_check_fails_when_no_line_has_all_fields(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="2 fields"):
        files.check_csv_width(
            spark, create_source_folder(tmp_path, any='"a,b"\nc\n'), PERSON_SCHEMA
        )


def test_infers_csv_schema(spark, tmp_path):
    df = files.read_csv_inferred(
        spark, create_source_folder(tmp_path, any="id,pay,note\n1,2.5,x\n")
    )
    assert df.dtypes == [("id", "int"), ("pay", "double"), ("note", "string")]


@pytest.mark.parametrize("archive_name", ["sample", "tangled"])
def test_profile_infers_declared_types_and_counts_non_empty_values(
    spark, request, archive_name
):
    archive = request.getfixturevalue(archive_name)
    schema = schemas.CAREGIVER_FEED
    count_exprs = ", ".join(
        f"count(nullif({name}::VARCHAR, ''))" for name in schema.names
    )
    sql = f"SELECT count(*), {count_exprs} FROM caregiver_feed WHERE contains(file_path, 'csv')"
    [(total, *non_empty_counts)] = run_sql(archive, sql)[1]

    profile_df = caregiver_feed_profile(spark, archive)

    types = [field.dataType.simpleString() for field in schema]
    assert to_multiset(profile_df) == to_multiset(
        (name, dtype, dtype.removesuffix("_ntz"), count, total)
        for name, dtype, count in zip(
            schema.names, types, non_empty_counts, strict=True
        )
    )


def test_profile_reports_type_mismatch_for_unparseable_values(spark, deliver):
    deliver.feed(1, case("ann", benefits_end_date="open"), case("bob"))
    profile_df = caregiver_feed_profile(spark, deliver.config_file)
    assert ("benefits_end_date", "date", "string", 1, 2) in to_multiset(profile_df)


@pytest.mark.parametrize("encoding", ["INT96", "TIMESTAMP_MICROS", "TIMESTAMP_MILLIS"])
def test_timezone_aware_parquet_timestamps_are_read_as_utc(spark, tmp_path, encoding):
    source = Source(str(tmp_path / "out"))
    with settings(spark, {"spark.sql.parquet.outputTimestampType": encoding}):
        spark.sql("SELECT TIMESTAMP '2024-03-10 04:30:00+02:00' AS time").write.parquet(
            source.path
        )
    df = files.read_parquet(spark, source, build_schema(time=TIME))
    assert to_multiset(df) == {(datetime(2024, 3, 10, 2, 30),): 1}


def test_parquet_columns_are_renamed_widened_and_required(spark, tmp_path):
    write_parquet(
        tmp_path / "a.parquet",
        build_schema(SID=INT, Code=TEXT),
        [{"SID": 1, "Code": "x"}],
    )
    source = Source(str(tmp_path), {"site_sid": "SID", "institution_code": "Code"})

    df = files.read_parquet(spark, source, schemas.INSTITUTION)

    assert (df.schema, to_multiset(df)) == (schemas.INSTITUTION, {(1, "x"): 1})
    with pytest.raises(MissingColumnsError, match="site_sid"):
        files.read_parquet(spark, Source(source.path), schemas.INSTITUTION)


def test_backlog_is_snapshot_of_files_strictly_after_watermark(deliver):
    for arrival_day in (1, 2, 3):
        deliver.associations(arrival_day, link(f"day {arrival_day}", DEFENCE, "1"))
    folder = deliver.workspace.associations()

    backlog = folder.backlog(to_epoch_millis(day(2)))
    deliver.associations(4, link("landed during the run", DEFENCE, "1"))

    assert backlog == Backlog(
        to_epoch_millis(day(2)), to_epoch_millis(day(3)), file_count=1
    )
    backlog_df = folder.read(backlog).select("icn", "file_path")
    assert to_multiset(backlog_df) == {("day 3", "associations/3.parquet"): 1}


def test_skips_manifests_and_already_processed_files(deliver):
    deliver.feed(2, case("ann"))
    # Deliberately malformed files: reading either would raise an error.
    set_modification_date(deliver.csv("caregiver_feed/old.csv", ["wrong"], []), 1)
    set_modification_date(deliver.csv("caregiver_feed/manifest.json", ["wrong"], []), 3)
    folder = deliver.workspace.caregiver_feed()

    backlog = folder.backlog(to_epoch_millis(day(1)))

    assert (backlog.until_ms, backlog.file_count) == (to_epoch_millis(day(3)), 1)
    assert to_multiset(folder.read(backlog).select("caregiver_icn")) == {("ann",): 1}


def test_parquet_scan_prunes_already_processed_files(deliver):
    deliver.associations(2, link("ann", DEFENCE, "1"))
    # Deliberately corrupt file: opening it would raise an error.
    set_modification_date(
        deliver.csv("site_associations/old.parquet", ["no parquet at all"], []), 1
    )
    folder = deliver.workspace.associations()
    assert folder.read(folder.backlog(to_epoch_millis(day(1)))).count() == 1


def test_detects_column_dropped_upstream(deliver):
    deliver.associations(1, link("ann", DEFENCE, "1"))
    missing_column_path = deliver.root / "site_associations/2.parquet"
    write_parquet(
        missing_column_path, schemas.ASSOCIATION[1:], [link("bob", DEFENCE, "2")]
    )
    set_modification_date(missing_column_path, 2)
    folder = deliver.workspace.associations()
    with pytest.raises(MissingColumnsError, match="icn"):
        folder.read(folder.backlog(to_epoch_millis(day(1))))


def test_backlog_ends_at_latest_file_even_if_older_than_watermark(deliver):
    deliver.associations(1, link("ann", DEFENCE, "1"))
    backlog = deliver.workspace.associations().backlog(to_epoch_millis(day(2)))
    assert backlog == Backlog(
        to_epoch_millis(day(2)), to_epoch_millis(day(1)), file_count=0
    )


def test_empty_folders_have_no_watermark_and_no_rows(deliver):
    for folder in (
        deliver.workspace.associations(),
        deliver.workspace.caregiver_feed(),
    ):
        assert folder.backlog(None) == Backlog(None, None, 0)
        assert folder.read().collect() == []


def create_folder_with_listing(spark, deliver, modification_times):
    inventory = [
        {
            "file_path": f"associations/{name}",
            "folder": "associations",
            "modification_time": mtime,
        }
        for name, mtime in modification_times.items()
    ]
    write_parquet(deliver.root / "inventory.parquet", schemas.LISTING, inventory)
    source = deliver.workspace.config.source("site_associations")
    return AssociationFolder(
        spark, replace(source, listing=f"{deliver.root}/inventory.parquet")
    )


def test_inventory_overrides_modification_times_and_supports_folder_entries(
    spark, deliver
):
    for arrival_day in (1, 2, 3):
        deliver.associations(arrival_day, link(f"day {arrival_day}", DEFENCE, "1"))
    deliver.association_part("4/data/part-0.parquet", 4, link("day 4", DEFENCE, "1"))
    folder = create_folder_with_listing(
        spark, deliver, {"1.parquet": 20, "2.parquet": 10, "4": 30}
    )

    assert to_multiset(
        folder.read(folder.backlog(10)).select("icn", "file_path")
    ) == to_multiset([("day 1", "associations/1.parquet"), ("day 4", "associations/4")])


def test_large_backlog_skips_already_processed_files(spark, deliver):
    deliver.associations(1, link("ann", DEFENCE, "1"))
    # Deliberately corrupt file: opening it would raise an error.
    deliver.csv("site_associations/old.parquet", ["no parquet at all"], [])
    pending_files = {f"{number}.parquet": 20 for number in range(2001)}
    folder = create_folder_with_listing(
        spark, deliver, {"old.parquet": 10, **pending_files}
    )
    assert to_multiset(folder.read(folder.backlog(10)).select("icn")) == {("ann",): 1}


def test_nested_files_are_listed_and_read_with_relative_paths(deliver):
    paths = [
        "flat.parquet",
        "a/part-0.parquet",
        "b 100%+é/data/part-0.parquet",
        "k=v/1.parquet",
    ]
    for path in paths:
        deliver.association_part(path, 1, link(path, DEFENCE, "1"))
    folder = deliver.workspace.associations()

    backlog = folder.backlog(None)

    assert backlog.file_count == len(paths)
    backlog_df = folder.read(backlog).select("icn", "file_path")
    assert to_multiset(backlog_df) == to_multiset(
        (path, f"associations/{path}") for path in paths
    )


def test_many_csv_layouts_are_read_in_single_scan(spark, tmp_path):
    file_contents = {
        f"file{num_extra_cols}": f"name,{'x,' * num_extra_cols}born\n{num_extra_cols},{',' * num_extra_cols}2001-01-01\n"
        for num_extra_cols in range(60)
    }
    df = files.read_csv_by_name(
        spark, create_source_folder(tmp_path, **file_contents), PERSON_SCHEMA
    )
    assert get_non_adaptive_plan(df).count("FileScan csv") == 1
    assert to_multiset(df) == to_multiset(
        (str(num_extra_cols), date(2001, 1, 1)) for num_extra_cols in range(60)
    )


def test_profile_infers_dates_across_different_column_orders(spark, deliver):
    columns = schemas.CAREGIVER_FEED.names
    row = case("ann", benefits_end_date=date(2024, 1, 1))
    for offset in range(3):
        deliver.csv(
            f"caregiver_feed/{offset}.csv", columns[offset:] + columns[:offset], [row]
        )
    profile_df = caregiver_feed_profile(spark, deliver.config_file)
    assert ("benefits_end_date", "date", "date", 3, 3) in to_multiset(profile_df)


def test_archive_replay_preserves_rows_with_special_file_names_or_line_breaks(
    spark, tmp_path
):
    paths = [
        "caregivers/a.csv._COPYING_",
        "caregivers/_b.csv",
        "csv" + "x" * 300,
        "c.json",
    ]
    lines = ['1,"two\nlines"', "", "3,\r"]
    tables = {
        "caregiver_feed": [
            case(str(n), file_path=path) for n, path in enumerate(paths)
        ],
        "rating_lines": [{"line_no": n, "line": line} for n, line in enumerate(lines)],
    }
    workspace = create_workspace(spark, write_archive(tmp_path, tables), list(tables))
    assert to_multiset(
        workspace.caregiver_feed().read().select("caregiver_icn")
    ) == to_multiset("012")
    assert to_multiset(workspace.rating_lines()) == to_multiset(zip(lines))


def test_live_rating_line_numbers_are_independent_of_file_splits(spark, deliver):
    for name, start in {"a": 1, "b": 101}.items():
        lines = "".join(f"{number}\n" for number in range(start, start + 100))
        (deliver.root / f"rating_lines/{name}.csv").write_text(lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        numbered_df = open_archive(spark, deliver.config_file)["rating_lines"]
        assert to_multiset(numbered_df) == to_multiset(
            (number, str(number)) for number in range(1, 201)
        )
