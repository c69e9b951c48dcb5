from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from musterroll.schemas import LONG, build_schema
from musterroll.sources.scratch import ScratchFolder, get_checkpoint_folder
from musterroll.sources.storage import list_names
from musterroll.sources.stored_table import QUARANTINE, ROWS, StoredTable
from tests.support import to_multiset


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reading_missing_table_raises_without_fallback_schema(table):
    assert not table.exists()
    assert table.read(or_empty=build_schema(id=LONG)).collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwrite_accepts_rows_read_from_same_table(spark, table):
    table.overwrite(spark.range(3))
    assert ids(table.overwrite(table.read().filter("id > 0"))) == [1, 2]
    assert ids(table.overwrite(table.read().filter("id > 5"))) == []


def test_commit_is_atomic_when_one_part_fails(spark, table):
    table.commit(replace={ROWS: spark.range(2)}, notes={"run": 1})
    failing_df = spark.range(0, 8, numPartitions=4).filter(
        assert_true(col("id") < 7).isNull()
    )

    with pytest.raises(PySparkException):
        table.commit(
            replace={ROWS: spark.range(5)},
            append={QUARANTINE: failing_df},
            notes={"run": 2},
        )

    reopened = StoredTable(spark, table.path)
    assert (ids(reopened.read()), reopened.notes(), reopened.version()) == (
        [0, 1],
        {"run": 1},
        1,
    )
    assert ids(reopened.overwrite(spark.range(1))) == [0]


def test_commit_preserves_omitted_parts_and_metadata(spark, table):
    table.commit(replace={ROWS: spark.range(1)}, notes={"a": 1, "b": 1})
    for start in range(3):
        table.commit(
            append={QUARANTINE: spark.range(start, start + 1)}, notes={"b": start}
        )
    assert (ids(table.read()), ids(table.read(QUARANTINE))) == ([0], [0, 1, 2])
    assert table.notes() == {"a": 1, "b": 2}


def test_writer_deletes_only_its_own_superseded_folders(spark, table, tmp_path):
    source_path = str(tmp_path / "source")
    spark.range(3).write.parquet(source_path)
    table.adopt([source_path], build_schema(id=LONG))
    assert ids(table.read()) == [0, 1, 2]
    StoredTable(spark, table.path).overwrite(spark.range(1))
    version_folders = [source_path, *table.folders()]

    for _ in range(3):
        table.overwrite(table.read())
        version_folders += table.folders()

    assert [Path(folder).exists() for folder in version_folders] == [
        True,
        True,
        False,
        True,
        True,
    ]


def test_unused_folders_from_other_writers_are_listed_but_not_deleted(spark, table):
    committed_folders = []
    for row_count in (1, 2, 3):
        StoredTable(spark, table.path).overwrite(spark.range(row_count))
        committed_folders += table.folders()
    uncommitted_folder = f"{table.path}/{table.draft(spark.range(9)).folder}"

    assert set(table.unused_folders(versions_kept=2)) == {
        committed_folders[0],
        uncommitted_folder,
    }
    assert ids(table.read(version=1)) == [0]
    with pytest.raises(ValueError, match="current version"):
        table.unused_folders(versions_kept=0)


def test_annotation_columns_are_returned_but_excluded_from_table(spark, table):
    written_df = table.overwrite(
        spark.range(1).withColumn("why", lit("new")), remarks=["why"]
    )
    assert (to_multiset(written_df), to_multiset(table.read())) == (
        {(0, "new"): 1},
        {(0,): 1},
    )


def test_adopt_raises_if_table_exists(spark, table):
    table.overwrite(spark.range(1))
    with pytest.raises(FileExistsError):
        table.adopt(table.folders(), build_schema(id=LONG))


def test_scratch_data_is_saved_in_checkpoint_folder_and_deleted_on_exit(spark):
    with ScratchFolder(spark, "test") as scratch:
        saved_df, metrics = scratch.save_measured(spark.range(4), total=F.sum("id"))
        assert (to_multiset(saved_df), metrics) == (
            to_multiset(spark.range(4)),
            {"total": 6},
        )
        assert scratch.path.startswith(get_checkpoint_folder(spark)) and list_names(
            spark, scratch.path
        )
    assert not list_names(spark, scratch.path)


def test_cluster_requires_configured_checkpoint_folder():
    def make_cluster_session(conf):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        get_checkpoint_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_cluster_session({}))
