"""Tests for stored tables and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from aeromart.sources.scratch import (
    materialize,
    scratch_scope,
    shared_folder,
    work_folder,
)
from aeromart.sources.stored import StoredTable
from tests.builders import frame
from tests.compare import rows_of

SCHEMA = "day date, name string"
MONDAY = date(2026, 6, 22)
TUESDAY = date(2026, 6, 23)


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    stored_table.replace(
        frame(spark, SCHEMA, [(MONDAY, "a"), (TUESDAY, "b"), (None, "c")])
    )
    return stored_table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert not stored_table.exists()
    assert stored_table.read().dtypes == [("day", "date"), ("name", "string")]
    assert stored_table.read().isEmpty()


def test_update_can_empty_partitions_without_rewriting_others(spark, table):
    tuesday_files = table.read([TUESDAY]).inputFiles()
    table.update([MONDAY, None], lambda existing_df: existing_df.limit(0))
    assert rows_of(table.read()) == [(TUESDAY, "b")]
    assert table.read().inputFiles() == tuesday_files
    assert len(table.unused_folders()) == 2


def test_failed_write_leaves_table_unchanged(table):
    before = rows_of(table.read())
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.replace(
            table.read().withColumn("name", raise_error("disk full").cast("string"))
        )
    assert rows_of(table.read()) == before


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(frame(spark, SCHEMA, [(date(1, 1, 1), "z")]))
    assert snapshot_df.count() == 3
    assert rows_of(table.read()) == [(date(1, 1, 1), "z")]


def test_out_of_range_dates_share_one_partition_and_keep_their_values(spark, table):
    rows = [(date(year, 1, 1), "far") for year in (1, 1970, 2999, 9999)]
    out_of_range_df = frame(spark, SCHEMA, rows)
    table.merge(out_of_range_df, lambda combined_df: combined_df)
    assert len(table.version().folders) == 3
    assert rows_of(table.read(table.partitions_of(out_of_range_df))) == [
        *rows,
        (None, "c"),
    ]
    assert rows_of(table.read().filter("day = DATE '2999-01-01'")) == [rows[2]]


def test_already_committed_batch_is_skipped(spark, table):
    batch_df = frame(spark, SCHEMA, [(MONDAY, "more")])
    table.append(batch_df, mark=0)
    table.append(batch_df)
    table.append(batch_df, mark=0)
    assert table.read([MONDAY]).count() == 3


def test_latest_version_is_resolved_after_each_append(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), "id bigint")
    for version in range(1, 10):
        stored_table.append(spark.range(1))
        assert (
            stored_table.version().number
            == len(stored_table.version().folders)
            == version
        )


def test_compaction_leaves_one_folder_per_partition_and_keeps_rows_and_batch_id(
    spark, table
):
    table.append(frame(spark, SCHEMA, [(MONDAY, "more"), (None, "more")]), mark=4)
    rows = rows_of(table.read())
    tuesday_files = table.read([TUESDAY]).inputFiles()
    table.compact()
    assert (rows_of(table.read()), table.read([TUESDAY]).inputFiles()) == (
        rows,
        tuesday_files,
    )
    assert (len(table.version().folders), table.version().mark) == (3, 4)


def test_conflicting_concurrent_write_is_rejected(spark, table):
    def append_during_update(existing_df):
        table.append(frame(spark, SCHEMA, [(MONDAY, "first")]))
        return existing_df

    with pytest.raises(FileExistsError):
        table.update([MONDAY], append_during_update)
    assert rows_of(table.read([MONDAY]), "name") == [("a",), ("first",)]


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    def to_local_path(path):
        return Path(path.removeprefix("file:"))

    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = to_local_path(work_folder(spark, "test"))
        assert scoped_dir.is_dir() and scoped_dir.parent == to_local_path(
            shared_folder(spark)
        )
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3


def session_stub(master, settings):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_requires_checkpoint_dir_except_in_local_mode():
    assert (
        shared_folder(session_stub("yarn", {"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_stub("yarn", {}))
    assert Path(shared_folder(session_stub("local[2]", {}))).is_dir()
