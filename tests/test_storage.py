"""Tests for shared storage and for append and upsert tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from spendlens.sources.batches import AppendTable, KeyedTable
from spendlens.sources.storage import (
    Folder,
    materialize,
    scratch_scope,
    get_shared_folder,
    create_small_dataframe,
)
from tests.support import get_file_mtimes

SCHEMA = "id long, label string"


def collect_sorted_rows(df):
    return sorted(tuple(row) for row in df.collect())


def make_stub_session(master, conf):
    """Return a SparkSession stub with only the attributes that `get_shared_folder` uses."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_intermediate_results_are_written_to_session_checkpoint_dir(spark):
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///x"})
        ).path
        == "hdfs:///x"
    )
    shared_dir = get_shared_folder(spark).path.removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(5)).inputFiles())


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(5))
    with scratch_scope():
        inner_files = [
            Path(file.removeprefix("file://"))
            for file in materialize(outer_df).inputFiles()
        ]
        assert all(file.exists() for file in inner_files)
    assert not any(file.exists() for file in inner_files)
    assert outer_df.count() == 5


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_folder(make_stub_session("local[2]", {})).path).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_overwrite_is_atomic_and_preserves_existing_files(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write("numbers", spark.range(1))
    (tmp_path / "numbers" / "notes.txt").write_text("kept by someone else")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="cut off"):
        folder.write(
            "numbers", spark.range(9).filter("assert_true(id < 5, 'cut off') IS NULL")
        )
    assert folder.read("numbers").count() == 1
    folder.write("numbers", spark.range(3))
    assert folder.read("numbers").count() == 3
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_uncommitted_batch_is_ignored_and_replaced_on_retry(spark, tmp_path):
    table = AppendTable(Folder(spark, tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.append(0, create_small_dataframe(spark, [(1, "a")], SCHEMA))
    table.append(1, create_small_dataframe(spark, [(2, "cut off")], SCHEMA))
    (tmp_path / "batch=1" / "v1" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    table.append(table.next_batch(), create_small_dataframe(spark, [(2, "b")], SCHEMA))
    assert collect_sorted_rows(AppendTable(Folder(spark, tmp_path)).read()) == [
        (1, "a"),
        (2, "b"),
    ]


@pytest.mark.parametrize("snapshot_every", [2, 50])
def test_upsert_keeps_latest_change_per_key(spark, tmp_path, snapshot_every):
    table = KeyedTable(Folder(spark, tmp_path), ["id"], SCHEMA, snapshot_every)
    table.snapshots.start_with(
        create_small_dataframe(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA)
    )
    batches = [
        [(1, "a1", False), (2, None, True)],
        [(4, "d", False), (3, None, True)],
        [(2, "b2", False)],
    ]
    for batch_id in (0, 1, 1, 2):
        table.upsert(
            batch_id,
            create_small_dataframe(
                spark, batches[batch_id], f"{SCHEMA}, is_deleted boolean"
            ),
        )
    table = KeyedTable(Folder(spark, tmp_path), ["id"])
    assert collect_sorted_rows(table.read()) == [(1, "a1"), (2, "b2"), (4, "d")]
    assert collect_sorted_rows(table.read(before=1)) == [(1, "a1"), (3, "c")]
    assert collect_sorted_rows(table.read(among=spark.range(2, 4))) == [(2, "b2")]
