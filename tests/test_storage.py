"""Test versioned tables, scratch storage, and incremental appends and upserts."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from casecast import workspace
from casecast.errors import StorageError
from casecast.plans.encoding import split_cases, suffix_training_set
from casecast.plans.intake import refresh_case_table
from casecast.sources import filesystem
from casecast.sources.store import BucketedTable, KeyedTable, Table
from casecast.sources.tables import read_table


def create_key_value_df(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    with pytest.raises(StorageError):
        table.read()
    table.replace(create_key_value_df(spark, a=1))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            create_key_value_df(spark, a=2).selectExpr(
                "key", "int(raise_error('stopped')) AS value"
            )
        )
    assert table.read().collect() == [("a", 1)]

    table.replace(create_key_value_df(spark, b=3))
    assert table.read().collect() == [("b", 3)]
    assert table.read(version=1).collect() == [("a", 1)]


def test_append_skips_replayed_batch_and_rejects_older_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        table.append(create_key_value_df(spark, a=batch_id), batch_id)
    assert sorted(table.read().collect()) == [("a", 0), ("a", 1)]
    with pytest.raises(StorageError, match="checkpoint"):
        table.append(create_key_value_df(spark, a=9), 0)


def test_upsert_keeps_latest_value_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {}
    changes = [
        {"a": 1, "b": 1},
        {"b": 2, "c": None},
        {"a": None},
        {"c": 4},
        {"c": 5, "d": 5},
    ]
    for batch_id, change in enumerate(changes):
        table.upsert(create_key_value_df(spark, **change), batch_id)
        table.upsert(create_key_value_df(spark, replayed=0), batch_id)
        expected |= change
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert any(version.is_snapshot for version in table.finished())


def test_scratch_scope_deletes_only_its_own_directory(spark):
    outer_df = workspace.materialize(create_key_value_df(spark, a=1))
    with workspace.scratch_scope(spark):
        workspace.materialize(create_key_value_df(spark, b=2))
        scratch_dir = Path(workspace.new_scratch_path(spark, "next")).parent
        assert any(scratch_dir.iterdir())
    assert not scratch_dir.exists()
    assert outer_df.collect() == [("a", 1)]


def test_temporary_folder_is_deleted_on_error_without_affecting_siblings(
    spark, tmp_path
):
    (tmp_path / "neighbour").mkdir()
    with pytest.raises(InterruptedError), filesystem.temporary_folder(
        spark, str(tmp_path)
    ):
        raise InterruptedError
    assert filesystem.list_child_names(spark, str(tmp_path)) == ["neighbour"]


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_only_requested_buckets_are_read_and_compacted(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id", n_buckets=8)
    for batch_id in (0, 1, 1, 2):
        table.append(spark.range(100), batch_id)
    target_buckets = table.buckets_of(spark.range(1))
    other_buckets = sorted(set(range(8)) - set(target_buckets))
    other_files_before = sorted(table.read(other_buckets).inputFiles())
    assert len(table.read(target_buckets).inputFiles()) == 3

    table.compact(target_buckets, max_parts=2)
    assert len(table.read(target_buckets).inputFiles()) == 1
    assert sorted(table.read(other_buckets).inputFiles()) == other_files_before
    assert table.read(target_buckets).filter("id = 0").count() == 3
    assert table.read(range(8)).count() == 300
