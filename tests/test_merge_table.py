import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.errors import ConcurrentWriteError, LakeError
from marketlake.sources.filesystem import HadoopFileSystem
from marketlake.sources.merge_table import MicroBatch, MergeTable
from tests.support import make_df, rows

SCHEMA = "key int, total long"


def add_up(entries):
    return entries.groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture
def table(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], "key div 10"
    )
    assert rows(table.read()) == []
    table.upsert(
        make_df(spark, SCHEMA, [(1, 1), (1, 1), (11, 5)]),
        add_up,
        MicroBatch("first", 0),
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = set(table.read().inputFiles())
    table.upsert(make_df(spark, SCHEMA, [(1, 1), (2, 7), (None, 9)]), add_up)
    assert rows(table.read()) == [(None, 9), (1, 3), (2, 7), (11, 5)]
    assert [
        file.split("/")[-2] for file in files_before & set(table.read().inputFiles())
    ] == ["part=1"]
    (superseded_dir,) = table.unused_folders()
    assert superseded_dir.endswith("/part=0") and any(
        superseded_dir in file for file in files_before
    )


def test_noop_upsert_writes_no_files(spark, table):
    files_before = set(table.read().inputFiles())
    table.upsert(make_df(spark, SCHEMA, [(1, 0), (11, 0)]), add_up)
    assert (
        set(table.read().inputFiles()) == files_before and table.unused_folders() == []
    )


def test_upsert_skips_replayed_batch_and_detects_lost_checkpoint(spark, table):
    for batch_id in (0, 1, 1):
        table.upsert(
            make_df(spark, SCHEMA, [(1, 10)]), add_up, MicroBatch("first", batch_id)
        )
    for invalid_batch in (MicroBatch("first", 0), MicroBatch("second", 1)):
        with pytest.raises(LakeError, match="ahead of its stream"):
            table.upsert(make_df(spark, SCHEMA, [(1, 10)]), add_up, invalid_batch)
    assert rows(table.read()) == [(1, 12), (11, 5)]


def test_interrupted_upsert_leaves_table_readable_and_can_be_retried(
    spark, table, monkeypatch
):
    def fail_publish(*_):
        raise InterruptedError

    changes_df = make_df(spark, SCHEMA, [(1, 10)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "publish", fail_publish)
        table.upsert(changes_df, add_up, MicroBatch("first", 1))
    assert rows(table.read()) == [(1, 2), (11, 5)]
    assert len(table.unused_folders()) == 1

    table.upsert(changes_df, add_up, MicroBatch("first", 1))
    assert rows(table.read()) == [(1, 12), (11, 5)]


def test_merge_can_empty_partition_and_keeps_original_partitioning(spark, table):
    reopened_table = MergeTable(spark, table.root, table.schema, ["key"], "key + 100")
    delete_keys_df = make_df(spark, "key int", [(11,)])
    reopened_table.replace_matching(delete_keys_df, make_df(spark, SCHEMA, []))
    assert rows(table.read()) == [(1, 2)]


def test_concurrent_write_fails_on_later_commit(spark, table):
    concurrent_changes = [make_df(spark, SCHEMA, [(1, 100)])]

    def merge_with_concurrent_write(entries):
        if concurrent_changes:
            table.upsert(concurrent_changes.pop(), add_up)
        return add_up(entries)

    with pytest.raises(ConcurrentWriteError):
        table.upsert(make_df(spark, SCHEMA, [(1, 1)]), merge_with_concurrent_write)
    assert rows(table.read()) == [(1, 102), (11, 5)]


def test_upsert_without_broadcast_produces_same_rows(spark, table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    table.upsert(
        make_df(spark, SCHEMA, [(1, 1), (2, 7), (None, 9), (12, 1), (21, 4)]), add_up
    )
    assert rows(table.read()) == [(None, 9), (1, 3), (2, 7), (11, 5), (12, 1), (21, 4)]
