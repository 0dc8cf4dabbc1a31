from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from airside.schema import LONG, TEXT, build_schema
from airside.sources import stored_table
from airside.sources.filesystem import Folder
from airside.sources.scratch import materialize, get_scratch_root
from airside.sources.stored_table import StoredTable
from tests.helpers import Stopped, collect_sorted_rows, stopping_at_commit


def open_table(spark, path) -> StoredTable:
    return StoredTable(spark, str(path), build_schema(id=LONG, part=TEXT), "part")


def rows(spark, first_id: int, last_id: int, partition: str):
    return spark.range(first_id, last_id + 1).withColumn("part", lit(partition))


def test_append_is_idempotent_per_input(spark, tmp_path):
    for _ in range(2):
        open_table(spark, tmp_path).append(rows(spark, 1, 2, "a"), "first")
    open_table(spark, tmp_path).append(rows(spark, 3, 3, "b: 1/2"), "second")
    table = open_table(spark, tmp_path)
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "a"), (3, "b: 1/2")]
    assert collect_sorted_rows(table.read(["b: 1/2", "absent"])) == collect_sorted_rows(
        table.read_inputs(["second"])
    )
    assert table.inputs() == {"first", "second"}


def test_append_rejects_mix_of_committed_and_new_inputs(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.append(rows(spark, 1, 1, "a"), "one")
    with pytest.raises(ValueError, match="already holds"):
        table.append(rows(spark, 1, 2, "a"), "one", "two")


def test_crash_before_commit_leaves_table_unchanged(spark, tmp_path):
    with pytest.raises(Stopped), stopping_at_commit(1):
        open_table(spark, tmp_path).append(rows(spark, 1, 2, "a"), "first")
    table = open_table(spark, tmp_path)
    assert table.read().isEmpty()
    table.append(rows(spark, 1, 2, "a"), "first")
    assert table.read().count() == 2


def test_merge_rewrites_only_affected_partitions_with_snapshot_isolation(
    spark, tmp_path
):
    table = open_table(spark, tmp_path)
    table.append(rows(spark, 1, 2, "a").union(rows(spark, 3, 3, "b")), "first")
    snapshot_df = table.read()
    unaffected_files = table.read(["b"]).inputFiles()
    table.merge(
        rows(spark, 1, 1, "a"),
        lambda existing_df, changes_df: existing_df.exceptAll(changes_df),
        "less",
    )
    assert collect_sorted_rows(table.read()) == [(2, "a"), (3, "b")]
    assert table.read(["b"]).inputFiles() == unaffected_files
    assert snapshot_df.count() == 3


def test_table_loads_from_latest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "SNAPSHOT_EVERY", 3)
    monkeypatch.setattr(stored_table, "REMEMBERED_BATCHES", 2)
    for i, input_name in enumerate(["file", *(f"batch-{n}" for n in range(6))]):
        open_table(spark, tmp_path).append(rows(spark, i, i, "a"), input_name)
    with patch.object(
        Folder, "read_text", autospec=True, side_effect=Folder.read_text
    ) as mock_read_text:
        table = open_table(spark, tmp_path)
        assert table.inputs() == {"file", "batch-4", "batch-5"}
    assert mock_read_text.call_count == 2 and table.read().count() == 7
    assert collect_sorted_rows(table.read_inputs(["file", "batch-4"]), "id") == [
        (0,),
        (5,),
    ]


def test_compaction_merges_small_directories_and_skips_large_one(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMPACT_FROM", 3)
    table = open_table(spark, tmp_path)
    table.append(rows(spark, 1, 50_000, "a").coalesce(1), "large")
    (large_file,) = table.read().inputFiles()
    for i in range(3):
        table.append(rows(spark, 0, 0, "a"), f"small {i}")
        table.compact(lambda df: df.distinct())
    assert (
        large_file in table.read().inputFiles() and len(table.read().inputFiles()) == 2
    )
    assert open_table(spark, tmp_path).read().count() == 50_001


def test_writer_deletes_only_its_own_replaced_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "KEEP_REPLACED_SECONDS", 0)
    open_table(spark, tmp_path).append(rows(spark, 1, 1, "a"), "earlier run")
    table = open_table(spark, tmp_path)
    table.append(rows(spark, 2, 2, "a").union(rows(spark, 3, 3, "b")), "first")
    table.replace(["a"], rows(spark, 4, 4, "a"), "second")
    on_disk_df = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    assert collect_sorted_rows(on_disk_df) == [(1,), (3,), (4,)]
    assert collect_sorted_rows(table.read()) == [(3, "b"), (4, "a")]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "other")
    assert folder.read_text("note") == "é"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
