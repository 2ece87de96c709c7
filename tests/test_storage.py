from types import SimpleNamespace

import pytest

from lodgelens.schemas import create_small_df
from lodgelens.storage.folder import Folder
from lodgelens.storage.keyed_table import KeyedTable
from lodgelens.storage.parquet import ParquetTable
from lodgelens.storage.scratch import (
    OUTPUT_DIR_SETTING,
    ScratchSpace,
    resolve_output_folder,
    get_shared_folder,
)
from lodgelens.storage.warehouse import DATABASE_SETTING, Warehouse
from tests.comparison import assert_same_rows

SCHEMA = {"name": "string", "amount": "int"}


def test_partition_overwrite_and_full_overwrite(spark, folder):
    table = ParquetTable(folder, SCHEMA, ["name"])
    table.replace(create_small_df(spark, [("007", 1), ("a/b", 2)], SCHEMA))
    table.replace_partitions(create_small_df(spark, [("a/b", 3), ("c", 4)], SCHEMA))
    assert_same_rows(table.read(), [("007", 1), ("a/b", 3), ("c", 4)])
    table.replace(create_small_df(spark, [("c", 5)], SCHEMA))
    assert_same_rows(table.read(), [("c", 5)])


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["name"], compact_after=3)
    expected = {}
    for updates in ({"a": 1, None: 2}, {None: 3}, {"b": 4, None: None}, {"a": 5}):
        table.upsert(create_small_df(spark, updates.items(), SCHEMA))
        expected |= updates
        assert_same_rows(table.read(), expected.items())
    pre_merge_df = table.read()
    table.merge(pre_merge_df, create_small_df(spark, [("a", 5), ("c", 6)], SCHEMA))
    assert_same_rows(table.read(), [("a", 5), ("c", 6)])
    assert_same_rows(pre_merge_df, expected.items())


def test_upsert_interrupted_before_commit_leaves_table_unchanged(
    spark, folder, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    table = KeyedTable(folder, SCHEMA, ["name"])
    table.upsert(create_small_df(spark, [("a", 1)], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "mark", fail_commit)
        table.upsert(create_small_df(spark, [("a", 2)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(create_small_df(spark, [("b", 3)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_output_folder_defaults_to_checkpoint_dir(spark):
    assert resolve_output_folder(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_space_cleans_up_only_its_own_tables_on_error(spark):
    other_df = ScratchSpace(spark).write(spark.range(2))
    with pytest.raises(InterruptedError), ScratchSpace(spark) as scratch:
        assert scratch.write(spark.range(3)).count() == 3
        raise InterruptedError
    assert not scratch.folder.exists()
    assert other_df.count() == 2


def test_output_folder_uses_configured_output_dir(spark, folder, configure):
    configure({OUTPUT_DIR_SETTING: folder.path})
    assert resolve_output_folder(spark).path.startswith(folder.path)


def test_cluster_requires_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_database_uses_argument_or_falls_back_to_config(folder, configure):
    configure({DATABASE_SETTING: "from_setting"})
    assert Warehouse.open(folder).database == "from_setting"
    assert Warehouse.open(folder, "from_argument").database == "from_argument"
