import shutil
from collections import Counter

import pytest

from strataloom.runtime import store, workspace
from strataloom.sources.filesystem import Folder
from strataloom.sources.tables import APPEND, KeyedTable, StoredTable
from tests.support import to_multiset, table


def pairs(spark, *rows):
    return table(spark, "key int, value string", list(rows))


def test_append_is_idempotent_per_label(spark, folder):
    stored_table = StoredTable(spark, folder)
    for label in ("first", "first", "second"):
        stored_table.append(pairs(spark, (1, label)), label)
    assert to_multiset(stored_table.read()) == Counter([(1, "first"), (1, "second")])
    assert to_multiset(stored_table.read_labelled("second")) == Counter([(1, "second")])


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, folder):
    stored_table = StoredTable(spark, folder)
    stored_table.stage(pairs(spark, (1, "lost")), APPEND, "step", {"seen": ["x"]})
    assert not stored_table.exists() and stored_table.notes("seen") == []
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.append(pairs(spark, (1, "kept")), "step", {"seen": ["y"]})
    assert to_multiset(stored_table.read()) == Counter(
        [(1, "kept")]
    ) and stored_table.notes("seen") == ["y"]


def test_overwriting_table_from_itself_preserves_reader_snapshots(spark, folder):
    stored_table = StoredTable(spark, folder)
    old_df = stored_table.replace(pairs(spark, (1, "a")))
    old_folders = stored_table.data_folders()
    assert to_multiset(
        stored_table.replace(old_df.selectExpr("key + 1 AS key", "value"))
    ) == Counter([(2, "a")])
    assert to_multiset(old_df) == Counter([(1, "a")])
    assert stored_table.expired_folders() == old_folders


def test_deleting_expired_folders_preserves_rows_and_commit_metadata(spark, folder):
    stored_table = StoredTable(spark, folder)
    for i in range(2):
        stored_table.append(pairs(spark, (i, "a")), f"step-{i}", {"seen": [i]})
    stored_table.compact()
    for expired_folder in stored_table.expired_folders():
        shutil.rmtree(expired_folder)
    assert (
        stored_table.has("step-0")
        and stored_table.read().count() == 2
        and stored_table.notes("seen") == [0, 1]
    )


def test_failed_audit_rejects_write(spark, folder):
    def check_no_null_keys(df):
        if not df.filter("key IS NULL").isEmpty():
            raise ValueError("null key")

    stored_table = StoredTable(spark, folder, audit=check_no_null_keys)
    stored_table.replace(pairs(spark, (1, "a")))
    with pytest.raises(ValueError, match="null key"):
        stored_table.replace(pairs(spark, (None, "b")))
    assert to_multiset(stored_table.read()) == Counter([(1, "a")])


def test_partitioned_table_preserves_schema_when_empty(spark, folder):
    stored_table = StoredTable(spark, folder, partition_by=["key"])
    assert stored_table.replace(pairs(spark)).dtypes == [
        ("key", "int"),
        ("value", "string"),
    ]
    stored_table.append(pairs(spark, (None, "a"), (2, "b")))
    assert to_multiset(stored_table.read()) == Counter([(None, "a"), (2, "b")])


def test_upserts_overwrite_by_key_before_and_after_compaction(spark, folder):
    keyed_table = KeyedTable(spark, folder, ["key"], compact_after=3)
    expected = {}
    for batch_id, keys in enumerate([(1, 2, None), (2, 3), (None, 3), (1,), (4, None)]):
        changes = dict.fromkeys(keys, str(batch_id))
        keyed_table.upsert(pairs(spark, *changes.items()), f"batch-{batch_id}")
        expected |= changes
        assert to_multiset(keyed_table.read()) == Counter(expected.items())
    keyed_table.upsert(pairs(spark, (1, "replayed")), "batch-0")
    assert (
        to_multiset(keyed_table.read()) == Counter(expected.items())
        and len(keyed_table.data_folders()) == 2
    )


def test_label_with_path_traversal_is_rejected(spark, folder):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, folder).append(pairs(spark), "../other")


def test_compaction_rewrites_only_recent_rows(spark, folder):
    keyed_table = KeyedTable(spark, folder, ["key"], compact_after=1)
    for i in range(7):
        keyed_table.upsert(pairs(spark, (i, "own"), (-1, str(i))))
    assert [name.split("-")[-2] for name in keyed_table.data_folders()] == [
        "merge2of4",
        "merge2of2",
        "append",
    ]
    for expired_folder in keyed_table.expired_folders():
        shutil.rmtree(expired_folder)
    assert to_multiset(keyed_table.read()) == Counter(
        [(-1, "6"), *((i, "own") for i in range(7))]
    )


def test_replace_partitions_overwrites_only_specified_partitions(spark, folder):
    stored_table = StoredTable(spark, folder, partition_by=["key"])
    stored_table.append(pairs(spark, (1, "old"), (2, "old"), (None, "old")))
    assert (
        to_multiset(stored_table.replace_partitions(pairs(spark, (1, "new")), [1]))[
            None, "old"
        ]
        == 1
    )
    stored_table.replace_partitions(pairs(spark), [None])
    stored_table.append(pairs(spark, (1, "later")))
    for _ in range(2):
        assert to_multiset(stored_table.read()) == Counter(
            [(1, "new"), (1, "later"), (2, "old")]
        )
        stored_table.compact()


def test_workspace_cleans_up_only_its_own_directory(spark, folder):
    with workspace(spark, "test") as temp_dir:
        assert store(pairs(spark, (1, "a")), f"{temp_dir}/rows").count() == 1
    with pytest.raises(FileExistsError), Folder(spark, folder).temporary():
        pytest.fail("An existing folder was taken as temporary.")
    assert Folder(spark, folder).exists() and not Folder(spark, temp_dir).exists()


def test_direct_parquet_read_succeeds_after_first_write_and_fails_after_overwrite(
    spark, folder
):
    stored_table = StoredTable(spark, folder)
    stored_table.replace(pairs(spark, (1, "old")))
    assert spark.read.parquet(folder).count() == 1
    stored_table.replace(pairs(spark, (1, "new")))
    with pytest.raises(Exception, match="DO-NOT-READ-THIS-FOLDER-DIRECTLY"):
        spark.read.parquet(folder).count()
