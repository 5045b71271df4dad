import pytest
from pyspark.sql import functions as F

from chopcast.session import create_small_df
from chopcast.sources import files
from chopcast.sources.upserts import UpsertTable
from tests.support import assert_rows_equal

SCHEMA = "key string, version int, part int"


@pytest.fixture
def table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "part")
    assert table.read().collect() == []
    upsert_rows(table, ("a", 1, 1), ("b", 1, 1), ("c", 1, 2))
    return table


def upsert_rows(table, *rows):
    table.replace_keys(create_small_df(table.spark, rows, SCHEMA), ["key"])


def test_untouched_partitions_are_not_rewritten(table, tmp_path):
    files_before = set((tmp_path / "data" / "part=2").rglob("*"))
    upsert_rows(table, ("a", 2, 1), ("d", 1, None))
    assert_rows_equal(
        table.read(), [("a", 2, 1), ("b", 1, 1), ("c", 1, 2), ("d", 1, None)]
    )
    assert set((tmp_path / "data" / "part=2").rglob("*")) == files_before


def test_empty_upsert_is_a_noop(table):
    upsert_rows(table)
    assert table.read().count() == 3


def test_older_version_does_not_overwrite_newer_version(spark, table):
    updates_df = create_small_df(spark, [("a", 0, 1), ("b", 2, 1)], SCHEMA)
    table.keep_first(updates_df, ["key"], [F.desc("version")])
    assert_rows_equal(table.read(), [("a", 1, 1), ("b", 2, 1), ("c", 1, 2)])


def test_failure_before_manifest_commit_leaves_table_unchanged(table, monkeypatch):
    def fail_write(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", fail_write)
        upsert_rows(table, ("a", 2, 1), ("d", 1, 3))
    assert_rows_equal(table.read(), [("a", 1, 1), ("b", 1, 1), ("c", 1, 2)])

    upsert_rows(table, ("b", 2, 1))
    upsert_rows(table, ("b", 3, 1), ("c", 2, 2))
    assert_rows_equal(table.read(), [("a", 1, 1), ("b", 3, 1), ("c", 2, 2)])


@pytest.mark.usefixtures("small_buckets")
def test_bucket_count_grows_to_limit_write_amplification(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "part", bucket_by="key")
    rows = [(f"key {i}", 1, 1) for i in range(38)]
    upsert_rows(table, *rows[:5], (None, 1, 1))
    upsert_rows(table, *rows[5:])

    files_before = set(tmp_path.rglob("*.parquet"))
    upsert_rows(table, ("key 0", 2, 1))
    assert_rows_equal(table.read(), [("key 0", 2, 1), *rows[1:], (None, 1, 1)])

    new_files = set(tmp_path.rglob("*.parquet")) - files_before
    assert len({path.parent for path in new_files}) == 1
    written_keys = [
        row.key for row in spark.read.parquet(*map(str, new_files)).collect()
    ]
    assert len(written_keys) == len(set(written_keys)) < 20
