import re
from datetime import datetime
from functools import partial

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows
from tillguard.errors import InputError, SetupError
from tillguard.session import concurrently, create_small_df
from tillguard.storage import stored_table
from tillguard.storage.files import Location
from tillguard.storage.layouts import partition_by_key, partition_by_month
from tillguard.storage.scratch import (
    CHECKPOINT_DIR,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
    stage_table,
)
from tillguard.storage.stored_table import StoredTable
from tillguard.storage.table_folder import TableFolder
from tillguard.storage.versions import VersionedFolder


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_df(
        spark, records, "note string, id int"
    ).coalesce(1)


@pytest.fixture(params=["plain", "by key"])
def table(spark, tmp_path, request):
    """Return a factory that reopens the table on every call to simulate a new run."""
    layout = partition_by_key(spark, "id") if request.param == "by key" else None
    return lambda: StoredTable(spark, f"{tmp_path}/table", layout)


def test_writes_are_applied_in_order(table, rows):
    table().replace(rows(("a", 1), ("a", 2), ("a", 3), ("a", 4)))
    table().upsert(rows(("b", 1), ("b", 5)), ["id"])
    table().upsert(rows(("c", 5), (None, 2)), ["id"])
    table().append(rows(("d", 6)).select("id", "note"))
    table().replace_where(rows(("a", 7)), "note = 'a'")
    table().replace_where(rows(("a", 8), ("outside", 9)), "note = 'a'")
    table().replace_where(rows(), "id = 6")
    expected = [("b", 1), (None, 2), ("c", 5), ("a", 8)]
    assert_same_rows(table().read(), expected)
    assert_same_rows(table().compact().read(), expected)


def test_replace_can_read_from_target_table(spark, table, rows, tmp_path):
    original_df = table().replace(rows(("old", 1))).read()
    table().replace(original_df.selectExpr("'new' AS note", "id"))
    assert table().read().collect() == [("new", 1)]
    (unused_folder,) = TableFolder(spark, f"{tmp_path}/table").unused_folders()
    assert pd.read_parquet(unused_folder)["note"].tolist() == ["old"]


def test_parquet_readers_see_no_duplicates_after_rerun(spark, table, rows, tmp_path):
    for _ in range(2):
        table().replace(rows(("a", 1), ("a", 2), ("a", 3))).upsert(
            rows(("b", 2)), ["id"]
        )
    path = f"{tmp_path}/table"
    expected = [("a", 1), ("b", 2), ("a", 3)]
    assert_same_rows(spark.read.parquet(path).select("note", "id"), expected)
    assert_same_rows(pd.read_parquet(path)[["note", "id"]].values.tolist(), expected)


def test_interrupted_moves_are_completed_on_recovery(table, rows, monkeypatch):
    table().replace(rows(("old", 1), ("old", 2)))
    original_move = Location.move

    def move_then_fail(*args):
        original_move(*args)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Location, "move", move_then_fail)
        table().replace(rows(("new", 2), ("new", 3)))
    assert_same_rows(table().read(), [("new", 2), ("new", 3)])


def test_small_upserts_do_not_rewrite_other_partitions(spark, tmp_path, capsys):
    def create_payments_df(*rows):
        return create_small_df(
            spark, rows, "transaction_id bigint, tx_datetime timestamp_ntz"
        )

    def get_january_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("*=202401/*.parquet")
        }

    january, february, march = (datetime(2024, month, 1) for month in (1, 2, 3))
    table = StoredTable(spark, str(tmp_path), partition_by_month())
    table.replace(create_payments_df((1, january), (2, january), (100, february)))
    original_mtimes = get_january_mtimes()
    for i in range(40):
        table.upsert(create_payments_df((100 + i // 2, march)), ["transaction_id"])
    assert original_mtimes and get_january_mtimes() == original_mtimes
    assert (
        table.read().count() == 22
        and len(list(tmp_path.glob("*=202403/*.parquet"))) < 10
    )

    table.read(table.layout.dates(january.date(), january.date())).explain("formatted")
    assert re.search(r"PartitionFilters: .*<= 202401", capsys.readouterr().out)


@pytest.mark.parametrize("listed_keys", [4096, 1])
def test_lookup_returns_matching_rows_including_null_keys(
    table, rows, monkeypatch, listed_keys
):
    monkeypatch.setattr(stored_table, "_LISTED_KEYS", listed_keys)
    target = table().replace(rows(*(("a", key) for key in [None, *range(50)])))
    lookup_df = rows(("", 7), ("", 9), ("", None))
    actual_ids = {row.id for row in target.read_like(lookup_df, ["id"]).collect()}
    assert {7, 9, None} <= actual_ids <= {7, 8, 9, None}


def test_preserves_column_that_collides_with_partition_column(table, rows):
    target = table().replace(rows(("mine", 1)).toDF("key_bucket", "id"))
    assert target.read().collect() == [("mine", 1)]


def test_rejects_write_with_missing_column(table, rows):
    target = table().replace(rows(("a", 1)))
    incomplete_df = rows(("b", 1)).drop("note")
    for write in (target.append, partial(target.upsert, key=["id"])):
        with pytest.raises(InputError, match="lack note"):
            write(incomplete_df)
    with pytest.raises(InputError, match="lack note"):
        target.replace_where(incomplete_df, "id = 1")


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table().replace(rows(("kept", 1)))
    failing_df = spark.range(8).selectExpr(
        "IF(id < 7, 'x', raise_error('stop')) AS note", "id"
    )
    with pytest.raises(PySparkException):
        table().replace(failing_df)
    assert table().read().collect() == [("kept", 1)]


def test_replayed_batch_is_skipped_after_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "_MERGE_EVERY_CHANGES", 1)
    for batch_id in range(3):
        table().upsert(rows(("first try", batch_id)), ["id"], batch_id)
        table().upsert(rows(("second try", batch_id)), ["id"], batch_id)
    assert_same_rows(table().read(), [("first try", i) for i in range(3)])
    folders = [file.rpartition("/")[0] for file in table().read().inputFiles()]
    assert len(set(folders)) == len(folders)


def test_rejects_stale_batch_id_after_checkpoint_loss(table, rows):
    table().append(rows(("a", 1)), batch_id=5)
    with pytest.raises(SetupError, match="checkpoint"):
        table().append(rows(("b", 2)), batch_id=0)


def test_concurrent_writer_cannot_overwrite_earlier_commit(table, rows):
    first_writer, second_writer = table(), table()
    first_writer.append(rows(("first", 1)))
    with pytest.raises(SetupError, match="one writer"):
        second_writer.append(rows(("second", 2)))
    assert table().read().collect() == [("first", 1)]


def test_missing_table_raises_input_error(table):
    with pytest.raises(InputError, match="No table"):
        table().read()


def test_versioned_folder_loads_latest_manifest(spark, tmp_path):
    for version in range(18):
        VersionedFolder(spark, str(tmp_path)).publish({"version": version})
        assert VersionedFolder(spark, str(tmp_path)).manifest == {"version": version}


def test_scratch_data_is_written_to_checkpoint_dir(spark, rows):
    base_dir = spark.conf.get(CHECKPOINT_DIR, None) or get_checkpoint_folder(spark)
    assert (
        base_dir
        in create_scratch_folder(spark, "label")
        != create_scratch_folder(spark, "label")
    )
    assert all(base_dir in file for file in stage_table(rows(("a", 1))).inputFiles())


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    before = create_scratch_folder(spark, "before")
    with scratch_scope():
        (inside,) = concurrently(spark, lambda: create_scratch_folder(spark, "inside"))
    after = create_scratch_folder(spark, "after")
    remaining = [
        path for path in (before, inside, after) if Location(spark, path).exists()
    ]
    assert remaining == [before, after]
