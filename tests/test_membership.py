"""Tests for upserts with too many keys to broadcast. Uses synthetic payments."""

import pytest

from tests.comparing import assert_same_rows
from tests.measuring import measure_row_metrics
from tests.test_costs import create_payments_df
from tillguard import settings
from tillguard.operators.latest import upsert_rows
from tillguard.storage.layouts import partition_by_month
from tillguard.storage.stored_table import StoredTable


@pytest.fixture(autouse=True)
def small_broadcasts(configure):
    configure(settings.MAX_BROADCAST_BYTES, 4096)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_upsert_shuffles_few_unchanged_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), partition_by_month()).replace(
        create_payments_df(spark, 20_000)
    )
    expected_df = create_payments_df(
        spark, 20_100, "IF(id % 50 = 0 OR id >= 20000, -1, id DIV 40)"
    )
    updates_df = expected_df.filter("terminal_id = -1")
    assert (
        measure_row_metrics(
            spark, lambda: table.upsert(updates_df, ["transaction_id"])
        )["shuffled"]
        < 10_000
    )
    assert sorted(table.read().collect()) == sorted(expected_df.collect())


def test_upsert_keeps_null_keys_and_replaces_all_matching_rows(spark):
    existing_df = spark.range(2000).selectExpr(
        "nullif(id DIV 2, 0) AS key", "'old' AS age"
    )
    updates_df = spark.range(500).selectExpr(
        "int(nullif(id, 0)) AS key", "'new' AS age"
    )
    expected = (
        existing_df.filter("key IS NULL OR key >= 500").union(updates_df).collect()
    )
    assert_same_rows(upsert_rows(existing_df, updates_df, ["key"]), expected)
