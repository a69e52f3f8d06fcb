"""Tests for payment history lookups in streaming jobs. Uses synthetic payments."""

from pyspark.sql.functions import expr

from tests.measuring import measure_row_metrics
from tests.test_costs import create_payments_df
from tillguard.features.history import explode_payments_by_key
from tillguard.features.keys import KEY_COLUMNS
from tillguard.storage.layouts import partition_by_key
from tillguard.storage.stored_table import StoredTable
from tillguard.streaming.payments import recall, lookup_candidate_payments


def test_lookup_returns_recent_payments_without_shuffling_them(
    spark, as_if_huge, tmp_path
):
    shifted_time = expr("tx_datetime - make_dt_interval(IF(customer_id = 4, 200, 0))")
    keyed_df = explode_payments_by_key(
        create_payments_df(spark, 10_000).withColumn("tx_datetime", shifted_time)
    )
    table = StoredTable(
        spark, str(tmp_path), partition_by_key(spark, "key_id")
    ).replace(keyed_df)
    since_col = expr("TIMESTAMP_NTZ '2024-06-01' AS since")
    candidates = []
    lookup_keys_df = (
        keyed_df.filter("key_id % 2 = 0").select(*KEY_COLUMNS, since_col).distinct()
    )
    metrics = measure_row_metrics(
        spark,
        lambda: candidates.extend(
            lookup_candidate_payments(table, lookup_keys_df).collect()
        ),
    )
    assert metrics["shuffled"] < 5000
    assert len(candidates) == len(set(candidates)) and set(candidates) >= set(
        recall(table, lookup_keys_df).collect()
    )
