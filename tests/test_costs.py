"""Performance tests for job costs that output checks cannot detect. Uses synthetic payments."""

from datetime import datetime

import pytest

from tests.measuring import measure_row_metrics
from tests.untidy_data import write_parquet
from tillguard import settings
from tillguard.features.id_codes import IdCodes
from tillguard.features.table import build_model_features
from tillguard.plans.data_folder import table_path
from tillguard.schema import REPORTS, REQUESTS, TRANSACTIONS
from tillguard.storage.scratch import stage_table
from tillguard.streaming.features import follow_history
from tillguard.streaming.scoring import answer_live

JUNE = datetime(2024, 6, 1)


def create_payments_df(spark, num_rows, terminal_expr="id DIV 40"):
    """Generate payments, by default 40 per customer and terminal regardless of table size."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS transaction_id",
        "TIMESTAMP_NTZ '2024-05-01' + make_dt_interval(0, int(id % 40) * 12) AS tx_datetime",
        "id DIV 40 AS customer_id",
        f"{terminal_expr} AS terminal_id",
        "double(id % 97) AS tx_amount",
        "0 AS tx_fraud",
    )


def run_noop_write(df):
    df.write.format("noop").mode("append").save()


@pytest.mark.parametrize("job", [follow_history, answer_live])
def test_micro_batch_reads_do_not_scale_with_unrelated_keys(
    spark, untidy_data, tmp_path, job
):
    def measure_rows_read(num_rows):
        base_dir = tmp_path / str(num_rows)
        create_payments_df(spark, num_rows).write.parquet(f"{base_dir}/paid")
        paths, options = [f"{base_dir}/paid"], {}
        if job is answer_live:
            write_parquet(base_dir / "asked/0.parquet", [], REQUESTS)
            write_parquet(base_dir / "reports/0.parquet", [], REPORTS)
            model_path = table_path(untidy_data, "model_trees")
            paths = [f"{base_dir}/asked", *paths, f"{base_dir}/reports", model_path]
            options = {"codes_path": f"{base_dir}/codes"}
            IdCodes.for_training(create_payments_df(spark, num_rows)).save(
                spark, options["codes_path"]
            )

        def run_job():
            job(spark, *paths, f"{base_dir}/out", **options).awaitTermination()

        run_job()
        write_parquet(
            base_dir / "paid/new.parquet", [(-1, JUNE, 3, 3, 5.0, 0)], TRANSACTIONS
        )
        write_parquet(
            base_dir / "asked/new.parquet", [(1, JUNE, 5.0, "C_3", "T_3")], REQUESTS
        )
        return measure_row_metrics(spark, run_job)["read"]

    # Lookups read whole Parquet pages, so even the smaller history spans multiple pages of keys.
    assert measure_rows_read(500_000) <= 1.5 * measure_rows_read(50_000) < 10_000


@pytest.mark.parametrize(
    "terminal, passes", [("id DIV 40", 2.5), ("IF(id % 7 = 0, -1, id DIV 40)", 4)]
)
def test_feature_table_scan_count_is_bounded(spark, configure, terminal, passes):
    configure(settings.MIN_HOT_KEY_ROWS, 1000)
    history_df = stage_table(create_payments_df(spark, 20_000, terminal))
    assert (
        measure_row_metrics(
            spark, lambda: run_noop_write(build_model_features(history_df))
        )["read"]
        < passes * 20_000
    )


def test_hot_key_threshold_is_capped_for_large_tables(spark):
    assert settings.hot_key_threshold(spark, 10**9) == settings.hot_key_threshold(
        spark, 10**14
    )
