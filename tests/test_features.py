from datetime import date, datetime, timedelta
from operator import attrgetter

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.untidy_data import read_rows, write_parquet
from tillguard.errors import InputError
from tillguard.features.id_codes import IdCodes
from tillguard.features.table import build_feature_table, build_model_features
from tillguard.features.windows import TIME_ORDER
from tillguard.jobs.features import build_features
from tillguard.plans.data_folder import table
from tillguard.plans.features import label_leak_audit
from tillguard.plans.sampling import stratified_split
from tillguard.plans.sql import build_statement
from tillguard.schema import FEATURES, TRANSACTIONS

# Synthetic payments mapped to their expected feature vectors.
PAYMENTS = {
    # First payment for both the customer and the terminal.
    (1, datetime(2024, 1, 1), 2, 100, 10.0, 0): (10, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1),
    # The row's own label must not leak into its features.
    (2, datetime(2024, 1, 2, 12), 2, 100, 300.0, 1): (
        300,
        10,
        10,
        1,
        10,
        10,
        0,
        1,
        12,
        0,
        1,
    ),
    # Exactly 7 days after row 1.
    (3, datetime(2024, 1, 8), 2, 9, 20.0, 0): (20, 155, 0, 2, 300, 10, 0, 0, 0, 0, 0),
    # Same timestamp as row 3.
    (4, datetime(2024, 1, 8), 2, 9, 40.0, 0): (40, 160, 20, 2, 300, 20, 0, 0, 0, 0, 0),
    # Null amount, exactly 28 days after row 2.
    (5, datetime(2024, 1, 30, 12), 10, 100, None, 0): (
        0,
        0,
        155,
        0,
        0,
        0,
        1,
        1,
        12,
        1,
        1,
    ),
    # A stale window after a long gap, on a Sunday.
    (6, datetime(2024, 3, 3, 23), 2, 100, 50.0, 0): (
        50,
        120,
        0,
        3,
        300,
        20,
        0,
        6,
        23,
        0,
        1,
    ),
    # The customer's window contains only a null amount.
    (7, datetime(2024, 3, 4, 1), 10, 9, 70.0, 1): (70, 0, 30, 0, 0, 0, 0, 0, 1, 1, 0),
}
EXPECTED = [(payment[0], *features) for payment, features in PAYMENTS.items()]


@pytest.fixture
def payments(spark, tmp_path):
    return spark.read.parquet(
        write_parquet(tmp_path / "payments", PAYMENTS, TRANSACTIONS)
    )


def vectors(features_df):
    return sorted(map(tuple, features_df.select("transaction_id", *FEATURES).collect()))


def test_features_match_hand_computed_values(payments):
    assert vectors(build_model_features(payments)) == EXPECTED


def test_string_inputs_preserve_history_but_sort_ids_lexicographically(
    spark, payments, tmp_path
):
    columns = ("tx_datetime", "customer_id", "terminal_id")
    string_df = payments.withColumns(
        {name: col(name).cast("string") for name in columns}
    )
    string_df.write.parquet(f"{tmp_path}/in")
    expected = [(*row[:-2], 1 - row[-2], 1 - row[-1]) for row in EXPECTED]
    assert (
        vectors(build_features(spark, f"{tmp_path}/in", f"{tmp_path}/out")) == expected
    )


def test_reuses_provided_codes_and_encodes_unknown_ids_as_minus_one(payments):
    codes = IdCodes.for_training(payments.filter("transaction_id = 5"))
    encoded = {
        row[0]: row[-2:] for row in vectors(build_feature_table(payments, codes).rows)
    }
    assert (encoded[3], encoded[5], encoded[7]) == ((-1, -1), (0, 0), (0, -1))


def test_build_features_writes_extra_columns_and_both_code_tables(
    spark, payments, tmp_path
):
    payments.withColumn("Card notes", lit([date(2020, 1, 1)])).write.parquet(
        f"{tmp_path}/in"
    )
    stored_df = build_features(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [row["Card notes"] for row in stored_df.collect()] == [
        [date(2020, 1, 1)]
    ] * len(PAYMENTS)
    assert_same_rows(
        IdCodes.load(spark, f"{tmp_path}/out/codes").stacked(),
        [
            ("customer", 2, 0),
            ("customer", 10, 1),
            ("terminal", 9, 0),
            ("terminal", 100, 1),
        ],
    )


def test_null_timestamps_and_missing_columns_raise_input_error(payments):
    null_times_df = payments.withColumn(
        "tx_datetime", expr("IF(tx_fraud = 1, NULL, tx_datetime)")
    )
    with pytest.raises(InputError, match="tx_datetime is missing in 2 of 7"):
        build_model_features(null_times_df)
    with pytest.raises(InputError, match="terminal_id"):
        build_feature_table(payments.drop("terminal_id"))


def test_shuffles_once_per_key_with_auto_broadcast_disabled(
    payments, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    build_model_features(payments).explain()
    plan = capsys.readouterr().out
    num_code_tables = 2
    assert plan.count("Exchange") == 2 + num_code_tables
    assert plan.count("FileScan") == 1 and "SinglePartition" not in plan


def test_aqe_skew_join_does_not_split_key_history(spark, untidy_data, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", True)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 100)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 100)
    features_df = build_model_features(
        table(spark, untidy_data, "tx_history").repartition(4)
    )
    assert_matches_sql(
        features_df, build_statement("transaction_features"), untidy_data
    )


def test_label_leak_audit_matches_brute_force(spark, untidy_data, as_if_huge):
    splits = dict(stratified_split(spark, untidy_data).drop("tx_fraud").collect())
    history = sorted(read_rows(untidy_data, "tx_history"), key=attrgetter(*TIME_ORDER))
    expected = []
    for index, (tx_id, _, _, terminal_id, *_) in enumerate(history):
        prior_rows = [
            row for row in history[:index] if row.terminal_id == terminal_id is not None
        ]
        fraud_ids = [
            row.transaction_id
            for row in prior_rows
            if row.tx_fraud == 1
            and prior_rows[-1].tx_datetime - row.tx_datetime < timedelta(days=28)
        ]
        num_test_frauds = sum(splits[fraud_id] == "test" for fraud_id in fraud_ids)
        split = splits[tx_id]
        expected.append(
            (
                tx_id,
                split,
                len(fraud_ids),
                num_test_frauds,
                split == "train" and num_test_frauds > 0,
            )
        )
    assert_same_rows(label_leak_audit(spark, untidy_data), expected)
