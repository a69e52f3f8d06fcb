"""Tests for failure recovery and idempotency of the jobs that update stored tables."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import stopped_before_publishing
from tillguard.jobs import features
from tillguard.plans.data_folder import table_path
from tillguard.plans.sql import build_statement
from tillguard.schema import FEED, HISTORY_FEATURES, LOADED_TRANSACTIONS
from tillguard.storage.stored_table import StoredTable

# Replaces stored feature values so tests can detect which ones a job did not rewrite.
SENTINEL_VALUE = -7.0


@pytest.fixture
def source(untidy_data):
    return partial(table_path, untidy_data)


@pytest.fixture
def path(tmp_path):
    return lambda name: f"{tmp_path}/{name}"


@pytest.fixture
def stored(spark, path):
    return lambda name: StoredTable(spark, path(name)).read()


def overwrite_features_with_sentinel(spark, history_path):
    table = StoredTable(spark, history_path)
    table.replace(
        table.read().withColumns(dict.fromkeys(HISTORY_FEATURES, lit(SENTINEL_VALUE)))
    )


def test_backfill_overwrites_only_requested_date_range(spark, source, path, stored):
    full_history = features.build_history(
        spark, source("tx_history"), path("history")
    ).collect()
    overwrite_features_with_sentinel(spark, path("history"))
    first_date = date(2024, 3, 10)
    last_date = date(2024, 3, 17)
    for date_range in [
        (first_date, last_date),
        (first_date, last_date),
        (date(2030, 1, 1), date(2030, 1, 2)),
    ]:
        features.backfill_history(
            spark, source("tx_history"), path("history"), *date_range
        )
    expected = [
        (
            row
            if first_date <= row.tx_datetime.date() <= last_date
            else (*row[:2], *[SENTINEL_VALUE] * 6)
        )
        for row in full_history
    ]
    assert_same_rows(stored("history"), expected)


def test_extend_codes_is_idempotent(spark, untidy_data, source, path):
    features.save_codes(spark, source("tx_history"), path("codes"))
    with stopped_before_publishing("terminal"):
        features.extend_codes(spark, source("tx_feed"), path("codes"))
    features.extend_codes(spark, source("tx_feed"), path("codes"))
    assert_matches_sql(
        features.extend_codes(spark, source("tx_feed"), path("codes")),
        f"SELECT * REPLACE (false AS is_new) FROM ({build_statement('extend_id_codes')})",
        untidy_data,
    )
