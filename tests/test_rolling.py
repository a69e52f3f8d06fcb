import math
from collections import namedtuple
from datetime import timedelta
from operator import attrgetter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.untidy_data import START, random_amount, random_time
from tillguard.features.windows import with_rolling_stats
from tillguard.operators.rolling import Timeline
from tillguard.operators.sliding import Statistic, reduce_ranges
from tillguard.session import create_small_df

PAYMENTS_SCHEMA = """
    transaction_id bigint, shop string, tx_datetime timestamp_ntz, amount double, counts boolean
"""
Payment = namedtuple("Payment", "id shop time amount counts")
WEEK = timedelta(days=7)
STATISTICS = {
    "n": Statistic("count", "amount", WEEK),
    "total": Statistic("sum", "amount", 4 * WEEK),
    "least": Statistic("min", "amount", WEEK),
    "most": Statistic("max", "amount", timedelta(hours=36)),
}
REFERENCE_AGGREGATES = {
    "count": lambda values: float(len(values)),
    "sum": math.fsum,
    "min": lambda values: min(values, default=None),
    "max": lambda values: max(values, default=None),
}


def brute_force_rolling_stats(rows, lagged):
    sorted_rows = sorted(
        map(Payment._make, rows), key=attrgetter("time", "counts", "id")
    )
    for index, row in enumerate(sorted_rows):
        candidates = sorted_rows[: index if lagged else index + 1]
        history = [
            tx for tx in candidates if tx.counts and tx.shop == row.shop is not None
        ]
        if history and (lagged or row.counts):
            yield row.id, *(
                aggregate_last_window(history, stat) for stat in STATISTICS.values()
            )
        else:
            yield row.id, *[None] * len(STATISTICS)


def aggregate_last_window(history, statistic):
    amounts = [
        tx.amount for tx in history if history[-1].time - tx.time < statistic.period
    ]
    finite = [
        amount for amount in amounts if amount is not None and math.isfinite(amount)
    ]
    return REFERENCE_AGGREGATES[statistic.function](finite)


@pytest.mark.parametrize("lagged", [False, True])
def test_rolling_windows_match_brute_force(spark, at_any_size, lagged):
    rng = Random(5)
    shops = ["busy", "busy", "busy", "mostly probed", None, "", "quiet"]
    rows = [
        (
            tx_id,
            shop,
            random_time(rng),
            random_amount(rng),
            rng.random() < inclusion_rate,
        )
        for tx_id, shop in enumerate(rng.choices(shops, k=700))
        for inclusion_rate in [0.05 if shop == "mostly probed" else 0.8]
    ]
    rows += [
        (tx_id, "no values", random_time(rng), None, True)
        for tx_id in range(700, 1_000)
    ]
    df = create_small_df(spark, rows, PAYMENTS_SCHEMA)
    timeline = Timeline(df, ["shop"], STATISTICS, is_member="counts", row_count=200)
    result_df = (
        timeline.with_previous_window(df) if lagged else timeline.with_own_window(df)
    )
    assert_same_rows(
        result_df.select("transaction_id", *STATISTICS),
        brute_force_rolling_stats(rows, lagged),
    )


def test_tied_timestamps_enter_window_in_id_order_and_expire_together(
    spark, as_if_huge
):
    times = [START] * 400 + [START + WEEK - timedelta(microseconds=1), START + WEEK]
    rows = [(tx_id, "shop", time, 1.0, True) for tx_id, time in enumerate(times)]
    result_df = with_rolling_stats(
        create_small_df(spark, rows, PAYMENTS_SCHEMA), "shop", "amount", WEEK, "paid"
    )
    expected = enumerate([*range(1, 402), 2])
    assert_same_rows(result_df.select("transaction_id", "paid_count"), expected)


def test_rolling_sum_keeps_precision_after_large_value_expires(spark):
    amounts = [1e300, 0.1, 0.0]
    rows = [
        (n, "shop", START + n * WEEK, amount, True) for n, amount in enumerate(amounts)
    ]
    result_df = with_rolling_stats(
        create_small_df(spark, rows, PAYMENTS_SCHEMA), "shop", "amount", WEEK, "paid"
    )
    assert [row.paid_sum for row in sorted(result_df.collect())] == amounts


@pytest.mark.parametrize(
    ("function", "period"), [("median", WEEK), ("sum", timedelta(0))]
)
def test_invalid_statistic_raises_value_error(function, period):
    with pytest.raises(ValueError):
        Statistic(function, "amount", period)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.integers(-99, 99), max_size=40),
    st.sampled_from(list(REFERENCE_AGGREGATES)),
)
def test_reduce_ranges_matches_reference_for_all_ranges(values, function):
    starts, stops = np.triu_indices(len(values) + 1)
    terms = [
        1 if function == "count" and value is not None else value for value in values
    ]
    (results,) = reduce_ranges([(function, np.array(terms, float))], starts, stops)
    expected = [
        REFERENCE_AGGREGATES[function](
            [value for value in values[start:stop] if value is not None]
        )
        for start, stop in zip(starts, stops, strict=True)
    ]
    np.testing.assert_array_equal(results, np.array(expected, float))
