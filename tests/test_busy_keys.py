"""Test the operators that split a hot key across tasks: slicing, scans, joins and row numbering."""

from collections import Counter
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from random import Random

import pytest

from tests.comparing import assert_same_rows
from tillguard import settings
from tillguard.operators.joins import lookup, measure_table_bytes
from tillguard.operators.numbering import number_rows
from tillguard.operators.slicing import SLICE, Slicing
from tillguard.session import create_small_df


@pytest.fixture(scope="module")
def rows():
    random = Random(3)
    keys = [7] * 400 + [None] * 300 + list(range(100, 200)) * 5
    return [
        (key, position, random.randrange(9), random.choice([position, *[None] * 40]))
        for position, key in enumerate(keys)
    ]


@pytest.fixture
def frame(spark, rows):
    shuffled = Random(4).sample(rows, len(rows))
    return create_small_df(
        spark, shuffled, "key bigint, place int, amount bigint, mark int"
    )


def sorted_rows_by_key(rows, descending):
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[0]), row[1]), reverse=descending
    )
    return [list(group) for _, group in groupby(sorted_rows, itemgetter(0))]


def test_splits_only_hot_keys_into_balanced_ordered_slices(frame, rows, as_if_huge):
    sliced_rows = (
        Slicing(frame, ["key"], ["place"]).assign(frame).orderBy("place").collect()
    )
    slice_sizes = Counter((row.key, row[SLICE]) for row in sliced_rows)
    assert max(slice_sizes.values()) < len(rows) / 25
    assert {slice_id for key, slice_id in slice_sizes if key not in (7, None)} == {0}
    hot_key_slices = [row[SLICE] for row in sliced_rows if row.key == 7]
    assert {current - previous for previous, current in pairwise(hot_key_slices)} == {
        0,
        1,
    }


def test_sampling_balances_slices_of_large_table(spark):
    df = spark.range(900_000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    slice_sizes_df = (
        Slicing(df, ["key"], ["id"])
        .assign(df)
        .filter("key = -1")
        .groupBy(SLICE)
        .count()
    )
    assert max(size for _, size in slice_sizes_df.collect()) < 900_000 / 16


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, frame, at_any_size, how):
    lookup_df = create_small_df(
        spark, [(7, "busy"), (150, "quiet"), (8, "idle")], "key int, name string"
    )
    result_df = lookup(frame, lookup_df, ["key"], spread_by="place", how=how)
    assert_same_rows(result_df, frame.join(lookup_df, "key", how).collect())


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, frame, configure, capsys
):
    lookup_df = create_small_df(spark, [(7, "x" * 5_000)], "key bigint, name string")
    size_bytes = measure_table_bytes(lookup_df)
    assert size_bytes > 5_000
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for limit in (size_bytes, size_bytes - 1):
        configure(settings.MAX_BROADCAST_BYTES, limit)
        lookup(frame, lookup_df, ["key"], spread_by="place").explain()
        assert ("Broadcast" in capsys.readouterr().out) == (limit == size_bytes)


def test_row_numbers_are_consecutive_across_partitions(frame, rows, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sorted_rows = sorted(rows, key=itemgetter(2, 1))
    expected = [(*row, position) for position, row in enumerate(sorted_rows, start=10)]
    assert_same_rows(
        number_rows(frame, ["amount", "place"], "position", start=10), expected
    )
    assert number_rows(frame.filter("place < 0"), ["place"], "position").count() == 0
