from random import Random

import pytest

from tests.comparing import assert_same_rows
from tillguard.operators import as_known
from tillguard.session import create_small_df


@pytest.mark.parametrize("part_rows", [10**6, 70])
def test_point_in_time_aggregates_match_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(as_known, "_PART_ROWS", part_rows)
    random = Random(1)

    def sample_key_and_times(num_keys, num_times):
        return random.choice([0, random.randrange(num_keys)]), *random.choices(
            range(-9, 30), k=num_times
        )

    events = [
        (*sample_key_and_times(9, 2), random.choice([None, random.random()]))
        for _ in range(333)
    ]
    probes = {sample_key_and_times(30, 3) for _ in range(400)}
    expected = []
    for key, after, before, as_of in probes:
        visible_events = [
            e for e in events if e[0] == key and after < e[1] < before and e[2] <= as_of
        ]
        values = [value for *_, value in visible_events if value is not None]
        min_max = min(values, default=None), max(values, default=None)
        if visible_events:
            aggregates = (
                max(e[1] for e in visible_events),
                float(len(values)),
                float(sum(values)),
                *min_max,
            )
            expected.append((key, after, before, as_of, *aggregates))
    result_df = as_known.point_in_time_aggregates(
        create_small_df(
            spark, events, "key int, at bigint, known_at bigint, value double"
        ),
        create_small_df(
            spark, probes, "key int, after bigint, before bigint, as_of bigint"
        ),
        ["key"],
    )
    assert_same_rows(result_df, expected)
