"""Executor-side implementation of ``rolling``, operating on Arrow batches sorted by Spark."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillguard.functions.times import to_micros

IS_MEMBER = "_is_member"
# Holds a context row's contribution to each statistic. Empty for input rows.
CONTEXT = "_context"

# Aggregate function -> (operation that merges partial aggregates, result for empty input).
_REDUCERS = {
    "count": (np.add, 0.0),
    "sum": (np.add, 0.0),
    "min": (np.fmin, np.nan),
    "max": (np.fmax, np.nan),
}


@dataclass(frozen=True)
class Statistic:
    """A rolling ``count``, ``sum``, ``min`` or ``max`` of a column's finite values over a period.

    The result is a double. With no values, count and sum are 0, and min and max are null.
    """

    function: str
    column: str
    period: timedelta

    def __post_init__(self) -> None:
        if self.function not in _REDUCERS:
            raise ValueError(f"Unknown rolling function {self.function!r}.")
        if self.period <= timedelta(0):
            raise ValueError(f"A rolling period must be positive, not {self.period}.")

    @property
    def term_sql(self) -> str:
        """SQL expression for a row's contribution, null if the row does not affect the result."""
        value = f"double({self.column})"
        term = {"count": "1D", "sum": f"nullif({value}, 0D)"}.get(self.function, value)
        return f"CASE WHEN abs({value}) < double('infinity') THEN {term} END"


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that rows with equal ``group_cols`` values share a batch."""
    pending = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        last_start = _group_starts(batch, group_cols)[-1]
        if last_start:
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending)


def add_statistics(
    batch: pa.RecordBatch,
    group_cols: Sequence[str],
    time_col: str,
    statistics: Mapping[str, Statistic],
    lagged: bool,
) -> pa.RecordBatch:
    """Append statistics for each row's window, or for the previous member's if ``lagged``.

    The batch must contain complete groups. Context rows are aggregated as members, then dropped.
    """
    is_member = np.asarray(batch[IS_MEMBER])
    members_before = np.cumsum(is_member) - is_member
    first_member = members_before[_group_starts(batch, group_cols)]
    if lagged:
        indices = pa.array(members_before - 1, mask=members_before == first_member)
    else:
        indices = pa.array(members_before, mask=~is_member)

    all_terms, is_context = _terms(batch, list(statistics.values()))
    terms = dict(zip(statistics, all_terms.compress(is_member, axis=1), strict=True))
    times = np.asarray(batch[time_col]).view(np.int64)[is_member]
    for period in {statistic.period for statistic in statistics.values()}:
        names = [
            name for name, statistic in statistics.items() if statistic.period == period
        ]
        results = reduce_ranges(
            [(statistics[name].function, terms[name]) for name in names],
            starts=_window_starts(times, first_member[is_member], to_micros(period)),
            stops=np.arange(len(times)) + 1,
        )
        for name, result in zip(names, results, strict=True):
            batch = batch.append_column(
                name, pa.array(result, from_pandas=True).take(indices)
            )
    return batch.filter(~is_context) if is_context.any() else batch


def reduce_ranges(
    columns: Sequence[tuple[str, np.ndarray]], starts: np.ndarray, stops: np.ndarray
) -> list[np.ndarray]:
    """Reduce each (function, partial aggregates) pair over every ``[start:stop]``, ignoring NaN.

    Each range is decomposed into power-of-two blocks, one per set bit of its length. No
    subtraction is used, so a very large value causes no floating-point error in later ranges.
    """
    reducers, identities = zip(
        *(_REDUCERS[function] for function, _ in columns), strict=True
    )
    results = [np.full(len(starts), identity) for identity in identities]
    # Block 0 always holds the identity value, which a range selects when its current bit is 0.
    blocks = [
        np.append(identity, np.where(np.isnan(values), identity, values))
        for identity, (_, values) in zip(identities, columns, strict=True)
    ]
    lengths, next_block = stops - starts, starts + 1
    for power in range(int(lengths.max(initial=0)).bit_length()):
        width, bits = 2**power, (lengths >> power) & 1
        block_indices = next_block * bits
        next_block += bits << power
        for reducer, result, block in zip(reducers, results, blocks, strict=True):
            reducer(result, block.take(block_indices), out=result)
            block[1:-width] = reducer(block[1:-width], block[1 + width :])
    return results


def _group_starts(batch: pa.RecordBatch, group_cols: Sequence[str]) -> np.ndarray:
    """Return the start index of each row's group in a batch sorted by ``group_cols``."""
    is_start = np.zeros(batch.num_rows, dtype=bool)
    for name in group_cols:
        current = batch[name][1:]
        previous = batch[name][:-1]
        null_mismatch = pc.xor(current.is_null(), previous.is_null())
        is_start[1:] |= np.asarray(
            pc.coalesce(pc.not_equal(current, previous), null_mismatch)
        )
    return np.maximum.accumulate(np.arange(batch.num_rows) * is_start)


def _window_starts(
    times: np.ndarray, group_starts: np.ndarray, period: int
) -> np.ndarray:
    """For each row, return the index of the first row in its group less than ``period`` older."""
    starts = np.arange(len(times))
    cutoffs = times - period
    max_lookback = int((starts - group_starts).max(initial=0))
    for power in reversed(range(max_lookback.bit_length())):
        step = np.minimum(starts - group_starts, 2**power)
        starts -= step * (times.take(starts - step) > cutoffs)
    return starts


def _terms(
    batch: pa.RecordBatch, statistics: list[Statistic]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's contribution to each statistic (NaN if none) and a context row mask."""
    terms = np.array(
        [np.asarray(batch[statistic.column], float) for statistic in statistics]
    )
    is_missing = ~np.isfinite(terms)
    terms[[statistic.function == "count" for statistic in statistics]] = 1.0
    terms[is_missing] = np.nan
    if CONTEXT not in batch.schema.names:
        return terms, np.zeros(batch.num_rows, dtype=bool)
    is_context = np.asarray(batch[CONTEXT].value_lengths()) > 0
    terms[:, is_context] = (
        np.asarray(batch[CONTEXT].flatten()).reshape(-1, len(statistics)).T
    )
    return terms, is_context
