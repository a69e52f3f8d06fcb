"""Assign consecutive global row numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from tillguard.functions.values import long_array
from tillguard.storage.scratch import materialize

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add row numbers as ``output_col``, ordered by ``order_by`` and starting at ``start``.

    Rows are range-partitioned, sorted and numbered within each partition. Spark picks the range
    boundaries by sampling, so the result is materialized before the per-partition row counts are
    collected and converted to offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(partitioned.groupBy(partition_id).count().collect())
    preceding_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    offset = long_array(accumulate(preceding_counts, initial=start))[partition_id]
    return partitioned.withColumn(
        output_col, offset + col(output_col) % 2**_ROW_OFFSET_BITS
    )
