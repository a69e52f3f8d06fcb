"""Send narrow rows to Python workers in Arrow batches limited only by row count."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tillguard.schema import KEY_IDS

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_NO_LIMIT = str(2**31 - 1)
_MAX_BATCH_ROWS = 100_000
_FIXED_WIDTH_TYPES = (
    BooleanType | DateType | NumericType | TimestampNTZType | TimestampType
)


@contextmanager
def batches_by_count(rows: DataFrame) -> Iterator[None]:
    """Disable the default Arrow batch byte limit for the jobs that this thread runs on ``rows``.

    Spark enforces the limit by measuring the whole batch after every row, which is slower than
    converting the row. The limit is kept if the session sets one explicitly, if the batch row limit
    is unbounded or too high, or if any column other than the two ids has a variable width.
    """
    spark = rows.sparkSession
    is_narrow = all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) or field.name in KEY_IDS.names
        for field in rows.schema
    )
    previous_limit = spark.sparkContext.getLocalProperty(_BATCH_BYTES_KEY)
    if is_narrow and 0 < int(spark.conf.get(_BATCH_ROWS_KEY)) <= _MAX_BATCH_ROWS:
        spark.sparkContext.setLocalProperty(
            _BATCH_BYTES_KEY, spark.conf.get(_BATCH_BYTES_KEY, _NO_LIMIT)
        )
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_BATCH_BYTES_KEY, previous_limit)
