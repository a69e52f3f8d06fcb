"""Tuning settings, read from the Spark session.

These control how work is partitioned. They can change the order of floating-point additions, and
so the last bits of a sum or mean, but do not otherwise affect results.
"""

from math import ceil

from pyspark.sql import SparkSession

MIN_HOT_KEY_ROWS = "spark.tillguard.minBusyRows"
MAX_KEY_ROWS = "spark.tillguard.maxKeyRows"
TASK_ROWS = "spark.tillguard.taskRows"
MAX_BROADCAST_BYTES = "spark.tillguard.maxBroadcastBytes"
KEY_BUCKETS = "spark.tillguard.keyBuckets"
MAX_BATCH_BYTES = "spark.tillguard.maxBatchBytes"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count at which a key is split across tasks, for a table of ``total_rows``.

    This is the average shuffle partition size, clamped between a minimum worth splitting and the
    maximum that fits in one task. Neither bound depends on the table.
    """
    rows_per_partition = ceil(total_rows / shuffle_partitions(spark))
    min_rows = int(spark.conf.get(MIN_HOT_KEY_ROWS, "65536"))
    return min(
        max(rows_per_partition, min_rows), int(spark.conf.get(MAX_KEY_ROWS, "8000000"))
    )


def task_rows(spark: SparkSession) -> int:
    """Return the target average rows per task when sorting, joining or grouping a large table."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 1024 * 1024)))


def summary_rows(spark: SparkSession) -> int:
    """Return the number of key hash buckets, sized so per-bucket statistics can be broadcast."""
    return max(max_broadcast_bytes(spark) // 32, 16)


def key_buckets(spark: SparkSession) -> int:
    """Return the number of partition folders for a new table that is hash-partitioned by key."""
    return int(spark.conf.get(KEY_BUCKETS, str(min(shuffle_partitions(spark), 1024))))


def max_batch_bytes(spark: SparkSession) -> int | None:
    """Return the byte limit per inbox for one micro-batch. The default, ``None``, is unlimited."""
    limit = spark.conf.get(MAX_BATCH_BYTES, None)
    return int(limit) if limit else None
