"""Broadcast and batch size helpers that limit the memory usage of Python workers."""

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def use_small_batches(spark: SparkSession) -> None:
    """Set Arrow and Parquet batch sizes suited to full-document rows, unless already configured."""
    for key, limit in _BATCH_LIMITS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, limit)


def broadcast_function(spark: SparkSession, func: Callable) -> Callable:
    """Broadcast ``func`` and return a wrapper that calls it.

    The function is sent to each executor once, along with the bounded-size model it is bound to.
    """
    use_small_batches(spark)
    broadcast = spark.sparkContext.broadcast(_PickledByValue(func))
    return lambda *args: broadcast.value(*args)


class _PickledByValue:
    """Wrapper that unpickles as the wrapped value, even where its class is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
