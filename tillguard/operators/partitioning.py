"""Scale the shuffle partition count so that partition size stays constant as a table grows."""

from math import ceil

from pyspark.sql import DataFrame

from tillguard import settings


def repartition_if_large(df: DataFrame, row_count: int, *columns: str) -> DataFrame:
    """Hash-partition by ``columns`` if the session defaults would give tasks too many rows.

    ``row_count`` may be an estimate. A subsequent join, sort or grouping on these columns reuses
    the partitioning.
    """
    spark = df.sparkSession
    configured = settings.shuffle_partitions(spark)
    required = ceil(row_count / settings.task_rows(spark))
    if required <= min(configured, spark.sparkContext.defaultParallelism):
        return df
    return df.repartition(max(required, configured), *columns)
