"""Partitioning schemes and within-file sort orders for stored tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillguard import settings


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and sort order.

    Rows are written to the partition ``column=expression``, where ``expression`` is an integer
    derived only from the ``source`` column.
    """

    order: Sequence[str] = ()
    source: str | None = None
    column: str | None = None
    expression: str | None = None

    @property
    def columns(self) -> list[str]:
        return [self.column] if self.column else []

    @property
    def is_by_key(self) -> bool:
        return self.source in self.order

    def fitted_to(self, columns: Sequence[str]) -> "Layout":
        """Adapt this layout to ``columns``, renaming a derived partition column on collision.

        Falls back to an unpartitioned, unsorted layout if a source or sort column is missing.
        """
        if not {self.source, *self.order} <= {None, *columns}:
            return Layout()
        if self.column != self.source and self.column in map(str.lower, columns):
            return replace(self, column=f"{self.column}_").fitted_to(columns)
        return self

    def assign(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, expr(self.expression)) if self.column else df

    def dates(self, start: date, end: date, time_col: str = "tx_datetime") -> str:
        """Build an inclusive date range predicate that prunes month partitions where possible."""
        condition = f"date({time_col}) BETWEEN DATE '{start}' AND DATE '{end}'"
        if self.expression == partition_by_month(time_col).expression:
            return f"{self.column} BETWEEN {start:%Y%m} AND {end:%Y%m} AND {condition}"
        return condition


def partition_by_month(
    time_col: str = "tx_datetime", id_col: str = "transaction_id"
) -> Layout:
    """Return a monthly layout, for tables read by date whose updates mostly affect recent data."""
    return Layout(
        [id_col], time_col, "year_month", f"100 * year({time_col}) + month({time_col})"
    )


def partition_by_key(spark: SparkSession, key: str, *sort_cols: str) -> Layout:
    """Return a hash-partitioned layout, for tables whose rows are looked up by ``key``."""
    bucket_expr = f"int(pmod(xxhash64({key}), {settings.key_buckets(spark)}))"
    return Layout([key, *sort_cols], key, "key_bucket", bucket_expr)


def partition_by_value(column: str) -> Layout:
    """Return a layout partitioned by an integer column, for overwriting one partition at a time."""
    return Layout((), column, column, column)
