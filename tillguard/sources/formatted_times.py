"""Readers for transactions whose timestamps are strings in a source-specific format."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillguard.errors import InputError
from tillguard.functions.times import calendar_fields, parse_time
from tillguard.functions.values import finite_or_null
from tillguard.schema import TRANSACTIONS
from tillguard.sources.tables import read_table


class Source(NamedTuple):
    """A Parquet folder and the Spark datetime pattern of its timestamps (ISO 8601 by default)."""

    path: str
    time_format: str | None = None

    @classmethod
    def parse(cls, spec: str) -> "Source":
        """Parse a source given as ``PATH`` or ``PATH::PATTERN``."""
        return cls(*spec.split("::", 1))


def read_sources(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """Union all sources, with each row's ``source`` index, raw ``time_text`` and parsed timestamp.

    Missing or unparseable timestamps raise ``InputError``. Non-finite amounts become null.
    """
    if not sources:
        raise InputError("Name at least one source folder.")
    source_dfs = (
        _read_source(spark, index, source) for index, source in enumerate(sources)
    )
    df = reduce(DataFrame.unionByName, source_dfs)
    invalid_df = df.filter("tx_datetime IS NULL").select(
        "source", "transaction_id", "time_text"
    )
    if invalid_row := invalid_df.first():
        path, time_format = sources[invalid_row.source]
        raise InputError(
            f"Transaction {invalid_row.transaction_id} in {path} has the time {invalid_row.time_text!r}, "
            f"which does not fit {time_format or 'ISO 8601'}."
        )
    return df


def _read_source(spark: SparkSession, index: int, source: Source) -> DataFrame:
    df = read_table(spark, source.path, TRANSACTIONS, may_be_text=["tx_datetime"])
    raw_timestamp = col("tx_datetime").cast("string")
    timestamp = parse_time(raw_timestamp, source.time_format)
    parsed_df = df.withColumns({"time_text": raw_timestamp, "tx_datetime": timestamp})
    return parsed_df.withColumns(
        {"tx_amount": finite_or_null("tx_amount"), **calendar_fields()}
    ).select(
        "transaction_id",
        lit(index).alias("source"),
        "time_text",
        "tx_datetime",
        *calendar_fields(),
        *TRANSACTIONS.names[2:],
    )
