"""Parsing, arithmetic and calendar fields for timestamps without a time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    from_json,
    hour,
    lit,
    pmod,
    regexp_extract,
    struct,
    to_date,
    to_json,
    weekday,
    when,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_STRICT_TIME_PATTERN = (
    rf"\A *{_DATE_PATTERN}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})? *\z"
)
_ISO_TIME_PATTERN = rf"\A *({_DATE_PATTERN}([ T]\d\d(:\d\d(:\d\d(\.\d+)?)?)?)?)(Z|[+-]\d\d(:?\d\d)?)? *\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_strict_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, returning null for other formats and invalid timestamps.

    Also accepts a ``T`` separator, up to six fractional digits, and leading or trailing spaces.
    """
    return when(text.rlike(_STRICT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp of any precision. A UTC offset is dropped, not applied."""
    return regexp_extract(text, _ISO_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def parse_time(text: Column, time_format: str | None = None) -> Column:
    """Parse a timestamp using a Spark datetime pattern (English locale), or ISO 8601 by default.

    Malformed values become null.
    """
    if time_format is None:
        return parse_iso_time(text)
    # from_json is the only Spark parser that neither raises on malformed input nor applies the
    # session time zone.
    json_text = to_json(struct(text.alias("time")))
    return from_json(
        json_text, "time timestamp_ntz", {"timestampNTZFormat": time_format}
    )["time"]


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_sql(duration: timedelta) -> str:
    """Format a duration as a SQL interval literal."""
    return f"INTERVAL {to_micros(duration)} MICROSECONDS"


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds from one ``timestamp_ntz`` to another, assuming 24-hour days."""
    return expr(f"({end} - {start}) div INTERVAL '0.000001' SECOND")


def epoch_micros(time_col: str) -> Column:
    return micros_between(_EPOCH, time_col)


def period_start(time_col: str, duration: timedelta) -> Column:
    """Return the start of the timestamp's tumbling window of ``duration``, in epoch microseconds."""
    micros = epoch_micros(time_col)
    return micros - pmod(micros, lit(to_micros(duration)))


def calendar_fields(time_col: str = "tx_datetime") -> dict[str, Column]:
    """Return the date, weekday (Monday is 0) and hour of a timestamp, keyed by column name."""
    return {
        "tx_date": to_date(time_col),
        "tx_day_of_week": weekday(time_col),
        "tx_hour_of_day": hour(time_col),
    }
