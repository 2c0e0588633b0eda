"""UTC date and time helpers that are independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
)

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 24 * MS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_timestamp(ms_col: str) -> Column:
    """Convert epoch milliseconds to a `timestamp_ntz` in UTC."""
    return timestamp_add("MILLISECOND", col(ms_col), expr(_EPOCH))


def utc_date(ms_col: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(col(ms_col) / MS_PER_DAY).cast("int"))


def epoch_ms(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch milliseconds. This is the inverse of `utc_timestamp`."""
    seconds = (col(timestamp_col) - expr(_EPOCH)).cast("decimal(18, 3)")
    return (seconds * 1000).cast("bigint")


def start_of_day(day: dt.date) -> Column:
    """Return midnight at the start of `day` as a timestamp comparable with `utc_timestamp`."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def parse_day(text: str) -> dt.date:
    """Parse a date in YYYY/MM/DD or YYYY-MM-DD format."""
    return dt.datetime.strptime(text.replace("-", "/"), "%Y/%m/%d").date()
