"""Time parts and epoch conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def with_date_hour(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``date`` and ``hour`` parts of a timestamp column."""
    return df.withColumns({"date": F.to_date(F.col(ts)), "hour": F.hour(F.col(ts))})


def hour_timestamp(date: Column, hour: Column) -> Column:
    """Rebuild the hour's timestamp (without zone) from a date and an hour."""
    return F.timestamp_add("HOUR", hour, date.cast("timestamp_ntz"))


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock timestamp without zone, whatever the session's zone."""
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH))


def ntz_to_epoch(ts: Column) -> Column:
    """UTC wall-clock timestamp without zone to epoch seconds, whatever the session's zone."""
    return (ts.cast("timestamp_ntz") - F.expr(EPOCH)).cast("interval second").cast("bigint")


def date_to_epoch(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text (UTC) to epoch seconds."""
    return ntz_to_epoch(F.to_timestamp_ntz(text, F.lit(fmt)))


def epoch_to_text(seconds: Column, fmt: str = "yyyy-MM-dd HH:mm:ss", tz: str = "UTC") -> Column:
    """Epoch seconds formatted as text in zone ``tz``."""
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_to_ntz(seconds)), fmt)
