"""Epoch-millisecond helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# Device timestamps below this value are taken as seconds rather than milliseconds.
SECONDS_CUTOFF = 100_000_000_000


def utc_date(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value; NULL stays NULL."""
    col = ms if isinstance(ms, Column) else F.col(ms)
    return F.date_from_unix_date(F.floor(col / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ms: str | Column) -> Column:
    """Epoch milliseconds truncated to the UTC hour, as a TIMESTAMP."""
    col = ms if isinstance(ms, Column) else F.col(ms)
    return F.timestamp_millis(F.floor(col / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR))


def device_time_ms(ts: str | Column) -> Column:
    """Device time in milliseconds: values below the cutoff are seconds and get scaled."""
    col = ts if isinstance(ts, Column) else F.col(ts)
    return F.when(col < F.lit(SECONDS_CUTOFF), col * F.lit(1000)).otherwise(col)


def broker_lag_ms(create_time: str = "CreateTime", ts: str = "timestamp") -> Column:
    """Broker time minus device time in milliseconds; NULL if either is NULL."""
    return F.col(create_time) - device_time_ms(ts)


def epoch_millis(ts: str | Column) -> Column:
    """A TIMESTAMP as epoch milliseconds."""
    col = ts if isinstance(ts, Column) else F.col(ts)
    return F.unix_millis(col)
