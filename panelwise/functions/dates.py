"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_day = f"int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY}))"
    return F.expr(f"date_from_unix_date({epoch_day})")


def utc_month_end(timestamp: str) -> Column:
    """Return the last day of a timestamp's UTC month."""
    return F.last_day(utc_date(timestamp))


def to_epoch_day(day: date) -> int:
    """Return the number of days from 1970-01-01 to ``day``."""
    return (day - date(1970, 1, 1)).days


def within_utc_days(timestamp: str, first_day: int, last_day: int) -> Column:
    """Build a timestamp filter for an inclusive epoch day range that allows predicate pushdown."""
    day_micros = _SECONDS_PER_DAY * 10**6
    start = max(first_day * day_micros, -(2**63))
    end = min((last_day + 1) * day_micros, 2**63) - 1
    return F.col(timestamp).between(
        *(F.timestamp_micros(F.lit(bound)) for bound in (start, end))
    )
