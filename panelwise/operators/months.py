"""Assign records to UTC calendar months and filter by month.

Incorrect device clocks produce years outside Python's date range, so months are represented as
epoch days and strings.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.dates import utc_month_end, within_utc_days


class Month(NamedTuple):
    """A UTC month: its bounds in epoch days, its last day as a string, and its row count."""

    first_day: int
    last_day: int
    name: str
    rows: int

    @property
    def period(self) -> Column:
        """The month's last day, as a column named ``period``."""
        return F.date_from_unix_date(F.lit(self.last_day)).alias("period")

    @property
    def number(self) -> int:
        """The month's last day as a yyyymmdd integer."""
        year, month, day = map(int, self.name.rsplit("-", 2))
        return year * 10_000 + month * 100 + day


def with_period(records: DataFrame) -> DataFrame:
    """Add ``period``, the UTC month end of ``seen_at``, dropping rows with no timestamp."""
    return records.filter("seen_at IS NOT NULL").withColumn(
        "period", utc_month_end("seen_at")
    )


def list_months(records: DataFrame) -> list[Month]:
    """Return the distinct months in ``period``, oldest first."""
    row_counts = records.groupBy("period").count()
    fields = (
        "unix_date(trunc(period, 'MM'))",
        "unix_date(period)",
        "string(period)",
        "count",
    )
    return sorted(Month(*row) for row in row_counts.selectExpr(*fields).collect())


def filter_by_months(records: DataFrame, months: list[Month]) -> DataFrame:
    """Filter :func:`with_period` output to ``months`` (must be sorted) with predicate pushdown."""
    in_range = within_utc_days("seen_at", months[0].first_day, months[-1].last_day)
    return records.filter(
        in_range & F.unix_date("period").isin([month.last_day for month in months])
    )
