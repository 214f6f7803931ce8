"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds from start to end as a double (timestamps hold microseconds)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def month_start(date: Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(date), "month")


def month_index(date: Column) -> Column:
    """Months since year 0 (12 x year + month - 1); differences count calendar months."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("bigint")
