"""Date arithmetic. Months are numbered consecutively so that month ranges are integer ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_add,
    date_sub,
    datediff,
    lit,
    month,
    quarter,
    timestamp_add,
    year,
)

_EPOCH = date(1970, 1, 1)


def month_number(date_col: Column | str) -> Column:
    """Return the month number of a date, where January 1970 is 0."""
    return (year(date_col) - _EPOCH.year) * 12 + month(date_col) - 1


def month_start_date(month_num: Column | str) -> Column:
    """Convert a month number to the first day of that month."""
    return add_months(lit(_EPOCH), month_num)


def ceil_to_month_number(date_col: Column | str) -> Column:
    """Return the number of the first month that starts on or after a date."""
    return month_number(date_sub(date_col, 1)) + 1


def ceil_to_date(timestamp_col: Column | str) -> Column:
    """Round a ``timestamp_ntz`` up to a date. Exact midnight keeps its own date."""
    return date_add(
        timestamp_add("MICROSECOND", lit(-1), timestamp_col).cast("date"), 1
    )


def month_boundaries_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar month boundaries between two dates: 31 January to 1 February is 1."""
    return (month_number(end) - month_number(start)).cast("long")


def months_completed(start: Column | str, end: Column | str) -> Column:
    """Count full months up to a later date: 31 January to 29 April is 2, and to 30 April is 3."""
    boundary_count = month_boundaries_between(start, end)
    return boundary_count - (
        datediff(end, add_months(start, boundary_count.cast("int"))) < 0
    ).cast("long")


def quarter_label(date_col: Column | str) -> Column:
    """Format a date as its calendar quarter, such as ``2024-Q1``."""
    return concat(
        year(date_col).cast("string"), lit("-Q"), quarter(date_col).cast("string")
    )


def utc_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive values are assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class MonthRange:
    """A half-open range ``[start, stop)`` of month numbers, which may be empty."""

    start: int = 0
    stop: int = 0

    @classmethod
    def covering(cls, start_date: date, end_date: date) -> MonthRange:
        """Return the range from the month of ``start_date`` through the month of ``end_date``."""
        first, last = (
            (d.year - _EPOCH.year) * 12 + d.month - 1 for d in (start_date, end_date)
        )
        return cls(first, last + 1)

    @classmethod
    def found_in(
        cls, df: DataFrame, start_date: Column, end_date: Column
    ) -> MonthRange:
        """Return the range between two date aggregates of ``df``; empty if either is null. Runs a job."""
        first, last = df.agg(month_number(start_date), month_number(end_date)).first()
        return cls() if first is None or last is None else cls(first, last + 1)

    def __len__(self) -> int:
        return max(self.stop - self.start, 0)

    def __and__(self, other: MonthRange) -> MonthRange:
        return MonthRange(max(self.start, other.start), min(self.stop, other.stop))

    def contains(self, date_col: str) -> Column:
        """Check whether a date column is in the range, in a form that allows predicate pushdown."""
        start = month_start_date(lit(self.start))
        stop = month_start_date(lit(self.stop))
        return (col(date_col) >= start) & (col(date_col) < stop)

    def last_month_start(self) -> Column:
        """Return the first day of the last month in the range."""
        return month_start_date(lit(self.stop - 1))

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per month and its first day as ``month_start``."""
        months_df = spark.range(self.start, self.start + len(self), numPartitions=1)
        return months_df.select(month_start_date("id").alias("month_start"))
