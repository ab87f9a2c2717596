"""Date expressions in the shop's local time.

Timestamps have no time zone. These helpers operate on dates because Spark's timestamp functions
convert to the session time zone, which would shift times that fall in a daylight-saving gap.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, make_date, month, trunc, weekday, year

from tillroll.functions.arithmetic import as_column, integer_divide

MONTHS_PER_YEAR = 12


def to_date(timestamp: Column | str = "invoice_ts") -> Column:
    """Cast a timestamp to its calendar date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: Column | str = "invoice_ts") -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def month_number(timestamp: Column | str = "invoice_ts") -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    date_col = to_date(timestamp)
    return year(date_col) * MONTHS_PER_YEAR + month(date_col) - 1


def month_from_number(month_index: Column | str) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    month_index = as_column(month_index)
    return make_date(
        integer_divide(month_index, MONTHS_PER_YEAR),
        month_index % MONTHS_PER_YEAR + 1,
        lit(1),
    )


def iso_weekday(timestamp: Column | str = "invoice_ts") -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(to_date(timestamp)) + 1


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal, so that comparisons are pushed down to the Parquet scan."""
    return lit(datetime.combine(day, time()).isoformat()).cast("timestamp_ntz")


def days_since(timestamp: Column | str, end_date: Column) -> Column:
    """Count the days from ``timestamp`` to the day after ``end_date``, so a purchase on ``end_date`` gives 1."""
    return datediff(end_date, to_date(timestamp)) + 1
