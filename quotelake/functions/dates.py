"""Date expressions: partition keys, calendar parts and week starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"


def day_key(date_col: Column) -> Column:
    """The ``yyyy-MM-dd`` partition key of a date or timestamp."""
    return F.date_format(date_col, DAY_FORMAT)


def week_monday(date_col: Column) -> Column:
    """Monday of the week holding the date (``weekday`` counts Monday as 0)."""
    return F.date_sub(date_col, F.weekday(date_col))


def calendar_parts(date_col: Column) -> list[Column]:
    """``year``, ``month`` and ``day`` of a date, as integers."""
    return [
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        F.dayofmonth(date_col).alias("day"),
    ]


def nanos_to_micros(nanos: Column, zoned: bool) -> Column:
    """A nanosecond count (read as a long) as a microsecond timestamp.

    Truncates toward zero, as integer division does.  A zoned value becomes
    the instant; a naive one keeps its wall time, counted from the naive
    epoch so no session time zone is involved.
    """
    # Remainders take the dividend's sign, so this is the multiple of 1000
    # nearest zero; the quotient is exact in a double for any date before 2255.
    micros = ((nanos - nanos % 1000) / 1000).cast("long")
    if zoned:
        return F.timestamp_micros(micros)
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
