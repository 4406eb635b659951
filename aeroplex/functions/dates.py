"""Calendar checks on the separate year, month and day columns of a flight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def is_calendar_date(year: str = "Year", month: str = "Month", day: str = "DayofMonth") -> Column:
    """True when the three columns form a real date (years 1 to 9999); false on null."""
    y, m, d = F.col(year), F.col(month), F.col(day)
    last = (F.when(m == 2, F.when(_leap(y), 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30)
            .otherwise(31))
    ok = y.between(1, 9999) & m.between(1, 12) & (d >= 1) & (d <= last)
    return F.coalesce(ok, F.lit(False))


def flight_date(year: str = "Year", month: str = "Month", day: str = "DayofMonth") -> Column:
    """The flight date, or null when the columns do not form one (never raises)."""
    return F.when(is_calendar_date(year, month, day), F.make_date(F.col(year), F.col(month), F.col(day)))


def iso_weekday(date: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return F.weekday(date) + 1
