"""Calendar attributes of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and day names are right-padded with blanks to the longest name, 9 characters.
NAME_WIDTH = 9


def day_of_week(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(d) - 1


def month_name(d: Column) -> Column:
    """English month name padded to 9 characters, e.g. 'May      '."""
    return F.rpad(F.date_format(d, "MMMM"), NAME_WIDTH, " ")


def day_name(d: Column) -> Column:
    """English day name padded to 9 characters, e.g. 'Sunday   '."""
    return F.rpad(F.date_format(d, "EEEE"), NAME_WIDTH, " ")


def is_weekend(d: Column) -> Column:
    return day_of_week(d).isin(0, 6)
