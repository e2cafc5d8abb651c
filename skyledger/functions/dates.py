"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.values import as_column

SECONDS_PER_DAY = 86_400


def epoch_day(timestamp: Column | str, offset_seconds: Column | int = 0) -> Column:
    """Return the number of days since the Unix epoch at a UTC offset of `offset_seconds`."""
    return F.floor(
        (F.unix_seconds(timestamp).cast("double") + offset_seconds) / SECONDS_PER_DAY
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp).cast("int"))


def format_year_month(date: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return _extract_month_from_suffix(as_column(date).cast("string"))


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: Column | str) -> Column:
    """Return the first day of the month for a `month_index` value."""
    index = as_column(index)
    return F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))


def weather_key(city: Column | str = "city", date: Column | str = "date") -> Column:
    """Build the composite key for a city and date, formatted as `city|YYYY-MM-DD`."""
    return F.concat(city, F.lit("|"), as_column(date).cast("string"))


def key_month(key: Column | str = "weather_key") -> Column:
    """Extract the month from a weather key as YYYY-MM, or return 'other' if the key has a different format."""
    month = _extract_month_from_suffix(key)
    return F.when(month.rlike(r"^\d{4}-\d{2}$"), month).otherwise("other")


def _extract_month_from_suffix(text: Column | str) -> Column:
    return F.substring(text, -len("YYYY-MM-DD"), len("YYYY-MM"))
