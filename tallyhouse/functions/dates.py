"""Business calendar helpers: UTC dates, Sunday-to-Saturday weeks, months keyed by their first day.

All functions are independent of the session time zone.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, to_column

SECONDS_PER_DAY = 86_400
SHORT_DATE_PATTERN = r"\d\d/\d\d/\d\d"


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )


def month_of(day: ColumnOrName) -> Column:
    return F.trunc(day, "month")


def week_ending(day: ColumnOrName) -> Column:
    """Return the Saturday on or after `day`."""
    return F.date_add(day, 7 - F.dayofweek(day))


def last_saturday(day: ColumnOrName) -> Column:
    """Return the Saturday on or before `day`."""
    return F.date_sub(day, F.dayofweek(day) % 7)


def week_number(day: ColumnOrName) -> Column:
    """Return the week of the year, where week 1 contains 1 January."""
    first_saturday = week_ending(F.trunc(day, "year"))
    return (F.datediff(week_ending(day), first_saturday) / 7 + 1).cast("int")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates, so 31 January to 1 February returns 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date, or null if invalid. A plain cast would also accept '2026'."""
    return F.regexp_extract(text, r"^(?!0000)\d{4}-\d\d-\d\d\z", 0).try_cast("date")


def leading_date(text: ColumnOrName) -> Column:
    """Parse the ISO date at the start of a string, ignoring any time or time zone after it."""
    return parse_iso_date(F.substring(text, 1, 10))


def us_date(text: ColumnOrName) -> Column:
    """Parse a month/day/year date with a four-digit year, or null if invalid."""
    matched = F.regexp_extract(text, r"^\d\d?/\d\d?/(?!0000)\d{4}\z", 0)
    return F.regexp_replace(matched, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2").try_cast("date")


def short_date(text: ColumnOrName, last_century_from: int = 100) -> Column:
    """Parse an MM/DD/YY date, or null if invalid.

    `last_century_from` is the pivot year: years below it map to 20YY, and the rest to 19YY.
    """
    text = to_column(text)
    century = F.when(
        F.substring(text, 7, 2).cast("int") >= last_century_from, "19"
    ).otherwise("20")
    return F.when(
        text.rlike(rf"^{SHORT_DATE_PATTERN}\z"), us_date(F.overlay(text, century, 7, 0))
    )


def get_week_ending(day: date) -> date:
    """Return the Saturday on or after a Python `date`, matching `week_ending`."""
    return day + timedelta(days=(calendar.SATURDAY - day.weekday()) % 7)


def shift_months(day: date, months: int) -> date:
    """Add calendar months to a Python `date`, clamping to the last day of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))
