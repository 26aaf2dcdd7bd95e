"""Date expressions that are independent of the session time zone and locale."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and weekday names for the calendar dimension, which pads them with spaces to NAME_WIDTH.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
NAME_WIDTH = 9

_REFERENCE_MONDAY = date(2024, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date | None) -> Column:
    """Return `day` as a date literal. Plain `lit` fails on, or shifts, some very early dates."""
    return F.lit(day and day.isoformat()).cast("date")


def next_midnight(timestamp_col: str) -> Column:
    """Return the first midnight strictly after the timestamp in `timestamp_col`."""
    return F.col(timestamp_col).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        days=F.lit(1)
    )


def inclusive_days(start: Column | str, end: Column | str) -> Column:
    """Count the days from `start` to `end`, inclusive."""
    return F.datediff(end, start) + 1


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Check whether `day` is a Saturday or a Sunday."""
    return iso_weekday(day).isin(6, 7)


def month_name(day: Column | str) -> Column:
    """Return the padded English name of the month."""
    return _padded_name(MONTH_NAMES, F.month(day))


def day_name(day: Column | str) -> Column:
    """Return the padded English name of the weekday."""
    return _padded_name(DAY_NAMES, iso_weekday(day))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count the calendar month boundaries between `start` and `end`."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def completed_years(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in whole years on `as_of`, counting a birthday that falls on that date."""
    before_birthday = (
        F.month(birth_date) * 100 + F.dayofmonth(birth_date)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth_date) - before_birthday.cast("int")


def working_days(start: Column | str, end: Column | str) -> Column:
    """Count weekdays (Mon-Fri) from `start` to `end`, inclusive. A reversed range returns 0."""
    count = _working_days_before(F.date_add(end, 1)) - _working_days_before(start)
    return F.greatest(count, F.lit(0))


def _working_days_before(day: Column | str) -> Column:
    whole_weeks = F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7)
    return whole_weeks * 5 + F.least(F.weekday(day), F.lit(5))


def _padded_name(names: tuple[str, ...], position: Column) -> Column:
    return F.element_at(F.lit([name.ljust(NAME_WIDTH) for name in names]), position)
