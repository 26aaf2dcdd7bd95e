"""Default business dates. Each can be overridden through a job argument."""

from datetime import date, datetime
from typing import NamedTuple


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def of_years(cls, start_year: int, end_year: int) -> "Period":
        """Return the period covering calendar years `start_year` through `end_year`."""
        return cls(date(start_year, 1, 1), date(end_year, 12, 31))


# Export time of the office, department and employee snapshots, and the start of the change feeds.
SNAPSHOT_TIME = datetime(2024, 1, 1)
MID_YEAR = datetime(2024, 7, 1)
YEAR_END = datetime(2025, 1, 1)

LOAD_TIMES = (SNAPSHOT_TIME, MID_YEAR, YEAR_END)

CALENDAR_PERIOD = Period.of_years(2018, 2026)
REPORT_PERIOD = Period.of_years(2023, 2024)
FEED_PERIOD = Period.of_years(2024, 2024)
