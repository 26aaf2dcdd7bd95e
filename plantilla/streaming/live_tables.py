"""Orchestration of all streaming jobs over a shared inbox."""

from pyspark.sql import DataFrame

from plantilla.concurrency import run_concurrently
from plantilla.sources.store import TableStore
from plantilla.streaming import absence_streams, employee_streams
from plantilla.streaming.runner import Inbox

LIVE_TABLES = (
    employee_streams.DAILY_VERSIONS,
    employee_streams.HEADCOUNT,
    absence_streams.DISTINCT_ABSENCES,
    absence_streams.ABSENCE_WINDOWS,
    absence_streams.REVIEWS_DURING_ABSENCE,
)


def update_all(inbox: Inbox, store: TableStore, employees: DataFrame) -> DataFrame:
    """Run all streaming jobs concurrently on pending `inbox` data and return table row counts."""
    run_concurrently(
        store.spark,
        lambda: employee_streams.update_daily_versions(inbox, store, employees),
        lambda: employee_streams.update_headcount(inbox, store, employees),
        lambda: absence_streams.update_distinct_absences(inbox, store, employees),
        lambda: absence_streams.update_absence_windows(inbox, store, employees),
        lambda: absence_streams.update_reviews_during_absence(inbox, store),
    )
    return store.row_counts(LIVE_TABLES)
