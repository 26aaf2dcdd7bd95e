"""The standing set of reports on an existing warehouse."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.concurrency import run_concurrently
from plantilla.functions.dates import timestamp_literal
from plantilla.model.periods import LOAD_TIMES
from plantilla.operators.joins import union_all
from plantilla.plans.facts import Matching
from plantilla.plans.marts import absence_mart
from plantilla.plans.refresh import iter_refreshes
from plantilla.quality.warehouse import inspect_warehouse, reconcile_absence_facts
from plantilla.reports.absences import absence_by_department_quarter
from plantilla.reports.indicators import department_indicators
from plantilla.sources.published import publish
from plantilla.sources.scratch import materialize, new_scratch_path
from plantilla.sources.store import open_store

# Each report, and the column whose sum is its control total.
_REPORTS = {
    inspect_warehouse: "distinct_count",
    reconcile_absence_facts: "versions_used",
    absence_by_department_quarter: "employees",
    department_indicators: "employees",
    absence_mart: "dias_totales",
}


def write_reports(
    spark: SparkSession, warehouse_dir: str, source_dir: str, target_dir: str
) -> DataFrame:
    """Write five reports on the warehouse as it stands, each into a plain folder of its name.

    Earlier reports are replaced, and the warehouse is only read.

    Returns:
        The `row_count` and `control_total` of each report, read back from its files.
    """

    def write(report: Callable[..., DataFrame], measure: str) -> DataFrame:
        folder = f"{target_dir}/{report.__name__}"
        if report is absence_mart:
            written = report(
                spark, source_dir, warehouse_dir=warehouse_dir, target_dir=folder
            )
        else:
            publish(report(spark, source_dir, warehouse_dir=warehouse_dir), folder)
            written = spark.read.parquet(folder)
        return written.agg(
            F.lit(report.__name__).alias("report_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(measure)).alias("control_total"),
        )

    totals = run_concurrently(
        spark, *(partial(write, *entry) for entry in _REPORTS.items())
    )
    return materialize(union_all(totals))


def report_on_warehouse(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    load_times: Sequence[datetime] = LOAD_TIMES,
) -> DataFrame:
    """Report on a new warehouse after each of its last two refreshes, and total the reports.

    Facts are matched across versions, so that no record counts twice.
    """
    store, target_dir = open_store(spark), target_dir or new_scratch_path(
        spark, "reports"
    )
    return union_all(
        write_reports(spark, store.root, source_dir, target_dir).select(
            timestamp_literal(load_time).alias("load_ts"), "*"
        )
        for load_time in iter_refreshes(store, source_dir, load_times, Matching.NATURAL)
        if load_time in load_times[-2:]
    )
