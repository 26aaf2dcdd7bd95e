"""Build the monthly staff cost fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.dates import date_literal, inclusive_days, month_start
from plantilla.model.periods import FEED_PERIOD, Period
from plantilla.model.schema import Field, Table, text
from plantilla.model.warehouse import VALID_FROM, VALID_TO
from plantilla.operators.intervals import split_by_month
from plantilla.plans.history import backfill_employee_history
from plantilla.sources.published import publish, read_published
from plantilla.sources.scratch import new_scratch_path

STAFF_COST = Table(
    "hechos_costo_personal",
    (
        Field("month_start", "date"),
        text("empleado_id"),
        text("departamento_id"),
        Field("staff_days", "int"),
        Field("salary_cost", "decimal(14,2)"),
        Field("at_month_end", "boolean"),
    ),
    key=("month_start", "empleado_id", "departamento_id"),
    partition_by=("month_start",),
)


def compute_monthly_staff_cost(versions: DataFrame, period: Period) -> DataFrame:
    """Prorate annual salaries by calendar day, over the full months that overlap `period`.

    Each day is attributed to the version valid at the start of that day. Cost is rounded to cents
    once per employee, department and month. Versions are split by month, never exploded by day.
    """
    start_date = F.greatest(
        _ceil_to_day(VALID_FROM), month_start(date_literal(period.first))
    )
    end_date = F.least(
        F.date_sub(_ceil_to_day(VALID_TO), 1), F.last_day(date_literal(period.last))
    )
    days = inclusive_days("first", "last")
    days_in_year = F.expr("dayofyear(make_date(year(month_start), 12, 31))")
    cost = F.round(F.sum(F.col("salario_actual") * days) / days_in_year, 2)
    return (
        split_by_month(
            versions.withColumns({"first": start_date, "last": end_date}),
            "first",
            "last",
        )
        .groupBy(*STAFF_COST.key)
        .agg(
            F.sum(days).alias("staff_days"),
            cost.alias("salary_cost"),
            F.bool_or(F.col("last") == F.last_day("month_start")).alias("at_month_end"),
        )
        .selectExpr([field.taking(field.name) for field in STAFF_COST.fields])
    )


def fact_staff_cost(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    period: Period = FEED_PERIOD,
) -> DataFrame:
    """Write staff days and salary cost per employee, month and department, and return the table.

    Only the monthly partitions covered by `period` are overwritten in `target_dir`.
    """
    target_dir = target_dir or new_scratch_path(spark, "staff-cost")
    costs = compute_monthly_staff_cost(
        backfill_employee_history(spark, source_dir), period
    )
    first_month, last_month = (day.year * 12 + day.month - 1 for day in period)
    partitions = [
        f"month_start={date(n // 12, n % 12 + 1, 1)}"
        for n in range(first_month, last_month + 1)
    ]
    publish(costs, target_dir, STAFF_COST.partition_by, partitions)
    return read_published(spark, target_dir, STAFF_COST)


def _ceil_to_day(timestamp_column: str) -> Column:
    """Return the first day that begins at or after the timestamp in `timestamp_column`."""
    day = F.col(timestamp_column).cast("date")
    return F.date_add(
        day, (F.col(timestamp_column) > day.cast("timestamp_ntz")).cast("int")
    )
