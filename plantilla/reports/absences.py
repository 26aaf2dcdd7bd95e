"""Absence reports: totals, rates, trends and patterns."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.functions.dates import (
    DAY_NAMES,
    inclusive_days,
    month_start,
    working_days,
)
from plantilla.functions.logic import first_matching_label
from plantilla.functions.measures import ratio
from plantilla.functions.text import normalize_text, is_holiday
from plantilla.model.periods import LOAD_TIMES, REPORT_PERIOD, Period
from plantilla.model.source import ABSENCES, EMPLOYEES, OFFICES
from plantilla.model.warehouse import DIM_DEPARTMENT, DIM_EMPLOYEE, FACT_ABSENCES
from plantilla.operators.changes import get_first_deletion_dates
from plantilla.operators.groups import top_n_with_ties
from plantilla.operators.intervals import merge_periods, per_month, split_by_month
from plantilla.operators.joins import lookup, union_all
from plantilla.plans.facts import Matching, read_facts
from plantilla.plans.marts import get_department_names
from plantilla.plans.rebuild import open_or_rebuild_warehouse
from plantilla.reports.common import read_employee_records
from plantilla.sources.exports import (
    TableReader,
    read_changes,
    read_source,
    make_source_reader,
)
from plantilla.sources.store import TableStore


def quarterly_absences(store: TableStore) -> DataFrame:
    """Aggregate absence facts by department and start quarter.

    `unjustified_share` excludes absences where `justificada` is null.
    """
    totals = (
        read_facts(store, FACT_ABSENCES)
        .groupBy(
            "departamento_id",
            F.year("fecha").alias("anio"),
            F.quarter("fecha").alias("trimestre"),
        )
        .agg(
            F.count("*").alias("absences"),
            F.sum("dias_totales").alias("total_days"),
            F.count_distinct("empleado_id").alias("employees"),
            ratio(F.count_if(~F.col("justificada")), F.count("justificada")).alias(
                "unjustified_share"
            ),
        )
    )
    return lookup(
        totals, get_department_names(store), "departamento_id", "left"
    ).select(
        "departamento_id",
        "anio",
        "trimestre",
        "department_name",
        "absences",
        "total_days",
        "employees",
        "unjustified_share",
    )


def absence_by_department_quarter(
    spark: SparkSession,
    source_dir: str,
    load_times: Sequence[datetime] = LOAD_TIMES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report absences by department and quarter.

    Uses an existing warehouse, or rebuilds one with each absence loaded once.
    """
    required_tables = [DIM_EMPLOYEE, DIM_DEPARTMENT], [FACT_ABSENCES]
    return quarterly_absences(
        open_or_rebuild_warehouse(
            spark,
            source_dir,
            warehouse_dir,
            load_times,
            *required_tables,
            Matching.NATURAL
        )
    )


def absenteeism_rate_monthly(
    spark: SparkSession, source_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute the ratio of lost to scheduled working days per department and month.

    Scheduled days are Monday to Friday, from the hire date to the day before the first departure.
    Holiday leave is excluded, and days covered by overlapping absences count once. Day counts are
    computed from interval bounds, without exploding to one row per day.
    """
    read = make_source_reader(spark, source_dir)
    departures = get_first_deletion_dates(
        read_changes(spark, source_dir, EMPLOYEES), EMPLOYEES.key
    )
    employment = (
        read(EMPLOYEES)
        .join(departures, "empleado_id", "left")
        .select(
            "empleado_id",
            "departamento_id",
            F.greatest("fecha_contratacion", F.lit(period.first)).alias("first"),
            F.least(F.date_sub("deleted_on", 1), F.lit(period.last)).alias("last"),
        )
    )
    unplanned_absences = read(ABSENCES).where(~is_holiday("tipo_ausencia"))
    absence_periods = (
        merge_periods(unplanned_absences, "empleado_id", "fecha_inicio", "fecha_fin")
        .join(employment, "empleado_id")
        .withColumns(
            {
                "first": F.greatest("first", "spell_start"),
                "last": F.least("last", "spell_end"),
            }
        )
    )
    is_absence = F.col("spell_start").isNotNull()
    days = working_days("first", "last")
    return (
        split_by_month(union_all([employment, absence_periods]), "first", "last")
        .groupBy("departamento_id", "month_start")
        .agg(
            F.sum(F.when(~is_absence, days)).alias("scheduled_days"),
            F.sum(F.when(is_absence, days).otherwise(0)).alias("lost_days"),
        )
        .where(F.col("scheduled_days") > 0)
        .withColumn("rate", ratio(F.col("lost_days"), F.col("scheduled_days")))
    )


def absence_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up absences by country, office and type, with subtotals.

    `depth` is the number of columns a row is grouped by. It distinguishes subtotal nulls from
    nulls caused by an unknown employee or office.
    """
    read = make_source_reader(spark, source_dir)
    levels = ["pais", "codigo_oficina", "absence_type"]
    employee_offices = read(EMPLOYEES).select("empleado_id", "codigo_oficina")
    return (
        read(ABSENCES)
        .groupBy("empleado_id", normalize_text("tipo_ausencia").alias("absence_type"))
        .agg(F.count("*").alias("absences"), F.sum("dias_totales").alias("total_days"))
        .transform(lookup, employee_offices, "empleado_id", "left")
        .transform(
            lookup,
            read(OFFICES).select("codigo_oficina", "pais"),
            "codigo_oficina",
            "left",
        )
        .rollup(levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("absences").alias("absences"),
            F.sum("total_days").alias("total_days"),
            F.count_distinct("empleado_id").alias("employees"),
        )
        .select("depth", *levels, "absences", "total_days", "employees")
    )


def daily_absent_headcount(
    spark: SparkSession, source_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute total and absent headcount per office for every day of `period`.

    Both are running sums of deltas. A hire adds 1 to the total headcount. An absence spell adds 1
    to the absent headcount when it starts and subtracts 1 the day after it ends.
    """
    read = make_source_reader(spark, source_dir)
    employees = read(EMPLOYEES).select(
        "empleado_id",
        "codigo_oficina",
        F.greatest("fecha_contratacion", F.lit(period.first)).alias("fecha"),
    )
    start_event = F.struct(
        F.greatest("fecha", "spell_start").alias("fecha"), F.lit(1).alias("away")
    )
    end_event = F.struct(
        F.date_add("spell_end", 1).alias("fecha"), F.lit(-1).alias("away")
    )
    absence_deltas = (
        merge_periods(read(ABSENCES), "empleado_id", "fecha_inicio", "fecha_fin")
        .join(employees, "empleado_id")
        .where(F.col("spell_end") >= F.col("fecha"))
        .select("codigo_oficina", F.inline(F.array(start_event, end_event)))
    )
    date_spine = read(OFFICES).select(
        "codigo_oficina",
        F.explode(F.sequence(F.lit(period.first), F.lit(period.last))).alias("fecha"),
        F.lit(True).alias("reported"),
    )
    running_window = Window.partitionBy("codigo_oficina").orderBy("fecha")
    return (
        union_all([date_spine, employees.withColumn("hired", F.lit(1)), absence_deltas])
        .groupBy("codigo_oficina", "fecha")
        .agg(
            F.zeroifnull(F.sum(F.sum("hired")).over(running_window)).alias("staff"),
            F.zeroifnull(F.sum(F.sum("away")).over(running_window)).alias(
                "absent_staff"
            ),
            F.bool_or("reported").alias("reported"),
        )
        .where("reported")
        .drop("reported")
    )


def absence_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each employee's overlapping and back-to-back absences into continuous spells."""
    absences = read_source(spark, source_dir, ABSENCES)
    return merge_periods(absences, "empleado_id", "fecha_inicio", "fecha_fin").select(
        "empleado_id",
        "spell_start",
        "spell_end",
        inclusive_days("spell_start", "spell_end").alias("spell_days"),
        F.col("periods").alias("absences"),
        "gap_days",
    )


def department_months(read: TableReader, period: Period) -> DataFrame:
    """Return `absences` and `total_days` by department and start month, zero-filling gaps."""
    month_spine = per_month(
        read(EMPLOYEES).select("departamento_id").distinct(), period
    )
    absences = (
        read_employee_records(read, ABSENCES, "departamento_id")
        .where(F.col("fecha_inicio").between(*period))
        .select(
            "departamento_id",
            month_start("fecha_inicio").alias("month_start"),
            "dias_totales",
        )
    )
    return (
        union_all([month_spine, absences])
        .groupBy("departamento_id", "month_start")
        .agg(
            F.count("dias_totales").alias("absences"),
            F.zeroifnull(F.sum("dias_totales")).alias("total_days"),
        )
    )


def absence_trend(
    spark: SparkSession, source_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Report monthly absence days by department.

    Includes a three-month moving average, the year-to-date total and the prior-year value.
    """
    month_window = Window.partitionBy("departamento_id").orderBy("month_start")
    ytd_window = Window.partitionBy("departamento_id", F.year("month_start")).orderBy(
        "month_start"
    )
    return department_months(make_source_reader(spark, source_dir), period).select(
        "departamento_id",
        "month_start",
        "total_days",
        F.avg("total_days")
        .over(month_window.rowsBetween(-2, 0))
        .alias("moving_average"),
        F.sum("total_days").over(ytd_window).alias("year_to_date"),
        F.lag("total_days", 12).over(month_window).alias("year_before"),
    )


def frequent_absentees(
    spark: SparkSession, source_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` employees by Bradford factor per department and year, including ties.

    The score, episodes squared times days, weights many short absences above one long one.
    Holiday leave is excluded, and records with the same dates are deduplicated to one episode.
    """
    read = make_source_reader(spark, source_dir)
    scores = (
        read(ABSENCES)
        .where(~is_holiday("tipo_ausencia") & (F.col("dias_totales") > 0))
        .select("empleado_id", "fecha_inicio", "dias_totales")
        .distinct()
        .groupBy("empleado_id", F.year("fecha_inicio").alias("anio"))
        .agg(F.count("*").alias("episodes"), F.sum("dias_totales").alias("total_days"))
        .join(read(EMPLOYEES), "empleado_id")
        .select("departamento_id", "anio", "empleado_id", "episodes", "total_days")
        .withColumn(
            "score", F.col("episodes") * F.col("episodes") * F.col("total_days")
        )
    )
    return top_n_with_ties(scores, ["departamento_id", "anio"], "score", top_n)


def absence_weekday_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot absence counts by start weekday to highlight absences that extend a weekend."""
    is_justified = F.col("justificada")
    weekday_counts = [
        F.count_if(F.weekday("fecha_inicio") == index).alias(name.lower())
        for index, name in enumerate(DAY_NAMES)
    ]
    return (
        read_source(spark, source_dir, ABSENCES)
        .groupBy(
            F.year("fecha_inicio").alias("anio"),
            normalize_text("tipo_ausencia").alias("absence_type"),
            first_matching_label(
                {"yes": is_justified, "no": ~is_justified}, "unknown"
            ).alias("justification"),
        )
        .agg(*weekday_counts, F.count("*").alias("week"))
        .withColumn(
            "monday_friday_share", (F.col("monday") + F.col("friday")) / F.col("week")
        )
        .drop("week")
    )
