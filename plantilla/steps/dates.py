"""Steps for calendar attributes and date arithmetic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.dates import inclusive_days, is_weekend, next_midnight
from plantilla.model.source import ABSENCES, EMPLOYEES
from plantilla.plans.calendar import (
    get_absence_date_range,
    calendar_attributes,
    build_date_series,
)
from plantilla.sources.exports import read_changes, read_source


def absence_span_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every date from the earliest to the latest absence start date."""
    return build_date_series(spark, *get_absence_date_range(spark, source_dir))


def absence_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the day, month, year and quarter of each absence's start date."""
    return _get_start_date_attributes(
        spark, source_dir, "dia", "mes", "anio", "trimestre"
    )


def absence_weekdays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the day of week (Monday = 1) of each absence's start date."""
    return _get_start_date_attributes(spark, source_dir, "dia_semana")


def absence_month_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the calendar's padded month name for each absence's start date."""
    return _get_start_date_attributes(spark, source_dir, "nombre_mes")


def absence_day_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the calendar's padded day name for each absence's start date."""
    return _get_start_date_attributes(spark, source_dir, "nombre_dia")


def weekend_absences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the absences that start on a Saturday or Sunday."""
    return read_source(spark, source_dir, ABSENCES).where(is_weekend("fecha_inicio"))


def absence_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each absence's duration and the lag from its start to its registration, in days."""
    return read_source(spark, source_dir, ABSENCES).select(
        "ausencia_id",
        inclusive_days("fecha_inicio", "fecha_fin").alias("days"),
        F.datediff(F.col("fecha_registro").cast("date"), "fecha_inicio").alias(
            "keyed_in_after"
        ),
    )


def return_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each absence's return-to-work date, which is the day after it ends."""
    absences = read_source(spark, source_dir, ABSENCES)
    return absences.select("ausencia_id", F.date_add("fecha_fin", 1).alias("back_on"))


def effective_midnights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the midnight at which each change record takes effect in the daily dimension."""
    changes = read_changes(spark, source_dir, EMPLOYEES)
    return changes.select(
        "cambio_id", next_midnight("fecha_cambio").alias("effective_from")
    )


def _get_start_date_attributes(
    spark: SparkSession, source_dir: str, *attributes: str
) -> DataFrame:
    absences = read_source(spark, source_dir, ABSENCES)
    enriched_df = absences.withColumns(calendar_attributes("fecha_inicio"))
    return enriched_df.select("ausencia_id", "fecha_inicio", *attributes)
