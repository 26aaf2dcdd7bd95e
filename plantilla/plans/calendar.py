"""Build and load the calendar dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.dates import (
    date_literal,
    day_name,
    is_weekend,
    iso_weekday,
    month_name,
)
from plantilla.model.periods import CALENDAR_PERIOD, Period
from plantilla.model.source import ABSENCES
from plantilla.model.warehouse import DIM_CALENDAR
from plantilla.sources.exports import read_source
from plantilla.sources.store import TableStore, open_store


def build_date_series(
    spark: SparkSession, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return one `fecha` row per day in the inclusive range, or no rows if a bound is None."""
    if start_date and end_date and end_date < start_date:
        raise ValueError(
            f"the range of days ends on {end_date}, before it starts on {start_date}"
        )
    num_days = (end_date - start_date).days + 1 if start_date and end_date else 0
    date_col = F.date_add(date_literal(start_date), F.col("id").cast("int"))
    return spark.range(num_days, numPartitions=1).select(date_col.alias("fecha"))


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the calendar attribute expressions for `date_col`, keyed by column name."""
    return {
        "dia": F.dayofmonth(date_col),
        "mes": F.month(date_col),
        "anio": F.year(date_col),
        "nombre_mes": month_name(date_col),
        "trimestre": F.quarter(date_col),
        "dia_semana": iso_weekday(date_col),
        "nombre_dia": day_name(date_col),
        "es_fin_de_semana": is_weekend(date_col),
    }


def extend_calendar(
    store: TableStore, start_date: date | None, end_date: date | None
) -> None:
    """Append any dates in the inclusive range that are missing from the calendar dimension."""
    dates = build_date_series(store.spark, start_date, end_date)
    missing_dates = dates.join(store.read(DIM_CALENDAR), "fecha", "left_anti")
    if not missing_dates.isEmpty():
        store.append(
            DIM_CALENDAR, missing_dates.withColumns(calendar_attributes("fecha"))
        )


def get_absence_date_range(
    spark: SparkSession, source_dir: str
) -> tuple[date | None, date | None]:
    """Return the earliest and latest absence start dates."""
    absences = read_source(spark, source_dir, ABSENCES)
    return tuple(absences.agg(F.min("fecha_inicio"), F.max("fecha_inicio")).first())


def load_calendar(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    period: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Load and return a calendar dimension covering all absence start dates and `period`."""
    store = open_store(spark, warehouse_dir)
    extend_calendar(store, *get_absence_date_range(spark, source_dir))
    extend_calendar(store, *period)
    return store.read(DIM_CALENDAR)
