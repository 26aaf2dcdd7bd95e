"""Shared helpers for reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.model.schema import Table
from plantilla.model.source import EMPLOYEES
from plantilla.operators.joins import lookup
from plantilla.sources.exports import TableReader


def read_employee_records(
    read: TableReader, table: Table, *employee_columns: str
) -> DataFrame:
    """Read `table` enriched with `employee_columns`, dropping rows with no matching employee."""
    employees = read(EMPLOYEES).select("empleado_id", *employee_columns)
    return lookup(read(table), employees, "empleado_id")


def exclude_self_reviews(reviews: DataFrame) -> DataFrame:
    """Filter out self-reviews."""
    return reviews.where(F.col("evaluador_id") != F.col("empleado_id"))


def deduplicate_daily_scores(reviews: DataFrame) -> DataFrame:
    """Deduplicate scores by employee and date, keeping the one with the highest review id."""
    return reviews.groupBy("empleado_id", "fecha_evaluacion").agg(
        F.max_by("calificacion", "evaluacion_id").alias("calificacion")
    )
