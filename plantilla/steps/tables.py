"""Steps that create, read, populate and update tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.model.periods import SNAPSHOT_TIME, YEAR_END
from plantilla.model.source import ABSENCES, COURSES, EMPLOYEES, REVIEWS, SHEETS
from plantilla.model.warehouse import DIM_EMPLOYEE, WAREHOUSE_TABLES
from plantilla.operators.changes import CHANGE_ORDER, get_latest_changes
from plantilla.operators.constraints import flag_orphans
from plantilla.operators.joins import union_all
from plantilla.operators.writes import (
    conform_to_schema,
    update_from,
    update_where,
    drop_key_conflicts,
)
from plantilla.plans.history import EMPLOYEE_HISTORY
from plantilla.plans.rebuild import rebuild
from plantilla.sources.exports import read_changes, read_source, make_source_reader
from plantilla.sources.sheets import select_rows_for_table, cast_cells
from plantilla.sources.store import open_store


def create_missing_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the employee dimension, create any missing warehouse tables and return row counts."""
    store = rebuild(spark, source_dir, [SNAPSHOT_TIME], [DIM_EMPLOYEE])
    for table in WAREHOUSE_TABLES:
        store.create(table)
    return store.row_counts(WAREHOUSE_TABLES)


def scan_absences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the full absences table with the reader that all jobs use."""
    return read_source(spark, source_dir, ABSENCES)


def computed_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the computed duration of every absence and course."""
    return union_all(
        read_source(spark, source_dir, table).select(
            F.lit(table.name).alias("table_name"),
            F.col(*table.key).alias("row_id"),
            F.col(duration_col).alias("days"),
        )
        for table, duration_col in (
            (ABSENCES, "dias_totales"),
            (COURSES, "duracion_dias"),
        )
    )


def typed_review_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast staged review cells as the import does, with null for unparseable values."""
    return cast_cells(
        select_rows_for_table(read_source(spark, source_dir, SHEETS), REVIEWS), REVIEWS
    )


def defaulted_reviews(
    spark: SparkSession, source_dir: str, import_time: datetime = YEAR_END
) -> DataFrame:
    """Default the omitted registration time of staged reviews. Null cells are preserved."""
    reviews = conform_to_schema(
        typed_review_cells(spark, source_dir), REVIEWS, import_time, keep=["fila_id"]
    )
    return reviews.select("fila_id", "comentarios", "fecha_registro")


def store_opening_versions(
    spark: SparkSession, source_dir: str, load_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Conform and append the exported employees to an empty history table, then read it back."""
    store = open_store(spark)
    employees = read_source(spark, source_dir, EMPLOYEES)
    store.append(
        EMPLOYEE_HISTORY, conform_to_schema(employees, EMPLOYEE_HISTORY, load_time)
    )
    return store.read(EMPLOYEE_HISTORY)


def insertable_hires(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return change feed inserts whose key is in neither the export nor an earlier insert."""
    inserts = read_changes(spark, source_dir, EMPLOYEES).where(
        F.col("operacion") == "I"
    )
    employees = read_source(spark, source_dir, EMPLOYEES)
    return drop_key_conflicts(inserts, employees, EMPLOYEES.key, CHANGE_ORDER).select(
        EMPLOYEES.columns
    )


def known_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set orphaned manager foreign keys to null."""
    read = make_source_reader(spark, source_dir)
    flagged_df = flag_orphans(read(EMPLOYEES), [EMPLOYEES.field("jefe_id")], read)
    cleaned_df = update_where(flagged_df, F.col("orphan"), {"jefe_id": F.lit(None)})
    return cleaned_df.select("empleado_id", "jefe_id")


def deciding_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest change record for each employee."""
    return get_latest_changes(read_changes(spark, source_dir, EMPLOYEES), EMPLOYEES.key)


def latest_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update the exported employees' managers from their latest changes, including nulls."""
    columns = ["empleado_id", "jefe_id"]
    return update_from(
        read_source(spark, source_dir, EMPLOYEES).select(columns),
        deciding_changes(spark, source_dir).select(columns),
        EMPLOYEES.key,
    )


def waiting_absences_with_last_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each staged absence with the maximum stored ID, above which new IDs are assigned."""
    read = make_source_reader(spark, source_dir)
    max_id = read(ABSENCES).agg(F.max("ausencia_id")).scalar()
    return select_rows_for_table(read(SHEETS), ABSENCES).select(
        "fila_id", max_id.alias("last_stored_id")
    )
