"""Apply updates to the stored employee table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.model.schema import Field, Table
from plantilla.model.source import EMPLOYEES
from plantilla.operators.changes import apply_changes, is_deletion, get_latest_changes
from plantilla.operators.forest import Forest
from plantilla.operators.joins import lookup
from plantilla.operators.writes import update_from
from plantilla.sources.exports import open_writable_copy, read_changes, read_source
from plantilla.sources.scratch import materialize
from plantilla.sources.store import TableStore, open_store

MERGED_EMPLOYEES = Table(
    EMPLOYEES.name,
    (*EMPLOYEES.fields, Field("last_cambio_id", "bigint")),
    key=EMPLOYEES.key,
)


def merge_change_feed(store: TableStore, changes: DataFrame) -> None:
    """Apply `changes` to the stored employees and overwrite the table in a single write.

    Each employee's latest change is applied, and its ID is stored as `last_cambio_id`. Pass the
    full feed to date so that late-arriving changes are ordered against newer ones. The merge is
    idempotent.
    """
    store.replace(
        MERGED_EMPLOYEES, apply_changes(store.read(EMPLOYEES), changes, EMPLOYEES.key)
    )


def merge_employee_changes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into a stored copy of the employees, and return the stored table."""
    store = open_writable_copy(spark, source_dir, EMPLOYEES, target_dir)
    merge_change_feed(store, read_changes(spark, source_dir, EMPLOYEES))
    return store.read(MERGED_EMPLOYEES)


def reassign_orphaned_staff(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store active employees, reassigning those whose manager left to the nearest active ancestor.

    An employee has departed if their latest change is a deletion. Returns the old and new manager
    of every active employee.
    """
    employees = read_source(spark, source_dir, EMPLOYEES)
    latest_changes = get_latest_changes(
        read_changes(spark, source_dir, EMPLOYEES), EMPLOYEES.key
    )
    departed_employees = materialize(
        employees.join(
            latest_changes.where(is_deletion()), "empleado_id", "left_semi"
        ).select("empleado_id", "jefe_id")
    )
    active_employees = employees.join(departed_employees, "empleado_id", "left_anti")
    reassignments = lookup(
        active_employees, _find_replacement_managers(departed_employees), "jefe_id"
    ).select("empleado_id", F.nullif("successor", "empleado_id").alias("jefe_id"))
    store = open_store(spark, target_dir)
    store.replace(
        EMPLOYEES, update_from(active_employees, reassignments, EMPLOYEES.key)
    )
    return (
        employees.select("empleado_id", F.col("jefe_id").alias("old_jefe_id"))
        .join(store.read(EMPLOYEES).select("empleado_id", "jefe_id"), "empleado_id")
        .withColumn("updated", ~F.col("jefe_id").eqNullSafe(F.col("old_jefe_id")))
    )


def _find_replacement_managers(departed_employees: DataFrame) -> DataFrame:
    """Map each departed employee, as `jefe_id`, to the nearest ancestor who has not departed.

    `successor` is null if the reporting chain ends or forms a cycle among departed employees.
    """
    departed_ids = departed_employees.select(F.col("empleado_id").alias("jefe_id"))
    forest = Forest.from_links(
        lookup(departed_employees, departed_ids, "jefe_id").toDF("node", "above")
    )
    root_successors = lookup(
        departed_employees, departed_ids, "jefe_id", "left_anti"
    ).toDF("root", "successor")
    replacements = lookup(
        forest.locate(departed_ids.toDF("node")), root_successors, "root", "left"
    )
    return replacements.select(F.col("node").alias("jefe_id"), "successor")
