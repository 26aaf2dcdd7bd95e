"""Employee history: SCD Type 2 change previews, backfills and point-in-time queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.concurrency import run_concurrently
from plantilla.functions.dates import timestamp_literal
from plantilla.functions.logic import all_matching_labels, any_of, first_matching_label
from plantilla.model.periods import LOAD_TIMES, SNAPSHOT_TIME
from plantilla.model.schema import Table
from plantilla.model.source import EMPLOYEES, REVIEWS
from plantilla.model.warehouse import (
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIM_OFFICE,
    VALID_FROM,
    VALID_TO,
)
from plantilla.operators.changes import is_deletion, get_latest_changes
from plantilla.operators.versions import (
    split_periods_by_versions,
    join_as_of,
    build_versions_from_events,
)
from plantilla.plans.rebuild import rebuild, scd2_employees
from plantilla.sources.exports import read_changes, read_employee_events, read_source
from plantilla.sources.store import open_store

EMPLOYEE_HISTORY = Table(
    "historial_empleados",
    tuple(
        field
        for field in DIM_EMPLOYEE.fields
        if field.name != DIM_EMPLOYEE.surrogate_key
    ),
    key=("empleado_id", VALID_FROM),
)


def scd2_change_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview how loading the updated employee table would affect each employee (dry run).

    `outcome` is 'new', 'missing', 'changed' (a version would open), 'ignored' (only untracked
    columns differ) or 'same'. `changed_columns` lists every column that differs.
    """
    row_struct = F.struct(*EMPLOYEES.columns)
    snapshot = read_source(spark, source_dir, EMPLOYEES).select(
        "empleado_id", row_struct.alias("old")
    )
    latest_changes = get_latest_changes(
        read_changes(spark, source_dir, EMPLOYEES), EMPLOYEES.key
    ).select("empleado_id", "operacion", row_struct.alias("change"))
    old, new = F.col("old"), F.col("new")
    comparison = (
        snapshot.join(latest_changes, "empleado_id", "full")
        .withColumn("new", F.when(~is_deletion(), F.coalesce("change", "old")))
        .where(old.isNotNull() | new.isNotNull())
    )
    change_flags = {
        name: ~old[name].eqNullSafe(new[name]) for name in EMPLOYEES.columns
    }
    outcomes = {
        "new": old.isNull(),
        "missing": new.isNull(),
        "changed": any_of(change_flags[name] for name in DIM_EMPLOYEE.tracked),
        "ignored": any_of(change_flags.values()),
    }
    changed_columns = F.when(
        F.col("outcome").isin("changed", "ignored"), all_matching_labels(change_flags)
    )
    return comparison.withColumn(
        "outcome", first_matching_label(outcomes, "same")
    ).select(
        "empleado_id",
        "outcome",
        F.array_join(changed_columns, ",").alias("changed_columns"),
    )


def backfill_employee_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    snapshot_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Write and return employee versions based on event time rather than load time.

    Exported rows are treated as events at `snapshot_time`. Only the last event per employee and
    timestamp is kept. A departure closes the open version and leaves a gap until any rehire.
    """
    events = read_employee_events(
        spark, source_dir, DIM_EMPLOYEE.tracked + DIM_EMPLOYEE.carried
    ).withColumn(
        "fecha_cambio", F.coalesce("fecha_cambio", timestamp_literal(snapshot_time))
    )
    versions = build_versions_from_events(events, "empleado_id", DIM_EMPLOYEE.tracked)
    store = open_store(spark, warehouse_dir)
    store.replace(EMPLOYEE_HISTORY, versions)
    return store.read(EMPLOYEE_HISTORY)


def fact_reviews_as_of(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Join each review to its employee and reviewer versions as of the review date.

    Unlike the review fact table, this attributes a review to the employee's department at the time.
    """
    versions = scd2_employees(spark, source_dir, load_times)
    review_timestamp = F.col("fecha_evaluacion").cast("timestamp_ntz")
    employee_columns = ("departamento_id", "salario_actual", "jefe_id")
    with_employee = join_as_of(
        read_source(spark, source_dir, REVIEWS),
        versions,
        on=("empleado_id", "empleado_id"),
        moment=review_timestamp,
        columns={"version_start": VALID_FROM}
        | {name: name for name in employee_columns},
    )
    with_reviewer = join_as_of(
        with_employee,
        versions,
        on=("evaluador_id", "empleado_id"),
        moment=review_timestamp,
        columns={"reviewer_version_start": VALID_FROM},
    )
    return with_reviewer.select(
        "evaluacion_id",
        "empleado_id",
        "fecha_evaluacion",
        "version_start",
        "departamento_id",
        "salario_actual",
        "reviewer_version_start",
        F.col("jefe_id").eqNullSafe(F.col("evaluador_id")).alias("by_manager"),
    )


def employee_office_timeline(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Return each employee's department and office history, with the names valid at the time.

    An employee's validity period is split at each new version of their department or office.
    """
    employees, store = run_concurrently(
        spark,
        lambda: backfill_employee_history(
            spark, source_dir, snapshot_time=load_times[0]
        ),
        lambda: rebuild(spark, source_dir, load_times, [DIM_DEPARTMENT, DIM_OFFICE]),
    )
    with_department = split_periods_by_versions(
        employees,
        store.read(DIM_DEPARTMENT),
        "departamento_id",
        {"department_name": "nombre"},
    )
    with_office = split_periods_by_versions(
        with_department,
        store.read(DIM_OFFICE),
        "codigo_oficina",
        {"office_name": "nombre", "pais": "pais"},
    )
    return with_office.select(
        "empleado_id",
        F.col(VALID_FROM).alias("valid_from"),
        F.col(VALID_TO).alias("valid_to"),
        "departamento_id",
        "department_name",
        "codigo_oficina",
        "office_name",
        "pais",
    )
