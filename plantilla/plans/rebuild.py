"""Rebuild individual warehouse tables from scratch by replaying historical loads.

Each function loads only the tables that its result needs into a new store in the shared directory,
and returns the stored data.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.concurrency import Action, run_concurrently
from plantilla.model.periods import LOAD_TIMES
from plantilla.model.source import EMPLOYEES
from plantilla.model.warehouse import (
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    DIM_OFFICE,
    FACT_ABSENCES,
    FACT_REVIEWS,
    FACT_TRAINING,
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    Dimension,
    Fact,
)
from plantilla.operators.joins import flag_matches, lookup
from plantilla.plans.dimensions import close_missing_versions
from plantilla.plans.facts import Matching, read_facts
from plantilla.plans.refresh import Sources
from plantilla.sources.exports import read_snapshot
from plantilla.sources.store import TableStore, open_store, open_warehouse

_FACT_VERSION_COLUMNS = ("hecho_id", "fecha", "emp_sk", "empleado_id", "version_start")
_ABSENCE_COLUMNS = (
    "departamento_id",
    "codigo_oficina",
    "tipo_ausencia",
    "dias_totales",
    "justificada",
)


def rebuild(
    spark: SparkSession,
    source_dir: str,
    load_times: Sequence[datetime],
    dimensions: Sequence[Dimension],
    facts: Sequence[Fact] = (),
    matching: Matching = Matching.VERSION,
) -> TableStore:
    """Load the given tables at each of `load_times`. The last load includes all records."""
    store = open_store(spark)
    sources = Sources.read(spark, source_dir, dimensions, facts)
    fact_loads: list[Action] = []
    for load_time in load_times:
        # Write the previous load's facts concurrently with this load's dimensions.
        run_concurrently(spark, *fact_loads, *sources.dimension_loads(store, load_time))
        cutoff = None if load_time == load_times[-1] else load_time
        fact_loads = sources.fact_loads(store, matching, cutoff)
    run_concurrently(spark, *fact_loads)
    return store


def open_or_rebuild_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    load_times: Sequence[datetime],
    dimensions: Sequence[Dimension],
    facts: Sequence[Fact] = (),
    matching: Matching = Matching.VERSION,
) -> TableStore:
    """Open the existing warehouse if `warehouse_dir` is given; otherwise `rebuild` the tables."""
    if warehouse_dir:
        return open_warehouse(spark, warehouse_dir)
    return rebuild(spark, source_dir, load_times, dimensions, facts, matching)


def scd2_offices(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Return the SCD2 office dimension, tracking name, city and country across loads."""
    return rebuild(spark, source_dir, load_times, [DIM_OFFICE]).read(DIM_OFFICE)


def scd2_departments(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Return the SCD2 department dimension, tracking name and office across loads."""
    return rebuild(spark, source_dir, load_times, [DIM_DEPARTMENT]).read(DIM_DEPARTMENT)


def scd2_employees(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Return the SCD2 employee dimension, tracking name, salary, department, office and manager."""
    return rebuild(spark, source_dir, load_times, [DIM_EMPLOYEE]).read(DIM_EMPLOYEE)


def close_departed_versions(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Return the employee dimension after closing the versions of departed employees.

    A regular load leaves them open indefinitely. `departed` flags the versions closed here.
    """
    store = rebuild(spark, source_dir, load_times, [DIM_EMPLOYEE])
    snapshot = read_snapshot(spark, source_dir, EMPLOYEES, load_times[-1])
    closed = close_missing_versions(store, DIM_EMPLOYEE, snapshot, load_times[-1])
    return flag_matches(store.read(DIM_EMPLOYEE), closed, "departed").select(
        "empleado_id", "departamento_id", VALID_FROM, VALID_TO, IS_CURRENT, "departed"
    )


def fact_absences(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Return the absence facts, with one row per absence and employee version it was loaded for."""
    store = rebuild(spark, source_dir, load_times, [DIM_EMPLOYEE], [FACT_ABSENCES])
    return read_facts(store, FACT_ABSENCES).select(
        *_FACT_VERSION_COLUMNS, *_ABSENCE_COLUMNS
    )


def fact_absences_natural(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Return the absence facts, matched by natural key to avoid duplicates across employee versions."""
    store = rebuild(
        spark, source_dir, load_times, [DIM_EMPLOYEE], [FACT_ABSENCES], Matching.NATURAL
    )
    return (
        read_facts(store, FACT_ABSENCES)
        .select(*_FACT_VERSION_COLUMNS, *_ABSENCE_COLUMNS)
        .drop("emp_sk")
    )


def fact_reviews(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Return the review facts with the versions of the employee and, if known, the reviewer."""
    store = rebuild(spark, source_dir, load_times, [DIM_EMPLOYEE], [FACT_REVIEWS])
    reviewers = store.read(DIM_EMPLOYEE).select(
        F.col("emp_sk").alias("evaluador_emp_sk"),
        F.col("empleado_id").alias("evaluador_id"),
        F.col(VALID_FROM).alias("reviewer_version_start"),
    )
    facts = lookup(
        read_facts(store, FACT_REVIEWS), reviewers, "evaluador_emp_sk", "left"
    )
    return facts.select(*_FACT_VERSION_COLUMNS, *reviewers.columns, "calificacion")


def fact_training(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Return the training facts: enrolments with a completion date, regardless of status."""
    store = rebuild(spark, source_dir, load_times, [DIM_EMPLOYEE], [FACT_TRAINING])
    facts = read_facts(store, FACT_TRAINING)
    return facts.select(
        *_FACT_VERSION_COLUMNS, "capacitacion_id", "estado", "calificacion"
    )
