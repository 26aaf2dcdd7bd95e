"""Management KPI summary across all three fact tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.measures import exact_mean
from plantilla.model.periods import LOAD_TIMES
from plantilla.model.warehouse import (
    DIM_DEPARTMENT,
    DIM_EMPLOYEE,
    FACT_ABSENCES,
    FACT_REVIEWS,
    FACT_TRAINING,
    FACTS,
)
from plantilla.operators.groups import with_distinct_count
from plantilla.operators.joins import lookup, union_all
from plantilla.plans.facts import Matching, read_facts
from plantilla.plans.marts import get_department_names
from plantilla.plans.rebuild import open_or_rebuild_warehouse
from plantilla.sources.store import TableStore


def quarterly_indicators(store: TableStore) -> DataFrame:
    """Aggregate absence, performance and training metrics by department and quarter.

    Each fact is attributed to the department of the employee version it references. The fact
    tables are unioned to avoid join fan-out. `employees` counts distinct employees with any fact.
    """
    reviews = read_facts(store, FACT_REVIEWS, "departamento_id")
    training = read_facts(store, FACT_TRAINING, "departamento_id")
    facts = [
        read_facts(store, FACT_ABSENCES),
        reviews.withColumnRenamed("calificacion", "review_score"),
        training.withColumnRenamed("calificacion", "course_score"),
    ]
    group_keys = ["departamento_id", "anio", "trimestre"]
    all_facts = union_all(facts).withColumns(
        {"anio": F.year("fecha"), "trimestre": F.quarter("fecha")}
    )
    totals = all_facts.groupBy(group_keys).agg(
        F.count("dias_totales").alias("absences"),
        F.zeroifnull(F.sum("dias_totales")).alias("absence_days"),
        F.count("review_score").alias("reviews"),
        exact_mean("review_score").alias("mean_review_score"),
        F.count("capacitacion_id").alias("completions"),
        exact_mean("course_score").alias("mean_course_score"),
    )
    # Groups per employee are bounded: quarters by the calendar, departments by the number of loads.
    totals = with_distinct_count(
        totals, all_facts, group_keys, "empleado_id", "employees"
    )
    return lookup(totals, get_department_names(store), "departamento_id", "left")


def department_indicators(
    spark: SparkSession,
    source_dir: str,
    load_times: Sequence[datetime] = LOAD_TIMES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report quarterly indicators by department.

    Uses an existing warehouse, or rebuilds one with each record loaded once.
    """
    required_tables = [DIM_EMPLOYEE, DIM_DEPARTMENT], FACTS
    return quarterly_indicators(
        open_or_rebuild_warehouse(
            spark,
            source_dir,
            warehouse_dir,
            load_times,
            *required_tables,
            Matching.NATURAL
        )
    )
