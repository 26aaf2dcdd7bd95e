"""Steps of the dimension and fact loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.logic import first_matching_label
from plantilla.functions.text import normalize_text
from plantilla.model.periods import SNAPSHOT_TIME
from plantilla.model.source import ABSENCES, EMPLOYEES, ENROLMENTS, REVIEWS
from plantilla.model.warehouse import (
    DIM_EMPLOYEE,
    FACT_ABSENCES,
    FACT_TRAINING,
    VALID_FROM,
)
from plantilla.operators.constraints import violates_check_constraint
from plantilla.operators.joins import anti_join
from plantilla.operators.versions import differs_from, filter_new_or_changed
from plantilla.plans.facts import (
    split_by_arrival_time,
    join_current_employee,
    join_current_reviewer,
    filter_dated_records,
)
from plantilla.plans.rebuild import scd2_employees
from plantilla.reports.common import exclude_self_reviews
from plantilla.sources.exports import read_source, read_snapshot


def version_start_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count employee versions per start time. All versions in a load share the same timestamp."""
    return (
        scd2_employees(spark, source_dir)
        .groupBy(VALID_FROM)
        .agg(F.count("*").alias("versions"))
    )


def changed_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return current employees who are new since the export or differ in a tracked column."""
    return filter_new_or_changed(
        read_snapshot(spark, source_dir, EMPLOYEES),
        read_source(spark, source_dir, EMPLOYEES),
        DIM_EMPLOYEE.natural_key,
        DIM_EMPLOYEE.tracked,
    )


def load_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each current employee by SCD2 load action: 'open', 'replace' or 'keep'."""
    previous_df = read_source(spark, source_dir, EMPLOYEES).select(
        "empleado_id", F.struct(*DIM_EMPLOYEE.tracked).alias("was")
    )
    actions = {
        "open": F.col("was").isNull(),
        "replace": differs_from("was", DIM_EMPLOYEE.tracked),
    }
    joined_df = read_snapshot(spark, source_dir, EMPLOYEES).join(
        previous_df, "empleado_id", "left"
    )
    return joined_df.select(
        "empleado_id", first_matching_label(actions, "keep").alias("action")
    )


def staff_with_version_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each current employee's initial-load surrogate key, which is null for later hires."""
    employees = read_snapshot(spark, source_dir, EMPLOYEES)
    joined_df = employees.join(
        _load_initial_employee_dimension(spark, source_dir), "empleado_id", "left"
    )
    return joined_df.select("empleado_id", "emp_sk")


def absence_fact_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select and rename the absence columns used by the fact table."""
    absences = filter_dated_records(
        FACT_ABSENCES, read_source(spark, source_dir, ABSENCES)
    )
    return absences.select(
        "fecha", "empleado_id", *FACT_ABSENCES.recognised_by, "justificada"
    )


def folded_absence_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each absence's type, lowercased and trimmed as it is for comparison in reports."""
    absences = read_source(spark, source_dir, ABSENCES)
    return absences.select(
        "ausencia_id", normalize_text("tipo_ausencia").alias("absence_type")
    )


def sound_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return reviews whose score is within range, excluding self-reviews."""
    return exclude_self_reviews(read_source(spark, source_dir, REVIEWS)).where(
        ~violates_check_constraint(REVIEWS)
    )


def dated_enrolments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return enrolments with a completion date, which the fact table requires."""
    enrolments = read_source(spark, source_dir, ENROLMENTS)
    return filter_dated_records(FACT_TRAINING, enrolments).select(ENROLMENTS.columns)


def absences_with_version_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join absences to the initial load's employee versions, dropping unmatched absences."""
    absences = read_source(spark, source_dir, ABSENCES)
    return join_current_employee(
        absences, _load_initial_employee_dimension(spark, source_dir)
    ).select("ausencia_id", "emp_sk", "departamento_id", "codigo_oficina")


def reviews_with_reviewer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each reviewer's initial-load surrogate key, keeping unmatched reviews."""
    joined_df = join_current_reviewer(
        read_source(spark, source_dir, REVIEWS),
        _load_initial_employee_dimension(spark, source_dir),
    )
    return joined_df.select("evaluacion_id", "evaluador_emp_sk")


def absences_new_since(
    spark: SparkSession, source_dir: str, cutoff: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return absences registered at or after `cutoff` that do not duplicate one from before it."""
    absences = filter_dated_records(
        FACT_ABSENCES, read_source(spark, source_dir, ABSENCES)
    )
    existing_df, incoming_df = split_by_arrival_time(FACT_ABSENCES, absences, [cutoff])
    new_df = anti_join(
        incoming_df, existing_df, ["empleado_id", "fecha", *FACT_ABSENCES.recognised_by]
    )
    return new_df.select(ABSENCES.columns)


def _load_initial_employee_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return scd2_employees(spark, source_dir, [SNAPSHOT_TIME])
