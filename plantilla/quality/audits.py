"""Audits for records that conform to the schema but may need manual review."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.draws import DEFAULT_SEED, DeterministicRandom
from plantilla.functions.logic import all_matching_labels, any_of
from plantilla.functions.text import normalize_text, is_completed
from plantilla.model.source import ABSENCES, COURSES, EMPLOYEES, ENROLMENTS, REVIEWS
from plantilla.operators.components import find_components_by_shared_value
from plantilla.operators.intervals import overlapping_periods
from plantilla.operators.joins import lookup, union_all
from plantilla.operators.sampling import stratified_sample
from plantilla.sources.exports import read_source, make_source_reader
from plantilla.sources.scratch import materialize

# Two employee rows are the same person if they match on all columns in any one of these sets.
IDENTITY_RULES = (
    ("email",),
    ("fecha_nacimiento", "nombre", "apellidos"),
    ("fecha_nacimiento", "telefono"),
)


def audit_hr_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count business rule violations per employee and rule.

    The rules flag self-reviews, reviews and absences before the hire date, and courses completed
    before their start date or without a completion date. A comparison with a missing value passes.
    """
    read = make_source_reader(spark, source_dir)
    hire_date = F.col("fecha_contratacion")
    completion_date = F.col("fecha_completado")
    hire_dates = read(EMPLOYEES).select("empleado_id", hire_date)
    course_start_dates = read(COURSES).select("capacitacion_id", "fecha_inicio")
    violations = [
        _list_rule_violations(
            lookup(read(REVIEWS), hire_dates, "empleado_id", "left"),
            {
                "self_review": F.col("evaluador_id") == F.col("empleado_id"),
                "review_before_hire": F.col("fecha_evaluacion") < hire_date,
            },
        ),
        _list_rule_violations(
            lookup(read(ABSENCES), hire_dates, "empleado_id"),
            {"absence_before_hire": F.col("fecha_inicio") < hire_date},
        ),
        _list_rule_violations(
            lookup(read(ENROLMENTS), course_start_dates, "capacitacion_id", "left"),
            {
                "completed_before_course": completion_date < F.col("fecha_inicio"),
                "completed_without_date": completion_date.isNull()
                & is_completed("estado"),
            },
        ),
    ]
    return (
        union_all(violations)
        .groupBy("empleado_id", "rule_name")
        .agg(F.count("*").alias("records"))
    )


def overlapping_absences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return absences that overlap others of the same employee, with their overlap counts.

    `duplicate_of` is the lowest absence ID with the same employee, type and dates, or null if that
    is the row's own ID.
    """
    dedup_keys = ["empleado_id", "tipo_ausencia", "fecha_inicio", "fecha_fin"]
    absences = (
        read_source(spark, source_dir, ABSENCES)
        .where(F.col("fecha_fin") >= F.col("fecha_inicio"))
        .select("ausencia_id", *dedup_keys)
    )
    overlaps = materialize(
        overlapping_periods(absences, "empleado_id", "fecha_inicio", "fecha_fin")
    )
    originals = overlaps.groupBy(dedup_keys).agg(F.min("ausencia_id").alias("original"))
    return lookup(overlaps, originals, dedup_keys).select(
        "ausencia_id",
        "empleado_id",
        "overlap_count",
        F.nullif("original", "ausencia_id").alias("duplicate_of"),
    )


def duplicate_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group employee IDs that belong to the same person by applying `IDENTITY_RULES` transitively.

    `person_id` is the group's lowest ID and `records` is its size. Values are normalized before
    comparison, and null or empty values never match.
    """
    match_keys = F.array(
        [
            _build_match_key(rule_index, rule)
            for rule_index, rule in enumerate(IDENTITY_RULES)
        ]
    )
    employee_match_keys = (
        read_source(spark, source_dir, EMPLOYEES)
        .select("empleado_id", F.explode(match_keys).alias("clue"))
        .where(F.col("clue").isNotNull())
    )
    components = find_components_by_shared_value(
        employee_match_keys, "empleado_id", "clue"
    ).toDF("empleado_id", "person_id")
    component_sizes = components.groupBy("person_id").agg(F.count("*").alias("records"))
    return lookup(components, component_sizes, "person_id")


def audit_sample(
    spark: SparkSession, source_dir: str, one_in: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample absences for a document audit, with weights, stratified by office and justification."""
    read = make_source_reader(spark, source_dir)
    offices = read(EMPLOYEES).select("empleado_id", "codigo_oficina")
    strata = ["codigo_oficina", "justificada"]
    absences = lookup(read(ABSENCES), offices, "empleado_id", "left").select(
        "ausencia_id", *strata
    )
    rng = DeterministicRandom(seed, "ausencia_id")
    return stratified_sample(absences, strata, one_in, rng, size=read(ABSENCES).count())


def _list_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    return df.select(
        "empleado_id", F.explode(all_matching_labels(rules)).alias("rule_name")
    )


def _build_match_key(rule_index: int, columns: tuple[str, ...]) -> Column:
    """Return an array of the rule index and normalized values, or null if any value is blank."""
    values = [normalize_text(F.col(name).cast("string")) for name in columns]
    is_blank = any_of(value.isNull() | (value == "") for value in values)
    return F.when(~is_blank, F.array(F.lit(str(rule_index)), *values))
