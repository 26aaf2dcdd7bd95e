"""Synthetic absences, reviews and enrolments for a given set of employees."""

from datetime import date
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.concurrency import run_concurrently
from plantilla.functions.dates import inclusive_days
from plantilla.functions.draws import DEFAULT_SEED, DeterministicRandom
from plantilla.model.schema import Table
from plantilla.model.source import COURSES, EMPLOYEES, ENROLMENTS
from plantilla.operators.groups import first_per_key
from plantilla.operators.sampling import SamplingPool
from plantilla.sources.exports import TableReader, make_source_reader

# The source system's absence types.
ABSENCE_TYPES = ("Vacaciones", "Enfermedad", "Permiso Personal", "Licencia Médica")

ABSENCES_PER_EMPLOYEE = Fraction(7, 3)
ENROLMENTS_PER_EMPLOYEE = Fraction(5, 3)

# Date ranges to sample from, as (start date, number of days).
RECORD_DAYS = (date(2023, 1, 1), 730)
COMPLETION_DAYS = (date(2022, 1, 1), 1_200)

JUSTIFIED_SHARE = 0.75
COMPLETED_SHARE = 0.8


def key_pool(read: TableReader, table: Table) -> SamplingPool:
    """Build a sampling pool from the primary keys of `table`."""
    return SamplingPool(read(table).select(*table.key), *table.key)


def with_absence_period(rows: DataFrame, draws: DeterministicRandom) -> DataFrame:
    """Add a random start date, an end date one to seven days later, and the inclusive duration."""
    extra_days = (draws.below("fecha_fin", 7) + 1).cast("int")
    return (
        rows.withColumn("fecha_inicio", draws.day("fecha_inicio", *RECORD_DAYS))
        .withColumn("fecha_fin", F.date_add("fecha_inicio", extra_days))
        .withColumn("dias_totales", inclusive_days("fecha_inicio", "fecha_fin"))
    )


def review_score(draws: DeterministicRandom) -> Column:
    """Return a random score from 1 to 5, rounded to two decimal places."""
    return F.round(1 + 4 * draws.uniform("calificacion"), 2).cast("decimal(3,2)")


def generate_absences(employee_pool: SamplingPool, seed: int) -> DataFrame:
    """Generate random absences, which may overlap or precede the employee's hire date."""
    draws = DeterministicRandom(seed, "ausencia_id")
    return (
        employee_pool.pick(
            _generate_record_ids(employee_pool, ABSENCES_PER_EMPLOYEE, "ausencia_id"),
            draws,
        )
        .withColumn("tipo_ausencia", draws.choice("tipo_ausencia", ABSENCE_TYPES))
        .transform(with_absence_period, draws)
        .withColumn("justificada", draws.chance("justificada", JUSTIFIED_SHARE))
    )


def generate_reviews(employee_pool: SamplingPool, seed: int) -> DataFrame:
    """Generate one review per employee, with a different employee as the reviewer."""
    draws = DeterministicRandom(seed, "empleado_id")
    return employee_pool.pair_with_other("evaluador_id", draws).select(
        (F.col(SamplingPool.INDEX) + 1).alias("evaluacion_id"),
        "empleado_id",
        "evaluador_id",
        draws.day("fecha_evaluacion", *RECORD_DAYS).alias("fecha_evaluacion"),
        review_score(draws).alias("calificacion"),
    )


def generate_enrolments(
    employee_pool: SamplingPool, course_pool: SamplingPool, seed: int
) -> DataFrame:
    """Sample employee-course pairs and deduplicate them, keeping the first attempt per pair.

    Score, date and status are sampled independently, so they can be inconsistent, as in real data.
    """
    draws = DeterministicRandom(seed, "attempt")
    attempts = _generate_record_ids(employee_pool, ENROLMENTS_PER_EMPLOYEE, "attempt")
    pairs = course_pool.pick(employee_pool.pick(attempts, draws), draws)
    score = (draws.below("calificacion", 41) + 60).cast("decimal(5,2)")
    completion_date = draws.day("fecha_completado", *COMPLETION_DAYS)
    status = F.when(draws.chance("completed", COMPLETED_SHARE), "Completada").otherwise(
        "En Curso"
    )
    return first_per_key(pairs, ENROLMENTS.key, ["attempt"]).select(
        *ENROLMENTS.key,
        F.when(draws.chance("scored", COMPLETED_SHARE), score).alias("calificacion"),
        F.when(draws.chance("dated", COMPLETED_SHARE), completion_date).alias(
            "fecha_completado"
        ),
        status.alias("estado"),
    )


def gen_absences(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate seven synthetic absences for every three existing employees."""
    return generate_absences(
        key_pool(make_source_reader(spark, source_dir), EMPLOYEES), seed
    )


def gen_reviews(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one synthetic review per existing employee."""
    return generate_reviews(
        key_pool(make_source_reader(spark, source_dir), EMPLOYEES), seed
    )


def gen_enrolments(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate up to five synthetic enrolments for every three existing employees."""
    read = make_source_reader(spark, source_dir)
    employee_pool, course_pool = run_concurrently(
        spark, partial(key_pool, read, EMPLOYEES), partial(key_pool, read, COURSES)
    )
    return generate_enrolments(employee_pool, course_pool, seed)


def _generate_record_ids(
    employee_pool: SamplingPool, per_employee: Fraction, id_col: str
) -> DataFrame:
    return employee_pool.rows.sparkSession.range(
        1, int(employee_pool.size * per_employee) + 1
    ).toDF(id_col)
