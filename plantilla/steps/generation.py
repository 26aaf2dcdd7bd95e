"""Synthetic data generation steps, applied to the source employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.dates import completed_years
from plantilla.functions.draws import DEFAULT_SEED, DeterministicRandom
from plantilla.generate.records import (
    ABSENCE_TYPES,
    key_pool,
    review_score,
    with_absence_period,
)
from plantilla.generate.staff import (
    HIRE_DAYS,
    MANAGER_COUNT,
    build_identity_columns,
    salary_in_band,
)
from plantilla.model.periods import REPORT_PERIOD
from plantilla.model.source import ABSENCES, COURSES, EMPLOYEES, POSITIONS
from plantilla.operators.joins import lookup
from plantilla.operators.numbering import number_rows
from plantilla.sources.exports import read_source, make_source_reader

_DRAWS = DeterministicRandom(DEFAULT_SEED, "empleado_id")


def service_anniversaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee's completed service years, numbered from 1, with anniversary dates."""
    years = completed_years("fecha_contratacion", REPORT_PERIOD.last)
    anniversary = F.add_months("fecha_contratacion", F.col("years") * 12).alias(
        "anniversary"
    )
    return (
        read_source(spark, source_dir, EMPLOYEES)
        .where(years > 0)
        .withColumn("years", F.explode(F.sequence(F.lit(1), years)))
        .select("empleado_id", "years", anniversary)
    )


def synthetic_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate a synthetic ID for each employee from their row number in source ID order."""
    return _generate_synthetic_identities(spark, source_dir, "empleado_id")


def synthetic_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate a name for each employee. The name lists are literals, so no join is needed."""
    return _generate_synthetic_identities(spark, source_dir, "nombre", "apellidos")


def synthetic_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign gender and marital status codes to employees in round-robin order."""
    return _generate_synthetic_identities(spark, source_dir, "genero", "estado_civil")


def synthetic_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate a unique synthetic email address and phone number for each employee."""
    return _generate_synthetic_identities(spark, source_dir, "email", "telefono")


def surname_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words in each employee's surnames."""
    word_count = F.size(F.array_remove(F.split("apellidos", " "), "")).alias(
        "surname_words"
    )
    return read_source(spark, source_dir, EMPLOYEES).select("empleado_id", word_count)


def absence_type_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 1-based index of each absence's type in `ABSENCE_TYPES`, or 0 if not found."""
    position = F.array_position(F.lit(list(ABSENCE_TYPES)), F.col("tipo_ausencia"))
    absences = read_source(spark, source_dir, ABSENCES)
    return absences.select("ausencia_id", position.alias("list_position"))


def band_midpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the salary band midpoint for each employee's position."""
    read = make_source_reader(spark, source_dir)
    joined_df = lookup(read(EMPLOYEES), read(POSITIONS), "puesto_id", "left")
    midpoint = salary_in_band(F.lit(0.5).cast("decimal(1,1)"))
    return joined_df.select("empleado_id", midpoint.alias("midpoint"))


def uniform_draws(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample a uniform value from 0 to 1 and a Bernoulli flag (p = 0.75) for each employee."""
    samples = {
        "uniform": _DRAWS.uniform("uniform"),
        "chance": _DRAWS.chance("chance", 0.75),
    }
    return _read_employee_ids(spark, source_dir).withColumns(samples)


def drawn_hire_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample a hire date for each employee by truncating a uniform value to whole days."""
    hire_date = _DRAWS.day("fecha_contratacion", *HIRE_DAYS)
    return _read_employee_ids(spark, source_dir).withColumn(
        "fecha_contratacion", hire_date
    )


def drawn_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample a review score for each employee, rounded to two decimal places."""
    return _read_employee_ids(spark, source_dir).withColumn(
        "calificacion", review_score(_DRAWS)
    )


def drawn_absence_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample an absence period for each employee. The end date depends on the sampled start."""
    return with_absence_period(_read_employee_ids(spark, source_dir), _DRAWS)


def drawn_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign a random course to each employee."""
    course_pool = key_pool(make_source_reader(spark, source_dir), COURSES)
    return course_pool.pick(_read_employee_ids(spark, source_dir), _DRAWS)


def drawn_colleagues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair each employee with a different, randomly chosen employee."""
    employee_pool = key_pool(make_source_reader(spark, source_dir), EMPLOYEES)
    return employee_pool.pair_with_other("colleague_id", _DRAWS).select(
        "empleado_id", "colleague_id"
    )


def first_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the employees with the lowest IDs, whom the generator designates as managers."""
    return (
        _read_employee_ids(spark, source_dir)
        .orderBy("empleado_id")
        .limit(MANAGER_COUNT)
    )


def non_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the employees to whom the generator assigns a manager."""
    managers = first_managers(spark, source_dir)
    return _read_employee_ids(spark, source_dir).join(
        managers, "empleado_id", "left_anti"
    )


def reports_of_first_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the non-managers who already report to one of the generator's managers."""
    managers = first_managers(spark, source_dir)
    other_employees = read_source(spark, source_dir, EMPLOYEES).join(
        managers, "empleado_id", "left_anti"
    )
    return lookup(other_employees, managers.toDF("jefe_id"), "jefe_id").select(
        "empleado_id", "jefe_id"
    )


def _read_employee_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, EMPLOYEES).select("empleado_id")


def _generate_synthetic_identities(
    spark: SparkSession, source_dir: str, *columns: str
) -> DataFrame:
    real_ids = _read_employee_ids(spark, source_dir).toDF("real_id")
    numbered_df = number_rows(real_ids, ["real_id"], "number").rows
    return numbered_df.withColumns(build_identity_columns(F.col("number"))).select(
        "real_id", *columns
    )
