"""Synthetic employees and their managers."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.concurrency import run_concurrently
from plantilla.functions.draws import DEFAULT_SEED, DeterministicRandom, cycle
from plantilla.model.source import DEPARTMENTS, EMPLOYEES, OFFICES, POSITIONS
from plantilla.operators.sampling import SamplingPool
from plantilla.operators.writes import update_where
from plantilla.sources.exports import TableReader, read_source, make_source_reader
from plantilla.sources.store import open_store

# Names for synthetic employees.
GIVEN_NAMES = (
    "Adrián Beatriz César Dolores Esteban Fátima Gonzalo Herminia Ignacio Jimena "
    "Leandro Mónica Nicolás Olga Patricio Raquel Saúl Teresa Ulises Verónica"
).split()
SURNAMES = (
    "Aguirre Benítez Cabrera Domínguez Escobar Fuentes Gallardo Ibáñez Jurado Lozano "
    "Maldonado Núñez Olmedo Paredes Quintero Robledo Salcedo Téllez Urrutia Zamora"
).split()

# The source system's codes.
GENDERS = ("Masculino", "Femenino")
MARITAL_STATUSES = ("Soltero", "Casado", "Divorciado")

# Date ranges to sample from, as (start date, number of days).
BIRTH_DAYS = (date(1970, 1, 1), 15_000)
HIRE_DAYS = (date(2016, 1, 1), 3_000)

ID_FORMAT = "EMP%09d"
MANAGER_COUNT = 8


def generate_employee_numbers(spark: SparkSession, count: int) -> DataFrame:
    """Return a DataFrame with an `employee_number` column running from 1 to `count`."""
    return spark.range(1, count + 1).toDF("employee_number")


def build_identity_columns(
    number: Column, id_format: str = ID_FORMAT
) -> dict[str, Column]:
    """Return identity expressions derived from a one-based employee number, keyed by column name."""
    given_name = cycle(GIVEN_NAMES, number - 1)
    surname = cycle(SURNAMES, number - 1)
    local_part = F.concat(given_name, F.lit("."), surname, number.cast("string"))
    return {
        "empleado_id": F.format_string(id_format, number),
        "nombre": given_name,
        "apellidos": surname,
        "genero": cycle(GENDERS, number - 1),
        "estado_civil": cycle(MARITAL_STATUSES, number - 1),
        "email": F.concat(F.lower(local_part), F.lit("@example.com")),
        "telefono": F.concat(F.lit("+34"), (number + 600_000_000).cast("string")),
    }


def salary_in_band(fraction: Column) -> Column:
    """Linearly interpolate between the row's minimum and maximum salary by `fraction`."""
    low = F.col("salario_minimo")
    high = F.col("salario_maximo")
    return (low + fraction * (high - low)).cast(EMPLOYEES.field("salario_actual").type)


def generate_employees(
    spark: SparkSession,
    count: int,
    read_catalog: TableReader,
    seed: int,
    id_format: str = ID_FORMAT,
) -> DataFrame:
    """Generate `count` employees with no manager and a salary within their position's band."""
    departments, offices, positions = map(
        read_catalog, (DEPARTMENTS, OFFICES, POSITIONS)
    )
    salary_bands = positions.select("puesto_id", "salario_minimo", "salario_maximo")
    pools = run_concurrently(
        spark,
        partial(SamplingPool, departments.select("departamento_id"), "departamento_id"),
        partial(SamplingPool, offices.select("codigo_oficina"), "codigo_oficina"),
        partial(SamplingPool, salary_bands, "puesto_id"),
    )
    draws = DeterministicRandom(seed, "employee_number")
    employees = generate_employee_numbers(spark, count)
    for pool in pools:
        employees = pool.pick(employees, draws)
    generated_columns = {
        "fecha_nacimiento": draws.day("fecha_nacimiento", *BIRTH_DAYS),
        "fecha_contratacion": draws.day("fecha_contratacion", *HIRE_DAYS),
        "salario_actual": salary_in_band(draws.uniform("salario_actual")),
        "jefe_id": F.lit(None).cast("string"),
    }
    identity_columns = build_identity_columns(F.col("employee_number"), id_format)
    return employees.withColumns(identity_columns | generated_columns).select(
        EMPLOYEES.columns
    )


def get_lowest_ids(employees: DataFrame, count: int = MANAGER_COUNT) -> list[str]:
    """Return the `count` lowest employee ids, in code point order."""
    ids = employees.select("empleado_id").orderBy("empleado_id")
    return [row.empleado_id for row in ids.take(count)]


def with_managers(employees: DataFrame, manager_ids: list[str], seed: int) -> DataFrame:
    """Assign a random manager from `manager_ids` to every employee not in that list."""
    manager_id = DeterministicRandom(seed, "empleado_id").choice("jefe_id", manager_ids)
    return update_where(
        employees, ~F.col("empleado_id").isin(manager_ids), {"jefe_id": manager_id}
    )


def gen_employees(
    spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic employees to match the source headcount, sampling from its catalogs."""
    read = make_source_reader(spark, source_dir)
    return generate_employees(spark, read(EMPLOYEES).count(), read, seed)


def assign_managers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the employees with the eight lowest ids managing the rest, and return the assignments."""
    employees = read_source(spark, source_dir, EMPLOYEES)
    manager_ids = get_lowest_ids(employees)
    store = open_store(spark, target_dir)
    store.replace(EMPLOYEES, with_managers(employees, manager_ids, seed))
    return store.read(EMPLOYEES).select(
        "empleado_id",
        F.col("empleado_id").isin(manager_ids).alias("is_manager"),
        "jefe_id",
    )
