"""Generation of a complete synthetic source database from existing catalog tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.concurrency import run_concurrently
from plantilla.functions.draws import DEFAULT_SEED
from plantilla.generate.records import (
    ABSENCES_PER_EMPLOYEE,
    ENROLMENTS_PER_EMPLOYEE,
    generate_absences,
    generate_enrolments,
    generate_reviews,
    key_pool,
)
from plantilla.generate.staff import generate_employees, get_lowest_ids, with_managers
from plantilla.model.periods import YEAR_END
from plantilla.model.schema import Table
from plantilla.model.source import (
    ABSENCES,
    CATALOG_TABLES,
    COURSES,
    EMPLOYEES,
    ENROLMENTS,
    REVIEWS,
    SOURCE_TABLES,
)
from plantilla.operators.constraints import flag_key_violations, flag_orphans
from plantilla.operators.joins import union_all
from plantilla.operators.writes import conform_to_schema
from plantilla.sources.exports import make_source_reader
from plantilla.sources.store import TableStore, open_store


def seed_source_database(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
    load_time: datetime = YEAR_END,
) -> DataFrame:
    """Seed `target_dir` with the catalogs from `source_dir` and synthetic employees and HR records.

    The output is deterministic for a given size and seed, and can feed a warehouse refresh.

    Args:
        size: Number of employees. Defaults to the employee count in `source_dir`.
        load_time: Registration timestamp of the records.

    Returns:
        Per-table counts of attempted rows, stored rows, and stored rows with primary key or foreign
        key violations.

    Raises:
        FileExistsError: If `target_dir` already contains source tables, which may hold real data.
    """
    read = make_source_reader(spark, source_dir)
    store = open_store(spark, target_dir)
    store.require_absent(SOURCE_TABLES.values())
    size = read(EMPLOYEES).count() if size is None else size

    def write_tables(tables: dict[Table, DataFrame]) -> None:
        conformed = {
            table: conform_to_schema(df, table, load_time)
            for table, df in tables.items()
        }
        run_concurrently(
            spark, *(partial(store.append, *item) for item in conformed.items())
        )

    write_tables({catalog: read(catalog) for catalog in CATALOG_TABLES})
    employees = generate_employees(spark, size, store.read, seed)
    write_tables({EMPLOYEES: with_managers(employees, get_lowest_ids(employees), seed)})
    employee_pool, course_pool = run_concurrently(
        spark,
        partial(key_pool, store.read, EMPLOYEES),
        partial(key_pool, store.read, COURSES),
    )
    write_tables(
        {
            ABSENCES: generate_absences(employee_pool, seed),
            REVIEWS: generate_reviews(employee_pool, seed),
            ENROLMENTS: generate_enrolments(employee_pool, course_pool, seed),
        }
    )

    attempted_counts = {
        catalog: read(catalog).groupBy().count().scalar() for catalog in CATALOG_TABLES
    } | {
        EMPLOYEES: F.lit(size),
        ABSENCES: F.lit(int(size * ABSENCES_PER_EMPLOYEE)),
        REVIEWS: F.lit(size),
        ENROLMENTS: F.lit(int(size * ENROLMENTS_PER_EMPLOYEE)),
    }
    checks = (partial(_verify_table, store, *item) for item in attempted_counts.items())
    return union_all(run_concurrently(spark, *checks))


def _verify_table(store: TableStore, table: Table, offered: Column) -> DataFrame:
    """Count a stored table's rows and key violations, skipping foreign key checks for catalogs."""
    foreign_keys = () if table in CATALOG_TABLES else table.foreign_keys
    flagged = flag_orphans(
        flag_key_violations(store.read(table), [table.key]), foreign_keys, store.read
    )
    counts = flagged.agg(
        F.count("*").alias("rows_stored"),
        F.count_if("clash").alias("bad_keys"),
        F.count_if("orphan").alias("bad_references"),
    )
    return counts.select(
        F.lit(table.name).alias("table_name"),
        offered.cast("bigint").alias("rows_offered"),
        "*",
    )
