"""Profiling, integrity checks and source reconciliation for the warehouse."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantilla.functions.logic import first_matching_label
from plantilla.model.periods import LOAD_TIMES
from plantilla.model.source import ABSENCES, DEPARTMENTS, OFFICES
from plantilla.model.warehouse import (
    DIM_CALENDAR,
    DIM_EMPLOYEE,
    DIMENSIONS,
    FACT_ABSENCES,
    FACT_REVIEWS,
    FACT_TRAINING,
    FACTS,
    IS_CURRENT,
    VALID_FROM,
    VALID_TO,
    WAREHOUSE_TABLES,
)
from plantilla.operators.constraints import bad_keys
from plantilla.operators.joins import union_all
from plantilla.operators.versions import several_current
from plantilla.plans.rebuild import open_or_rebuild_warehouse
from plantilla.plans.refresh import refresh_warehouse
from plantilla.sources.exports import read_source
from plantilla.sources.store import TableStore, open_store


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, nulls and exact distinct values of every column, in one scan per table."""
    value_counts = (
        union_all(_unpivot_table(name, df) for name, df in tables.items())
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias(
            "null_count"
        ),
        F.count("value").alias("distinct_count"),
    )


def inspect_warehouse(
    spark: SparkSession,
    source_dir: str,
    load_times: Sequence[datetime] = LOAD_TIMES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Profile the three warehouse dimensions and the office, department and absence exports."""
    store = open_or_rebuild_warehouse(
        spark, source_dir, warehouse_dir, load_times, DIMENSIONS
    )
    tables = {dimension.name: store.read(dimension) for dimension in DIMENSIONS}
    for table in (OFFICES, DEPARTMENTS, ABSENCES):
        exported_columns = [field.name for field in table.supplied_fields]
        tables[table.name] = read_source(spark, source_dir, table).select(
            exported_columns
        )
    return profile_columns(tables)


def count_records_per_employee(store: TableStore) -> DataFrame:
    """Count each employee's dimension versions and their rows in each fact table.

    The counts do not depend on surrogate keys, so they can be used to compare two warehouses.
    """
    facts = {
        "absence_facts": FACT_ABSENCES,
        "review_facts": FACT_REVIEWS,
        "training_facts": FACT_TRAINING,
    }
    versions = store.read(DIM_EMPLOYEE)
    for name, fact in facts.items():
        counts = store.read(fact).groupBy("emp_sk").agg(F.count("*").alias(name))
        versions = versions.join(counts, "emp_sk", "left")
    return versions.groupBy("empleado_id").agg(
        F.count("*").alias("versions"),
        F.count_if(IS_CURRENT).alias("current_versions"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in facts),
    )


def count_integrity_violations(store: TableStore) -> DataFrame:
    """Count violations of the unenforced constraints that warehouse consumers rely on.

    Keys must be unique. A natural key has at most one current version, and its versions must not
    overlap. Every fact must reference existing rows in the calendar and employee dimensions.
    A key has at most one version per load, which bounds the window partition size.
    """
    store.require_any(WAREHOUSE_TABLES)
    violations = {
        (table, "repeated_key"): bad_keys(store.read(table), table.key)
        for table in WAREHOUSE_TABLES
    }
    for dimension in DIMENSIONS:
        versions = store.read(dimension)
        key = dimension.natural_key
        version_window = Window.partitionBy(key).orderBy(
            VALID_FROM, dimension.surrogate_key
        )
        with_next = versions.withColumn("next", F.lead(VALID_FROM).over(version_window))
        overlaps = F.isnull(VALID_TO) | (F.col(VALID_TO) > F.col("next"))
        violations[dimension, "several_current"] = several_current(versions, key)
        violations[dimension, "overlapping_version"] = with_next.where(
            F.isnotnull("next") & overlaps
        )
    for fact in FACTS:
        facts = store.read(fact)
        employee_fks = F.array(
            [name for name in fact.columns if name.endswith("emp_sk")]
        )
        employee_keys = facts.select(F.explode(employee_fks).alias("emp_sk")).dropna()
        violations[fact, "unknown_day"] = _find_orphan_keys(
            facts, store.read(DIM_CALENDAR), "fecha"
        )
        violations[fact, "unknown_version"] = _find_orphan_keys(
            employee_keys, store.read(DIM_EMPLOYEE), "emp_sk"
        )
    return union_all(
        df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(violation_type).alias("fault"),
            F.zeroifnull(F.sum("uses" if "uses" in df.columns else F.lit(1))).alias(
                "occurrences"
            ),
        )
        for (table, violation_type), df in violations.items()
    )


def check_warehouse_integrity(
    spark: SparkSession,
    source_dir: str,
    load_times: Sequence[datetime] = LOAD_TIMES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count violations by type in an existing or newly loaded warehouse, including zero counts."""
    store = open_store(spark, warehouse_dir)
    if not warehouse_dir:
        refresh_warehouse(spark, source_dir, store.root, load_times)
    return count_integrity_violations(store)


def reconcile_absences(
    absences: DataFrame, facts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compare each employee's source absences with the facts across all their dimension versions.

    `verdict` is 'missing' if there are no facts, else 'short', 'equal' or 'inflated' by row count.
    """
    source_totals = absences.groupBy("empleado_id").agg(
        F.count("*").alias("source_rows"), F.sum("dias_totales").alias("source_days")
    )
    fact_totals = (
        facts.groupBy("emp_sk")
        .agg(F.count("*").alias("rows"), F.sum("dias_totales").alias("days"))
        .join(versions, "emp_sk")
        .groupBy("empleado_id")
        .agg(
            F.sum("rows").alias("fact_rows"),
            F.sum("days").alias("fact_days"),
            F.count("*").alias("versions_used"),
        )
    )
    actual = F.col("fact_rows")
    expected = F.col("source_rows")
    statuses = {
        "missing": actual == 0,
        "short": actual < expected,
        "equal": actual == expected,
    }
    return (
        source_totals.join(fact_totals, "empleado_id", "left")
        .fillna(0)
        .withColumn("verdict", first_matching_label(statuses, "inflated"))
    )


def reconcile_absence_facts(
    spark: SparkSession,
    source_dir: str,
    load_times: Sequence[datetime] = LOAD_TIMES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reconcile source absences per employee against an existing or newly loaded warehouse."""
    store = open_or_rebuild_warehouse(
        spark, source_dir, warehouse_dir, load_times, [DIM_EMPLOYEE], [FACT_ABSENCES]
    )
    absences = read_source(spark, source_dir, ABSENCES)
    return reconcile_absences(
        absences, store.read(FACT_ABSENCES), store.read(DIM_EMPLOYEE)
    )


def _find_orphan_keys(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each `key` in `df` that is missing from `parent_df`, with its row count as `uses`."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("uses"))
        .join(parent_df, key, "left_anti")
    )


def _unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot a table to string values. A zero-weight null row keeps empty tables in the output."""
    string_df = df.select(
        F.lit(1).alias("rows"), *(F.col(name).cast("string") for name in df.columns)
    )
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("rows")
    )
    return (
        union_all([string_df, placeholder])
        .unpivot("rows", df.columns, "column_name", "value")
        .withColumn("table_name", F.lit(table_name))
    )
