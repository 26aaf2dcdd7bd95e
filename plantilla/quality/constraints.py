"""Constraint checks for the source tables, covering stored rows and rows pending import."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.cells import get_cell_error
from plantilla.functions.logic import all_matching_labels
from plantilla.model.schema import Table
from plantilla.model.source import (
    EMPLOYEES,
    IMPORT_TARGETS,
    SHEETS,
    SOURCE_TABLES,
    input_fields,
)
from plantilla.operators.constraints import (
    bad_keys,
    violates_check_constraint,
    count_violations,
    has_null,
    get_parent_keys,
)
from plantilla.operators.joins import union_all
from plantilla.sources.exports import TableReader, read_source, make_source_reader
from plantilla.sources.sheets import select_rows_for_table, cast_cells


def constraint_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the stored rows that violate each source table constraint, including zero counts."""
    read = make_source_reader(spark, source_dir)
    return union_all(
        count_violations(table, read).select(F.lit(name).alias("table_name"), "*")
        for name, table in SOURCE_TABLES.items()
    )


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return NOT NULL violations in pending rows. Empty strings are not treated as null."""
    null_columns = _dispatch_by_target(
        lambda table: all_matching_labels(
            {f.name: F.col(f.name).isNull() for f in input_fields(table) if f.required}
        )
    )
    return read_source(spark, source_dir, SHEETS).select(
        "fila_id",
        F.col("destino").alias("table_name"),
        F.explode(null_columns).alias("column_name"),
    )


def check_type_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pending cells with a type error: 'too_long', 'unreadable' or 'overflow'."""

    def build_error_map(table: Table) -> Column:
        fields = input_fields(table)
        names = F.lit([field.name for field in fields])
        return F.map_from_arrays(
            names, F.array([get_cell_error(field) for field in fields])
        )

    cells = read_source(spark, source_dir, SHEETS).select(
        "fila_id",
        F.col("destino").alias("table_name"),
        F.explode(_dispatch_by_target(build_error_map)).alias("column_name", "problem"),
    )
    return cells.where(F.col("problem").isNotNull())


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-serial keys that would be 'null' or 'repeated' after importing all pending rows."""
    read = make_source_reader(spark, source_dir)
    violations = union_all(
        bad_keys(
            _union_stored_and_pending(read, table), table.key, *_origin_aggregates()
        ).withColumns(
            {
                "table_name": F.lit(table.name),
                "problem": F.when(has_null(table.key), "null").otherwise("repeated"),
            }
        )
        for table in IMPORT_TARGETS
        if not table.serial
    )
    return violations.select(
        "table_name",
        "empleado_id",
        "capacitacion_id",
        "problem",
        "stored_rows",
        "sheet_rows",
        "first_fila_id",
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate emails across stored and pending rows, with their owner and id count."""
    email_employee_counts = (
        _union_stored_and_pending(make_source_reader(spark, source_dir), EMPLOYEES)
        .where(F.col("email").isNotNull())
        .groupBy("email", "empleado_id")
        .agg(*_origin_aggregates())
    )
    emails = email_employee_counts.groupBy("email").agg(
        F.min(F.when(F.col("stored_rows") > 0, F.col("empleado_id"))).alias(
            "holder_id"
        ),
        F.sum("stored_rows").alias("stored_rows"),
        F.sum("sheet_rows").alias("sheet_rows"),
        F.count("empleado_id").alias("distinct_ids"),
        F.min("first_fila_id").alias("first_fila_id"),
    )
    return emails.where(F.col("stored_rows") + F.col("sheet_rows") > 1).drop(
        "stored_rows"
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the values of each foreign key that have no stored parent row.

    Rows are aggregated by foreign key before the anti join, so each value is joined only once.
    """
    read = make_source_reader(spark, source_dir)
    return union_all(
        _union_stored_and_pending(read, table)
        .where(F.col(field.name).isNotNull())
        .groupBy(field.name)
        .agg(*_origin_aggregates())
        .join(get_parent_keys(field, read), field.name, "left_anti")
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.col(field.name).cast("string").alias("missing_key"),
            "stored_rows",
            "sheet_rows",
        )
        for table in SOURCE_TABLES.values()
        for field in table.foreign_keys
    )


def check_predicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stored and pending rows that violate a CHECK constraint. Unparseable values pass."""
    read = make_source_reader(spark, source_dir)

    def find_violations(df: DataFrame, table: Table, origin_table: Table) -> DataFrame:
        employee_id = (
            F.col("empleado_id") if "empleado_id" in table.columns else F.lit(None)
        )
        return df.where(violates_check_constraint(table)).select(
            F.lit(origin_table.name).alias("table_name"),
            F.col(origin_table.key[-1]).alias("row_id"),
            employee_id.cast("string").alias("empleado_id"),
            F.lit(table.rule.name).alias("rule_name"),
        )

    stored = [find_violations(read(t), t, t) for t in SOURCE_TABLES.values() if t.rule]
    pending = [
        find_violations(_read_pending_rows(read, t), t, SHEETS)
        for t in IMPORT_TARGETS
        if t.rule
    ]
    return union_all(stored + pending)


def _dispatch_by_target(build_expr: Callable[[Table], Column]) -> Column:
    """Evaluate the expression for each sheet row's target table, so one scan covers all targets."""
    return F.coalesce(
        *(
            F.when(F.col("destino") == table.name, build_expr(table))
            for table in IMPORT_TARGETS
        )
    )


def _read_pending_rows(read: TableReader, table: Table) -> DataFrame:
    return cast_cells(select_rows_for_table(read(SHEETS), table), table)


def _union_stored_and_pending(read: TableReader, table: Table) -> DataFrame:
    """Union the stored and pending rows of `table`. `fila_id` is null for stored rows."""
    stored = read(table).withColumn("fila_id", F.lit(None).cast("bigint"))
    return (
        union_all([stored, _read_pending_rows(read, table)])
        if table in IMPORT_TARGETS
        else stored
    )


def _origin_aggregates() -> list[Column]:
    return [
        F.count_if(F.col("fila_id").isNull()).alias("stored_rows"),
        F.count("fila_id").alias("sheet_rows"),
        F.min("fila_id").alias("first_fila_id"),
    ]
