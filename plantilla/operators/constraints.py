"""Table constraints implemented as DataFrame checks, since Parquet does not enforce any."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.functions.cells import too_long
from plantilla.functions.logic import any_of
from plantilla.model.schema import Field, Table
from plantilla.model.source import SOURCE_TABLES
from plantilla.operators.joins import flag_matches, lookup, union_all

_MAX_ERROR_EXAMPLES = 5


class IntegrityError(ValueError):
    """Raised before a write that would violate a table's constraints."""


def violates_not_null(fields: Sequence[Field]) -> Column:
    """Return whether any required field in `fields` is null."""
    return any_of(F.col(field.name).isNull() for field in fields if field.required)


def exceeds_max_length(table: Table) -> Column:
    """Return whether any string column exceeds its maximum length."""
    return any_of(too_long(field) for field in table.fields if field.limit)


def violates_check_constraint(table: Table) -> Column:
    """Return whether the table's check constraint evaluates to false."""
    return any_of([~F.expr(table.rule.condition)] if table.rule else [])


def has_null(columns: Sequence[str]) -> Column:
    """Return whether any of `columns` is null, as a predicate that supports Parquet pushdown."""
    return reduce(operator.or_, map(F.isnull, columns))


def bad_keys(rows: DataFrame, key: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Return keys that are duplicated or contain a null, with `occurrences` and `agg_exprs`."""
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("occurrences"), *agg_exprs)
    return key_counts.where((F.col("occurrences") > 1) | has_null(key))


def require_key(rows: DataFrame, table: Table) -> None:
    """Raise `IntegrityError` if the primary key of `table` is null or duplicated in `rows`."""
    top_violations = (
        bad_keys(rows, table.key)
        .orderBy(F.desc("occurrences"))
        .take(_MAX_ERROR_EXAMPLES)
    )
    if top_violations:
        examples = [row.asDict() for row in top_violations]
        raise IntegrityError(
            f"{table.name} has null or repeated keys, such as {examples}"
        )


def require_values(rows: DataFrame, table: Table, columns: Sequence[str]) -> None:
    """Raise `IntegrityError` if any of `columns` contains a null."""
    if not rows.where(has_null(columns)).isEmpty():
        raise IntegrityError(f"{table.name} has rows without {' or '.join(columns)}")


def flag_key_violations(rows: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Add a `clash` flag marking rows where any of `keys` is duplicated or contains a null."""
    flagged = rows.withColumn("clash", F.lit(False))
    for key in keys:
        invalid_keys = bad_keys(rows, key).select(*key)
        # Violations are rare, so check the keys first to avoid shuffling the full rows.
        if invalid_keys.count():
            flagged = (
                flag_matches(flagged, invalid_keys, "_bad")
                .withColumn("clash", F.col("clash") | F.col("_bad"))
                .drop("_bad")
            )
    return flagged


def get_parent_keys(
    foreign_key: Field, read_parent: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return the parent table's keys, in a column named after `foreign_key`."""
    parent = SOURCE_TABLES[foreign_key.references]
    return read_parent(parent).select(*parent.key).toDF(foreign_key.name)


def flag_orphans(
    rows: DataFrame,
    foreign_keys: Sequence[Field],
    read_parent: Callable[[Table], DataFrame],
) -> DataFrame:
    """Add an `orphan` flag marking rows where a non-null foreign key has no parent row."""
    flagged = rows.withColumn("orphan", F.lit(False))
    for field in foreign_keys:
        is_orphan = F.col(field.name).isNotNull() & ~F.col("_found")
        flagged = (
            flag_matches(flagged, get_parent_keys(field, read_parent), "_found")
            .withColumn("orphan", F.col("orphan") | is_orphan)
            .drop("_found")
        )
    return flagged


def count_violations(
    table: Table,
    read_table: Callable[[Table], DataFrame],
    new_rows: DataFrame | None = None,
) -> DataFrame:
    """Count the rows that violate each constraint of `table`.

    Returns one row per constraint, with its type in `constraint`, its `subject` and its number of
    `violations`. All row-level constraints are checked in a single scan.

    Args:
        read_table: Reads the table and its parent tables.
        new_rows: A subset of the table's rows to validate incrementally. Only violations involving
            these rows are counted, and other rows are checked only for matching keys.
    """
    rows = read_table(table) if new_rows is None else new_rows

    def filter_to_new_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        if new_rows is None:
            return df
        return lookup(df, new_rows.select(*columns).distinct(), columns, "left_semi")

    def build_result(constraint: str, subject: str, violations: Column) -> Column:
        return F.struct(
            F.lit(constraint).alias("constraint"),
            F.lit(subject).alias("subject"),
            F.zeroifnull(violations).alias("violations"),
        )

    row_checks = {
        **{
            ("not_null", f.name): F.col(f.name).isNull()
            for f in table.fields
            if f.required
        },
        **{("length", f.name): too_long(f) for f in table.fields if f.limit},
        **(
            {("range", table.rule.name): violates_check_constraint(table)}
            if table.rule
            else {}
        ),
    }
    row_results = [
        build_result(*name, F.count_if(violated))
        for name, violated in row_checks.items()
    ]
    primary_key_rows = filter_to_new_keys(read_table(table), table.key)
    invalid_values = {
        ("primary_key", ",".join(table.key)): bad_keys(primary_key_rows, table.key)
    }
    for name in table.unique:
        non_null_rows = filter_to_new_keys(
            read_table(table).dropna(subset=name), [name]
        )
        invalid_values["unique", name] = bad_keys(non_null_rows, [name])
    for field in table.foreign_keys:
        invalid_values["foreign_key", field.name] = (
            rows.dropna(subset=field.name)
            .groupBy(field.name)
            .agg(F.count("*").alias("occurrences"))
            .join(
                filter_to_new_keys(get_parent_keys(field, read_table), [field.name]),
                field.name,
                "left_anti",
            )
        )
    results = [rows.agg(F.array(row_results).alias("findings"))] + [
        values.agg(F.array(build_result(*name, F.sum("occurrences"))).alias("findings"))
        for name, values in invalid_values.items()
    ]
    return union_all(results).select(F.inline("findings"))
