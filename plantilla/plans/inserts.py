"""Insert rows into a stored source table, enforcing all of its constraints."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from plantilla.model.schema import Table, to_ddl
from plantilla.operators.constraints import IntegrityError, count_violations
from plantilla.operators.numbering import number_rows
from plantilla.operators.writes import conform_to_schema
from plantilla.plans.serial_keys import get_next_serial
from plantilla.sources.scratch import materialize
from plantilla.sources.store import TableStore


def insert_rows(
    store: TableStore, table: Table, rows: DataFrame, load_time: datetime
) -> None:
    """Append `rows` to `table` atomically.

    Columns are matched by name. An omitted serial key continues the existing sequence, other
    omitted columns take their defaults, and computed columns are derived.

    Raises:
        IntegrityError: If a new row violates a constraint. Pre-existing violations are ignored.
    """
    if table.serial and table.key[0] not in rows.columns:
        rows = number_rows(
            rows, rows.columns, *table.key, start=get_next_serial(store, table)
        ).rows
    new_rows = materialize(conform_to_schema(rows, table, load_time))
    combined = store.read(table).unionByName(new_rows)

    def read_table(requested: Table) -> DataFrame:
        return combined if requested == table else store.read(requested)

    violations = (
        count_violations(table, read_table, new_rows).where("violations > 0").collect()
    )
    if violations:
        details = ", ".join(
            f"{row.constraint} {row.subject} ({row.violations})" for row in violations
        )
        raise IntegrityError(f"{table.name} refuses the rows: {details}")
    store.append(table, new_rows)


def insert_values(
    store: TableStore,
    table: Table,
    values: Sequence[Mapping[str, Any]],
    load_time: datetime,
) -> None:
    """Insert a small batch of rows given as column-to-value mappings, all with the same columns."""
    if values:
        column_names = list(values[0])
        if any(row.keys() != set(column_names) for row in values):
            raise ValueError(f"every row must give the columns {column_names}")
        records = [[row[name] for name in column_names] for row in values]
        rows = store.spark.createDataFrame(
            records, to_ddl(tuple(map(table.field, column_names)))
        )
        insert_rows(store, table, rows, load_time)
