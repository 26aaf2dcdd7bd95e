"""Read source tables from a directory, always using their declared schemas."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from plantilla.model.schema import Table, to_ddl
from plantilla.model.source import EMPLOYEES, change_feed
from plantilla.operators.changes import (
    apply_changes,
    build_event_log,
    filter_changes_before,
)
from plantilla.operators.writes import with_computed_columns
from plantilla.sources import folders
from plantilla.sources.store import TableStore, create_empty_df, open_store

TableReader = Callable[[Table], DataFrame]


def read_source(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read a source table, including its computed columns.

    `source_dir` contains either a `<table>.parquet` export or a stored table written by the jobs
    that create, seed or extract a source database.
    """
    df = _read_if_exists(spark, source_dir, table)
    if df is None:
        raise FileNotFoundError(f"{source_dir} holds no table {table.name}")
    return df


def make_source_reader(spark: SparkSession, source_dir: str) -> TableReader:
    """Return a memoized table reader for `source_dir` that lists each table's files only once."""
    return cache(partial(read_source, spark, source_dir))


def read_changes(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read the change feed of `table`, or return an empty DataFrame if there is none."""
    feed_table = change_feed(table)
    df = _read_if_exists(spark, source_dir, feed_table)
    return create_empty_df(spark, feed_table) if df is None else df


def read_snapshot(
    spark: SparkSession, source_dir: str, table: Table, as_of: datetime | None = None
) -> DataFrame:
    """Read `table` and apply the changes strictly before `as_of`, or all changes if it is None."""
    changes = read_changes(spark, source_dir, table)
    if as_of is not None:
        changes = filter_changes_before(changes, as_of)
    base_snapshot = read_source(spark, source_dir, table)
    return apply_changes(base_snapshot, changes, table.key).select(table.columns)


def read_employee_events(
    spark: SparkSession, source_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read `columns` from the employee export and its change feed as a single event log."""
    return build_event_log(
        read_source(spark, source_dir, EMPLOYEES),
        read_changes(spark, source_dir, EMPLOYEES),
        [*EMPLOYEES.key, *columns],
    )


def open_writable_copy(
    spark: SparkSession, source_dir: str, table: Table, root: str | None
) -> TableStore:
    """Open a store with a writable copy of `table`, initializing it from the source if missing."""
    store = open_store(spark, root)
    if not store.was_written(table):
        store.append(table, read_source(spark, source_dir, table))
    return store


def _read_if_exists(
    spark: SparkSession, source_dir: str, table: Table
) -> DataFrame | None:
    export_path = f"{source_dir}/{table.name}.parquet"
    if folders.exists(spark, export_path):
        df = spark.read.schema(to_ddl(table.supplied_fields)).parquet(export_path)
        return with_computed_columns(df, table)
    store = TableStore(spark, source_dir)
    return store.read(table) if store.loads(table) else None
