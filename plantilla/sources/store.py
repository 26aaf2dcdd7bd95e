"""Parquet tables with atomic loads.

Each load is an ordinary Spark write to a new directory, followed by an empty commit marker:

    dim_empleado/load=3/vigente=true/part-....parquet
    dim_empleado/load=3/_COMMITTED.<label>.<mode>

Readers ignore directories without a marker, so a partial load has no effect. Nothing is
overwritten or deleted, so a job can read a table while writing its next version, and a DataFrame
stays pinned to the snapshot it was read from. Each table supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterable
from enum import StrEnum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.model.schema import Field, Table
from plantilla.model.warehouse import FACT_MONTH, IS_CURRENT, WAREHOUSE_TABLES
from plantilla.operators.joins import union_all
from plantilla.sources import folders
from plantilla.sources.scratch import COMPRESSION, new_scratch_path

LOAD_COLUMN = "load"
MAX_LOADS = 16

_COMMIT_MARKER = "_COMMITTED"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]*")


class WriteMode(StrEnum):
    """How a load affects the data from earlier loads."""

    CREATE = auto()
    APPEND = auto()
    REPLACE = auto()
    REPLACE_PARTITIONS = auto()
    REPLACE_CURRENT = auto()


class Load(NamedTuple):
    """A committed write to a table."""

    number: int
    mode: WriteMode
    label: str


class TableStore:
    """A collection of Parquet tables under one root directory.

    Every write takes an optional `label` identifying its batch. A batch whose label is already
    committed is skipped, which makes labelled writes idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def create(self, table: Table) -> None:
        """Create an empty `table` if it does not exist."""
        if not self.loads(table):
            self._mark(self._new_folder(table), WriteMode.CREATE, "")

    def was_written(self, table: Table) -> bool:
        """Return whether `table` has any committed load other than its creation."""
        return any(load.mode is not WriteMode.CREATE for load in self.loads(table))

    def require_any(self, tables: Iterable[Table]) -> None:
        """Raise `FileNotFoundError` unless at least one of `tables` exists."""
        tables = list(tables)
        if not any(map(self.loads, tables)):
            names = ", ".join(table.name for table in tables)
            raise FileNotFoundError(f"{self.root} holds none of {names}")

    def require_absent(self, tables: Iterable[Table]) -> None:
        """Raise `FileExistsError` if any of `tables` exists."""
        if existing := [table.name for table in tables if self.loads(table)]:
            raise FileExistsError(f"{self.root} already holds {', '.join(existing)}")

    def append(self, table: Table, rows: DataFrame, label: str = "") -> None:
        """Append `rows` to the table."""
        self.commit(table, rows, WriteMode.APPEND, label)

    def replace(self, table: Table, rows: DataFrame, label: str = "") -> None:
        """Replace the entire table with `rows`."""
        self.commit(table, repartition_for_write(table, rows), WriteMode.REPLACE, label)

    def rewrite(self, table: Table, rows: DataFrame, label: str = "") -> None:
        """Like `replace`, but skip repartitioning for `rows` that are already well distributed."""
        self.commit(table, rows, WriteMode.REPLACE, label)

    def replace_partitions(
        self, table: Table, rows: DataFrame, label: str = ""
    ) -> None:
        """Replace only the partitions present in `rows` (dynamic partition overwrite)."""
        self.commit(
            table,
            repartition_for_write(table, rows),
            WriteMode.REPLACE_PARTITIONS,
            label,
        )

    def replace_current(self, table: Table, rows: DataFrame, label: str = "") -> None:
        """Replace a dimension's current versions. Versions closed earlier are not rewritten."""
        self.commit(table, rows, WriteMode.REPLACE_CURRENT, label)

    def compact(
        self, table: Table, reduce: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact partitions that span more than `MAX_LOADS` loads, applying `reduce` to them."""
        if len(self.loads(table)) <= MAX_LOADS:
            return
        live = self._live_partitions(table).values()
        if fragmented := [
            path for paths in live if len(paths) > MAX_LOADS for path in paths
        ]:
            rewrite = self.replace_partitions if table.partition_by else self.replace
            rewrite(table, reduce(self._scan(table, fragmented)))

    def adopt(self, table: Table, staging_dir: str, mode: WriteMode) -> None:
        """Commit fully written files as a load by moving them within the store's file system."""
        load_dir = self._new_folder(table)
        if folders.exists(self.spark, staging_dir):
            folders.move(self.spark, staging_dir, load_dir)
        self._mark(load_dir, mode, "")

    def read(self, table: Table, where: Column | None = None) -> DataFrame:
        """Return the table's current snapshot, which is empty if it was never written.

        The `where` predicate may also reference derived partition columns (`folder_fields`).
        """
        return self.read_by_load(table, where).drop(LOAD_COLUMN)

    def read_by_load(self, table: Table, where: Column | None = None) -> DataFrame:
        """Return the table with an extra `load` column holding each row's load number."""
        df = self._scan(table, self.live_folders(table))
        return (df if where is None else df.where(where)).selectExpr(
            *table.columns, LOAD_COLUMN
        )

    def read_months_of(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read only the monthly partitions of `table` that cover the `fecha` values in `rows`."""
        # Safe to collect: there is at most one row per calendar month.
        months = rows.selectExpr(FACT_MONTH.computed).dropna().distinct().collect()
        months_sql = ", ".join(str(month) for (month,) in months) or "NULL"
        return self.read(table, F.expr(f"{FACT_MONTH.name} IN ({months_sql})"))

    def read_batch(self, table: Table, label: str) -> DataFrame:
        """Return the table's rows that were stored under `label`."""
        load_ids = [load.number for load in self.loads(table) if load.label == label]
        return (
            self.read_by_load(table)
            .where(F.col(LOAD_COLUMN).isin(load_ids))
            .drop(LOAD_COLUMN)
        )

    def row_counts(self, tables: Iterable[Table]) -> DataFrame:
        """Return the `table_name` and `rows_stored` of each of `tables`."""
        row_count = F.count("*").alias("rows_stored")
        return union_all(
            self.read(table).agg(F.lit(table.name).alias("table_name"), row_count)
            for table in tables
        )

    def loads(self, table: Table) -> list[Load]:
        """List the committed loads, oldest first."""
        loads = []
        for marker in folders.glob(
            self.spark, self._folder(table), f"{LOAD_COLUMN}=*/{_COMMIT_MARKER}.*"
        ):
            _, label, mode = marker.split(".")
            loads.append(Load(_parse_load_number(marker), WriteMode(mode), label))
        return sorted(loads)

    def has_batch(self, table: Table, label: str) -> bool:
        """Return whether a load with this label is committed."""
        return any(load.label == label for load in self.loads(table))

    def live_folders(self, table: Table) -> list[str]:
        """List the data directories in the table's current snapshot."""
        return [
            path for paths in self._live_partitions(table).values() for path in paths
        ]

    def dead_folders(self, table: Table) -> list[str]:
        """List the directories of superseded or uncommitted data, which the owner may expire."""
        paths = {
            f"{self._folder(table)}/{path}" for path in self._data_folders(table, "*")
        }
        return sorted(paths - set(self.live_folders(table)))

    def write_files(self, table: Table, rows: DataFrame, load_dir: str) -> None:
        """Write a load's data files to its new directory."""
        typed_df = rows.selectExpr([field.taking(field.name) for field in table.fields])
        output_df = typed_df.selectExpr(
            "*", *(f.taking(f.computed) for f in table.folder_fields)
        )
        output_df.write.partitionBy(*table.partition_by).parquet(
            load_dir, compression=COMPRESSION
        )

    def commit(
        self, table: Table, rows: DataFrame, mode: WriteMode, label: str
    ) -> None:
        """Write `rows` to a directory unused by earlier attempts, then add the commit marker."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if label and self.has_batch(table, label):
            return
        load_dir = self._new_folder(table)
        self.write_files(table, rows, load_dir)
        self._mark(load_dir, mode, label)

    def _new_folder(self, table: Table) -> str:
        attempts = folders.glob(self.spark, self._folder(table), f"{LOAD_COLUMN}=*")
        return f"{self._folder(table)}/{LOAD_COLUMN}={max(map(_parse_load_number, attempts), default=0) + 1}"

    def _mark(self, load_dir: str, mode: WriteMode, label: str) -> None:
        folders.create_file(self.spark, f"{load_dir}/{_COMMIT_MARKER}.{label}.{mode}")

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        physical_table = Table(
            table.name, (*table.fields, *table.folder_fields, Field(LOAD_COLUMN, "int"))
        )
        if not paths:
            return create_empty_df(self.spark, physical_table)
        reader = self.spark.read.schema(physical_table.schema)
        return reader.option("basePath", self._folder(table)).parquet(*paths)

    def _live_partitions(self, table: Table) -> dict[str, list[str]]:
        live_partitions: dict[str, list[str]] = {}
        for load, partitions in self._written(table).items():
            superseded = {
                WriteMode.REPLACE_PARTITIONS: list(partitions),
                WriteMode.REPLACE_CURRENT: [f"{IS_CURRENT}=true"],
            }.get(load.mode, [])
            for partition in superseded:
                live_partitions.pop(partition, None)
            for partition, path in partitions.items():
                live_partitions.setdefault(partition, []).append(path)
        return live_partitions

    def _written(self, table: Table) -> dict[Load, dict[str, str]]:
        """Map each load to the partitions it wrote, starting from the last full replacement."""
        loads = [
            load for load in self.loads(table) if load.mode is not WriteMode.CREATE
        ]
        last_replace = max(
            (load.number for load in loads if load.mode is WriteMode.REPLACE), default=0
        )
        recent_loads = {
            load.number: load for load in loads if load.number >= last_replace
        }
        paths_by_load: dict[Load, dict[str, str]] = {
            load: {} for load in recent_loads.values()
        }
        for path in self._data_folders(
            table, f"{{{','.join(map(str, recent_loads))}}}"
        ):
            load = recent_loads[_parse_load_number(path)]
            paths_by_load[load][
                path.partition("/")[2]
            ] = f"{self._folder(table)}/{path}"
        return paths_by_load

    def _data_folders(self, table: Table, load_glob: str) -> list[str]:
        segments = [
            f"{LOAD_COLUMN}={load_glob}",
            *(f"{name}=*" for name in table.partition_by),
        ]
        return folders.glob(self.spark, self._folder(table), "/".join(segments))

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"


def open_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """Open the store at `root`, defaulting to a new store in the shared scratch directory."""
    return TableStore(spark, root or new_scratch_path(spark, "tables"))


def open_warehouse(spark: SparkSession, root: str) -> TableStore:
    """Open the store at `root`, raising `FileNotFoundError` if it has no warehouse tables."""
    store = TableStore(spark, root)
    store.require_any(WAREHOUSE_TABLES)
    return store


def repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance `rows` so small partitions get one file and large ones are split across tasks."""
    if not table.partition_by:
        return rows
    df = rows.withColumns(
        {field.name: F.expr(field.computed) for field in table.folder_fields}
    )
    return df.hint("rebalance", *table.partition_by)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame for `table`, in a form that lets Spark optimize away joins."""
    return (
        spark.range(0)
        .selectExpr([field.taking("NULL") for field in table.fields])
        .limit(0)
    )


def _parse_load_number(path: str) -> int:
    return int(path.partition("/")[0].removeprefix(f"{LOAD_COLUMN}="))
