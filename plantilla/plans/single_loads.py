"""Load a single table in an existing warehouse."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.model.periods import LOAD_TIMES
from plantilla.model.warehouse import DIMENSIONS, FACTS
from plantilla.operators.joins import union_all
from plantilla.plans.facts import Matching
from plantilla.plans.refresh import (
    Sources,
    diff_table_counts,
    refresh,
    count_table_rows,
)
from plantilla.sources.scratch import materialize, new_scratch_path
from plantilla.sources.store import open_warehouse

LOADABLE_TABLE_NAMES = [table.name for table in (*DIMENSIONS, *FACTS)]

_DEFAULT_LOAD_ORDER = tuple(table.name for table in (*FACTS, *DIMENSIONS, *FACTS))


def load_table(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    table_name: str,
    load_time: datetime,
    matching: Matching | None = None,
    historical: bool = False,
) -> DataFrame:
    """Atomically load one dimension or fact table as a refresh would, leaving the others unchanged.

    Facts reference the employee versions stored as current. Records of employees without a current
    version are deferred to a later load.

    Returns:
        For each of the seven tables, the number of rows added and closed by this call, and the
        total row count.

    Raises:
        ValueError: If the table is unknown, or a source key is null or duplicated.
        FileNotFoundError: If `warehouse_dir` does not contain a warehouse.
    """
    if table_name not in LOADABLE_TABLE_NAMES:
        raise ValueError(
            f"cannot load {table_name!r}; choose from {', '.join(LOADABLE_TABLE_NAMES)}"
        )
    store = open_warehouse(spark, warehouse_dir)
    selected_tables = (
        [table for table in tables if table.name == table_name]
        for tables in (DIMENSIONS, FACTS)
    )
    sources = Sources.read(spark, source_dir, *selected_tables)
    counts_before = count_table_rows(store)
    fact_loads = sources.fact_loads(store, matching, load_time if historical else None)
    for load in (*sources.dimension_loads(store, load_time), *fact_loads):
        load()
    return diff_table_counts(counts_before, count_table_rows(store))


def load_warehouse_table(
    spark: SparkSession,
    source_dir: str,
    load_times: Sequence[datetime] = LOAD_TIMES,
    table_names: Sequence[str] = _DEFAULT_LOAD_ORDER,
) -> DataFrame:
    """Run the last of several refreshes one table at a time, and report each load's changes.

    By default, facts are loaded both before and after the dimensions to show which records are
    missed when facts load first.
    """
    warehouse_dir = new_scratch_path(spark, "warehouse")
    sources = Sources.read(spark, source_dir)
    for load_time in load_times[:-1]:
        refresh(spark, sources, warehouse_dir, load_time, historical=True)

    def run_load(call_number: int, table_name: str) -> DataFrame:
        report = load_table(
            spark, source_dir, warehouse_dir, table_name, load_times[-1]
        )
        return materialize(report.select(F.lit(call_number).alias("call_no"), "*"))

    return union_all(
        run_load(call_number, name) for call_number, name in enumerate(table_names, 1)
    )
