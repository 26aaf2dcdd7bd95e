"""Publish warehouse tables as plain Parquet directories."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.concurrency import run_concurrently
from plantilla.functions.dates import month_start
from plantilla.functions.measures import exact_sum
from plantilla.model.periods import LOAD_TIMES
from plantilla.model.schema import Table
from plantilla.model.warehouse import (
    DIM_EMPLOYEE,
    IS_CURRENT,
    VALID_FROM,
    WAREHOUSE_TABLES,
    Fact,
)
from plantilla.operators.joins import lookup, union_all
from plantilla.plans.refresh import iter_refreshes
from plantilla.sources.published import publish
from plantilla.sources.scratch import new_scratch_path
from plantilla.sources.store import open_store, open_warehouse

_MEASURES = ("salario_actual", "dias_totales", "calificacion")


def publish_tables(
    spark: SparkSession, warehouse_dir: str, target_dir: str
) -> DataFrame:
    """Export each of the seven tables to a directory named after it, for any Parquet reader to use.

    A previous export is overwritten table by table. The warehouse is not modified.

    Returns:
        Control totals of the published data per table and month: row count, distinct key count,
        count of rows that are or reference a current version, and the sum of the table's measure.
    """
    store = open_warehouse(spark, warehouse_dir)
    publish_tasks = (
        partial(publish, store.read(t), f"{target_dir}/{t.name}")
        for t in WAREHOUSE_TABLES
    )
    run_concurrently(spark, *publish_tasks)
    return union_all(
        _compute_control_totals(spark, target_dir, table) for table in WAREHOUSE_TABLES
    )


def publish_warehouse(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    load_times: Sequence[datetime] = LOAD_TIMES,
) -> DataFrame:
    """Publish a new warehouse after each of its last two refreshes and return the final totals."""
    store, target_dir = open_store(spark), target_dir or new_scratch_path(
        spark, "published"
    )
    totals = [
        publish_tables(spark, store.root, target_dir)
        for load_time in iter_refreshes(store, source_dir, load_times)
        if load_time in load_times[-2:]
    ]
    return totals[-1]


def _compute_control_totals(
    spark: SparkSession, target_dir: str, table: Table
) -> DataFrame:
    rows = spark.read.parquet(f"{target_dir}/{table.name}")
    date_col = F.col("fecha" if "fecha" in rows.columns else VALID_FROM).cast("date")
    (key,) = table.key
    numeric_key = F.unix_date(key) if table.field(key).type == "date" else F.col(key)
    rows = rows.withColumns(
        {"month_start": month_start(date_col), "_number": numeric_key.cast("bigint")}
    )
    measure = next(
        (F.col(name) for name in _MEASURES if name in rows.columns), F.lit(None)
    )
    current_row_count = (
        F.count_if(IS_CURRENT) if IS_CURRENT in rows.columns else F.lit(None)
    )
    # Count distinct keys with bitmaps, so that up to 64 consecutive keys are shuffled as one row.
    bitmaps = rows.groupBy("month_start", F.shiftright("_number", 6)).agg(
        F.count("*").alias("row_count"),
        F.expr("bit_or(shiftleft(1L, CAST(_number & 63 AS int)))").alias("keys"),
        current_row_count.cast("bigint").alias("current_rows"),
        exact_sum(measure).alias("total"),
    )
    totals = bitmaps.groupBy(F.lit(table.name).alias("table_name"), "month_start").agg(
        F.sum("row_count").alias("row_count"),
        F.zeroifnull(F.sum(F.bit_count("keys"))).alias("distinct_keys"),
        F.sum("current_rows").alias("current_rows"),
        F.sum("total").cast("decimal(22,2)").alias("total"),
    )
    if not isinstance(table, Fact):
        return totals
    versions = spark.read.parquet(f"{target_dir}/{DIM_EMPLOYEE.name}").where(IS_CURRENT)
    current_counts = (
        lookup(rows, versions.select("emp_sk"), "emp_sk").groupBy("month_start").count()
    )
    with_counts = lookup(totals, current_counts, "month_start", "left")
    return with_counts.withColumn("current_rows", F.zeroifnull("count")).drop("count")
