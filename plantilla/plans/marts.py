"""Absence data marts for reporting tools, partitioned by month."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.dates import date_literal, month_start
from plantilla.model.periods import LOAD_TIMES
from plantilla.model.schema import Field, Table, text
from plantilla.model.source import ABSENCES
from plantilla.model.warehouse import (
    DIM_DEPARTMENT,
    DIM_OFFICE,
    DIMENSIONS,
    FACT_ABSENCES,
    FACT_MONTH,
    IS_CURRENT,
)
from plantilla.operators.joins import lookup
from plantilla.plans.calendar import calendar_attributes
from plantilla.plans.facts import Matching, split_by_arrival_time, read_facts
from plantilla.plans.rebuild import open_or_rebuild_warehouse
from plantilla.sources.exports import read_source
from plantilla.sources.published import publish, read_published
from plantilla.sources.scratch import new_scratch_path
from plantilla.sources.store import TableStore, open_store

ABSENCE_MART = Table(
    "mart_ausencias",
    (
        Field("anio", "int"),
        Field("mes", "int"),
        Field("fecha", "date"),
        Field("dia_semana", "int"),
        text("empleado_id"),
        text("genero"),
        text("department_name"),
        text("office_name"),
        text("pais"),
        text("tipo_ausencia"),
        Field("dias_totales", "int"),
        Field("justificada", "boolean"),
    ),
    partition_by=("anio", "mes"),
)

ABSENCE_SUMMARY = Table(
    "resumen_ausencias",
    (
        text("empleado_id"),
        Field("month_start", "date"),
        Field("absences", "bigint"),
        Field("total_days", "bigint"),
        Field("first_batch", "int"),
        Field("last_batch", "int"),
    ),
    key=("empleado_id", "month_start"),
    partition_by=("month_start",),
)


def get_department_names(store: TableStore) -> DataFrame:
    """Return the current `department_name` of each department."""
    current = store.read(DIM_DEPARTMENT).where(IS_CURRENT)
    return current.select("departamento_id", F.col("nombre").alias("department_name"))


def publish_absence_mart(
    store: TableStore, target_dir: str, months: Sequence[date] = ()
) -> None:
    """Write denormalized absence facts to `target_dir`, partitioned as `anio=.../mes=...`.

    If `months` is given (any date within each month), only those partitions are read and
    overwritten. Facts reference departments and offices by natural key, so they are joined to the
    current versions only.
    """
    month_filter = F.col(FACT_MONTH.name).isin(
        [day.year * 100 + day.month for day in months]
    )
    facts = read_facts(
        store, FACT_ABSENCES, "genero", where=month_filter if months else None
    )
    offices = (
        store.read(DIM_OFFICE)
        .where(IS_CURRENT)
        .select("codigo_oficina", F.col("nombre").alias("office_name"), "pais")
    )
    denormalized = (
        facts.transform(lookup, get_department_names(store), "departamento_id", "left")
        .transform(lookup, offices, "codigo_oficina", "left")
        .withColumns(calendar_attributes("fecha"))
        .select(ABSENCE_MART.columns)
    )
    partition_paths = {f"anio={day.year}/mes={day.month}" for day in months}
    publish(
        denormalized,
        target_dir,
        ABSENCE_MART.partition_by,
        partition_paths,
        regroup=False,
    )


def absence_mart(
    spark: SparkSession,
    source_dir: str,
    load_times: Sequence[datetime] = LOAD_TIMES,
    warehouse_dir: str | None = None,
    target_dir: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Publish the absence mart from an existing or rebuilt warehouse and read it back."""
    store = open_or_rebuild_warehouse(
        spark,
        source_dir,
        warehouse_dir,
        load_times,
        DIMENSIONS,
        [FACT_ABSENCES],
        Matching.NATURAL,
    )
    target_dir = target_dir or new_scratch_path(spark, "mart")
    publish_absence_mart(store, target_dir, months)
    return read_published(spark, target_dir, ABSENCE_MART)


def merge_into_summary(store: TableStore, absences: DataFrame, batch_id: int) -> None:
    """Upsert a batch of absences into the monthly summary, unless it was already applied.

    Only the month partitions containing the batch's absence start dates are read and overwritten.
    """
    incoming = absences.select(
        "empleado_id",
        month_start("fecha_inicio").alias("month_start"),
        F.lit(1).alias("absences"),
        F.col("dias_totales").alias("total_days"),
        F.lit(batch_id).alias("first_batch"),
        F.lit(batch_id).alias("last_batch"),
    )
    # Safe to collect: there is at most one row per calendar month.
    months = [
        date_literal(day)
        for (day,) in incoming.select("month_start").distinct().collect()
    ]
    merged = (
        store.read(ABSENCE_SUMMARY)
        .where(F.col("month_start").isin(months))
        .unionByName(incoming)
        .groupBy(*ABSENCE_SUMMARY.key)
        .agg(
            F.sum("absences").alias("absences"),
            F.sum("total_days").alias("total_days"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
    )
    store.replace_partitions(ABSENCE_SUMMARY, merged, label=f"batch-{batch_id}")


def absence_summary_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_times: Sequence[datetime] = LOAD_TIMES,
) -> DataFrame:
    """Incrementally build the absence summary per employee and month, batched by arrival time.

    Late-arriving records update the month in which the absence started.
    """
    store = open_store(spark, warehouse_dir)
    absences = read_source(spark, source_dir, ABSENCES)
    for batch_id, batch in enumerate(
        split_by_arrival_time(FACT_ABSENCES, absences, load_times[:-1]), 1
    ):
        merge_into_summary(store, batch, batch_id)
    return store.read(ABSENCE_SUMMARY)
