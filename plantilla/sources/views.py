"""Temporary view registration for Spark SQL."""

from pyspark.sql import SparkSession

from plantilla.model.source import SOURCE_TABLES
from plantilla.model.warehouse import WAREHOUSE_TABLES
from plantilla.sources.exports import read_source


def register_views(
    spark: SparkSession, source_dir: str | None = None, warehouse_dir: str | None = None
) -> None:
    """Register a snapshot of each table in the given directories as a temp view of that name."""
    for root, tables in (
        (source_dir, SOURCE_TABLES.values()),
        (warehouse_dir, WAREHOUSE_TABLES),
    ):
        for table in tables if root else ():
            read_source(spark, root, table).createOrReplaceTempView(table.name)
