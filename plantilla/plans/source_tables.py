"""Create the typed source tables and populate them from exports, enforcing their constraints."""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.concurrency import run_concurrently
from plantilla.functions.logic import first_matching_label
from plantilla.model.schema import Field, Table, text
from plantilla.model.source import SOURCE_TABLES, DEPENDENCY_TIERS
from plantilla.operators.constraints import (
    violates_check_constraint,
    flag_key_violations,
    flag_orphans,
    exceeds_max_length,
    violates_not_null,
)
from plantilla.operators.joins import union_all
from plantilla.operators.writes import update_where
from plantilla.sources.exports import read_source
from plantilla.sources.scratch import materialize
from plantilla.sources.store import WriteMode, TableStore, open_store


def rejects_table(table: Table) -> Table:
    """Define the table that stores rows rejected from `table`, each with a `reason`."""
    return Table(f"{table.name}_rechazos", (*table.fields, text("reason")))


def create_database(store: TableStore) -> None:
    """Create the eight source tables as empty tables, skipping any that already exist."""
    for table in SOURCE_TABLES.values():
        store.create(table)


def populate_database(
    store: TableStore, export_dir: str, tables: Sequence[Table] = ()
) -> None:
    """Populate source tables not yet written from their exports, limited to `tables` if given.

    Rejection reasons are 'missing' (a required value is null), 'repeated' (a duplicate key or
    unique value, with no way to tell which row is correct), 'too_long', 'range' and 'reference'.
    Parent tables are loaded first, so rejections cascade. A self-referencing foreign key that
    matches no accepted row is set to null instead, so one invalid manager does not cause a whole
    team to be rejected.
    """
    spark = store.spark
    pending_tables = [
        table
        for table in tables or SOURCE_TABLES.values()
        if not store.was_written(table)
    ]

    def read_export(table: Table) -> tuple[Table, DataFrame]:
        return table, flag_key_violations(
            read_source(spark, export_dir, table), table.candidate_keys
        )

    exports = dict(
        run_concurrently(
            spark, *(partial(read_export, table) for table in pending_tables)
        )
    )
    for tier in DEPENDENCY_TIERS:
        run_concurrently(
            spark,
            *(
                partial(_populate_table, store, t, exports[t])
                for t in tier
                if t in exports
            ),
        )


def create_source_tables(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the source database from the exports and count each table's stored and rejected rows.

    The tables are created empty and then populated. Creation is rerun before counting to show that
    it is idempotent. `total_days` sums the computed duration column in the two tables that have
    one.
    """
    store = open_store(spark, target_dir)
    create_database(store)
    populate_database(store, source_dir)
    create_database(store)
    return union_all(_summarize_load(store, table) for table in SOURCE_TABLES.values())


def _populate_table(store: TableStore, table: Table, export: DataFrame) -> None:
    """Stage accepted and rejected rows as two partitions in one pass, then commit each as a load."""
    validated_df = _with_rejection_reason(store, table, export).withColumn(
        "accepted", F.isnull("reason")
    )
    for field in table.foreign_keys:
        if field.references == table.name:
            validated_df = _nullify_orphan_references(materialize(validated_df), field)
    staging_dir = f"{store.root}/{table.name}/_filling-{uuid4().hex}"
    validated_df.write.partitionBy("accepted").parquet(staging_dir)
    # Commit the main table last, so it only counts as written once the whole step is complete.
    store.adopt(
        rejects_table(table), f"{staging_dir}/accepted=false", WriteMode.REPLACE
    )
    store.adopt(table, f"{staging_dir}/accepted=true", WriteMode.APPEND)


def _nullify_orphan_references(
    validated_df: DataFrame, foreign_key: Field
) -> DataFrame:
    flagged_df = flag_orphans(
        validated_df, [foreign_key], lambda _: validated_df.where("accepted")
    )
    nullified_df = update_where(
        flagged_df, F.expr("accepted AND orphan"), {foreign_key.name: F.lit(None)}
    )
    return nullified_df.drop("orphan")


def _with_rejection_reason(
    store: TableStore, table: Table, export: DataFrame
) -> DataFrame:
    foreign_keys = [
        field for field in table.foreign_keys if field.references != table.name
    ]
    flagged_df = flag_orphans(export, foreign_keys, store.read)
    reasons = {
        "missing": violates_not_null(table.fields),
        "repeated": F.col("clash"),
        "too_long": exceeds_max_length(table),
        "range": violates_check_constraint(table),
        "reference": F.col("orphan"),
    }
    typed_columns = (F.expr(field.taking(field.name)) for field in table.fields)
    return flagged_df.select(
        *typed_columns, first_matching_label(reasons).alias("reason")
    )


def _summarize_load(store: TableStore, table: Table) -> DataFrame:
    durations = [F.col(field.name) for field in table.fields if field.computed]
    days = F.coalesce(*durations, F.lit(None).cast("int")).alias("days")
    combined_df = union_all(
        [
            store.read(table).select(F.lit(True).alias("stored"), days),
            store.read(rejects_table(table)).select(F.lit(False).alias("stored")),
        ]
    )
    return combined_df.agg(
        F.lit(table.name).alias("table_name"),
        F.count_if("stored").alias("rows_stored"),
        F.count_if(~F.col("stored")).alias("rows_rejected"),
        F.sum("days").alias("total_days"),
    )
