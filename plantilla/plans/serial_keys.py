"""Append to tables with gapless, sequential surrogate keys."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.model.periods import SNAPSHOT_TIME
from plantilla.model.schema import Field, Table
from plantilla.model.source import ENROLMENTS
from plantilla.model.warehouse import FACT_TRAINING
from plantilla.operators.numbering import number_rows
from plantilla.plans.facts import split_by_arrival_time
from plantilla.sources.exports import read_source
from plantilla.sources.store import TableStore, open_store

ENROLMENT_KEYS = Table(
    "claves_inscripciones",
    (
        *map(ENROLMENTS.field, ENROLMENTS.key),
        Field("batch", "int"),
        Field("enrolment_sk", "bigint"),
    ),
    key=("enrolment_sk",),
    serial=True,
)


def get_next_serial(store: TableStore, table: Table) -> int:
    """Return the maximum stored key of `table` plus one, with a minimum of 1."""
    (max_key,) = store.read(table).agg(F.max(*table.key)).first()
    return max(max_key or 0, 0) + 1


def append_with_serial_keys(
    store: TableStore, table: Table, df: DataFrame, order_by: Sequence[str]
) -> None:
    """Append `df` with serial keys ordered by `order_by`, continuing from the maximum stored key."""
    (key,) = table.key
    store.append(
        table, number_rows(df, order_by, key, start=get_next_serial(store, table)).rows
    )


def surrogate_keys(
    spark: SparkSession, source_dir: str, cutoffs: Sequence[datetime] = (SNAPSHOT_TIME,)
) -> DataFrame:
    """Assign a serial key to each enrolment, in batches split by completion date at `cutoffs`.

    Later batches continue the sequence without changing existing keys.
    """
    store = open_store(spark)
    enrolments = read_source(spark, source_dir, ENROLMENTS)
    for batch_number, batch in enumerate(
        split_by_arrival_time(FACT_TRAINING, enrolments, cutoffs), 1
    ):
        batch_keys = batch.select(*ENROLMENTS.key, F.lit(batch_number).alias("batch"))
        append_with_serial_keys(store, ENROLMENT_KEYS, batch_keys, ENROLMENTS.key)
    return store.read(ENROLMENT_KEYS)
