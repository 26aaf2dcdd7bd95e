"""Test table storage: atomic loads, batches and the scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plantilla.model.schema import Field, Table
from plantilla.model.source import ABSENCES, EMPLOYEES, OFFICES
from plantilla.sources.exports import read_source, read_snapshot
from plantilla.sources.scratch import CHECKPOINT_DIR_KEY, materialize, new_scratch_path
from tests.builders import absence, employee, to_dataframe

NUMBERS = Table("numbers", (Field("id", "bigint"),))
PARTITIONED_NUMBERS = Table(
    "by_tens", (Field("id", "bigint"), Field("tens", "int")), partition_by=("tens",)
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_create_table_preserves_existing_rows(spark, store):
    store.create(NUMBERS)
    assert store.read(NUMBERS).dtypes == [("id", "bigint")]
    assert ids(store.read(NUMBERS)) == []
    store.append(NUMBERS, spark.range(2))
    store.create(NUMBERS)
    assert ids(store.read(NUMBERS)) == [0, 1]


def test_replace_can_read_from_target_table(spark, store):
    store.append(NUMBERS, spark.range(3))
    snapshot_df = store.read(NUMBERS)
    store.replace(NUMBERS, snapshot_df.withColumn("id", F.col("id") + 10))
    assert ids(store.read(NUMBERS)) == [10, 11, 12]
    assert ids(snapshot_df) == [0, 1, 2]


def test_read_ignores_uncommitted_files(spark, store):
    store.append(NUMBERS, spark.range(1))
    store.write_files(NUMBERS, spark.range(50, 60), f"{store.root}/numbers/load=2")
    assert ids(store.read(NUMBERS)) == [0]
    store.append(NUMBERS, spark.range(1, 2))
    assert ids(store.read(NUMBERS)) == [0, 1]


def test_task_failure_leaves_table_unchanged(spark, store):
    store.append(NUMBERS, spark.range(1))
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        store.replace(NUMBERS, failing_df, label="batch-1")
    assert ids(store.read(NUMBERS)) == [0]
    assert not store.has_batch(NUMBERS, "batch-1")


def test_append_is_idempotent_per_batch_label(spark, store):
    for label, start in (("a", 0), ("b", 1), ("a", 2)):
        store.append(NUMBERS, spark.range(start, start + 1), label)
    assert ids(store.read(NUMBERS)) == [0, 1]
    assert ids(store.read_batch(NUMBERS, "b")) == [1]
    with pytest.raises(ValueError, match="label"):
        store.append(NUMBERS, spark.range(1), "../a")


def test_loads_apply_in_numeric_order(spark, store):
    for number in range(11):
        store.replace(NUMBERS, spark.range(number, number + 1, numPartitions=1))
    assert ids(store.read(NUMBERS)) == [10]


def test_partition_overwrite_preserves_other_partitions(spark, store):
    def make_df(*values):
        return (
            spark.range(30)
            .where(F.col("id").isin(*values))
            .withColumn("tens", F.col("id") / 10)
        )

    store.replace_partitions(PARTITIONED_NUMBERS, make_df(1, 2, 11, 12))
    store.replace_partitions(PARTITIONED_NUMBERS, make_df(13, 21))
    assert ids(store.read(PARTITIONED_NUMBERS)) == [1, 2, 13, 21]


def test_reads_sources_from_exports_or_stored_tables(spark, store, make_source):
    export_df = read_source(spark, make_source(ausencias=[absence(1, "A")]), ABSENCES)
    assert export_df.first().dias_totales == 2
    store.append(EMPLOYEES, to_dataframe(spark, EMPLOYEES, [employee("A")]))
    assert read_snapshot(spark, store.root, EMPLOYEES).first().empleado_id == "A"
    with pytest.raises(FileNotFoundError, match="oficinas"):
        read_source(spark, store.root, OFFICES)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert ids(df) == [0, 1, 2]
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(session, "step")
