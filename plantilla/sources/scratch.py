"""Materialize intermediate results in a scratch directory shared across the cluster."""

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plantilla.session import get_shuffle_partitions

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
COMPRESSION = "zstd"

# Parquet v2 uses delta encoding, which stores sorted values compactly.
_SORTED_WRITE_OPTIONS = {"compression": COMPRESSION, "parquet.writer.version": "v2"}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/plantilla-{app_id}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the scratch directory and read it back, truncating its lineage.

    The result is computed once and survives executor loss. Parquet also enables column pruning
    downstream and lets Spark choose broadcast joins based on the actual size.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    df.write.parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def materialize_bucketed(
    df: DataFrame, bucket_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """Like `materialize`, but bucket the result by `bucket_cols` into `num_buckets` partitions.

    Each task writes one file per bucket, so the input is coalesced, but never below `num_buckets`:
    each task sorts its rows and would spill with more than one bucket's worth. Spark reads bucketing
    metadata from the catalog, so the table is registered only until the DataFrame is resolved.
    """
    spark = df.sparkSession
    table_name = f"plantilla_{uuid4().hex}"
    num_write_tasks = max(
        get_shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
        num_buckets,
    )
    writer = (
        df.coalesce(num_write_tasks)
        .write.bucketBy(num_buckets, *bucket_cols)
        .sortBy(*bucket_cols)
    )
    try:
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_scratch_path(spark, "buckets"),
            **_SORTED_WRITE_OPTIONS,
        )
        # Strip the table qualifier, since qualified columns would lose their partitioning in a union.
        return spark.table(table_name).toDF(*df.columns)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plantilla-"))
    return sc.getCheckpointDir()
