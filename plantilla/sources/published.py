"""Plain Parquet output for consumers unaware of the table store's loads and commit markers.

New files are written to a staging directory and then swapped in, so a failed write leaves the
published data unchanged. Nothing is deleted: replaced files are moved to the sibling directory
`_superseded`, where the owner can restore or expire them.
"""

from collections.abc import Collection, Sequence
from posixpath import join, split
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plantilla.model.schema import Table
from plantilla.sources import folders
from plantilla.sources.scratch import COMPRESSION

_PUBLISH_MARKER = "_PUBLISHED"


def publish(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    only: Collection[str] = (),
    regroup: bool = True,
) -> None:
    """Overwrite `folder` with `rows`, or just the partitions in `only`, such as 'anio=2024/mes=5'.

    Args:
        regroup: Whether to rebalance by the partition columns. Not needed for well-distributed rows.

    Raises:
        FileExistsError: If `folder` is not empty and has no publish marker.
    """
    spark = rows.sparkSession
    folder = folder.rstrip("/")
    if (
        existing_entries := folders.glob(spark, folder, "*")
    ) and _PUBLISH_MARKER not in existing_entries:
        raise FileExistsError(
            f"{folder} is not empty, and is not an earlier publication"
        )
    parent, name = split(folder)
    staging_dir = join(parent, "_superseded", f"{name}-{uuid4().hex}")
    # Rebalancing writes one file per small partition and splits large partitions across tasks.
    output_df = (
        rows.hint("rebalance", *partition_by) if partition_by and regroup else rows
    )
    output_df.write.partitionBy(*partition_by).parquet(
        f"{staging_dir}/new", compression=COMPRESSION
    )
    folders.create_file(spark, f"{staging_dir}/new/{_PUBLISH_MARKER}")

    for subpath in (
        [f"/{partition}" for partition in only] if only and existing_entries else [""]
    ):
        if folders.exists(spark, f"{folder}{subpath}"):
            folders.move(spark, f"{folder}{subpath}", f"{staging_dir}/old{subpath}")
        if folders.exists(spark, f"{staging_dir}/new{subpath}"):
            folders.move(spark, f"{staging_dir}/new{subpath}", f"{folder}{subpath}")


def read_published(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a published table, which may be empty, as plain Parquet with its declared schema."""
    return spark.read.schema(table.schema).parquet(folder).select(table.columns)
