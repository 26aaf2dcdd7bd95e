"""Skew-tolerant lag and lead for keys with any number of rows.

A window processes each key in a single task, so skewed keys are range-partitioned into ordered
slices. The window runs within each slice, and one boundary value per slice is passed to the
adjacent slice. Other keys are not split, so a table without skew costs only a plain window.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.session import get_shuffle_partitions
from plantilla.sources.scratch import materialize

SLICE_COLUMN = "_slice"

_UNSLICED = -1


def find_skewed_keys(df: DataFrame, key: str, threshold: int = 1_000) -> list[Any]:
    """Return the largest keys with more than `threshold` rows, up to the shuffle partition count.

    Any key beyond that limit has fewer rows than an average partition and needs no slicing.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    skewed_counts = df.groupBy(key).count().where(F.col("count") > threshold)
    return [
        row[key] for row in skewed_counts.orderBy(F.desc("count")).take(num_partitions)
    ]


def slice_skewed_keys(
    df: DataFrame, key: str, order: Sequence[str], skewed_keys: Sequence[Any]
) -> DataFrame:
    """Range-partition the rows of `skewed_keys` into slices for `with_previous` and `with_next`.

    Range boundaries are sampled, so the sliced rows are materialized. Null keys are never sliced.
    """
    if not skewed_keys:
        return df.withColumn(SLICE_COLUMN, F.lit(_UNSLICED))
    is_skewed = F.col(key).isin(*skewed_keys).eqNullSafe(True)
    slices = df.where(is_skewed).repartitionByRange(key, *order)
    unsliced = df.where(~is_skewed).withColumn(SLICE_COLUMN, F.lit(_UNSLICED))
    return unsliced.unionByName(
        materialize(slices.withColumn(SLICE_COLUMN, F.spark_partition_id()))
    )


def with_previous(
    sliced: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with the preceding row's `columns`, or null for a key's first row.

    `sliced` must come from `slice_skewed_keys` with the same key and order, and may be filtered.
    """
    return _with_adjacent_row(
        sliced, key, order, F.struct(*columns), "previous", F.lag, F.max_by
    )


def with_next(
    sliced: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `next` struct with the following row's `columns`. See `with_previous`."""
    return _with_adjacent_row(
        sliced, key, order, F.struct(*columns), "next", F.lead, F.min_by
    )


def _with_adjacent_row(
    sliced: DataFrame,
    key: str,
    order: Sequence[str],
    values: Column,
    output_col: str,
    offset_fn: Callable[[Column], Column],
    boundary_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    # Only the first and last keys of a slice can span multiple slices, so the broadcast side has
    # at most two rows per shuffle partition.
    slices = sliced.where(F.col(SLICE_COLUMN) != _UNSLICED).groupBy(SLICE_COLUMN)
    boundaries = slices.agg(
        F.array_distinct(F.array(F.min(key), F.max(key))).alias("_keys"),
        boundary_fn(values, F.struct(key, *order)).alias("_edge"),
    )
    across_slices = offset_fn(F.col("_edge")).over(
        Window.partitionBy(key).orderBy(SLICE_COLUMN)
    )
    adjacent_boundaries = boundaries.withColumn(key, F.explode("_keys")).select(
        key, SLICE_COLUMN, across_slices.alias("_handed_over")
    )
    within_slice = offset_fn(values).over(
        Window.partitionBy(key, SLICE_COLUMN).orderBy(*order)
    )
    return (
        sliced.withColumn(output_col, within_slice)
        .join(F.broadcast(adjacent_boundaries), [key, SLICE_COLUMN], "left")
        .withColumn(output_col, F.coalesce(output_col, "_handed_over"))
        .drop("_handed_over")
    )
