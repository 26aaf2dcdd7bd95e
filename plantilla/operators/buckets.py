"""Bucketed copies of large tables for shuffle-free joins and aggregations on the bucket key.

A shuffle rewrites full rows for every query, while a bucketed copy uses columnar compression and
can be reused across queries. Buckets cannot be split, so skewed keys are handled separately.
"""

from dataclasses import dataclass, replace
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.functions.logic import null_safe_isin
from plantilla.operators.ordering import find_skewed_keys
from plantilla.sources.scratch import materialize_bucketed

ROWS_PER_BUCKET = 2_000_000
# Smaller buckets are not worth the task and file overhead.
MIN_ROWS_PER_BUCKET = 150_000
# Maximum size of the other side of a join per bucket, as a multiple of a full bucket.
_HEADROOM_FACTOR = 4
# Each task sorts a whole bucket, so rows wider than this are weighted more when sizing buckets.
_COLUMNS_PER_ROW = 8


@dataclass(frozen=True)
class Bucketed:
    """A DataFrame bucketed by `key` into `count` buckets.

    Attributes:
        heavy: Skewed keys, each with more rows than an average bucket.
    """

    rows: DataFrame
    key: str
    count: int = 1
    heavy: tuple[Any, ...] = ()

    @property
    def is_heavy(self) -> Column:
        """Whether a row's key is skewed. Never evaluates to null."""
        return null_safe_isin(self.key, self.heavy)

    def where(self, condition: Column) -> "Bucketed":
        """Filter rows by `condition`, preserving the bucketing."""
        return replace(self, rows=self.rows.where(condition))

    def align(self, other_df: DataFrame) -> DataFrame:
        """Filter skewed keys out of `other_df` and repartition it to match these buckets.

        Counts `other_df` first. If it is too large for the buckets, partitioning is left to Spark.
        """
        non_skewed_df = other_df.where(~self.is_heavy)
        if (
            self.count == 1
            or other_df.count() > _HEADROOM_FACTOR * ROWS_PER_BUCKET * self.count
        ):
            return non_skewed_df
        return non_skewed_df.repartition(self.count, self.key)

    def copy_beside(self, other_df: DataFrame, buckets: int) -> DataFrame:
        """Like `align`, but write a bucketed copy. `buckets` is `other_df`'s size in buckets."""
        non_skewed_df = other_df.where(~self.is_heavy)
        if self.count == 1 or buckets > _HEADROOM_FACTOR * self.count:
            return non_skewed_df
        return materialize_bucketed(non_skewed_df, [self.key], self.count)

    def lookup(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join to `table` on the bucket key, using a broadcast join for skewed keys.

        The bucketed rows are not shuffled. `table` must have few rows per key and no null keys.
        """
        joined_df = self.rows.where(~self.is_heavy).join(
            self.align(table), self.key, how
        )
        if self.heavy:
            broadcast_df = F.broadcast(table.where(self.is_heavy))
            joined_df = joined_df.unionByName(
                self.rows.where(self.is_heavy).join(broadcast_df, self.key, how)
            )
        return joined_df.select(*self.rows.columns, *table.drop(self.key).columns)


def bucket_by_key(rows: DataFrame, key: str) -> Bucketed:
    """Count `rows` and materialize a copy bucketed by `key`, unless they fit in a single bucket."""
    row_count = rows.count()
    num_buckets = compute_bucket_count(rows.sparkSession, row_count, len(rows.columns))
    if num_buckets == 1:
        return Bucketed(rows, key)
    bucketed_df = materialize_bucketed(rows, [key], num_buckets)
    return Bucketed(
        bucketed_df,
        key,
        num_buckets,
        tuple(find_skewed_keys(bucketed_df, key, row_count // num_buckets)),
    )


def compute_bucket_count(spark: SparkSession, size: int, columns: int) -> int:
    """Return a bucket count that bounds bucket size while using the available cores.

    `size` and `columns` are the table's row and column counts.
    """
    num_cores = spark.sparkContext.defaultParallelism
    weighted_size = size * max(1, columns / _COLUMNS_PER_ROW)
    return max(
        1,
        min(num_cores, size // MIN_ROWS_PER_BUCKET),
        ceil(weighted_size / ROWS_PER_BUCKET),
    )
