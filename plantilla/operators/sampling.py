"""Deterministic random sampling: uniform sampling from a pool, and stratified sampling."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.functions.draws import DeterministicRandom
from plantilla.operators.joins import lookup
from plantilla.operators.numbering import number_rows
from plantilla.operators.running import BLOCK_COLUMN, aggregate_blocks


class SamplingPool:
    """A pool of rows to sample from, indexed once so that each sample is an equi-join."""

    INDEX = "_pool_index"

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.rows, self.size = number_rows(rows, [key], self.INDEX, start=0)
        self.key = key

    def pick(self, rows: DataFrame, rng: DeterministicRandom) -> DataFrame:
        """Join each of `rows` to one pool row, sampled uniformly with replacement."""
        if not self.size and not rows.isEmpty():
            raise ValueError(f"there is no {self.key} to draw from")
        return self._fetch(rows, self.rows, rng.below(self.key, self.size))

    def pair_with_other(self, output_col: str, rng: DeterministicRandom) -> DataFrame:
        """Add a random other row's key to each pool row. A single-row pool yields no rows."""
        if self.size < 2:
            return self.rows.withColumn(output_col, F.col(self.key)).limit(0)
        other_index = F.pmod(
            F.col(self.INDEX) + 1 + rng.below(output_col, self.size - 1),
            F.lit(self.size),
        )
        candidates = self.rows.select(self.INDEX, F.col(self.key).alias(output_col))
        return self._fetch(self.rows, candidates, other_index)

    def _fetch(self, rows: DataFrame, pool: DataFrame, index: Column) -> DataFrame:
        indexed_pool = pool.withColumnRenamed(self.INDEX, "_picked")
        return lookup(rows.withColumn("_picked", index), indexed_pool, "_picked").drop(
            "_picked"
        )


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    one_in_n: int,
    rng: DeterministicRandom,
    size: int,
) -> DataFrame:
    """Sample exactly ceil(stratum size / `one_in_n`) rows per stratum, without replacement.

    Each row gets a random sort key, and the rows with the lowest keys are selected. Row counts per
    block of keys identify the blocks to sample from, which avoids sorting an entire stratum.
    `size`, the approximate row count, only controls the block width: no window partition has many
    more than sqrt(`size`) rows.

    Adds `stratum_rows`, the stratum size, and `weight`, the rows represented by each sampled row.
    """
    sort_key = rng.uniform("ticket")
    block = F.floor(sort_key * isqrt(size))
    quota = F.ceil(F.col("whole_group") / one_in_n)
    remaining_quota = quota - F.zeroifnull("earlier_blocks")
    selected_blocks = aggregate_blocks(rows, strata, block, F.lit(1)).where(
        remaining_quota > 0
    )
    row_number = F.row_number().over(
        Window.partitionBy(*strata, BLOCK_COLUMN).orderBy(sort_key, rng.row)
    )
    return (
        lookup(
            rows.withColumn(BLOCK_COLUMN, block),
            selected_blocks,
            [*strata, BLOCK_COLUMN],
        )
        .withColumn("_place", row_number)
        .where(F.col("_place") <= remaining_quota)
        .select(
            *rows.columns,
            F.col("whole_group").alias("stratum_rows"),
            (F.col("whole_group") / quota).alias("weight"),
        )
    )
