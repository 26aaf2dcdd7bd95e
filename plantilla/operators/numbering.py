"""Consecutive row numbering without moving all data to a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> NumberedRows:
    """Add consecutive row numbers in `output_col`, beginning at `start`.

    The rows are range-partitioned, numbered within each partition and offset by the sizes of the
    preceding partitions. Range boundaries are sampled, so the partitions are materialized before
    they are counted. If `order` has no ties, the numbers do not depend on the input partitioning.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            output_col, F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
        )
    )
    # Only one row per shuffle partition is collected to the driver.
    sizes = dict(partitioned.groupBy("_range").count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    row_number = F.expr(f"array({offsets_sql})[_range]") + F.col(output_col)
    return NumberedRows(
        partitioned.withColumn(output_col, row_number).drop("_range"),
        sum(sizes.values()),
    )
