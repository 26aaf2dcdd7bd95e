"""Running totals and exact ranks within groups of any size.

A window over an entire group would run in a single task. To avoid this, the caller supplies
`block`, an expression that is non-decreasing in the sort order and splits the group into blocks of
bounded size. Windows then run within each block, and across one summary row per block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from plantilla.functions.measures import ratio
from plantilla.operators.joins import lookup
from plantilla.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def aggregate_blocks(
    df: DataFrame,
    key: Sequence[str],
    block: Column,
    value: Column,
    agg_fn: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Per key and block, aggregate `value` over the `earlier_blocks` and over the `whole_group`."""
    block_totals = df.groupBy(*key, block.alias(BLOCK_COLUMN)).agg(
        agg_fn(value).alias("_total")
    )
    agg_expr = agg_fn(F.col("_total"))
    return block_totals.select(
        *key,
        BLOCK_COLUMN,
        agg_expr.over(_preceding_rows_window(key, BLOCK_COLUMN)).alias(
            "earlier_blocks"
        ),
        agg_expr.over(Window.partitionBy(*key)).alias("whole_group"),
    )


def compute_value_ranks(
    df: DataFrame, key: Sequence[str], value_col: str, block: Column
) -> DataFrame:
    """Per key and distinct value, return the row counts `below`, `equal` and `group_size`."""
    counts = materialize(df.groupBy(*key, value_col).agg(F.count("*").alias("equal")))
    return _with_running_aggregate(
        counts, key, block, value_col, F.col("equal"), F.sum
    ).select(
        *key,
        value_col,
        (F.zeroifnull("earlier_blocks") + F.zeroifnull("earlier_in_block")).alias(
            "below"
        ),
        "equal",
        F.col("whole_group").alias("group_size"),
    )


def compute_mean_and_median(
    df: DataFrame, key: Sequence[str], value_col: str, block: Column
) -> DataFrame:
    """Return the `size`, `mean` and `median` of `value_col` per key. Values must be non-null.

    The median of an even number of values is the mean of the middle two.
    """
    below = F.col("below")
    equal = F.col("equal")
    size = F.col("group_size")
    middle_value = F.when(
        (below * 2 <= size) & ((below + equal) * 2 >= size), F.col(value_col)
    )
    return (
        compute_value_ranks(df, key, value_col, block)
        .groupBy(*key)
        .agg(
            F.sum(equal).alias("size"),
            ratio(F.sum(F.col(value_col) * equal), F.sum(equal)).alias("mean"),
            ratio(F.min(middle_value) + F.max(middle_value), F.lit(2)).alias("median"),
        )
    )


def with_running_max(
    df: DataFrame, key: Sequence[str], order: str, block: Column, value: Column
) -> DataFrame:
    """Add `earlier_max`, the maximum `value` over the group's preceding rows, and `group_max`."""
    return _with_running_aggregate(df, key, block, order, value, F.max).select(
        *df.columns,
        F.greatest("earlier_blocks", "earlier_in_block").alias("earlier_max"),
        F.col("whole_group").alias("group_max"),
    )


def with_running_sum(
    df: DataFrame, key: Sequence[str], order: str, block: Column, value: Column
) -> DataFrame:
    """Add `earlier_sum`, the sum of `value` over the group's preceding rows."""
    preceding_sum = F.zeroifnull("earlier_blocks") + F.zeroifnull("earlier_in_block")
    return _with_running_aggregate(df, key, block, order, value, F.sum).select(
        *df.columns, preceding_sum.alias("earlier_sum")
    )


def _with_running_aggregate(
    df: DataFrame,
    key: Sequence[str],
    block: Column,
    order: str,
    value: Column,
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    within_block = agg_fn(value).over(
        _preceding_rows_window([*key, BLOCK_COLUMN], order)
    )
    with_blocks = df.withColumn(BLOCK_COLUMN, block).withColumn(
        "earlier_in_block", within_block
    )
    return lookup(
        with_blocks,
        aggregate_blocks(df, key, block, value, agg_fn),
        [*key, BLOCK_COLUMN],
    )


def _preceding_rows_window(key: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
