"""Top-N selection, deduplication and distinct counts within groups of any size.

Spark applies a limit on `row_number` to each input partition before the shuffle, so at most that
many rows per group are shuffled from each partition, regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.operators.joins import lookup


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the first `n` rows per key, with their 1-based row number in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row in `order`."""
    return top_n_per_key(df, key, order, 1).drop("place")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the last row in `order`. Nulls sort before any value."""
    return first_per_key(df, key, [F.desc_nulls_last(name) for name in order])


def top_n_with_ties(
    df: DataFrame, key: Sequence[str], score_col: str, n: int
) -> DataFrame:
    """Keep the rows ranked in the top `n` per key by descending score, with the rank in `place`.

    Ranks follow SQL `RANK` but are computed on the distinct scores, so any number of rows may tie.
    """
    score_counts = df.groupBy(*key, score_col).agg(F.count("*").alias("_tied"))
    running_window = Window.partitionBy(*key).orderBy(F.desc(score_col))
    rank = F.sum("_tied").over(running_window) - F.col("_tied") + 1
    top_scores = (
        top_n_per_key(score_counts, key, [F.desc(score_col)], n)
        .withColumn("place", rank)
        .where(F.col("place") <= n)
        .select(*key, score_col, F.col("place").cast("int"))
    )
    return lookup(df, top_scores, [*key, score_col])


def with_distinct_count(
    totals: DataFrame,
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add each key's exact distinct count of `value_col` in `df` to `totals`, after `key`.

    Each value is shuffled once with all of its keys, so the keys per value must be bounded.
    """
    keys_by_value = df.groupBy(value_col).agg(
        F.collect_set(F.struct(*key)).alias("_keys")
    )
    distinct_pairs = keys_by_value.select(value_col, F.inline("_keys"))
    counts = distinct_pairs.groupBy(*key).agg(F.count(value_col).alias(output_col))
    return lookup(totals, counts, key).select(
        *key, output_col, *totals.drop(*key).columns
    )
