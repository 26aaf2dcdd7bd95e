"""Join and union helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only when both sides of a join come
    directly from a shuffle and nothing downstream depends on its partitioning. A plain join next
    to an aggregate on the same key reuses that aggregate's shuffle and is never split. Null-safe
    keys are hashed differently, so this join gets its own shuffles, unless it directly follows
    another lookup on the same key. Null keys also match each other like any other value.

    No broadcast hint is set. Spark broadcasts `table` if its measured size is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def anti_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop the rows whose key is in `other`. Either side may have any number of duplicate keys."""
    return lookup(rows, other.select(*on).distinct(), on, "left_anti")


def flag_matches(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` marking rows with a match in `keys`, which must be distinct."""
    joined = lookup(rows, keys.withColumn(flag_col, F.lit(True)), keys.columns, "left")
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
