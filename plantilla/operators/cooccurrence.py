"""Co-occurrence counts for pairs of items that appear in the same group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.operators.joins import lookup
from plantilla.sources.scratch import materialize


def count_cooccurrences(
    df: DataFrame, group_col: str, item_col: str, minimum: int, tile_size: int = 256
) -> DataFrame:
    """Return exact counts for the item pairs that co-occur in at least `minimum` groups.

    `df` must have one row per group and item. The result has `item_a` < `item_b`, their
    co-occurrence count in `shared`, and each item's group count in `holders_a` and `holders_b`.

    This multiplies a sparse matrix by its transpose. Three optimizations limit the cost:

    * Items in fewer than `minimum` groups cannot be in a qualifying pair and are pruned first.
    * The largest `minimum` - 1 groups cannot produce a qualifying pair on their own. Those with
      more than `tile_size` items are excluded from the product and added back to the pairs found
      in other groups, so the cost of a catch-all group is linear rather than quadratic.
    * The remaining groups are split into tiles of about `tile_size` items per side. Each task
      pre-aggregates its tiles, and only the partial counts are shuffled.
    """
    memberships = df.select(
        F.col(group_col).alias("holder"), F.col(item_col).alias("item")
    )
    item_counts = memberships.groupBy("item").agg(F.count("*").alias("holders"))
    frequent_items = materialize(item_counts.where(F.col("holders") >= minimum))
    pruned = lookup(memberships, frequent_items, "item", "left_semi")
    large_groups = materialize(
        pruned.groupBy("holder").count().where(F.col("count") > tile_size)
    )
    skewed_keys = [
        row.holder
        for row in large_groups.orderBy(F.desc("count"), "holder").take(minimum - 1)
    ]
    is_skewed = F.col("holder").isin(skewed_keys)

    pairs = _count_pairs_tiled(pruned.where(~is_skewed), large_groups, tile_size)
    skewed_keys_by_item = (
        pruned.where(is_skewed).groupBy("item").agg(F.collect_list("holder"))
    )
    item_stats = frequent_items.join(skewed_keys_by_item, "item", "left")
    for side in "ab":
        side_stats = item_stats.toDF(f"item_{side}", f"holders_{side}", f"aside_{side}")
        pairs = lookup(pairs, side_stats, f"item_{side}")
    skewed_pair_count = F.zeroifnull(
        F.array_size(F.array_intersect("aside_a", "aside_b"))
    )
    return (
        pairs.withColumn("shared", F.col("shared") + skewed_pair_count)
        .where(F.col("shared") >= minimum)
        .select("item_a", "item_b", "shared", "holders_a", "holders_b")
    )


def _count_pairs_tiled(
    df: DataFrame, large_groups: DataFrame, tile_size: int
) -> DataFrame:
    """Count item pairs by hashing each group's items into buckets, one tile per bucket pair."""
    num_buckets = F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1))

    def collect_bucket_items(bucket_col: str) -> Column:
        return F.collect_list(F.when(F.col("band") == F.col(bucket_col), F.col("item")))

    tiles = (
        lookup(df, large_groups, "holder", "left")
        .withColumn("band", F.pmod(F.xxhash64("item"), num_buckets))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .withColumns(
            {"low": F.least("band", "other"), "high": F.greatest("band", "other")}
        )
        .groupBy("holder", "low", "high")
        .agg(
            collect_bucket_items("low").alias("across"),
            collect_bucket_items("high").alias("down"),
        )
    )
    return (
        tiles.select("low", "high", "down", F.explode("across").alias("x"))
        .select("low", "high", "x", F.explode("down").alias("y"))
        .where((F.col("low") != F.col("high")) | (F.col("x") < F.col("y")))
        .groupBy(
            F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")
        )
        .agg(F.count("*").alias("shared"))
    )
