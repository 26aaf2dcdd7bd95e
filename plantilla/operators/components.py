"""Connected components of rows linked by shared values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.operators.joins import lookup
from plantilla.sources.scratch import materialize


def find_components_by_shared_value(
    df: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Find the components of nodes connected, directly or transitively, by a shared `value_col`.

    Returns `node_col` and `group`, the component's minimum node, for components of size 2 or more.

    Nodes that share a value are linked to their minimum node rather than pairwise, so the edge
    count never exceeds the row count.
    """
    # Most values are unique. Counting hashes filters those out without shuffling the values.
    hashed_df = df.withColumn("_hash", F.xxhash64(value_col))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().where(F.col("count") > 1)
    )
    candidates_df = materialize(
        lookup(hashed_df, duplicate_hashes_df, "_hash", "left_semi").select(
            node_col, value_col
        )
    )
    min_nodes_df = candidates_df.groupBy(value_col).agg(F.min(node_col).alias("low"))
    edges_df = lookup(candidates_df, min_nodes_df, value_col).select(
        F.col(node_col).alias("high"), "low"
    )
    return linked_groups(edges_df, node_col)


def linked_groups(edges_df: DataFrame, node_col: str) -> DataFrame:
    """Find the connected components of an edge list with non-null `high` and `low` endpoints.

    Returns `node_col` and `group`, the component's minimum node, for components of size 2 or more.

    Each component is reduced to a star by the large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which converges in O(log^2 n) iterations
    and never increases the edge count.
    """
    edges_df = materialize(_distinct_edges(edges_df, "high", "low"))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    roots_df = edges_df.select(F.col("low").alias("high"), "low").distinct()
    return edges_df.unionByName(roots_df).toDF(node_col, "group")


def _distinct_edges(df: DataFrame, high_col: str, low_col: str) -> DataFrame:
    """Deduplicate edges and drop self-loops."""
    edges_df = df.select(F.col(high_col).alias("high"), F.col(low_col).alias("low"))
    return edges_df.where(F.col("high") != F.col("low")).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(
        edges_df, _min_neighbours(edges_df).toDF("low", "lowest"), "low", "left"
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df), "high")
    return _distinct_edges(
        joined_df.withColumn("end", F.explode(F.array("high", "low"))), "end", "lowest"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees_df.where((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
