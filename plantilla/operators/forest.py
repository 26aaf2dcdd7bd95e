"""Traversal of parent-child hierarchies of any depth, including those with cycles.

Binary lifting composes the edges into jumps of 1, 2, 4, ... steps. A hierarchy of depth d takes
about log2(d) joins, every row has a fixed size, and all ancestor-descendant pairs are generated
only when the caller requests full paths.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.operators.joins import flag_matches, lookup, union_all
from plantilla.operators.writes import update_where
from plantilla.sources.scratch import materialize


@dataclass(frozen=True)
class Forest:
    """A graph in which each node has at most one parent, represented as a set of trees.

    A root is a node that has no parent or is on a cycle, so each cycle node has its own tree.

    Attributes:
        links: The edges from each `node` to its parent, `above`.
        strides: The jump tables. Index k maps each internal `node` to its ancestor 2**k steps
            `above` it in its tree. Leaves, which are most nodes, reach these through `parents`.
        loops: Each `node` on a cycle, with `loop_id` (the cycle's minimum node ID), `loop_length`
            and `to_lowest`, the distance to that minimum node.
        endless: Each internal `node` that is on a cycle or descends from one.
    """

    links: DataFrame
    strides: Sequence[DataFrame]
    loops: DataFrame
    endless: DataFrame

    @classmethod
    def from_links(cls, edges: DataFrame) -> "Forest":
        """Build a forest from an edge list with one row per child `node` and its parent `above`."""
        edges = materialize(edges)
        internal_edges = edges.join(
            edges.select(F.col("above").alias("node")).distinct(), "node"
        )
        walks = [materialize(_init_walks(internal_edges))]
        while not walks[-1].where(~F.col("looped")).isEmpty():
            walks.append(
                materialize(_double_walks(walks[-1], length=2 ** (len(walks) - 1)))
            )
        cycles = materialize(_find_cycles(walks[-1]))
        cycle_nodes = cycles.select(F.col("node").alias("last_visited"))
        jump_tables = [
            lookup(walk, cycle_nodes, "last_visited", "left_anti").select(
                "node", "above"
            )
            for walk in walks[:-1] or walks
        ]
        return cls(edges, jump_tables, cycles, walks[-1].select("node"))

    @property
    def parents(self) -> DataFrame:
        """The child-to-parent edges, excluding those that form a cycle."""
        return self.links.join(self.loops, "node", "left_anti")

    @property
    def trapped(self) -> DataFrame:
        """Each `node` that is on a cycle or descends from one."""
        return lookup(self.links, self.endless.toDF("above"), "above").select("node")

    def locate(self, nodes: DataFrame) -> DataFrame:
        """Add each node's parent (`above`), the `root` of its tree and its `depth`."""
        internal_nodes = self.strides[0].select(
            "node", F.col("node").alias("root"), F.lit(0).alias("depth")
        )
        for level in reversed(range(len(self.strides))):
            internal_nodes = update_where(
                self._look_up(internal_nodes, "root", level, "_above"),
                F.col("_above").isNotNull(),
                {"root": F.col("_above"), "depth": F.col("depth") + 2**level},
            ).drop("_above")
        return _join_parent_attributes(nodes, self.parents, internal_nodes).select(
            *nodes.columns,
            "above",
            F.coalesce("root", "above", "node").alias("root"),
            (F.zeroifnull("depth") + F.isnotnull("above").cast("int")).alias("depth"),
        )

    def paths(self, nodes: DataFrame) -> DataFrame:
        """Add the `path` from the root to each `node`, or null for nodes on or below a cycle."""
        acyclic_edges = self.strides[0].join(self.endless, "node", "left_anti")
        ancestors = acyclic_edges.withColumn("steps", F.lit(1))
        for level in reversed(range(len(self.strides))):
            ancestors = self._copy_upwards(ancestors, "above", "steps", level)
        sorted_ancestors = F.sort_array(
            F.collect_list(F.struct("steps", "above")), asc=False
        )
        ancestor_paths = ancestors.groupBy("node").agg(
            sorted_ancestors["above"].alias("ancestors")
        )
        internal_nodes = union_all(
            [ancestor_paths, self.endless.withColumn("trapped", F.lit(True))]
        )
        suffix = F.array_compact(F.array("above", "node"))
        path = F.when(
            F.isnull("trapped"), F.coalesce(F.concat("ancestors", suffix), suffix)
        )
        return _join_parent_attributes(nodes, self.links, internal_nodes).select(
            *nodes.columns, path.alias("path")
        )

    def totals_below(self, values: DataFrame) -> DataFrame:
        """Sum every column of `values` except `node` over each node's descendants.

        Leaf nodes are omitted. `height` is the distance to the deepest descendant.
        """
        sums = [F.sum(name).alias(name) for name in values.columns if name != "node"]
        totals = (
            values.join(self.parents, "node")
            .groupBy(F.col("above").alias("node"))
            .agg(F.lit(1).alias("height"), *sums)
        )
        # Invariant: before level k, a node's totals cover its descendants up to 2**k steps away.
        for level in range(len(self.strides)):
            totals = (
                self._copy_upwards(totals, "node", "height", level)
                .groupBy("node")
                .agg(F.max("height").alias("height"), *sums)
            )
        return totals

    def meeting_points(self, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Find the lowest common ancestor (LCA) of each pair of nodes, `first` and `second`.

        Returns the `pairs` with both members in `nodes`, with the LCA in `common` and the distances
        to it in `first_steps` and `second_steps`. All three are null if there is no common
        ancestor. On a cycle, the LCA is the common ancestor nearest to `first`.
        """
        positions = materialize(self._places(nodes))
        for side in ("first", "second"):
            position = F.struct(positions.drop("node").columns).alias(f"_{side}")
            pairs = lookup(
                pairs, positions.select(F.col("node").alias(side), position), side
            )
        pairs = materialize(pairs)
        first, second = F.col("_first"), F.col("_second")

        # Fast path: most pairs are a node and its parent, which need no traversal.
        is_same = F.col("first") == F.col("second")
        is_trivial = is_same | first["above"].eqNullSafe(F.col("second"))
        trivial_pairs = pairs.where(is_trivial).withColumns(
            {"_fork": F.col("second"), "_fork_depth": second["depth"]}
        )
        with_lca = union_all(
            [trivial_pairs, self._with_fork(pairs.where(~is_trivial), first, second)]
        )

        def when_connected(if_same_tree: Column, if_same_cycle: Column) -> Column:
            same_tree_case = F.when(first["root"] == second["root"], if_same_tree)
            return same_tree_case.when(
                first["loop_id"] == second["loop_id"], if_same_cycle
            )

        lca_depth = F.col("_fork_depth")
        cycle_distance = F.pmod(
            second["to_lowest"] - first["to_lowest"], first["loop_length"]
        )
        return with_lca.select(
            "first",
            "second",
            when_connected(F.col("_fork"), first["root"]).alias("common"),
            when_connected(first["depth"] - lca_depth, first["depth"]).alias(
                "first_steps"
            ),
            when_connected(
                second["depth"] - lca_depth, second["depth"] + cycle_distance
            ).alias("second_steps"),
        )

    def _places(self, nodes: DataFrame) -> DataFrame:
        """Add each node's position and traversal start, `anchor` (itself, or a leaf's parent)."""
        flagged = flag_matches(
            self.locate(nodes), self.strides[0].select("node"), "inner"
        )
        is_leaf = F.isnotnull("above") & ~F.col("inner")
        anchored = flagged.withColumns(
            {
                "anchor": F.when(is_leaf, F.col("above")).otherwise(F.col("node")),
                "anchor_depth": F.col("depth") - is_leaf.cast("int"),
            }
        )
        return lookup(
            anchored, self.loops.withColumnRenamed("node", "root"), "root", "left"
        )

    def _with_fork(self, pairs: DataFrame, first: Column, second: Column) -> DataFrame:
        """Add the LCA (`_fork`) of two nodes in the same tree, and its depth (`_fork_depth`)."""
        depth_diff = first["anchor_depth"] - second["anchor_depth"]
        lifted = pairs.withColumns(
            {
                "_fork": F.when(depth_diff > 0, first["anchor"]).otherwise(
                    second["anchor"]
                ),
                "_other": F.when(depth_diff > 0, second["anchor"]).otherwise(
                    first["anchor"]
                ),
                "_fork_depth": F.least(first["anchor_depth"], second["anchor_depth"]),
            }
        )
        levels = range(len(self.strides))
        for level in levels:
            lifted = update_where(
                self._look_up(lifted, "_fork", level, "_above"),
                F.abs(depth_diff).bitwiseAND(2**level) > 0,
                {"_fork": F.col("_above")},
            ).drop("_above")

        # Both nodes are now at the same depth. Jumping only when their ancestors differ leaves
        # them directly below the LCA, unless they are already the same node.
        for level in reversed(levels):
            with_ancestor = self._look_up(lifted, "_fork", level, "_above")
            lifted = update_where(
                self._look_up(with_ancestor, "_other", level, "_above_other"),
                F.col("_above") != F.col("_above_other"),
                {
                    "_fork": F.col("_above"),
                    "_other": F.col("_above_other"),
                    "_fork_depth": F.col("_fork_depth") - 2**level,
                },
            ).drop("_above", "_above_other")
        return update_where(
            self._look_up(lifted, "_fork", 0, "_above"),
            F.col("_fork") != F.col("_other"),
            {"_fork": F.col("_above"), "_fork_depth": F.col("_fork_depth") - 1},
        )

    def _look_up(
        self, df: DataFrame, node_col: str, level: int, output_col: str
    ) -> DataFrame:
        """Add `output_col` with the ancestor 2**level steps above `node_col`, or null if none."""
        return lookup(
            df, self.strides[level].toDF(node_col, output_col), node_col, "left"
        )

    def _copy_upwards(
        self, df: DataFrame, node_col: str, steps_col: str, level: int
    ) -> DataFrame:
        """Keep every row and add a copy for its ancestor 2**level steps up, if there is one."""
        return (
            self._look_up(df, node_col, level, "_above")
            .select(
                "*",
                F.posexplode(F.array(node_col, "_above")).alias("_strides", "_reached"),
            )
            .where(F.col("_reached").isNotNull())
            .withColumns(
                {
                    node_col: F.col("_reached"),
                    steps_col: F.col(steps_col) + F.col("_strides") * 2**level,
                }
            )
            .select(df.columns)
        )


def _join_parent_attributes(
    nodes: DataFrame, edges: DataFrame, internal_nodes: DataFrame
) -> DataFrame:
    """Add each node's parent as `above`, along with the parent's columns in `internal_nodes`."""
    with_parent = nodes.join(edges, "node", "left")
    return lookup(
        with_parent, internal_nodes.withColumnRenamed("node", "above"), "above", "left"
    )


def _init_walks(edges: DataFrame) -> DataFrame:
    """Create a walk of length 1 for each edge.

    A walk runs from `node` (inclusive) to `above` (exclusive). It tracks the minimum node ID
    visited (`lowest`) and the distance to it. `looped` is set once it has traversed a full cycle.
    """
    return edges.select(
        "node",
        "above",
        F.col("node").alias("last_visited"),
        F.col("node").alias("lowest"),
        F.lit(0).alias("to_lowest"),
        F.lit(False).alias("looped"),
    )


def _double_walks(walks: DataFrame, length: int) -> DataFrame:
    """Double each walk of `length` steps with a self-join, dropping any that run out of parents."""
    next_walk = F.col("rest")
    continuations = walks.select(
        F.col("node").alias("above"), F.struct("*").alias("rest")
    )
    cycle_detected = F.col("lowest") == next_walk["lowest"]
    return lookup(walks, continuations, "above").select(
        "node",
        next_walk["above"].alias("above"),
        next_walk["last_visited"].alias("last_visited"),
        F.least("lowest", next_walk["lowest"]).alias("lowest"),
        F.when(next_walk["lowest"] < F.col("lowest"), next_walk["to_lowest"] + length)
        .otherwise(F.col("to_lowest"))
        .alias("to_lowest"),
        (F.col("looped") | next_walk["looped"] | cycle_detected).alias("looped"),
    )


def _find_cycles(cyclic_walks: DataFrame) -> DataFrame:
    """Return the cycle nodes, which are exactly the endpoints of equal-length cyclic walks."""
    endpoints = cyclic_walks.select(F.col("above").alias("node")).distinct()
    cycle_nodes = cyclic_walks.join(endpoints, "node").select(
        "node", F.col("lowest").alias("loop_id"), "to_lowest"
    )
    cycle_lengths = cycle_nodes.groupBy("loop_id").agg(
        (F.max("to_lowest") + 1).alias("loop_length")
    )
    return lookup(cycle_nodes, cycle_lengths, "loop_id")
