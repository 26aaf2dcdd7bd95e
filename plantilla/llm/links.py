"""Connected components of the near-duplicate graph."""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantilla.llm.arrays import union_components
from plantilla.llm.tasks import Batches, Columns, map_batches
from plantilla.operators.components import linked_groups


def find_connected_components(
    edges: DataFrame, node_col: str, block_size: int = 2**20
) -> DataFrame:
    """Return each connected node as `node_col` with its `group`, the component's smallest node id.

    `edges` is a materialised table of 64-bit endpoints, `high` and `low`. Tasks first contract each
    block of about `block_size` edges to stars with the same connectivity, as in Lattanzi et al.,
    "Filtering: A Method for Solving Graph Problems in MapReduce" (2011). This needs no shuffle, and
    leaves fewer edges and shorter paths for the iterations that merge components across blocks.
    """

    def contract(batches: Batches) -> Iterator[Columns]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_size:
                yield _contract_to_stars(block)
                block = []
        if block:
            yield _contract_to_stars(block)

    blocks = edges.select("high", "low").coalesce(
        max(ceil(edges.count() / block_size), 1)
    )
    return linked_groups(map_batches(blocks, contract, "high long, low long"), node_col)


def _contract_to_stars(block: Sequence[pa.RecordBatch]) -> Columns:
    endpoints = [column.to_numpy() for column in pa.Table.from_batches(block).columns]
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    roots = np.arange(len(nodes))
    union_components(roots, *np.split(node_indices, 2))
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
