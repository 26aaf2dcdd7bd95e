"""Test connected components computed by blockwise edge contraction."""

from itertools import pairwise
from random import Random

import pytest

from plantilla.llm.links import find_connected_components
from plantilla.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df

EDGE_SCHEMA = "high long, low long"


@pytest.mark.parametrize("block_size", [40, 1_000])
def test_each_chain_forms_one_component_regardless_of_block_size(spark, block_size):
    nodes = Random(0).sample(range(-(2**61), 2**61), 150)
    chains = [nodes[:100], nodes[100:147], nodes[147:149]]
    pairs = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    rows = [*pairs, *pairs[:10], (nodes[149], nodes[149])]
    edges = materialize(make_df(spark, rows, EDGE_SCHEMA).repartition(4))
    expected = [(node, min(chain)) for chain in chains for node in chain]
    assert_same_rows(
        find_connected_components(edges, "node", block_size).collect(), expected
    )


def test_empty_input_returns_no_components(spark):
    assert (
        find_connected_components(
            materialize(make_df(spark, [], EDGE_SCHEMA)), "node"
        ).collect()
        == []
    )
