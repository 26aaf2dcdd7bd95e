"""Test SimHash grouping and the Hamming join against brute-force implementations."""

from itertools import product
from random import Random

import numpy as np
import pytest

from plantilla.llm import hamming, jobs
from plantilla.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparison import assert_same_rows, query
from tests.llm.brute_force import min_component_ids, simhash, within_hamming_distance
from tests.llm.corpus import make_df, edge_case_rows, prose, with_conflicting_columns


def expected_groups(rows):
    ids = [row[0] for row in rows]
    hashes = [simhash(row[1]) for row in rows]
    return list(
        zip(
            ids,
            hashes,
            min_component_ids(ids, within_hamming_distance(hashes, 3)),
            strict=True,
        )
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    expected = expected_groups(query(sample_dir, "SELECT doc_id, text FROM documents"))
    assert any(doc_id != group for doc_id, _, group in expected)
    expected_hex = [
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    ]
    assert_same_rows(jobs.simhash_groups(spark, sample_dir).collect(), expected_hex)


@pytest.mark.usefixtures("losing_shuffles")
def test_groups_edge_case_rows_and_preserves_other_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, edge_case_rows()), "fingerprint", "Component_ID", "group"
    )
    actual = find_near_duplicate_groups(docs).collect()
    assert {row.group for row in actual} == {"clash"}
    unsigned = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert_same_rows(unsigned, expected_groups(edge_case_rows()))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    first, second, third = (prose(Random(seed), 50) for seed in range(3))
    rows = [
        (5, first),
        (2, first.upper()),
        (2, first.upper()),
        (None, first),
        (2, second),
    ]
    rows += [(None, third)] * 2 + [(7, None), (8, "")]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, rows), "digest", "row", "place")
    )
    expected = [(2, first.upper()), (2, second), (None, third), (7, None)]
    assert_same_rows(
        deduplicated.collect(), [(*row, "clash", "clash", "clash") for row in expected]
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("distance", "parts"), [(3, 4), (3, 2), (4, 3)])
def test_spanning_edges_preserve_components_with_dense_cluster(spark, distance, parts):
    rng = Random(distance * parts)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    outliers = [rng.getrandbits(64) for _ in range(300)]
    cluster = [flip_bits(centre, rng.randint(0, 7)) for _ in range(1_500)]
    near_threshold = [
        flip_bits(value, distance + i % 2) for i, value in enumerate(outliers)
    ]
    hashes = list({*cluster, *outliers, *near_threshold})
    signed_hashes = np.array(hashes, np.uint64).view(np.int64).tolist()
    indices = {value: i for i, value in enumerate(signed_hashes)}

    df = make_df(spark, zip(signed_hashes), "fingerprint long")
    adjacency = np.zeros((len(hashes), len(hashes)), bool)
    for high, low in hamming.find_spanning_links(
        df, distance, parts, tile_size=50
    ).collect():
        adjacency[indices[high], indices[low]] = adjacency[
            indices[low], indices[high]
        ] = True
    expected = min_component_ids(
        signed_hashes, within_hamming_distance(hashes, distance)
    )
    assert min_component_ids(signed_hashes, adjacency) == expected


def test_thresholds_have_minimum_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 40)).cumsum(axis=1)
    thresholds, total = hamming.allocate_thresholds(costs)
    assert set(thresholds.sum(axis=0)) == {3 - 3 + 1}
    valid_allocations = [
        units for units in product(range(5), repeat=3) if sum(units) == 4
    ]
    assert total == pytest.approx(
        costs[range(3), valid_allocations].sum(axis=1).min(axis=0)
    )
    assert np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum(
        (0, 1)
    ) == pytest.approx(total)


def test_groups_correlated_bits_and_uses_wider_parts_for_large_corpora():
    group_ids = np.arange(64) % 4
    groups = hamming.group_correlated_bits(0.5 * (group_ids[:, None] == group_ids), 4)
    assert sorted(groups) == [tuple(range(group_id, 64, 4)) for group_id in range(4)]
    assert [hamming.choose_part_count(size, 3) for size in (1e5, 3e10)] == [4, 2]
