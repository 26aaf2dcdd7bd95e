"""Test the NumPy utilities against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from plantilla.llm.arrays import (
    MISSING,
    HashTable,
    hash_spans,
    slice_by_budget,
    union_components,
)
from plantilla.llm.texts import split_words
from tests.llm.corpus import words_of


def test_hash_spans_matches_xxhash_across_lengths():
    data = np.random.default_rng(0).integers(0, 256, 200).astype(np.uint8)
    starts = np.arange(100, 0, -1)
    lengths = np.arange(100)
    expected = [
        xxhash.xxh64_intdigest(data[start:100].tobytes(), 42) for start in starts
    ]
    assert hash_spans(data, starts, lengths).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.text("aZÉ \t\n\x0b\x0c\r\x1c "), min_size=2))
def test_split_words_matches_regex_reference(texts):
    words = split_words(pa.array(texts)[1:])
    actual = [
        words.strings(np.arange(*words.bounds[n : n + 2]))
        for n in range(len(texts) - 1)
    ]
    assert actual == list(map(words_of, texts[1:]))


@settings(deadline=None)
@given(st.sets(st.integers(0, 300)))
def test_hash_table_handles_collisions_and_missing_keys(keys):
    stored_keys = np.array(sorted(keys), np.uint64)
    actual = HashTable.of(stored_keys, stored_keys * 2).get(
        np.arange(400, dtype=np.uint64)
    )
    assert actual.tolist() == [
        key * 2 if key in keys else MISSING for key in range(400)
    ]


def test_slice_by_budget_covers_all_items_and_isolates_oversized_item():
    sizes = np.array([0, 4, 6, 30, 1, 0])
    assert [sizes[part].tolist() for part in slice_by_budget(sizes, 10)] == [
        [0, 4, 6],
        [30],
        [1, 0],
    ]


def test_union_components_merges_shuffled_chain():
    chain = np.random.default_rng(0).permutation(np.arange(1, 500))
    roots = np.arange(500)
    union_components(roots, chain[:200], chain[1:201])
    union_components(roots, chain[200:-1], chain[201:])
    assert roots.tolist() == [0] + [1] * 499
