"""Test source mixing targets, quotas and even interleaving."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from plantilla.llm import jobs
from plantilla.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    select_mixed_documents,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    TEXT_SCHEMA,
    make_df,
    edge_case_rows,
    with_conflicting_columns,
    words_of,
)

TEXT_WITH_SOURCE_SCHEMA = f"{TEXT_SCHEMA}, source string"


def test_capped_source_shortfall_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 100, "c": 1_000, "d": 7}
    weights = {"a": 5, "b": 2, "c": 1}
    assert compute_capped_targets(sizes, weights, 1, 2) == {
        "a": 20,
        "b": 200,
        "c": 897,
        "d": 0,
    }
    assert compute_capped_targets(sizes, weights, 9, 2) == {
        "a": 20,
        "b": 200,
        "c": 2_000,
        "d": 0,
    }
    assert compute_capped_targets({"a": 30, "b": 40}, weights, 1, 2) == {
        "a": 50,
        "b": 20,
    }


@pytest.mark.usefixtures("many_partitions")
def test_slots_follow_van_der_corput_sequence_and_hold_full_blocks(spark):
    rng, weights = Random(0), {"a": 5, "b": 2, "c": 1}
    rows = [(n, "w " * rng.randint(1, 60), rng.choice("aabcc")) for n in range(400)]
    docs = make_df(spark, rows, TEXT_WITH_SOURCE_SCHEMA)
    mix = mix_sources(docs, weights, volume=1.2, block_size=20)
    spans = sorted(mix.spans.collect())
    documents = mix.documents.collect()

    slot_sizes = Counter()
    source_by_slot = {}
    sampled_words = Counter()
    for span in spans:
        assert (
            span.offset == slot_sizes[span.slot]
            and 0 <= span.start <= span.size - span.length
        )
        assert source_by_slot.setdefault(span.slot, span.source) == span.source
        slot_sizes[span.slot] += span.length
        sampled_words[span.doc_id] += span.length
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert max(slot_sizes.values()) == 20 and sum(
        n < 20 for n in slot_sizes.values()
    ) <= len(weights)
    assert all(
        row.taken == sampled_words[row.doc_id] <= 2 * row.size for row in documents
    )

    block_sources = sorted(source_by_slot.values())
    num_bits = (len(slot_sizes) - 1).bit_length()
    points = (int(f"{slot:0{num_bits}b}"[::-1], 2) for slot in range(2**num_bits))
    assert list(source_by_slot.values()) == [
        block_sources[point] for point in points if point < len(block_sources)
    ]
    is_a = np.array(list(source_by_slot.values())) == "a"
    assert np.abs(np.cumsum(is_a - is_a.mean())).max() < 4

    repartitioned_mix = mix_sources(
        docs.repartition(5), weights, volume=1.2, block_size=20
    )
    assert sorted(repartitioned_mix.spans.collect()) == spans
    copy_counts = Counter(
        row.doc_id for row in select_mixed_documents(docs, mix).collect()
    )
    assert all(
        copy_counts[row.doc_id] == int(row.taken / row.size + 0.5) for row in documents
    )


def test_edge_case_rows_and_null_source_meet_exact_word_targets(spark):
    rows = [
        (*row, ["b", None, "É", "a"][n % 4]) for n, row in enumerate(edge_case_rows())
    ]
    rows += [(1, None, "silent"), (2, "w " * 150_000, "b"), (3, "w " * 150_000, None)]
    docs = with_conflicting_columns(
        make_df(spark, rows, TEXT_WITH_SOURCE_SCHEMA), "size", "row", "taken", "pass"
    )
    actual = jobs.build_production_mix(docs).documents.collect()
    assert_same_rows(
        [row[:2] for row in actual], [(i, len(words_of(t))) for i, t, _ in rows]
    )

    by_source = defaultdict(list)
    for row in actual:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    targets = compute_capped_targets(
        sizes, {"a": 5, "b": 2, "silent": 1, "É": 5, None: 2}, 1.5, 2
    )
    for source, group in by_source.items():
        assert {row[2:4] for row in group} == {(sizes[source], float(targets[source]))}
        assert sum(row.taken for row in group) == round(targets[source])
        assert all(row.taken <= 2 * row.size for row in group)
