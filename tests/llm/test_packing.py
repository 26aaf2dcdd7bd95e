"""Test that packing preserves every token and the genetic search improves the initial solution."""

from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plantilla.llm import jobs
from plantilla.llm.genetic import Island
from plantilla.llm.packing import (
    SearchConfig,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from plantilla.sources.scratch import materialize
from tests.comparison import assert_same_rows, query
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, prose, with_conflicting_columns
from tests.llm.test_tokens import tokenizer_file


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece_index, stop in enumerate(stops):
            start = max(stop - capacity, 0)
            yield doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()


def sequence_lengths(pieces):
    """Assert that no sequence has gaps or overlaps and return the sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.usefixtures("losing_shuffles")
def test_sample_corpus_packs_close_to_lower_bound(spark, sample_dir):
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(
        query(sample_dir, "SELECT doc_id, text FROM documents"), 1_024
    )
    assert_same_rows(
        [row[:5] for row in pieces], [(*e[:4], crc32(e[4])) for e in expected]
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 1_024 and len(lengths) <= 1.005 * sum(lengths) / 1_024


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_rows_are_packed_losslessly_across_shards(spark):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, *(" a" * count for count in (62, 63, 64, 127))]
    rows = list(
        enumerate([*texts, *(prose(rng, rng.randint(1, 60)) for _ in range(100))])
    )
    rows += [rows[-1], (None, "no id")]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(make_df(spark, rows), "ids"),
        jobs.PACKING_TOKENIZER,
        2,
        64,
    )
    pieces = with_conflicting_columns(pieces, "offset", "row", "rank")
    packed = materialize(pack_pieces(pieces, 64, SearchConfig(shard_size=30, epochs=2)))
    expected = list(expected_pieces(rows, 64))
    assert_same_rows([row[:5] for row in packed.collect()], expected)
    assert max(sequence_lengths(packed.collect())) == 64

    unpacked = []
    for _, ids, doc_ids, lengths in assemble_sequences(packed).collect():
        parts = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)[:-1])
        unpacked += zip(doc_ids, (part.tobytes() for part in parts), strict=True)
    assert_same_rows(unpacked, [(piece[0], piece[4]) for piece in expected])


def test_genetic_search_saves_bins_when_best_fit_decreasing_is_suboptimal():
    island = Island(np.random.default_rng(0).integers(250, 500, 600), 1_000)
    initial_population = island.found(4)
    assert (
        island.cost(island.evolve(initial_population, 4, 60)[0])[0]
        <= island.cost(initial_population[0])[0] - 5
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=80))
def test_genetic_search_produces_valid_packings(sizes):
    island = Island(np.array(sizes), 50)
    initial_population = island.found(3)
    final_population = island.evolve(initial_population, 3, 10)
    assert island.cost(final_population[0]) <= island.cost(initial_population[0])
    for packing in [
        *final_population,
        island.cross(initial_population[2], initial_population[0]),
    ]:
        loads = np.bincount(packing, sizes)
        assert (
            0 < loads.min() and loads.max() <= 50 and len(loads) >= island.fewest_bins()
        )
