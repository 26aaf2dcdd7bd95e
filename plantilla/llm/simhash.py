"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    offsets_to_segment_ids,
    concat_ranges,
)
from plantilla.llm.hamming import find_spanning_links
from plantilla.llm.links import find_connected_components
from plantilla.llm.tasks import annotate
from plantilla.llm.texts import split_words
from plantilla.operators.groups import first_per_key
from plantilla.operators.joins import lookup
from plantilla.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS_OF_NIBBLE = (np.arange(16)[:, None] >> np.arange(4)) & 1


def compute_simhashes(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Return each text's fingerprint, with the bits set in more than half of its shingle hashes.

    A shingle is `shingle_words` consecutive words joined by spaces, and every occurrence is counted.
    A shorter text forms a single shingle, and a text without words has fingerprint 0.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    shingle_widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_widths + 1, 0)
    text_indices = offsets_to_segment_ids(lengths_to_offsets(n_shingles))
    first_word = concat_ranges(words.bounds[:-1], n_shingles)
    last_word = first_word + shingle_widths[text_indices] - 1
    starts = words.starts[first_word]
    hashes = hash_spans(
        words.data, starts, words.starts[last_word] + words.lengths[last_word] - starts
    )

    # A histogram of each nibble's 16 values needs a quarter as many passes as counting bit by bit.
    bit_counts = []
    histogram_offsets = text_indices * 16
    for shift in range(0, 64, 4):
        nibbles = (hashes.view(np.int64) >> shift) & 15
        nibble_counts = np.bincount(
            histogram_offsets + nibbles, minlength=len(texts) * 16
        )
        bit_counts.append(nibble_counts.reshape(-1, 16) @ _BITS_OF_NIBBLE)
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add a `fingerprint` and a `component_id` to each row, and drop `text`.

    Rows are linked if their fingerprints differ in at most `max_distance` bits, and each connected
    component is identified by its lowest `doc_id`. Null text is treated as empty. Duplicate rows get
    the same results. Rows with null ids are linked as usual, and a component with only such rows has
    a null id. Existing output columns are overwritten.

    Fingerprints are deduplicated before the search, so exact duplicates do not add to its cost.
    """
    fingerprinted = _fingerprint_documents(docs.drop("component_id"), shingle_words)
    fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_spanning_links(fingerprints.select("fingerprint"), max_distance)
    components = materialize(
        find_connected_components(edges, "fingerprint").join(
            fingerprints, "fingerprint"
        )
    )
    component_ids = components.groupBy("group").agg(F.min("first_id").alias("group_id"))
    labelled_components = lookup(components, component_ids, "group").select(
        "fingerprint", "group_id"
    )
    component_by_fingerprint = fingerprints.join(
        labelled_components, "fingerprint", "left"
    ).select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return lookup(fingerprinted, component_by_fingerprint, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group of near duplicates, preserving all columns.

    The row with the lowest `doc_id` is kept, with nulls sorted last. Ties are broken by text hash
    and then by the remaining values. Exact duplicates are reduced to one row.
    """
    # The join keys are never null, so a plain equi-join can reuse the single shuffle of the texts.
    join_keys = {
        "id": F.zeroifnull("doc_id"),
        "digest": F.xxhash64("text", F.isnull("doc_id")),
    }
    fingerprinted = _fingerprint_documents(
        docs.select("doc_id", "text").withColumns(join_keys), shingle_words
    )
    order_by = [F.asc_nulls_last("doc_id"), "digest"]
    first_per_fingerprint = materialize(
        first_per_key(fingerprinted, ["fingerprint"], order_by)
    )
    edges = find_spanning_links(
        first_per_fingerprint.select("fingerprint"), max_distance
    )
    with_components = first_per_fingerprint.join(
        find_connected_components(edges, "fingerprint"), "fingerprint", "left"
    )
    with_group_ids = with_components.withColumn(
        "group", F.coalesce("group", "fingerprint")
    )
    representatives = first_per_key(with_group_ids, ["group"], order_by)
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *(join_keys[name].alias(name) for name in join_keys)
    )
    deduplicated = first_per_key(
        keyed_docs, [*join_keys], [F.col("row").cast("string")]
    )
    return deduplicated.join(representatives, [*join_keys], "left_semi").select("row.*")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprinted = annotate(
        docs,
        lambda texts: [compute_simhashes(texts, shingle_words)],
        "fingerprint long",
    )
    return materialize(fingerprinted.drop("text"))
