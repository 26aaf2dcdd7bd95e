"""Exact token counts using a two-tier map-side lookup.

Token counts for frequent pre-tokens are broadcast in a compact hash table. Other pre-tokens fall
back to the worker's cache, which calls the tokenizer on a miss. Pre-tokens are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plantilla.llm.arrays import MISSING, HashTable, lengths_to_offsets
from plantilla.llm.tasks import (
    Batches,
    Columns,
    annotate,
    map_batches,
    iter_text_chunks,
    sanitized_text,
)
from plantilla.llm.tokens import Vocabulary, read_vocabulary, worker_encoder

_SAMPLING_TASKS = 4


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    table_size: int = 2**18,
    sample_size: int = 20_000,
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` columns for each row's text.

    No BOS or EOS token is added, and special tokens in the text get the library's default handling.
    Null text is treated as empty, duplicate rows get equal counts, and existing output columns are
    replaced. The broadcast table has at most `table_size` entries, built from a random sample of
    about `sample_size` documents. Its contents affect only performance, never the counts.
    """
    sc = docs_df.sparkSession.sparkContext
    vocabulary = read_vocabulary(tokenizer_path)
    length_table = _build_pretoken_length_table(
        docs_df, vocabulary, table_size, sample_size
    )
    broadcast_var = sc.broadcast((vocabulary, length_table))

    def compute_counts(texts: pa.Array) -> Columns:
        encoder = worker_encoder(broadcast_var.value[0])
        lookup_table = broadcast_var.value[1]
        spans = encoder.pre_tokens(texts)
        hashes = spans.hashes()
        counts = lookup_table.get(hashes)
        misses = np.flatnonzero(counts == MISSING)
        counts[misses] = encoder.token_counts(spans, misses, hashes[misses])
        return pc.binary_length(texts), np.diff(
            lengths_to_offsets(counts)[spans.bounds]
        )

    return annotate(docs_df, compute_counts, "n_bytes long, n_tokens long")


def _build_pretoken_length_table(
    docs_df: DataFrame, vocabulary: Vocabulary, table_size: int, sample_size: int
) -> HashTable:
    """Build a hash-to-token-count table of the most frequent pre-tokens in a random sample."""

    def find_frequent_pretokens(batches: Batches) -> Iterator[Columns]:
        encoder = worker_encoder(vocabulary)
        stats = np.zeros((3, 0), np.int64)
        for chunk in iter_text_chunks(batches):
            spans = encoder.pre_tokens(chunk["text"])
            hashes, first_indices, frequencies = np.unique(
                spans.hashes(), return_index=True, return_counts=True
            )
            chunk_stats = [
                hashes.view(np.int64),
                encoder.token_counts(spans, first_indices, hashes),
                frequencies,
            ]
            stats = _keep_most_frequent(np.hstack([stats, chunk_stats]), table_size)
        yield list(stats)

    fraction = min(sample_size / max(docs_df.count(), 1), 1.0)
    sample_df = (
        docs_df.sample(fraction, seed=0)
        .select(sanitized_text())
        .repartition(_SAMPLING_TASKS)
    )
    candidates = map_batches(
        sample_df, find_frequent_pretokens, "hash long, length long, seen long"
    ).toArrow()
    hashes, lengths, _ = _keep_most_frequent(
        np.array([c.to_numpy() for c in candidates.columns]), table_size
    )
    return HashTable.of(hashes.view(np.uint64), lengths)


def _keep_most_frequent(stats: np.ndarray, top_k: int) -> np.ndarray:
    """Aggregate (hash, length, frequency) entries by hash and keep the `top_k` most frequent."""
    hashes, first_indices, inverse = np.unique(
        stats[0], return_index=True, return_inverse=True
    )
    frequencies = np.bincount(inverse, stats[2]).astype(np.int64)
    return np.array([hashes, stats[1, first_indices], frequencies]).take(
        np.argsort(-frequencies)[:top_k], axis=1
    )
