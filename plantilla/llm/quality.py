"""Score document quality with a factorisation machine trained on labelled documents.

The model captures interactions between hashed words, structural statistics and hashed metadata.
For example, it can learn that a high symbol ratio is normal in code but signals low-quality prose.
"""

import pickle
from collections.abc import Iterator, Sequence
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.llm.arrays import offsets_to_segment_ids, mix_bits
from plantilla.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from plantilla.llm.samples import sample_labelled_documents
from plantilla.llm.tasks import Batches, Columns, annotate, map_batches, sanitized_text
from plantilla.llm.texts import flatten_to_bytes, split_words
from plantilla.operators.joins import lookup

_HASH_BUCKETS = 2**18
_BATCH_ROWS = 32
_SENTENCE_MARKS = ".,;:'\"-()?"
_BYTE_KINDS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            ascii_uppercase,
            digits,
            _SENTENCE_MARKS,
            set(punctuation) - set(_SENTENCE_MARKS),
            "\n",
            set(map(chr, range(128, 256))),
        )
    ],
    float,
).T
# One ratio per byte class, five word-level ratios and two length features.
_NUM_STATISTICS = _BYTE_KINDS.shape[1] + 5 + 2


class QualityModel(NamedTuple):
    """A factorisation machine with its standardisation parameters and `metadata` expressions."""

    machine: FactorisationMachine
    centre: np.ndarray
    scale: np.ndarray
    metadata: Sequence[str]


class _TextFeatures(NamedTuple):
    hashed: SparseRows
    statistics: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 8_000,
    max_bytes: int = 2**25,
    rank: int = 8,
    steps: int = 750,
) -> QualityModel:
    """Fit a model that predicts the binary `labels.quality` from document text, joined on `doc_id`.

    `metadata` lists SQL expressions over `docs` to use as categorical features, with null as its
    own category. A single task fits the model on a sample of at most `max_rows` labelled documents
    and `max_bytes` of text. Labels other than 0 and 1 are ignored. With no labels, every score is 0.5.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).selectExpr(
        "doc_id", "quality AS label"
    )
    matched_labels = lookup(
        valid_labels, docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    features = docs.select("doc_id", sanitized_text(), _hash_metadata(metadata))
    sample = sample_labelled_documents(features, matched_labels, max_rows, max_bytes)

    def fit_partition(batches: Batches) -> Iterator[Columns]:
        yield [[pickle.dumps(_fit(batches, rank, steps), pickle.HIGHEST_PROTOCOL)]]

    shuffled = sample.coalesce(1).sortWithinPartitions("draw")
    # Fetch the bytes through Arrow, because collecting a Row would copy them several times.
    pickled_models = map_batches(shuffled, fit_partition, "model binary").toArrow()[
        "model"
    ]
    model_params = (
        pickle.loads(pickled_models[0].as_buffer())
        if len(pickled_models)
        else _fit([], rank, steps)
    )
    return QualityModel(*model_params, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the probability that each row's full text is high quality.

    Null text is treated as empty. Rows are scored independently, so there is no shuffle and
    duplicate rows get the same score. An existing `score` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array, metadata: pa.Array) -> list[np.ndarray]:
        machine, centre, scale, _ = broadcast_model.value
        return [
            machine.probabilities(
                _build_feature_matrix(
                    _extract_text_features(texts, metadata), centre, scale
                )
            )
        ]

    return annotate(docs, score_batch, "score double", _hash_metadata(model.metadata))


def _fit(sample: Batches, rank: int, steps: int) -> tuple:
    """Fit a factorisation machine and return it with the centre and scale of the text statistics."""
    batches = (
        batch for rows in sample for batch in pa.table(rows).to_batches(_BATCH_ROWS)
    )
    labelled_features = [
        (_extract_text_features(b["text"], b["metadata"]), np.array(b["label"]))
        for b in batches
    ]
    statistics = np.vstack(
        [features.statistics for features, _ in labelled_features]
        or [np.zeros(_NUM_STATISTICS)]
    )
    centre = statistics.mean(axis=0)
    scale = statistics.std(axis=0) + 0.05
    examples = [
        (_build_feature_matrix(features, centre, scale), labels)
        for features, labels in labelled_features
    ]
    return (
        fit_factorisation_machine(
            examples, _HASH_BUCKETS + _NUM_STATISTICS + 1, rank, steps
        ),
        centre,
        scale,
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (F.xxhash64(F.lit(sql), F.expr(sql).cast("string")) for sql in metadata)
    return F.array(*hashes).cast("array<long>").alias("metadata")


def _extract_text_features(texts: pa.Array, metadata: pa.ListArray) -> _TextFeatures:
    """Return each text's hashed word and metadata features and its structural statistics."""
    n_texts, words = len(texts), split_words(texts)
    hashes = words.hashes()
    text_indices = offsets_to_segment_ids(words.bounds)
    n_words = np.maximum(np.diff(words.bounds), 1)

    def average_per_word(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights, n_texts) / n_words

    # Words use even columns and metadata uses odd ones, to avoid duplicate sparse matrix entries.
    rows, buckets, counts = _count_hash_buckets(
        text_indices, hashes, _HASH_BUCKETS // 2
    )
    metadata_rows, metadata_buckets, metadata_counts = _count_hash_buckets(
        metadata.value_parent_indices().to_numpy(),
        metadata.flatten().to_numpy().view(np.uint64),
        _HASH_BUCKETS // 2,
    )
    hashed = SparseRows(
        n_texts,
        np.concatenate([rows, metadata_rows], dtype=np.int32),
        np.concatenate([2 * buckets, 2 * metadata_buckets + 1], dtype=np.int32),
        np.concatenate(
            [np.sqrt(counts / n_words[rows]), metadata_counts], dtype=np.float32
        ),
    )

    data, offsets = flatten_to_bytes(texts)
    byte_counts = np.array(
        [np.bincount(b, minlength=256) for b in np.split(data, offsets[1:-1])]
    )
    trigram_starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    trigrams = (
        mix_bits(mix_bits(hashes[trigram_starts]) + hashes[trigram_starts + 1])
        + hashes[trigram_starts + 2]
    )
    trigram_rows, _, trigram_counts = _count_hash_buckets(
        text_indices[trigram_starts], trigrams, 2**40
    )
    ratios = [
        *(byte_counts @ _BYTE_KINDS).T / np.maximum(np.diff(offsets), 1),
        average_per_word(rows, counts - 1),
        average_per_word(rows, counts * (counts - 1.0)) / n_words,
        average_per_word(trigram_rows, trigram_counts - 1),
        average_per_word(
            text_indices[trigram_starts],
            hashes[trigram_starts] == hashes[trigram_starts + 1],
        ),
        average_per_word(text_indices, words.lengths == 1),
    ]
    length_features = [
        np.log1p(average_per_word(text_indices, words.lengths)),
        np.log(n_words),
    ]
    return _TextFeatures(hashed, np.column_stack([*np.sqrt(ratios), *length_features]))


def _count_hash_buckets(
    rows: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, hash bucket) pairs and their counts."""
    flat_indices = rows.astype(np.int64) * n_buckets + (
        hashes.view(np.int64) & (n_buckets - 1)
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return *np.divmod(flat_indices, n_buckets), counts


def _build_feature_matrix(
    features: _TextFeatures, centre: np.ndarray, scale: np.ndarray
) -> SparseRows:
    """Append the standardised statistics and a bias column to the hashed features."""
    hashed, statistics = features
    dense = np.column_stack(
        [np.clip((statistics - centre) / scale, -5, 5), np.ones(hashed.height)]
    )
    rows, columns = np.indices(dense.shape).reshape(2, -1)
    return SparseRows(
        hashed.height,
        np.concatenate([hashed.rows, rows], dtype=np.int32),
        np.concatenate([hashed.columns, _HASH_BUCKETS + columns], dtype=np.int32),
        np.concatenate([hashed.values, dense.ravel()], dtype=np.float32),
    )
