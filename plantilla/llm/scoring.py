"""Score documents with a language model trained on the corpus itself.

The vocabulary table grows with the corpus. Frequent tokens, which would be hot join keys, are
broadcast, and rare tokens are joined. The `maxent` context weights have a fixed size. Each task
trains a replica of them on its own partition, and the replicas are averaged after each step.
"""

from collections.abc import Iterator
from math import ceil, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.llm import maxent
from plantilla.llm.arrays import MISSING, HashTable, lengths_to_offsets
from plantilla.llm.tasks import (
    Batches,
    Columns,
    annotate,
    map_batches,
    sum_over_tasks,
    iter_text_chunks,
    sanitized_text,
)
from plantilla.operators.joins import lookup
from plantilla.sources.scratch import materialize

_TOKENS_PER_BATCH = 2**22
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, known long, unigram double, lift double,"
    " rare array<struct<token: long, lift: float>>"
)


class CorpusModel(NamedTuple):
    """A trained model. `rare` holds the `token` and `count` of every token not in `frequent`."""

    train_tokens: int
    vocabulary_size: int
    frequent: HashTable
    frequent_counts: np.ndarray
    rare: DataFrame
    cells: maxent.CellLayout
    weights: np.ndarray


def fit_corpus_model(
    docs: DataFrame,
    steps: int = 3,
    learning_rate: float = 0.15,
    hash_bits: int = 14,
    max_frequent: int = 2**22,
) -> CorpusModel:
    """Count the tokens in `docs`, then train for one epoch split into `steps` disjoint subsets.

    Tokens are words with ASCII letters lowercased, plus one end token per row. Null text is treated
    as empty, and duplicate rows are all counted. A token is frequent if it makes up at least
    1 / `max_frequent` of the corpus, so at most `max_frequent` tokens are collected and broadcast.
    The weights depend on the partitioning and row order of `docs`.
    """
    partial_counts = map_batches(
        docs.select(sanitized_text()),
        _count_token_frequencies,
        "token long, count long",
    )
    vocabulary = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    shape = F.shiftrightunsigned("token", maxent.SHAPE_SHIFT)
    token_counts, vocab_sizes = np.zeros((2, maxent.SHAPES), np.int64)
    by_shape = vocabulary.groupBy(shape).agg(F.sum("count"), F.count("*"))
    for shape_id, count, size in by_shape.collect():
        token_counts[shape_id], vocab_sizes[shape_id] = count, size

    is_frequent = F.col("count") >= ceil(token_counts.sum() / max_frequent)
    keys, frequent_counts = (
        column.to_numpy() for column in vocabulary.where(is_frequent).toArrow().columns
    )
    keys = keys.view(np.uint64)
    layout = maxent.build_cell_layout(
        keys, frequent_counts + 1, token_counts + vocab_sizes
    )

    # Each step reads a fraction of every partition, so coalesce to keep about a full one per task.
    n_partitions = max(ceil(docs.select("text").rdd.getNumPartitions() / steps), 1)
    weights = maxent.init_weights(hash_bits)
    for step in range(steps):
        step_docs = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) == step)
        texts = step_docs.select(sanitized_text()).coalesce(n_partitions)
        weights = _train_and_average_replicas(
            texts, layout, weights, learning_rate / (step + 1)
        )
    frequent = HashTable.of(keys, np.arange(len(keys)))
    rare = vocabulary.where(~is_frequent)
    return CorpusModel(
        int(token_counts.sum()),
        int(vocab_sizes.sum()),
        frequent,
        frequent_counts,
        rare,
        layout,
        weights,
    )


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Add `n_tokens`, `n_known`, `base_score` and `score` to each row, and drop `text`.

    `base_score` is the text's log10 probability under the add-one smoothed unigram model, and
    `score` is its log10 probability under the full model. Both assign out-of-vocabulary words the
    probability 1 / (tokens + vocabulary + 1), so they are comparable. Null text is treated as empty,
    duplicate rows get the same scores, and existing output columns are overwritten.
    """
    log_counts = np.log10(model.frequent_counts + 1.0)
    model_params = model.frequent, log_counts, model.cells, np.exp(model.weights)
    broadcast_params = docs.sparkSession.sparkContext.broadcast(model_params)
    passthrough_columns = docs.drop(
        "text", "n_tokens", "n_known", "base_score", "score"
    ).columns
    texts = docs.select(
        "text",
        F.struct(*(f"`{name}`" for name in passthrough_columns)).alias("carried"),
    )
    partial_scores = materialize(
        annotate(
            texts,
            lambda chunk: _score_frequent_tokens(chunk, *broadcast_params.value),
            _PARTIAL_SCORES_SCHEMA,
        )
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare_tokens = partial_scores.select("row", F.inline("rare"))
    rare_scores = (
        lookup(rare_tokens, model.rare, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_unigram"),
            F.sum("lift").alias("rare_lift"),
        )
    )
    n_known, unigram, lift = (
        F.col(name) + F.zeroifnull(f"rare_{name}")
        for name in ("known", "unigram", "lift")
    )
    base_score = unigram - F.col("n_tokens") * log10(
        model.train_tokens + model.vocabulary_size + 1
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        "carried.*",
        "n_tokens",
        n_known.alias("n_known"),
        base_score.alias("base_score"),
        (base_score + lift).alias("score"),
    )


def _count_token_frequencies(batches: Batches) -> Iterator[Columns]:
    token_buffer = []
    for chunk in iter_text_chunks(batches):
        token_buffer.append(maxent.tokenize(chunk["text"]).keys.view(np.int64))
        if sum(map(len, token_buffer)) > _TOKENS_PER_BATCH:
            yield np.unique(np.concatenate(token_buffer), return_counts=True)
            token_buffer = []
    if token_buffer:
        yield np.unique(np.concatenate(token_buffer), return_counts=True)


def _train_and_average_replicas(
    texts: DataFrame,
    layout: maxent.CellLayout,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train one replica per task and average the updates, weighted by token count."""
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(weights)

    def compute_weighted_update(batches: Batches) -> np.ndarray:
        replica = broadcast_weights.value.copy()
        n_tokens = 0
        rng = np.random.default_rng(0)
        for chunk in iter_text_chunks(batches):
            tokens = maxent.tokenize(chunk["text"])
            maxent.train(replica, layout, tokens, learning_rate, rng)
            n_tokens += len(tokens.keys)
        return np.append(replica - broadcast_weights.value, np.float32(1)) * np.float32(
            n_tokens
        )

    update_sum = sum_over_tasks(texts, compute_weighted_update, (weights.size + 1,))
    broadcast_weights.destroy()
    return weights + (update_sum[:-1] / max(update_sum[-1], 1)).reshape(
        weights.shape
    ).astype(np.float32)


def _score_frequent_tokens(
    texts: pa.Array,
    frequent: HashTable,
    log_counts: np.ndarray,
    layout: maxent.CellLayout,
    exp_weights: np.ndarray,
) -> Columns:
    """Sum each text's frequent-token scores and list its remaining tokens with their lifts."""
    tokens = maxent.tokenize(texts)
    lifts = maxent.compute_log_lifts(exp_weights, layout, tokens)
    vocab_indices = frequent.get(tokens.keys)
    is_frequent = vocab_indices != MISSING
    unigram = np.zeros(len(vocab_indices))
    unigram[is_frequent] = log_counts[vocab_indices[is_frequent]]
    sums = [
        np.add.reduceat(terms, tokens.bounds[:-1])
        for terms in (is_frequent, unigram, lifts * is_frequent)
    ]
    n_tokens = np.diff(tokens.bounds)
    rare_fields = [
        tokens.keys[~is_frequent].view(np.int64),
        lifts[~is_frequent].astype(np.float32),
    ]
    rare_tokens = pa.StructArray.from_arrays(rare_fields, ["token", "lift"])
    return (
        n_tokens,
        *sums,
        pa.ListArray.from_arrays(lengths_to_offsets(n_tokens - sums[0]), rare_tokens),
    )
