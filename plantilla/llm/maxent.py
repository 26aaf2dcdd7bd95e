"""Task-local routines for a hashed maximum-entropy language model with a class-factored softmax.

Based on Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al.,
"Strategies for Training Large Scale Neural Network Language Models" (2011):

    P(word | context) = P(class | context) * P(cell | class, context) * P(word | cell)

A word's suffix determines its class. The most frequent words in a class get dedicated cells. The
rest are hashed by prefix into shared cells, whose probability is split in proportion to word counts.
Both softmaxes start from the unigram model and add one hashed weight row per feature. The class
level uses the bigram, the trigram and two skip-grams. The cell level has far sparser contexts, so
it uses only the bigram and the nearer skip-gram.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plantilla.llm.arrays import MISSING, HashTable, concat_ranges, mix_bits
from plantilla.llm.texts import split_words

# Number of classes and of cells per class. In each class, `_SHARED_CLASSES` cells are shared.
WIDTH = 32
_SHARED_CLASSES = 8
# A token is a word hash with the top bits replaced by its shape (class and shared cell).
SHAPES = WIDTH * _SHARED_CLASSES
SHAPE_SHIFT = 65 - SHAPES.bit_length()
END_TOKEN = np.uint64(0)

_CLASS_FEATURES, _CELL_FEATURES = 4, 2
_START_CONTEXT = WIDTH * WIDTH
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Weights are clipped to this magnitude to prevent overflow when they are exponentiated.
_MAX_WEIGHT = 15
_TOKENS_PER_BATCH = 512
_ONES = np.ones(WIDTH, np.float32)
_ROW = np.dtype((np.void, _ONES.nbytes))


class Tokens(NamedTuple):
    """The concatenated tokens of several texts, with the offsets that delimit each text."""

    keys: np.ndarray
    bounds: np.ndarray


class CellLayout(NamedTuple):
    """A lookup of dedicated cells by token (`own`), with the unigram class and cell logits."""

    own: HashTable
    class_logits: np.ndarray
    cell_logits: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize each text into lowercased words followed by `END_TOKEN`."""
    words = split_words(texts)
    last_byte = words.starts + words.lengths - 1
    pair_offset = np.minimum(words.lengths - 1, 1)

    def hash_byte_pairs(starts: np.ndarray) -> np.ndarray:
        return mix_bits(
            words.data[starts].astype(np.uint64) << 8 | words.data[starts + pair_offset]
        )

    classes = hash_byte_pairs(last_byte - pair_offset) & (WIDTH - 1)
    shared_slots = hash_byte_pairs(words.starts) & (_SHARED_CLASSES - 1)
    keys = (
        classes * _SHARED_CLASSES + shared_slots
    ) << SHAPE_SHIFT | words.hashes() >> (64 - SHAPE_SHIFT)
    return Tokens(
        np.insert(keys, words.bounds[1:], END_TOKEN),
        words.bounds + np.arange(len(texts) + 1),
    )


def build_cell_layout(
    keys: np.ndarray, counts: np.ndarray, shape_counts: np.ndarray
) -> CellLayout:
    """Assign dedicated cells to the most frequent tokens. `shape_counts` covers the full vocabulary."""
    classes = _shared_cells(keys) // WIDTH
    order = np.lexsort((keys, -counts, classes))
    rank = np.arange(len(keys)) - np.searchsorted(classes[order], classes[order])
    top_indices = order[rank < WIDTH - _SHARED_CLASSES]
    rank = rank[rank < WIDTH - _SHARED_CLASSES]
    dedicated_cells = classes[top_indices] * WIDTH + _SHARED_CLASSES + rank

    cell_counts = np.zeros((WIDTH, WIDTH))
    cell_counts[:, :_SHARED_CLASSES] = shape_counts.reshape(WIDTH, _SHARED_CLASSES)
    np.subtract.at(
        cell_counts.ravel(), _shared_cells(keys[top_indices]), counts[top_indices]
    )
    cell_counts.ravel()[dedicated_cells] = counts[top_indices]
    cell_counts += 1e-12
    class_counts = cell_counts.sum(axis=1)
    return CellLayout(
        HashTable.of(keys[top_indices], dedicated_cells),
        np.log(class_counts / class_counts.sum(), dtype=np.float32)[None],
        np.log(cell_counts / class_counts[:, None], dtype=np.float32),
    )


def init_weights(hash_bits: int) -> np.ndarray:
    """Return all-zero weights, which reduce the model to the unigram model."""
    return np.zeros((_CLASS_FEATURES + _CELL_FEATURES, 2**hash_bits, WIDTH), np.float32)


def train(
    weights: np.ndarray,
    layout: CellLayout,
    tokens: Tokens,
    learning_rate: float,
    rng: np.random.Generator,
) -> None:
    """Run one SGD pass over `tokens` in random order, updating `weights` in place.

    If two tokens in a mini-batch update the same row, the last write wins, as in Hogwild. This
    also keeps the weights of very frequent contexts from overshooting.
    """
    for softmax in _iter_softmax_levels(
        weights, layout, tokens, rng.permutation(len(tokens.keys))
    ):
        for batch, weight_rows, scores, target_indices in softmax.batches(np.add):
            np.exp(scores, out=scores)
            scores *= (learning_rate / (scores @ _ONES))[:, None]
            scores.ravel()[target_indices] -= learning_rate
            weight_rows -= scores
            softmax.table.view(_ROW).put(softmax.rows[:, batch], weight_rows.view(_ROW))
    weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=weights)


def compute_log_lifts(
    exp_weights: np.ndarray, layout: CellLayout, tokens: Tokens
) -> np.ndarray:
    """Return the log10 ratio of each token's conditional probability to its unigram probability.

    `exp_weights` holds the exponentiated weights, so unnormalised probabilities are simple products.
    """
    ratios = np.ones(len(tokens.keys))
    for softmax in _iter_softmax_levels(exp_weights, layout, tokens, slice(None)):
        priors = np.exp(softmax.priors)
        ratios /= priors[softmax.given, softmax.targets]
        for batch, _, scores, target_indices in softmax._replace(priors=priors).batches(
            np.multiply
        ):
            ratios[batch] *= scores.take(target_indices) / (scores @ _ONES)
    return np.log10(np.maximum(ratios, np.finfo(np.float32).tiny))


class _Softmax(NamedTuple):
    """One softmax level. Each token has a `priors` row, a `table` row per feature and a target."""

    table: np.ndarray
    priors: np.ndarray
    given: np.ndarray
    rows: np.ndarray
    targets: np.ndarray

    def batches(self, combine: np.ufunc) -> Iterator[tuple]:
        """Yield each mini-batch's token slice, weight rows, scores and flat target indices."""
        for start in range(0, len(self.targets), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            weight_rows = self.table.take(self.rows[:, batch], axis=0)
            scores = self.priors.take(self.given[batch], axis=0)
            for feature_weights in weight_rows:
                combine(scores, feature_weights, out=scores)
            yield batch, weight_rows, scores, np.arange(
                0, scores.size, WIDTH
            ) + self.targets[batch]


def _iter_softmax_levels(
    weights: np.ndarray, layout: CellLayout, tokens: Tokens, order: np.ndarray | slice
) -> Iterator[_Softmax]:
    dedicated_cells = layout.own.get(tokens.keys)
    cell_ids = np.where(
        dedicated_cells == MISSING, _shared_cells(tokens.keys), dedicated_cells
    ).astype(np.uint32)
    text_lengths = np.diff(tokens.bounds)
    positions = concat_ranges(np.zeros_like(text_lengths), text_lengths)
    lag1, lag2, lag3 = (
        np.where(positions < lag, _START_CONTEXT, np.roll(cell_ids, lag))[order]
        for lag in (1, 2, 3)
    )
    n_buckets = weights.shape[1]
    contexts = np.array([lag1, lag2, lag1 << 16 | lag2, lag3])
    context_hashes = (contexts * _HASH_MULTIPLIER) >> (33 - n_buckets.bit_length())
    classes, slots = np.divmod(cell_ids[order], WIDTH)
    for tables, priors, prior_rows, targets in (
        (
            weights[:_CLASS_FEATURES],
            layout.class_logits,
            np.zeros_like(classes),
            classes,
        ),
        (weights[_CLASS_FEATURES:], layout.cell_logits, classes, slots),
    ):
        table_offsets = np.arange(len(tables))[:, None] * n_buckets
        rows = table_offsets + (
            (context_hashes[: len(tables)] + prior_rows) & (n_buckets - 1)
        )
        yield _Softmax(
            tables.reshape(-1, WIDTH), priors, prior_rows.astype(np.intp), rows, targets
        )


def _shared_cells(keys: np.ndarray) -> np.ndarray:
    classes, slots = np.divmod((keys >> SHAPE_SHIFT).astype(np.int64), _SHARED_CLASSES)
    return classes * WIDTH + slots
