"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
Text is normalised by lower-casing letters and collapsing each run of other characters to a space.
"""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from plantilla.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from plantilla.llm.texts import SPACE, flatten_to_bytes, wrap_texts

ORDER = 4

# The lowest order backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 4_096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NGRAMS_PER_BATCH = 2**20


class _HashArray(NamedTuple):
    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class _NgramLevel(NamedTuple):
    """Discounted probabilities (`shares`) and context backoff weights (`leftovers`) of one order."""

    shares: _HashArray
    leftovers: _HashArray


CharacterModel = Sequence[_NgramLevel]


def fit_character_model(texts: pa.Array) -> CharacterModel:
    """Fit a character model on one or more texts."""
    windows, offsets = _extract_ngrams(texts)
    valid_windows = windows[_is_within_text(offsets)]
    ngrams, inverse = _distinct(valid_windows)
    levels = []
    for _ in range(ORDER):
        counts = np.bincount(inverse)
        n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
        discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
        contexts, context_ids = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        keys = _hash_ngrams(ngrams)
        discounted_probs = (counts - discount) / totals[context_ids]
        sort_order = np.argsort(keys)
        backoff_weights = _HashArray(
            contexts, discount * np.bincount(context_ids) / totals
        )
        levels.append(
            _NgramLevel(
                _HashArray(keys[sort_order], discounted_probs[sort_order]),
                backoff_weights,
            )
        )
        # Lower orders use continuation counts: the number of distinct preceding characters.
        ngrams, inverse = _distinct(ngrams[:, 1:])
    return levels[::-1]


def compute_ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return, per model, the probability of each n-gram's last code point given its context."""
    probabilities = np.full((len(models), len(ngrams)), 1 / _ALPHABET_SIZE)
    for level in range(ORDER):
        keys, key_ids = np.unique(
            _hash_ngrams(ngrams[:, -level - 1 :]), return_inverse=True
        )
        contexts, context_ids = np.unique(
            _hash_ngrams(ngrams[:, -level - 1 : -1]), return_inverse=True
        )
        for model, model_probs in zip(models, probabilities, strict=True):
            model_probs *= model[level].leftovers.get(contexts, 1)[context_ids]
            model_probs += model[level].shares.get(keys, 0)[key_ids]
    return probabilities


def compute_cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per character by text and model, and each text's normalised length."""
    windows, offsets = _extract_ngrams(texts)
    is_valid = _is_within_text(offsets)
    bits = np.zeros((len(models), len(texts)))
    batch_size = _NGRAMS_PER_BATCH * 8 // max(len(models), 8)
    for start in range(0, len(windows), batch_size):
        batch = slice(start, min(start + batch_size, len(windows)))
        ngrams, inverse = _distinct(windows[batch])
        text_ids = offsets_to_segment_ids(offsets.clip(batch.start, batch.stop))[
            is_valid[batch]
        ]
        inverse = inverse[is_valid[batch]]
        for total, probabilities in zip(
            bits, compute_ngram_probabilities(models, ngrams), strict=True
        ):
            total -= np.bincount(text_ids, np.log2(probabilities)[inverse], len(texts))
    lengths = np.diff(offsets) - (ORDER - 1)
    return bits.T / np.maximum(lengths, 1)[:, None], lengths


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams of the normalised texts as rows, and the row offsets of each text.

    Each text is padded with a full context of leading spaces and one trailing space.
    """
    padded = wrap_texts(texts, " " * (ORDER - 1), " ")
    code_points = np.frombuffer(
        flatten_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    folded = _build_case_folding_table()[code_points]
    starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
    keep_mask = folded != SPACE
    keep_mask[1:] |= folded[:-1] != SPACE
    keep_mask[starts[:, None] + np.arange(ORDER - 1)] = True
    characters = np.append(folded[keep_mask], np.full(ORDER - 1, SPACE, np.uint32))
    return sliding_window_view(characters, ORDER), lengths_to_offsets(
        np.add.reduceat(keep_mask, starts)
    )


def _is_within_text(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams that do not cross a text boundary."""
    is_valid = np.ones(offsets[-1], bool)
    is_valid[offsets[1:, None] - np.arange(1, ORDER)] = False
    return is_valid


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes += code_points
        hashes *= _HASH_MULTIPLIER
    return hashes


def _distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate n-grams by hash, returning the unique rows and the inverse indices."""
    encoded = pa.array(_hash_ngrams(ngrams)).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.zeros(len(encoded.dictionary), np.intp)
    unique_indices[inverse] = np.arange(len(ngrams))
    return ngrams[unique_indices], inverse


@cache
def _build_case_folding_table() -> np.ndarray:
    """Map each letter and combining mark to its lower case, and every other code point to space."""
    all_chars = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
        for c in all_chars
    )
    return np.fromiter(folded, np.uint32)
