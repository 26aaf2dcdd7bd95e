"""Cached tokenization that encodes each distinct pre-token once per worker.

A pre-token is a word with its leading whitespace, or the punctuation following a word. In supported
vocabularies, tokens never cross pre-token boundaries, so a text's token IDs are the concatenated
IDs of its pre-tokens. Pre-tokens are identified by their 64-bit hash.
"""

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plantilla.llm.arrays import MISSING, HashTable, lengths_to_offsets, concat_ranges
from plantilla.llm.tasks import Batches, Columns, map_batches, temporary_broadcast
from plantilla.llm.texts import SPACE, Spans, flatten_to_bytes, wrap_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A supported tokenizer must produce the same IDs for these texts, encoded whole or by pre-token.
_PROBE_TEXTS = ["One,  of the.\n\n  two's 12 .\n", " a \t b\r\nc  d▁ e   ", "\n", " "]


class Vocabulary(NamedTuple):
    """The content of a `tokenizers` file (.json) or a `sentencepiece` file (.model).

    `loose_marks` are the punctuation marks that never follow an ASCII letter within a token.
    """

    suffix: str
    content: bytes
    loose_marks: str


def read_vocabulary(path: str, spark: SparkSession | None = None) -> Vocabulary:
    """Read a tokenizer file on the driver, resolving relative paths against TOKENIZER_DIR.

    Executors do not need access to the file. Tokenizers that merge or normalize whitespace across
    words are rejected. This validation loads the tokenizer, whose memory the process never
    releases. Pass `spark` to run it on an executor instead.
    """
    file_path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    content = file_path.read_bytes()
    if spark is None:
        marks = _find_loose_marks(file_path.suffix, content)
    else:
        marks = _find_loose_marks_on_executor(spark, file_path.suffix, content)
    if marks is None:
        raise ValueError(f"the tokens of {path} cannot be found word by word")
    return Vocabulary(file_path.suffix, content, marks)


def _find_loose_marks(suffix: str, content: bytes) -> str | None:
    """Return the punctuation safe to split on, or None if encoding by pre-token is unsupported."""
    tokens = _library(suffix, content).tokens()
    attached_marks = {
        mark for token in tokens for mark in re.findall("[A-Za-z]([.,])", token)
    }
    vocabulary = Vocabulary(
        suffix, content, "".join(sorted({".", ","} - attached_marks))
    )
    encoder = CachingEncoder(vocabulary, capacity=1_024)
    expected_ids = list(
        chain.from_iterable(map(encoder.library.encode_text, _PROBE_TEXTS))
    )
    has_cross_word_tokens = any(re.search(r"\S[ \n]", token) for token in tokens)
    if (
        has_cross_word_tokens
        or encoder.ids(pa.array(_PROBE_TEXTS))[0].tolist() != expected_ids
    ):
        return None
    return vocabulary.loose_marks


def _find_loose_marks_on_executor(
    spark: SparkSession, suffix: str, content: bytes
) -> str | None:
    with temporary_broadcast(spark, content) as broadcast_var:

        def inspect_tokenizer(batches: Batches) -> Iterator[Columns]:
            for _ in batches:
                yield [[_find_loose_marks(suffix, broadcast_var.value)]]

        (row,) = map_batches(
            spark.range(1, numPartitions=1), inspect_tokenizer, "marks string"
        ).collect()
    return row.marks


class _JsonTokenizer:
    lead = ""

    def __init__(self, content: bytes) -> None:
        # Each task has a single core, so leave parallelism to Spark.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def tokens(self) -> list[str]:
        ids = [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        return self._tokenizer.decode_batch(ids, skip_special_tokens=False)

    def encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_parts(self, pretokens: Sequence[str]) -> list[list[int]]:
        return [
            e.ids
            for e in self._tokenizer.encode_batch_fast(
                pretokens, add_special_tokens=False
            )
        ]


class _PieceTokenizer:
    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)
        self._line_break = len(self.encode_text("\n"))
        self.lead = "" if self._processor.normalize("a") == "a" else " "

    def tokens(self) -> list[str]:
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        return [piece.replace("▁", " ") for piece in pieces]

    def encode_text(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def encode_parts(self, pretokens: Sequence[str]) -> list[list[int]]:
        # SentencePiece adds a dummy prefix space. A leading newline absorbs it and never merges.
        encoded = self._processor.encode(
            [f"\n{pretoken}" for pretoken in pretokens], num_threads=1
        )
        return [ids[self._line_break :] for ids in encoded]


def _library(suffix: str, content: bytes) -> _JsonTokenizer | _PieceTokenizer:
    backends = {".json": _JsonTokenizer, ".model": _PieceTokenizer}
    if suffix not in backends:
        raise ValueError(f"a tokenizer file ends in {' or '.join(backends)}")
    return backends[suffix](content)


class CachingEncoder:
    """A tokenizer that caches up to `capacity` pre-tokens and clears the cache when it is full."""

    _IDS_PER_ENTRY = 6

    def __init__(self, vocabulary: Vocabulary, capacity: int = 2**21) -> None:
        self.library = _library(vocabulary.suffix, vocabulary.content)
        self._openers = list(f" \n{vocabulary.loose_marks}".encode())
        self._capacity = capacity
        self._clear()

    def pre_tokens(self, texts: pa.Array) -> Spans:
        """Split texts at a space or newline after a word, and at `loose_marks` after a letter."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", wrap_texts(texts, self.library.lead, "")
        )
        data, text_offsets = flatten_to_bytes(prefixed)
        candidates = (
            np.flatnonzero(np.any([data[1:] == byte for byte in self._openers], axis=0))
            + 1
        )
        prev1, prev2, prev3 = (
            data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
        )
        # These UTF-8 lead bytes cover all non-ASCII whitespace and the U+2581 space marker.
        maybe_whitespace = (prev2 == 0xC2) | np.isin(prev3, (0xE1, 0xE2, 0xE3))
        follows_word = (prev1 > SPACE) & ~maybe_whitespace
        follows_letter = np.isin(prev1, list(ascii_letters.encode()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            candidates[np.where(data[candidates] > SPACE, follows_letter, follows_word)]
        ] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            data,
            boundaries[:-1],
            np.diff(boundaries),
            np.searchsorted(boundaries, text_offsets),
        )

    def token_counts(
        self, spans: Spans, indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the token counts of the pre-tokens at `indices`, given their `hashes`."""
        counts = [counts for _, counts in self._look_up(spans, indices, hashes)]
        return np.concatenate([np.zeros(0, np.int32), *counts])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets delimiting each text."""
        spans = self.pre_tokens(texts)
        ids = [np.zeros(0, np.uint32)]
        lengths = [np.zeros(0, np.int32)]
        for starts, counts in self._look_up(
            spans, np.arange(len(spans.starts)), spans.hashes()
        ):
            ids.append(self._ids[concat_ranges(starts, counts)])
            lengths.append(counts)
        return (
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(lengths))[spans.bounds],
        )

    def _look_up(
        self, spans: Spans, indices: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the cache offsets and token counts of pre-tokens in batches, encoding any misses.

        Offsets are only valid until the generator resumes, because the cache may then be cleared.
        """
        batch_size = self._capacity // 16
        for offset in range(0, len(indices), batch_size):
            id_buffer_full = self._ends[self._entries] > self._IDS_PER_ENTRY * (
                self._capacity - batch_size
            )
            if id_buffer_full or self._entries + batch_size > self._capacity:
                self._clear()
            entries = self._table.get(hashes[offset : offset + batch_size])
            misses = np.flatnonzero(entries == MISSING)
            new_hashes, first_indices, inverse = np.unique(
                hashes[offset + misses], True, True
            )
            encoded = self.library.encode_parts(
                spans.strings(indices[offset + misses[first_indices]])
            )
            entries[misses] = self._remember(new_hashes, encoded)[inverse]
            starts = self._ends[entries]
            yield starts, self._ends[entries + 1] - starts

    def _remember(self, hashes: np.ndarray, encoded: list[list[int]]) -> np.ndarray:
        entries = self._entries + np.arange(len(hashes))
        offsets = self._ends[self._entries] + lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64)
        )
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._ends[entries + 1] = offsets[1:]
        self._table.add(hashes, entries)
        self._entries += len(hashes)
        return entries

    def _clear(self) -> None:
        self._table, self._entries = HashTable(self._capacity), 0
        self._ends = np.zeros(self._capacity + 1, np.int32)
        self._ids = np.zeros(self._IDS_PER_ENTRY * self._capacity, np.uint32)


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> CachingEncoder:
    """Return the per-process encoder, reused across tasks. Losing its cache only affects speed."""
    return CachingEncoder(vocabulary)
