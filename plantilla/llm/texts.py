"""Vectorized text processing on flat byte arrays, avoiding a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantilla.llm.arrays import lengths_to_offsets, hash_spans, slice_by_budget

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

_CHUNK_BYTES = 2**20


class Spans(NamedTuple):
    """Byte ranges in `data`. The spans of text i are at indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each span."""
        return hash_spans(self.data, self.starts, self.lengths)

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the spans at `indices` to strings."""
        data = self.data.tobytes()
        spans = zip(
            self.starts[indices].tolist(), self.lengths[indices].tolist(), strict=True
        )
        return [data[start : start + length].decode() for start, length in spans]


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices covering about 1 MiB of text each, to bound memory usage."""
    return slice_by_budget(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte offsets of non-null `texts`."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add `prefix` and `suffix` to each text."""
    return pc.binary_join_element_wise(prefix, texts.cast(pa.string()), suffix, "")


def split_words(texts: pa.Array) -> Spans:
    """Split texts into ASCII-lowercased words, each followed by exactly one space in the buffer."""
    data, text_offsets = flatten_to_bytes(pc.ascii_lower(wrap_texts(texts, "", " ")))
    keep_mask = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    keep_mask[ends] = True
    normalized = data[keep_mask]
    word_offsets = lengths_to_offsets(ends - starts + 1)
    normalized[word_offsets[1:] - 1] = SPACE
    return Spans(
        normalized,
        word_offsets[:-1],
        ends - starts,
        np.searchsorted(starts, text_offsets),
    )
