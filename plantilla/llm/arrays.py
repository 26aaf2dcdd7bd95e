"""Executor-side NumPy utilities: offsets, hashing, hash tables and connected components."""

from collections.abc import Iterator

import numpy as np
import xxhash

MISSING = -1
HASH_SEED = 42

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = map(
    np.uint64,
    (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ),
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most `budget`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche, a uint64 bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 33)) * _P2
    values = (values ^ (values >> 29)) * _P3
    return values ^ (values >> 32)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 of each byte span in `data`, seeded like Spark's `xxhash64`.

    Hashing is vectorised for spans under 32 bytes, which covers most words and shingles.
    """
    padded = data.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    state = lengths.astype(np.uint64) + (_P5 + HASH_SEED)
    cursors = starts.copy()

    def read_lanes(num_bytes: int, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(mask)
        positions = cursors[rows]
        cursors[rows] = positions + num_bytes
        return rows, uint64_view[positions] & np.uint64(256**num_bytes - 1)

    for min_bytes in (8, 16, 24):
        rows, lanes = read_lanes(8, lengths >= min_bytes)
        state[rows] = (
            _rotate_left(state[rows] ^ (_rotate_left(lanes * _P2, 31) * _P1), 27) * _P1
            + _P4
        )
    rows, lanes = read_lanes(4, lengths & 4 > 0)
    state[rows] = _rotate_left(state[rows] ^ (lanes * _P1), 23) * _P2 + _P3
    for min_bytes in (1, 2, 3):
        rows, lanes = read_lanes(1, lengths & 3 >= min_bytes)
        state[rows] = _rotate_left(state[rows] ^ (lanes * _P5), 11) * _P1

    hashes = mix_bits(state)
    long_rows = np.flatnonzero(lengths >= 32)
    spans = zip(
        starts[long_rows].tolist(),
        (starts[long_rows] + lengths[long_rows]).tolist(),
        strict=True,
    )
    hashes[long_rows] = [
        xxhash.xxh64_intdigest(padded[start:end], HASH_SEED) for start, end in spans
    ]
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


class HashTable:
    """Map up to `capacity` 64-bit hashes to counts or indices, using vectorised linear probing."""

    def __init__(self, capacity: int) -> None:
        self._mask = (1 << (2 * capacity - 1).bit_length()) - 1
        self._keys = np.zeros(self._mask + 1, np.uint64)
        self._values = np.full(self._mask + 1, MISSING, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        """Build a table from distinct keys and their values, sized to fit them."""
        table = cls(len(keys))
        table.add(keys, values)
        return table

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. Keys must be distinct and not yet present, and values non-negative."""
        slots = (keys & self._mask).astype(np.intp)
        while len(keys):
            is_empty = self._values[slots] == MISSING
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = is_empty & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's value, or `MISSING`."""
        slots = (keys & self._mask).astype(np.intp)
        result = self._values[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (result != MISSING))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) & self._mask
            result[pending] = values = self._values[next_slots]
            pending = pending[
                (self._keys[next_slots] != keys[pending]) & (values != MISSING)
            ]
        return result


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components joined by the given edges, updating a union-find forest in place.

    `roots` maps each node to the lowest node in its component.
    """
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
