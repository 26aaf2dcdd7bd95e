"""Brute-force reference implementations of the operators."""

from collections.abc import Sequence

import numpy as np
import xxhash

from tests.llm.corpus import words_of


def simhash(text: str | None) -> int:
    """Return the unsigned SimHash fingerprint of a text's three-word shingles."""
    words = words_of(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def within_hamming_distance(
    fingerprints: Sequence[int], max_distance: int
) -> np.ndarray:
    """Return a boolean matrix marking pairs of unsigned fingerprints within `max_distance` bits."""
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def min_component_ids(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the minimum ID in each row's connected component of the `adjacency` matrix."""
    min_id_by_row: dict[int, int | None] = {}
    for row in range(len(ids)):
        if row not in min_id_by_row:
            visited, frontier = set(), {row}
            while frontier:
                visited |= frontier
                frontier = (
                    set(np.flatnonzero(adjacency[list(frontier)].any(axis=0))) - visited
                )
            non_null_ids = [
                ids[member] for member in visited if ids[member] is not None
            ]
            min_id_by_row |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [min_id_by_row[row] for row in range(len(ids))]
