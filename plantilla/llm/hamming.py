"""An exact self-join of 64-bit fingerprints within a Hamming distance.

Based on the general pigeonhole principle of Qin et al., "GPH: Similarity Search in Hamming
Space" (2018). Split the bits into m partitions with thresholds of at least -1 that sum to
distance - m + 1. Two fingerprints within the distance then differ by at most the threshold in
some partition. Thresholds are chosen per fingerprint, so a partition where it has a hot key can
be skipped at the cost of a larger probe radius in another.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations
from math import comb, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix_bits,
    slice_by_budget,
    union_components,
)
from plantilla.llm.tasks import Batches, Columns, map_batches, sum_over_tasks
from plantilla.sources.scratch import materialize

BITS = 64

_COUNTER_BITS = 16
_COUNTERS = 2**_COUNTER_BITS
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_ROWS_PER_BATCH = 2**19

Bits = tuple[int, ...]


class BitPartition:
    """A subset of the bit positions, with an estimated fingerprint count for each key.

    `counts` is a histogram over `_counter_indices`. Keys are assumed to be uniform, except where a
    count is significantly above the mean. Estimates affect only performance, never the result.
    """

    def __init__(
        self, bits: Bits, counts: np.ndarray, max_distance: int, tile_size: int
    ) -> None:
        mean = counts.sum() / min(2 ** len(bits), _COUNTERS)
        hot_key_excess = np.where(counts > mean + 4 * sqrt(mean) + 1, counts - mean, 0)
        baseline = (counts.sum() - hot_key_excess.sum()) / 2.0 ** len(bits)

        excess_by_distance = np.zeros((max_distance + 1, _COUNTERS), np.float32)
        excess_by_distance[0] = hot_key_excess
        for flip_mask in _counter_indices(_build_flip_masks(bits, 1)[1:], bits):
            excess_by_distance[1:] += excess_by_distance[
                :-1, np.arange(_COUNTERS) ^ flip_mask
            ]
        self.bits = bits
        self.mask = np.uint64(sum(1 << bit for bit in bits))
        self.tiles = ((hot_key_excess + baseline) // tile_size + 1).astype(np.int32)
        self.costs = np.tile(
            _estimate_uniform_costs(len(bits), baseline, max_distance), _COUNTERS
        )
        self.costs[1:] += excess_by_distance.cumsum(axis=0)

    def tile_of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's tile id, which salts its join key."""
        tile_counts = self.tiles[_counter_indices(fingerprints, self.bits)]
        return (mix_bits(fingerprints) % tile_counts.astype(np.uint64)).astype(np.int32)


def find_spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    num_parts: int | None = None,
    tile_size: int = 2_048,
) -> DataFrame:
    """Return edges (`high`, `low`) that span the components of all pairs within `max_distance`.

    `fingerprints` has one column of distinct values. `num_parts` defaults to the cheapest choice
    for the row count. Keys are salted into tiles of about `tile_size` fingerprints to spread hot
    keys across tasks, and each task contracts its verified pairs to stars before emitting them.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    # The broadcast size is bounded: a fixed number of counters for each of at most 64 bit partitions.
    plan = fingerprints.sparkSession.sparkContext.broadcast(
        _plan_bit_partitions(fingerprints, max_distance, num_parts, tile_size)
    )
    entry_schema = "part int, key long, tile int, fingerprint long"
    members = (
        map_batches(
            fingerprints, lambda batches: _entries(batches, plan.value), entry_schema
        )
        .groupBy("part", "key", "tile")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    probes = (
        map_batches(
            fingerprints,
            lambda batches: _generate_probes(batches, plan.value),
            f"{entry_schema}, tiles int",
        )
        .groupBy("part", "key", "tile", "tiles")
        .agg(F.collect_list("fingerprint").alias("probes"))
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    joined = probes.join(members, ["part", "key", "tile"]).select("probes", "members")
    candidates = joined.where(F.array_max("probes") > F.array_min("members"))
    edges = map_batches(
        candidates,
        lambda batches: _verify_candidates(batches, max_distance),
        "high long, low long",
    )
    # A retried task may emit different stars. Materialising keeps one attempt's complete output,
    # whereas a shuffle could mix two attempts and disconnect a component.
    return materialize(edges)


def group_correlated_bits(correlation: np.ndarray, num_parts: int) -> list[Bits]:
    """Greedily build equal-width bit partitions, each from the most correlated unassigned bit.

    Grouping correlated bits keeps the other partitions selective, which threshold allocation uses.
    """
    abs_corr = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for width in _part_widths(num_parts):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(tuple(sorted(group)))
    return groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the cheapest valid thresholds by bit partition and fingerprint, and their total costs.

    `costs[part, units, fingerprint]` is the cost of the threshold `units` - 1. A valid allocation
    uses distance + 1 units in total. Dynamic programming over the partitions finds the optimum.
    """
    num_parts, num_choices, num_rows = costs.shape
    min_costs = costs[0].copy()
    allocations = np.zeros(costs.shape, np.intp)
    allocations[0] = np.arange(num_choices)[:, None]
    for part in range(1, num_parts):
        for units in reversed(range(num_choices)):
            totals = costs[part, : units + 1] + min_costs[units::-1]
            min_costs[units], allocations[part, units] = totals.min(
                axis=0
            ), totals.argmin(axis=0)
    thresholds = np.zeros((num_parts, num_rows), np.intp)
    remaining = np.full(num_rows, num_choices - 1)
    for part in reversed(range(num_parts)):
        thresholds[part] = allocations[part, remaining, np.arange(num_rows)] - 1
        remaining -= thresholds[part] + 1
    return thresholds, min_costs[-1]


def choose_part_count(num_rows: float, max_distance: int) -> int:
    """Return the cheapest number of bit partitions. Larger inputs get fewer, wider partitions."""

    def estimate_cost(num_parts: int) -> float:
        costs = [
            _estimate_uniform_costs(width, num_rows / 2.0**width, max_distance)
            for width in _part_widths(num_parts)
        ]
        return num_parts * _PROBE_COST + allocate_thresholds(np.array(costs))[1][0]

    return min(range(1, max_distance + 2), key=estimate_cost)


def _plan_bit_partitions(
    fingerprints: DataFrame, max_distance: int, num_parts: int | None, tile_size: int
) -> list[BitPartition]:
    """Plan the bit partitions in two passes: one for bit correlations, one for key frequencies."""
    moments = sum_over_tasks(
        fingerprints, _count_bit_cooccurrences, (BITS + 1, BITS + 1)
    )
    num_rows = max(moments[BITS, BITS], 1)
    mean = moments[BITS, :BITS] / num_rows
    stddev = np.sqrt(mean * (1 - mean)) + 1e-9
    correlation = (moments[:BITS, :BITS] / num_rows - np.outer(mean, mean)) / np.outer(
        stddev, stddev
    )
    groups = group_correlated_bits(
        correlation, num_parts or choose_part_count(num_rows, max_distance)
    )

    def build_histograms(batches: Batches) -> np.ndarray:
        counts = np.zeros((len(groups), _COUNTERS), np.int64)
        for values in _iter_uint64_arrays(batches):
            counts += [
                np.bincount(_counter_indices(values, g), minlength=_COUNTERS)
                for g in groups
            ]
        return counts

    counts = sum_over_tasks(fingerprints, build_histograms, (len(groups), _COUNTERS))
    return [
        BitPartition(*part, max_distance, tile_size)
        for part in zip(groups, counts, strict=True)
    ]


def _count_bit_cooccurrences(batches: Batches) -> np.ndarray:
    """Count how often each pair of bits is set. An extra, always-set bit provides the totals."""
    moments = np.zeros((BITS + 1, BITS + 1))
    for fingerprints in _iter_uint64_arrays(batches):
        bits = np.ones((len(fingerprints), BITS + 1))
        bits[:, :BITS] = (fingerprints[:, None] >> np.arange(BITS, dtype=np.uint64)) & 1
        moments += bits.T @ bits
    return moments


def _entries(batches: Batches, plan: Sequence[BitPartition]) -> Iterator[Columns]:
    for fingerprints in _iter_uint64_arrays(batches):
        for part_id, part in enumerate(plan):
            keys = (fingerprints & part.mask).view(np.int64)
            yield np.full(len(keys), part_id), keys, part.tile_of(
                fingerprints
            ), fingerprints.view(np.int64)


def _generate_probes(
    batches: Batches, plan: Sequence[BitPartition]
) -> Iterator[Columns]:
    for fingerprints in _iter_uint64_arrays(batches):
        costs = np.array(
            [part.costs[:, _counter_indices(fingerprints, part.bits)] for part in plan]
        )
        for part_id, thresholds in enumerate(allocate_thresholds(costs)[0]):
            for radius in np.unique(thresholds[thresholds >= 0]).tolist():
                yield from _enumerate_keys_in_radius(
                    fingerprints[thresholds == radius], plan[part_id], part_id, radius
                )


def _enumerate_keys_in_radius(
    fingerprints: np.ndarray, part: BitPartition, part_id: int, radius: int
) -> Iterator[Columns]:
    flip_masks = _build_flip_masks(part.bits, radius)
    for rows in slice_by_budget(
        np.full(len(fingerprints), len(flip_masks)), _ROWS_PER_BATCH
    ):
        keys = ((fingerprints[rows, None] & part.mask) ^ flip_masks).ravel()
        yield (
            np.full(len(keys), part_id),
            keys.view(np.int64),
            part.tile_of(fingerprints[rows]).repeat(len(flip_masks)),
            fingerprints[rows].view(np.int64).repeat(len(flip_masks)),
            part.tiles[_counter_indices(keys, part.bits)],
        )


def _verify_candidates(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Emit star edges for pairs within `max_distance`, using only pairs where probe > member."""
    for batch in batches:
        (probes, probe_offsets), (members, member_offsets) = map(
            _flatten, batch.columns
        )
        row_ids = offsets_to_segment_ids(probe_offsets)
        starts = member_offsets[row_ids]
        counts = np.diff(member_offsets)[row_ids]
        nodes = np.union1d(probes, members)
        roots = np.arange(len(nodes))
        for rows in slice_by_budget(counts, _ROWS_PER_BATCH):
            high = probes[rows].repeat(counts[rows])
            low = members[concat_ranges(starts[rows], counts[rows])]
            is_match = (
                np.bitwise_count((high ^ low).view(np.uint64)) <= max_distance
            ) & (high > low)
            union_components(
                roots,
                np.searchsorted(nodes, high[is_match]),
                np.searchsorted(nodes, low[is_match]),
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield nodes[non_roots], nodes[roots[non_roots]]


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _iter_uint64_arrays(batches: Batches) -> Iterator[np.ndarray]:
    return (batch.column(0).to_numpy().view(np.uint64) for batch in batches)


def _part_widths(num_parts: int) -> list[int]:
    return [len(range(part, BITS, num_parts)) for part in range(num_parts)]


def _estimate_uniform_costs(
    width: int, rows_per_key: float, max_distance: int
) -> np.ndarray:
    """Return a column vector of costs for thresholds -1 to `max_distance`, assuming uniform keys."""
    key_counts = np.cumsum(
        [0.0, *(comb(width, radius) for radius in range(max_distance + 1))]
    )
    return (key_counts * (_PROBE_COST + rows_per_key)).astype(np.float32)[:, None]


def _counter_indices(fingerprints: np.ndarray, bits: Bits) -> np.ndarray:
    """XOR-fold a bit partition's keys into counter indices, preserving Hamming adjacency."""
    folded = np.zeros(len(fingerprints), np.uint64)
    for position, bit in enumerate(bits):
        folded ^= ((fingerprints >> bit) & 1) << (position % _COUNTER_BITS)
    return folded.astype(np.intp)


@cache
def _build_flip_masks(bits: Bits, radius: int) -> np.ndarray:
    """Return every mask with at most `radius` of `bits` set, starting with the zero mask."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)
