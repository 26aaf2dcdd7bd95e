"""Pack documents into fixed-length training sequences, splitting only oversized documents.

Pieces are ranked by length and assigned to shards round-robin, so every shard has the same length
distribution as the corpus and packs about as efficiently. Each shard is optimised by an island-model
genetic algorithm with one Spark group per island. The best packings migrate around a ring of
islands between epochs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from plantilla.llm.genetic import Island, Packing
from plantilla.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    iter_text_chunks,
    sanitized_text,
)
from plantilla.llm.tokens import read_vocabulary, worker_encoder
from plantilla.operators.numbering import number_rows
from plantilla.session import get_shuffle_partitions
from plantilla.sources.scratch import materialize

_INDIVIDUAL_SCHEMA = "shard long, island int, sizes array<int>, packing array<int>"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. An island breeds `children` per epoch unless provably optimal."""

    shard_size: int = 8_192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 20
    seed: int = 0


DEFAULT_SEARCH_CONFIG = SearchConfig()


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row, append `eos_token_id` and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, a zero-based `piece`, `start`, `length` and `ids` as little-endian 32-bit
    integers. Only a document's first piece can be shorter than `capacity`. Null text is treated as
    empty and yields only the end token. Every row is a separate document, even if it is a duplicate
    or has a null id. Other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_vocabulary = spark.sparkContext.broadcast(
        read_vocabulary(tokenizer_path, spark)
    )

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            token_ids, offsets = worker_encoder(broadcast_vocabulary.value).ids(
                chunk["text"]
            )
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            piece_lengths = np.minimum(piece_ends, capacity)
            buffers = [
                None,
                pa.py_buffer(4 * lengths_to_offsets(piece_lengths)),
                pa.py_buffer(token_ids),
            ]
            piece_bytes = pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            )
            yield chunk["doc_id"].take(
                doc_indices
            ), piece_indices, piece_ends - piece_lengths, piece_lengths, piece_bytes

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Bin-pack pieces into sequences, adding each piece's `sequence_id` and `offset`.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns pass
    through, and existing output columns are overwritten. Offsets are contiguous from 0. No shard
    uses more sequences than best-fit decreasing, and the result is independent of input partitioning.
    """
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece")
        )
    )
    order_by = ["length", "doc_id", "piece", "row"]
    sort_keys = indexed_pieces.select(
        "row", "piece.length", "piece.doc_id", "piece.piece"
    )
    ranked = number_rows(sort_keys, order_by, "rank", start=0).rows.select(
        "row", "rank", "length"
    )
    short_assignments = _pack_short_pieces(
        ranked.where(F.col("length") < capacity), capacity, search
    )
    assignments = ranked.join(short_assignments, "rank", "left").select(
        "row",
        F.coalesce("sequence_id", "rank").alias("sequence_id"),
        F.zeroifnull("offset").alias("offset"),
    )
    return indexed_pieces.join(assignments, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's `ids`, with the `doc_ids` and `lengths` of its pieces in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _pack_short_pieces(
    short_pieces: DataFrame, capacity: int, search: SearchConfig
) -> DataFrame:
    """Pack the pieces shorter than `capacity`. Their ranks must be consecutive from 0."""
    shards = max(ceil(short_pieces.count() / search.shard_size), 1)
    individuals = (
        short_pieces.groupBy((F.col("rank") % shards).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.col("length").cast("int"))).alias("sizes"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(search.islands - 1)))
        )
    )
    # Islands are small but CPU-heavy, so fix the partition count to prevent size-based coalescing.
    n_partitions = min(
        get_shuffle_partitions(short_pieces.sparkSession), shards * search.islands
    )
    for epoch in range(search.epochs):
        evolve = partial(_evolve_island, capacity=capacity, search=search, epoch=epoch)
        repartitioned = individuals.repartition(n_partitions, "shard", "island")
        individuals = map_groups(
            repartitioned, ["shard", "island"], evolve, _INDIVIDUAL_SCHEMA
        )
    assign = partial(_assign_sequences, capacity=capacity, shards=shards)
    return map_groups(
        individuals, ["shard"], assign, "rank long, sequence_id long, offset long"
    )


def _evolve_island(
    group: pa.Table, capacity: int, search: SearchConfig, epoch: int
) -> Columns:
    """Evolve an island for one epoch and migrate a copy of its best packing to the next island."""
    shard_id = group["shard"][0].as_py()
    island_id = group["island"][0].as_py()
    sizes = group["sizes"][0].values.to_numpy()
    island = Island(sizes, capacity, (search.seed, shard_id, island_id, epoch))
    parents = _extract_packings(group) if epoch else island.found(search.population)
    survivors = island.evolve(parents, search.population, search.children)
    target_islands = [island_id] * len(survivors) + [(island_id + 1) % search.islands]
    return (
        [shard_id] * len(target_islands),
        target_islands,
        [sizes] * len(target_islands),
        [*survivors, survivors[0]],
    )


def _assign_sequences(group: pa.Table, capacity: int, shards: int) -> Columns:
    """Apply a shard's best packing, using the rank of each sequence's first piece as its id."""
    island = Island(group["sizes"][0].values.to_numpy(), capacity)
    best_packing = min(
        _extract_packings(group),
        key=lambda packing: (island.cost(packing), packing.tobytes()),
    )
    piece_indices = np.argsort(best_packing, kind="stable")
    first_in_sequence = lengths_to_offsets(np.bincount(best_packing))[
        best_packing[piece_indices]
    ]
    ranks = group["shard"][0].as_py() + piece_indices * shards
    starts = lengths_to_offsets(island.sizes[piece_indices])[:-1]
    return ranks, ranks[first_in_sequence], starts - starts[first_in_sequence]


def _extract_packings(group: pa.Table) -> list[Packing]:
    return [packing.values.to_numpy() for packing in group["packing"]]
