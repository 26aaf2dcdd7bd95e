"""Mix sources according to target weights, interleaving them evenly throughout the output.

Each source's documents are shuffled, concatenated for as many passes as its target requires, and
split into fixed-size blocks. A van der Corput sequence, mapped through the sources' cumulative
shares, assigns a source to each slot, and a source's k-th slot holds its k-th block. Any contiguous
range of the mix is therefore within a logarithmic number of blocks of the target proportions.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.texts import WORD_PATTERN
from plantilla.operators.joins import lookup
from plantilla.operators.running import with_running_sum
from plantilla.sources.scratch import materialize

# Limit the number of sources, because one row per source is collected and broadcast.
MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


class Mix(NamedTuple):
    """The per-document totals and slot assignments of a mix. Sizes and offsets are in words.

    `documents` has one row per input row, with `doc_id`, `source`, `size`, `source_size`, the
    source's `target` and the number of words `taken`. Each row of `spans` maps `length` words of a
    document, beginning at `start`, to `offset` in the block at `slot`. Slots are consecutive from 0.
    """

    documents: DataFrame
    spans: DataFrame
    seed: int


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_passes: float = 2,
    block_size: int = 2_048,
    seed: int = 0,
) -> Mix:
    """Build a weighted mix of `volume` times the corpus size, with up to `max_passes` per source.

    `weights` is a mapping in which missing sources have zero weight, or a function that builds one
    from the sources sorted by code point, nulls last. Each source contributes its target rounded to
    the nearest word. Null is a valid source, null text has no words, and every row is a separate
    document regardless of its id. Other columns are ignored. The result depends on `seed` but not
    on input partitioning.
    """
    word_count = F.zeroifnull(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
    )
    sized_docs = materialize(
        docs.select(
            "doc_id",
            _source_column(),
            word_count.cast("long").alias("size"),
            _identity_hash(),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    source_sizes = _collect_source_sizes(sized_docs)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = compute_capped_targets(source_sizes, weights, volume, max_passes)
    quotas, n_slots = _compute_quotas(
        docs.sparkSession, source_sizes, targets, block_size
    )

    sized_docs = lookup(sized_docs, F.broadcast(quotas), "source")
    blocks = _assign_shuffled_blocks(
        sized_docs, block_size, max(source_sizes.values(), default=0), seed
    )
    spans = blocks.join(_schedule_blocks(quotas, n_slots), ["first_point", "block"])
    words_taken = spans.groupBy("row").agg(F.sum("length").alias("taken"))
    documents = sized_docs.join(words_taken, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )
    span_columns = [
        "slot",
        "offset",
        "doc_id",
        "start",
        "length",
        "source",
        "size",
        "pass",
        "draw",
    ]
    return Mix(documents, spans.select(span_columns), seed)


def select_mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each full row of `docs`, unchanged, once for every time it appears in `mix`.

    The document at a source's cutoff is included if at least half of it is in the mix. Rows with
    the same source, id and text appear equally often, and rows without words are dropped. Only the
    per-source cutoffs are broadcast, which avoids shuffling the texts.
    """
    midpoint_offset = F.expr("(size - 1) div 2") - F.col("start")
    midpoint_spans = mix.spans.where(
        (midpoint_offset >= 0) & (midpoint_offset < F.col("length"))
    )
    cutoffs = midpoint_spans.groupBy("source").agg(
        F.max(F.struct("pass", "draw")).alias("stop")
    )
    nonempty_docs = docs.where(F.col("text").cast("string").rlike(WORD_PATTERN))
    keyed_docs = nonempty_docs.select(
        _source_column(), _identity_hash(), F.struct("*").alias("row")
    )
    return (
        lookup(keyed_docs, F.broadcast(materialize(cutoffs)), "source")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), "stop.pass")))
        .where(F.struct("pass", _draw(mix.seed).alias("draw")) <= F.col("stop"))
        .select("row.*")
    )


def compute_capped_targets(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    volume: float,
    max_passes: float,
) -> dict[Source, Fraction]:
    """Allocate `volume` times the total word count by weight, redistributing any excess over a cap."""
    if volume < 0 or max_passes < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the volume, the passes and the weights cannot be negative")
    positive_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source)
    }
    remaining_words = Fraction(volume) * sum(source_sizes.values())
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(source_sizes, Fraction(0))
    for source in sorted(
        positive_weights,
        key=lambda source: source_sizes[source] / positive_weights[source],
    ):
        allocation = remaining_words * positive_weights[source] / remaining_weight
        targets[source] = min(allocation, Fraction(max_passes) * source_sizes[source])
        remaining_words -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _identity_hash() -> Column:
    return F.xxhash64("doc_id", "text").alias("identity")


def _draw(seed: int) -> Column:
    """Return a document's pseudorandom sort key, which differs on each pass."""
    return F.xxhash64("identity", F.col("pass").cast("long"), F.lit(seed))


def _collect_source_sizes(sized_docs: DataFrame) -> dict[Source, int]:
    source_sizes = sized_docs.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"cannot weigh over {MAX_SOURCES} sources; group them first")
    return dict(sorted(source_sizes, key=lambda row: (row[0] is None, row[0])))


def _compute_quotas(
    spark: SparkSession,
    source_sizes: Mapping[Source, int],
    targets: Mapping[Source, Fraction],
    block_size: int,
) -> tuple[DataFrame, int]:
    """Return per-source quotas, with one scheduling point per block, and the total point count."""
    word_quotas = [round(target) for target in targets.values()]
    point_offsets = list(
        accumulate((-(-count // block_size) for count in word_quotas), initial=0)
    )
    quotas = {
        "source": pa.array(list(source_sizes), pa.string()),
        "source_size": pa.array(list(source_sizes.values()), pa.int64()),
        "target": pa.array(
            [float(target) for target in targets.values()], pa.float64()
        ),
        "words": pa.array(word_quotas, pa.int64()),
        "first_point": pa.array(point_offsets[:-1], pa.int64()),
        "end_point": pa.array(point_offsets[1:], pa.int64()),
    }
    return spark.createDataFrame(pa.table(quotas)), point_offsets[-1]


def _assign_shuffled_blocks(
    sized_docs: DataFrame, block_size: int, max_source_size: int, seed: int
) -> DataFrame:
    """Split shuffled documents at block boundaries, returning one row per span within the quota."""
    passes = F.sequence(F.lit(0), F.expr("(words - 1) div source_size"))
    doc_passes = (
        sized_docs.where((F.col("size") > 0) & (F.col("words") > 0))
        .withColumn("pass", F.explode(passes))
        .withColumn("draw", _draw(seed))
        .withColumn("order", F.struct("draw", "row"))
    )
    # Split the running sum so that the largest source has roughly sqrt(row count) ranges.
    range_bits = max((max_source_size // 256).bit_length() // 2, 1)
    range_id = F.shiftright("draw", 64 - range_bits)
    with_offsets = with_running_sum(
        doc_passes, ["first_point", "pass"], "order", range_id, F.col("size")
    )

    doc_start = F.col("pass") * F.col("source_size") + F.col("earlier_sum")
    blocks = F.expr(f"sequence(begin div {block_size}, (stop - 1) div {block_size})")
    block_start = F.col("block") * block_size
    span_start = F.greatest("begin", block_start)
    return (
        with_offsets.withColumns(
            {"begin": doc_start, "stop": F.least(doc_start + F.col("size"), "words")}
        )
        .where(F.col("begin") < F.col("stop"))
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "start": span_start - F.col("begin"),
                "offset": span_start - block_start,
                "length": F.least("stop", block_start + block_size) - span_start,
            }
        )
    )


def _schedule_blocks(quotas: DataFrame, n_slots: int) -> DataFrame:
    """Assign a `slot` to each `block` of each source. Sources are keyed by `first_point`.

    Scaled by 2^bits, the first 2^bits van der Corput points are a permutation of range(2^bits), so
    each source gets exactly its quota of slots. Points beyond the last source are skipped.
    """
    bits = max(n_slots - 1, 1).bit_length()
    bit_reversal_sql = " + ".join(
        f"(((id >> {bit}) & 1) << {bits - 1 - bit})" for bit in range(bits)
    )
    points = quotas.sparkSession.range(2**bits).select(
        F.expr(bit_reversal_sql).alias("point")
    )

    def count_preceding_below(bound: str) -> Column:
        # Each set bit of a point corresponds to an evenly spaced grid of preceding points.
        # Counting the points on those grids ranks the slots without a sort.
        grid_counts = (
            f"((point >> {bit}) & 1)"
            f" * (({bound} - (point & {2**bit - 1}L) + {2 ** (bit + 1) - 1}L) >> {bit + 1})"
            for bit in range(bits)
        )
        return F.expr(" + ".join(grid_counts))

    # Bucket the points into at most 2^16 bands to turn the range join into an equi-join.
    shift = max(bits - 16, 0)
    bands = F.sequence(
        F.shiftright("first_point", shift), F.shiftright("end_point", shift)
    )
    banded_quotas = F.broadcast(quotas.withColumn("band", F.explode(bands)))
    return (
        points.join(banded_quotas, F.shiftright("point", shift) == F.col("band"))
        .where(
            (F.col("point") >= F.col("first_point"))
            & (F.col("point") < F.col("end_point"))
        )
        .select(
            "first_point",
            (
                count_preceding_below("end_point")
                - count_preceding_below("first_point")
            ).alias("block"),
            count_preceding_below(f"{n_slots}L").alias("slot"),
        )
    )
