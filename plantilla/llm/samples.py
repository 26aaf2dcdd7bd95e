"""Draw size-bounded samples of labelled documents for classifier training."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantilla.operators.groups import first_per_key

# Maximum sample rows per shard. Each shard ranks its ids and sums their text sizes independently.
_ROWS_PER_SHARE = 1_000


def count_ids_per_label(labels: DataFrame) -> DataFrame:
    """Return each label's `label_hash` and its approximate distinct id count as `ids`."""
    by_label = labels.dropna().groupBy(F.xxhash64("label").alias("label_hash"))
    return by_label.agg(F.approx_count_distinct("doc_id").alias("ids"))


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    per_label: bool = False,
    id_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Sample up to `max_rows` full texts totalling at most `max_bytes`, overall or `per_label`.

    `labels` has `doc_id` and `label`, and `docs` has `doc_id`, `text` and any other features. The
    result has the distinct joined rows without `doc_id`, plus a pseudorandom sort key, `draw`. It
    is independent of input partitioning. Null ids and labels are dropped, and duplicate ids keep
    the row that sorts first by label and features. The sample, or each label's sample if
    `per_label` is set, is in a single partition, ready for fitting.

    Pass the collected result of `count_ids_per_label` as `id_counts` to avoid an extra scan.
    """
    n_shards = ceil(max_rows / _ROWS_PER_SHARE)
    shard_keys = ["label", "_share"] if per_label else ["_share"]
    id_hash = F.xxhash64("doc_id")
    text_bytes = F.octet_length("text")
    id_count = (
        _label_id_count(labels, id_counts) if per_label else _total_id_count(labels)
    )
    sorted_candidates = F.sort_array(
        F.collect_set(F.struct(id_hash.alias("_draw"), "label", "doc_id"))
    )
    # Only the lowest hashes are sampled, so prefilter to a few times `max_rows` ids before ranking.
    sampled_ids = (
        labels.dropna()
        .where((id_hash / 2.0**64 + 0.5) * id_count <= 2 * max_rows + _ROWS_PER_SHARE)
        .withColumn("_share", F.pmod(id_hash, F.lit(n_shards)))
        .groupBy(*shard_keys)
        .agg(F.slice(sorted_candidates, 1, max_rows // n_shards).alias("_lowest"))
        .select("_share", F.inline("_lowest"))
        .drop("_draw")
    )

    columns = ["label", *(name for name in docs.columns if name != "doc_id")]
    matched_docs = docs.join(F.broadcast(sampled_ids), "doc_id").where(
        text_bytes <= max_bytes // n_shards
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy(*shard_keys).orderBy(id_hash)
    )
    within_budget = (
        first_per_key(matched_docs, ["doc_id"], columns)
        .withColumn("_spent", cumulative_bytes)
        .where(F.col("_spent") <= max_bytes // n_shards)
        .select(columns)
    )
    repartitioned = (
        within_budget.repartition("label")
        if per_label
        else within_budget.repartition(1)
    )
    return repartitioned.distinct().withColumn("draw", F.xxhash64(*columns))


def _total_id_count(labels: DataFrame) -> Column:
    return F.lit(labels.dropna().agg(F.approx_count_distinct("doc_id")).first()[0])


def _label_id_count(labels: DataFrame, id_counts: Mapping[int, int] | None) -> Column:
    # This collects one row per label, no more than the sampled ids that are broadcast anyway.
    counts = (
        dict(count_ids_per_label(labels).collect()) if id_counts is None else id_counts
    )
    label_hashes, label_counts = (
        F.lit([*values]).cast("array<long>") for values in (counts, counts.values())
    )
    return F.try_element_at(
        F.map_from_arrays(label_hashes, label_counts), F.xxhash64("label")
    )
