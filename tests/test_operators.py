"""Test generic operators against brute-force results, using groups that span partitions."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations
from random import Random
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from plantilla.functions.draws import DeterministicRandom
from plantilla.model.warehouse import VALID_FROM, VALID_TO
from plantilla.operators.components import find_components_by_shared_value
from plantilla.operators.cooccurrence import count_cooccurrences
from plantilla.operators.groups import top_n_with_ties
from plantilla.operators.joins import lookup
from plantilla.operators.numbering import number_rows
from plantilla.operators.ordering import (
    SLICE_COLUMN,
    find_skewed_keys,
    slice_skewed_keys,
    with_next,
    with_previous,
)
from plantilla.operators.running import (
    compute_mean_and_median,
    compute_value_ranks,
    with_running_max,
)
from plantilla.operators.sampling import stratified_sample
from plantilla.operators.versions import split_periods_by_versions
from plantilla.operators.writes import update_from, drop_key_conflicts
from tests.comparison import assert_same_rows
from tests.plan_checks import get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

_random = Random(5)
# Skewed (key, position, value) rows: about half have the key 'hot'.
ROWS = [
    (
        _random.choice(["a", "b", "z", *["hot"] * 3]),
        position,
        _random.randrange(-20, 40),
    )
    for position in _random.sample(range(1000), 300)
] + [("single", 0, 1)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, position int, value int")


def group_records_by_key(records=ROWS):
    """Return a position-to-value mapping for each key, ordered by position."""
    grouped = defaultdict(dict)
    for key, position, value in sorted(records):
        grouped[key][position] = value
    return grouped


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_ordered_for_any_partitioning(rows, partitions):
    numbered = number_rows(
        rows.repartition(partitions), ["key", "position"], "n", start=2**40
    )
    assert numbered.size == len(ROWS)
    expected = [
        (*row, row_number) for row_number, row in enumerate(sorted(ROWS), 2**40)
    ]
    assert_same_rows(numbered.rows.collect(), expected)


@pytest.mark.parametrize("threshold", [0, 100, 1000])
def test_lag_and_lead_span_slices_including_empty_ones(rows, threshold):
    sliced_df = slice_skewed_keys(
        rows, "key", ["position"], find_skewed_keys(rows, "key", threshold)
    )
    num_slices = sliced_df.where("key = 'hot'").select(SLICE_COLUMN).distinct().count()
    assert (
        num_slices >= 3
        if threshold < len(group_records_by_key()["hot"])
        else num_slices == 1
    )
    filtered_df = sliced_df.where("position NOT BETWEEN 200 AND 800")
    for add_neighbour in (with_previous, with_next):
        filtered_df = add_neighbour(filtered_df, "key", ["position"], ["position"])
    expected = []
    for key, values in group_records_by_key(
        [row for row in ROWS if not 200 <= row[1] <= 800]
    ).items():
        padded = [None, *values, None]
        expected += [(key, *padded[index : index + 3]) for index in range(len(values))]
    result_df = filtered_df.select(
        "key", "previous.position", "position", "next.position"
    )
    assert_same_rows(result_df.collect(), expected)


def test_ranks_and_medians_are_exact_across_blocks(rows):
    block = F.floor(F.col("value") / 7)
    values = {
        key: list(group.values()) for key, group in group_records_by_key().items()
    }
    expected_ranks = [
        (
            key,
            value,
            sum(other < value for other in group),
            group.count(value),
            len(group),
        )
        for key, group in values.items()
        for value in set(group)
    ]
    assert_same_rows(
        compute_value_ranks(rows, ["key"], "value", block).collect(), expected_ranks
    )
    expected_stats = [
        (key, len(group), mean(group), median(group)) for key, group in values.items()
    ]
    assert_same_rows(
        compute_mean_and_median(rows, ["key"], "value", block).collect(), expected_stats
    )


def test_running_max_propagates_across_blocks(rows):
    block = F.floor(F.col("position") / 100)
    result_df = with_running_max(rows, ["key"], "position", block, F.col("value"))
    expected = [
        (
            key,
            pos,
            group[pos],
            max((group[p] for p in group if p < pos), default=None),
            group_max,
        )
        for key, group in group_records_by_key().items()
        for group_max in [max(group.values())]
        for pos in group
    ]
    assert_same_rows(result_df.collect(), expected)


def test_top_n_includes_all_ties(rows):
    ranked = [
        (*row, 1 + sum(k == row[0] and v > row[2] for k, _, v in ROWS)) for row in ROWS
    ]
    expected = [row for row in ranked if row[-1] <= 6]
    assert_same_rows(top_n_with_ties(rows, ["key"], "value", 6).collect(), expected)


def test_stratified_sample_has_exact_sizes_and_is_independent_of_partitioning(spark):
    df = spark.range(1000).withColumn(
        "stratum", F.when(F.col("id") > 0, F.col("id") > 600)
    )

    def collect_sample(input_df, seed, size=1000):
        sample_df = stratified_sample(
            input_df, ["stratum"], 7, DeterministicRandom(seed, "id"), size
        )
        return sorted(sample_df.collect())

    sample = collect_sample(df, seed=1)
    assert Counter(row.stratum for row in sample) == {None: 1, False: 86, True: 57}
    assert math.isclose(sum(row.weight for row in sample), 1000)
    assert (
        sample
        == collect_sample(df.repartition(5), seed=1, size=0)
        != collect_sample(df, seed=2)
    )


@pytest.mark.parametrize(("minimum", "tile_size"), [(1, 4), (3, 4), (5, 256)])
def test_cooccurrence_counts_are_exact_with_tiling_and_large_baskets(
    spark, minimum, tile_size
):
    rng = Random(minimum)
    baskets = [rng.sample(range(30), size) for size in [30, 30, 25, *range(1, 15)]]
    records = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    support = Counter(item for _, item in records)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, support[a], support[b])
        for (a, b), n in pair_counts.items()
        if n >= minimum
    ]
    df = spark.createDataFrame(records, "who int, what int")
    assert_same_rows(
        count_cooccurrences(df, "who", "what", minimum, tile_size).collect(), expected
    )


def test_connected_components_handle_long_chains_and_skewed_values(spark):
    chain = Random(3).sample(range(100, 160), 60)
    edges = [
        (node, index + offset) for index, node in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(node, -1) for node in range(200, 300)] + [(7, -2), (7, -2), (8, -3)]
    df = spark.createDataFrame(edges, "node int, value int")
    result_df = find_components_by_shared_value(df, "node", "value")
    expected = [(node, 100) for node in chain] + [
        (node, 200) for node in range(200, 300)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_periods_split_at_version_starts_and_join_only_valid_versions(spark):
    def month_start(month):
        return month and datetime(2024, month, 1)

    def make_df(*records):
        schema = f"key string, {VALID_FROM} timestamp_ntz, {VALID_TO} timestamp_ntz, tag string"
        return spark.createDataFrame(
            [(k, month_start(a), month_start(b), t) for k, a, b, t in records], schema
        )

    periods_df = make_df(
        ("k", 1, 3, "early"), ("k", 5, None, "in the gap"), ("other", 1, 2, "unknown")
    )
    versions_df = make_df(("k", 2, 4, "old"), ("k", 6, None, "new"))
    result_df = split_periods_by_versions(
        periods_df, versions_df, "key", {"name": "tag"}
    )
    assert_same_rows(
        result_df.select(
            "tag", F.month(VALID_FROM), F.month(VALID_TO), "name"
        ).collect(),
        [
            ("early", 1, 2, None),
            ("early", 2, 3, "old"),
            ("in the gap", 5, 6, None),
            ("in the gap", 6, None, "new"),
            ("unknown", 1, 2, None),
        ],
    )


def test_update_can_set_null_and_insert_keeps_first_row_per_key(spark):
    def make_df(*records):
        return spark.createDataFrame(records, "key int, value int")

    target_df = make_df((1, 10), (2, 20))
    updated_df = update_from(target_df, make_df((1, None), (3, 30)), ["key"])
    assert_same_rows(updated_df.collect(), [(1, None), (2, 20)])
    inserts_df = drop_key_conflicts(
        make_df((2, 0), (3, 9), (3, 8)), target_df, ["key"], ["value"]
    )
    assert_same_rows(inserts_df.collect(), [(3, 8)])


def test_lookup_against_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id"))
    )
    joined_df = (
        lookup(df, df.groupBy("key").count(), "key").groupBy("key").max("id", "count")
    )
    assert len(joined_df.collect()) == 10_001
    assert "skew=true" in get_physical_plan(joined_df)
