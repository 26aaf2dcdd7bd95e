"""Test the embedding range join against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from plantilla.definitions import load_sql_definition
from plantilla.llm import jobs
from plantilla.llm.embeddings import _place, _assign_tiles, find_near_duplicate_vectors
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.brute_force import min_component_ids
from tests.llm.corpus import make_df, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.usefixtures("many_partitions")
def test_edges_across_cells_and_tiles_are_counted_once(spark):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(700, 4))
    cluster = 1 + rng.normal(0, 0.1, (150, 4))
    vectors = np.vstack([scattered, cluster, scattered[:30], 3 * scattered[:20]])
    labels = rng.integers(0, 2, len(vectors))
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = min_component_ids(ids, adjacency)
    expected = zip(
        ids,
        adjacency.sum(axis=1) - 1,
        component_ids,
        np.equal(ids, component_ids),
        strict=True,
    )

    df = make_df(
        spark, zip(ids, vectors.tolist(), labels.tolist(), strict=True), VECTOR_SCHEMA
    )
    actual = find_near_duplicate_vectors(df, cell_size=25, max_pivots=12, slice_size=10)
    assert_same_rows(actual.collect(), list(expected))


def test_invalid_vectors_have_no_matches_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(200, [1.0, 0.0], None), (201, [1.0, 0.0], None), (202, [1.0, 0.0], 2)]
    rows += [(203, [1.0, 0.0, 0.0], 1), (204, [49.0, -9.0, -3.0, -3.001], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [(1, [1.0, 0.0, 0.0, 0.0], 1), (2, [49.0, 9.0, 3.0, 3.0], 1)]
    expected += [(1, 1, 1, True), (2, 1, 1, False)]
    rows += [
        (4, [1e300, 0.0], 1),
        (4, [1e300, 0.0], 1),
        (3, [1e-300, -0.0], 1),
        (None, [2, 0], 1),
    ]
    expected += [
        (4, 3, 3, False),
        (4, 3, 3, False),
        (3, 3, 3, True),
        (None, 3, 3, False),
    ]

    df = with_conflicting_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "point", "kept", "usable"
    )
    assert_same_rows(
        find_near_duplicate_vectors(df, cell_size=2, slice_size=2).collect(), expected
    )


def test_vector_is_replicated_only_within_half_radius_of_cell_boundary():
    offsets = np.array([-0.19, -0.11, -0.09, 0.09, 0.11, 0.19])
    vectors = np.column_stack([offsets, np.sqrt(1 - offsets**2)]).tolist()
    columns = {
        "point": range(6),
        "label": [1] * 6,
        "embedding": vectors,
        "pivots": [2] * 6,
    }
    (assignments,) = _place(
        pa.record_batch(columns), np.array([[-1.0, 0], [1, 0]]), radius=0.2
    )
    point_ids, *_, is_home_cell, _, earlier_replica_cells = assignments
    assert point_ids.filter(~is_home_cell).to_pylist() == [2, 3]
    assert earlier_replica_cells.filter(is_home_cell).to_pylist() == [
        [],
        [],
        [],
        [0],
        [],
        [],
    ]


def test_finds_near_threshold_pairs_across_cell_boundaries(spark):
    planes = np.linalg.qr(np.random.default_rng(1).normal(size=(1_000, 16, 2))).Q
    cosines = np.resize([0.98 + 1e-9, 0.98 + 1e-9, 0.98 - 1e-9], (len(planes), 1))
    rotated = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    vectors = np.vstack([planes[..., 0], rotated])
    expected = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1

    df = make_df(
        spark,
        [(n, vector, 1) for n, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )
    actual = find_near_duplicate_vectors(df, cell_size=40).select("vec_id", "n_links")
    assert (
        dict(actual.collect()) == dict(enumerate(expected))
        and expected.sum() == 2 * 667
    )


def test_tiles_pair_replicas_only_with_home_cell_points(spark):
    points = spark.range(1_010).toDF("point")
    cells = points.selectExpr(
        "*", "1 label", "2 width", "0 pivot", "point < 10 resident"
    )
    assignment_counts = (
        _assign_tiles(points, cells, slice_size=10).groupBy("resident").count()
    )
    assert dict(assignment_counts.collect()) == {False: 1_000, True: 10 * 100}


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)).collect() == []
    )


def test_sample_groups_match_sql_definition(spark, sample_dir):
    groups = jobs.embedding_groups(spark, sample_dir)
    assert_matches_sql(groups, load_sql_definition("embedding_groups"), sample_dir)
