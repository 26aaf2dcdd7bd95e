"""Find near-duplicate vectors with an exact range join on the unit sphere.

A cosine similarity of at least t equals a distance of at most r = sqrt(2 - 2t). Each vector is
assigned to the Voronoi cell of its nearest pivot, its primary cell. If two neighbours are in
different cells, the triangle inequality bounds the sum of their distances to the boundary between
those cells by r, so one of them is within r / 2 of it. A vector is therefore replicated only to
cells whose boundary is that close, and each cell is joined independently. If both vectors of a pair
are replicated to each other's cell, the pair is counted only in the cell with the lower index.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantilla.llm.arrays import lengths_to_offsets, slice_by_budget, union_components
from plantilla.llm.links import find_connected_components
from plantilla.llm.tasks import Batches, Columns, map_batches, map_groups
from plantilla.operators.joins import lookup
from plantilla.sources.scratch import materialize

MIN_COSINE = 0.98

_CELL_KEY = ["label", "width", "pivot"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_VALUES_PER_BATCH = 2**20
# Pivots are broadcast, so they are truncated to this many dimensions. Any point is a valid pivot.
_PIVOT_WIDTH = 2_048
# Slack so that rounding errors may add an unnecessary replica but never drop a required one.
_TOLERANCE = 1e-6


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_size: int = 2_048,
    max_pivots: int = 2_048,
    slice_size: int = 4_096,
) -> DataFrame:
    """Match rows with the same `label` and an `embedding` similarity of at least `min_cosine`.

    Returns for every row its `vec_id`; `n_links`, the number of other rows it matches directly;
    `component_id`, the lowest id in its connected component; and `kept`, whether the row has that id.

    Rows with a null label never match, nor do vectors that are null, empty or zero or that contain
    a null or non-finite value. Vectors of different dimensions never match. Duplicate rows match
    each other. A row with a null id is matched normally but never kept. Other columns are ignored.

    Each label uses one pivot per `cell_size` vectors, up to `max_pivots`. A task compares two slices
    of a cell at a time, each of up to about `slice_size` vectors. These three tuning parameters do
    not affect the result.
    """
    dedup_key = ["label", "embedding"]
    points = materialize(
        vectors.where(_is_valid_vector())
        .groupBy(dedup_key)
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("point", F.monotonically_increasing_id())
    )
    cells = _assign_cells(points, sqrt(2 - 2 * min_cosine), cell_size, max_pivots)
    tiles = _assign_tiles(
        points.select("point", "copies", "embedding"), cells, slice_size
    )
    schema = "high long, low long, partners long"
    edges = materialize(
        map_groups(
            tiles,
            [*_CELL_KEY, "first", "last"],
            lambda tile: _link_similar_in_tile(tile, min_cosine),
            schema,
        )
    )

    degrees = edges.groupBy(F.col("high").alias("point")).agg(
        F.sum("partners").alias("partners")
    )
    matched = materialize(
        find_connected_components(edges, "point")
        .join(degrees, "point")
        .join(points.drop(*dedup_key), "point")
    )
    component_ids = matched.groupBy("group").agg(F.min("first_id").alias("group_id"))
    memberships = lookup(matched, component_ids, "group").select(
        "point", "partners", "group_id"
    )
    point_results = points.join(memberships, "point", "left").select(
        *_digest_columns(),
        (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("group_id", "first_id").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup(
        vectors.select("vec_id", *_digest_columns()),
        point_results,
        _DIGEST_COLUMNS,
        "left",
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
    )


def _digest_columns() -> list[Column]:
    """Return a 128-bit join key from a row to its point, to avoid shuffling the embedding."""
    hash_inputs = [F.isnull("label"), "label", F.size("embedding"), "embedding"]
    return [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name) for name in _DIGEST_COLUMNS
    ]


def _is_valid_vector() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.col("label").isNotNull() & is_finite & is_nonzero


def _assign_cells(
    points: DataFrame, radius: float, cell_size: int, max_pivots: int
) -> DataFrame:
    """Return a row for each point's primary and replica cells, with the primary pivot as `home`.

    On the primary row, `earlier_visits` lists the point's replica cells with a lower pivot index.
    """
    num_pivots = F.least(F.ceil(F.count("*") / cell_size), F.lit(max_pivots))
    pivot_counts = materialize(points.groupBy("label").agg(num_pivots.alias("pivots")))
    required_pivots = pivot_counts.agg(F.max("pivots")).first()[0] or 0
    pivots = points.sparkSession.sparkContext.broadcast(
        _choose_pivots(points, required_pivots)
    )

    def assign_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            widths = batch["embedding"].value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                rows = batch.filter(widths == width)
                yield from _place(
                    rows, _resize_and_normalize(pivots.value, width), radius
                )

    label_type = points.schema["label"].dataType.simpleString()
    schema = (
        f"point long, label {label_type}, width int, pivot int,"
        " resident boolean, home int, earlier_visits array<int>"
    )
    with_pivot_counts = lookup(
        points.select("point", "label", "embedding"), pivot_counts, "label"
    )
    return materialize(map_batches(with_pivot_counts, assign_batches, schema))


def _choose_pivots(points: DataFrame, num_pivots: int) -> np.ndarray:
    """Select pivots from a sample by farthest-first traversal, so any prefix is well spread."""
    fraction = min((3 * num_pivots + 50) / max(points.count(), 1), 1.0)
    sample = (
        points.sample(fraction, seed=0)
        .orderBy(F.xxhash64("point"))
        .limit(2 * num_pivots)
    )
    sample = sample.select(F.slice("embedding", 1, _PIVOT_WIDTH)).toArrow().column(0)
    width = pc.max(pc.list_value_length(sample)).as_py() or 1
    candidates = np.zeros((len(sample), width))
    for row, vector in enumerate(sample):
        candidates[row, : len(vector)] = vector.values
    candidates = _resize_and_normalize(_scale_rows(candidates), width)
    selected = []
    max_similarity = np.full(len(candidates), -np.inf)
    for _ in range(num_pivots):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, candidates @ candidates[selected[-1]]
        )
    return candidates[selected]


def _resize_and_normalize(vectors: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad rows to `width`, then L2-normalise the non-zero rows."""
    vectors = np.pad(
        vectors[:, :width], [(0, 0), (0, max(width - vectors.shape[1], 0))]
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _place(
    batch: pa.RecordBatch, pivots: np.ndarray, radius: float
) -> Iterator[Columns]:
    """Assign each vector to its primary cell and to cells with a boundary within `radius` / 2."""
    pivot_ids = np.arange(len(pivots))
    width = pivots.shape[1]
    sq_norms = (pivots**2).sum(axis=1)
    for chunk_slice in slice_by_budget(
        np.full(len(batch), len(pivots) + width), _VALUES_PER_BATCH
    ):
        chunk = batch[chunk_slice]
        similarity = (
            _resize_and_normalize(_to_scaled_matrix(chunk["embedding"]), width)
            @ pivots.T
        )
        similarity[pivot_ids >= chunk["pivots"].to_numpy()[:, None]] = -np.inf
        primary = similarity.argmax(axis=1)
        pivot_dists = np.sqrt(
            np.maximum(
                sq_norms[primary, None] + sq_norms - 2 * pivots[primary] @ pivots.T, 0
            )
        )
        near_boundary = (
            similarity.max(axis=1)[:, None] - similarity
            <= radius / 2 * pivot_dists + _TOLERANCE
        )
        row, cell = np.nonzero(near_boundary)
        is_primary = cell == primary[row]
        is_lower = cell < primary[row]
        counts = np.bincount(row[is_lower], minlength=len(chunk))
        lower_cells = pa.ListArray.from_arrays(
            lengths_to_offsets(counts[row] * is_primary), cell[is_lower]
        )
        assigned = chunk.select(["point", "label"]).take(row)
        yield *assigned.columns, np.full(len(row), width), cell, is_primary, primary[
            row
        ], lower_cells


def _assign_tiles(points: DataFrame, cells: DataFrame, slice_size: int) -> DataFrame:
    """Split each cell into slices and assign each point to the tiles (slice pairs) of its slice.

    Replicas are sliced separately and compared only with primary points, so a cell's shuffle volume
    is linear rather than quadratic in its replica count. The first replica slice needs no tiles of
    its own: it is added to the diagonal tiles, where a primary slice is compared with itself.
    """
    is_primary, primary_slices, replica_slices = map(
        F.col, ("resident", "home_slices", "guest_slices")
    )
    slice_counts = cells.groupBy(_CELL_KEY).agg(
        F.ceil(F.count_if(is_primary) / slice_size).alias("home_slices"),
        F.greatest(F.ceil(F.count_if(~is_primary) / slice_size), F.lit(1)).alias(
            "guest_slices"
        ),
    )
    bucket = F.pmod(
        F.xxhash64("point"),
        F.when(is_primary, primary_slices).otherwise(replica_slices),
    )
    num_tiles = primary_slices + F.when(is_primary, replica_slices - 1).otherwise(0)
    slice_id = (
        F.when(is_primary, bucket)
        .when(bucket == 0, F.col("other"))
        .otherwise(primary_slices + bucket - 1)
    )
    return (
        lookup(cells, slice_counts.where(primary_slices > 0), _CELL_KEY)
        .join(points, "point")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumn("slice", slice_id)
        .withColumns(
            {"first": F.least("slice", "other"), "last": F.greatest("slice", "other")}
        )
        .drop("home_slices", "guest_slices", "other")
    )


def _link_similar_in_tile(tile: pa.Table, min_cosine: float) -> Columns:
    """Return each matched point with its component's lowest point and its degree within the tile."""
    tile = tile.sort_by("point")
    point_ids, copies, is_primary, primary_cells, slice_ids = (
        tile[name].to_numpy()
        for name in ("point", "copies", "resident", "home", "slice")
    )
    lower_cells = tile["earlier_visits"].combine_chunks()
    replica_keys = _encode_visit_keys(
        lower_cells.value_parent_indices().to_numpy(), lower_cells.flatten().to_numpy()
    )
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    first = tile["first"][0].as_py()
    last = tile["last"][0].as_py()
    for left_slice, right_slice in {(first, last), (last, first)}:
        left_rows = np.flatnonzero(is_primary & (slice_ids == left_slice))
        right_rows = np.flatnonzero(slice_ids == right_slice)
        right_vectors = vectors[right_rows].T
        for chunk_slice in slice_by_budget(
            np.full(len(left_rows), len(right_rows)), _VALUES_PER_BATCH
        ):
            chunk = left_rows[chunk_slice]
            cosines = (
                vectors[chunk]
                @ right_vectors
                / np.outer(norms[chunk], norms[right_rows])
            )
            row, column = np.nonzero(cosines >= min_cosine)
            left, right = chunk[row], right_rows[column]
            dedup_mask = left < right
            cross_cell = ~is_primary[right]
            dedup_mask[cross_cell] = ~np.isin(
                _encode_visit_keys(left[cross_cell], primary_cells[right[cross_cell]]),
                replica_keys,
            )
            left, right = left[dedup_mask], right[dedup_mask]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            union_components(roots, left, right)
    has_match = degrees > 0
    return point_ids[has_match], point_ids[roots[has_match]], degrees[has_match]


def _encode_visit_keys(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (rows.astype(np.int64) << 32) | pivots


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    return _scale_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _scale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to prevent overflow when squaring, without rounding error."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
