"""Near-duplicate detection for embeddings using an exact, tiled cosine similarity join.

Distinct vectors are sorted along the leading principal axes and partitioned into tiles of bounded
size. Tile pairs whose bounding boxes are too far apart are pruned. For the rest, a task accumulates
dot products in principal-axis order and prunes a vector pair as soon as its suffix norms show that
it cannot reach the threshold. Tasks return counts and spanning trees rather than all pairs.

Pruning causes no false negatives, but its effectiveness depends on the data. Without dominant axes
few tiles are pruned, and the cost, though low per pair, is quadratic in the distinct vector count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    unhex,
)

from mirqam.llm.components import DisjointSets, with_components
from mirqam.operators.ranking import with_running_totals
from mirqam.operators.skew import join_skewed
from mirqam.sources.scratch import materialize

MIN_COSINE = 0.95
MAX_TILE_VALUES = 1 << 21

_SORTED_AXES = 3
_FIRST_STAGE_AXES = 16
_BLOCK_ROWS = 512
# Well above the rounding error of a rotation, so pruning never drops a true match.
_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = MIN_COSINE,
    max_tile_values: int = MAX_TILE_VALUES,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row, including duplicates.

    ``n_links`` counts the other rows with a cosine similarity of at least ``min_cosine``, computed
    in double precision. ``component_id`` is the minimum id in the row's connected component, and
    ``kept`` is true if that is the row's own id; null ids sort last. Vectors that are null, empty
    or all zero, or contain a null or non-finite value, match nothing. Vectors of different
    dimensions never match. Other columns are not read, and empty input yields an empty result.

    Each task holds two tiles of about ``max_tile_values`` values. Larger tiles reduce shuffling.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"the cosine must be above 0 and at most 1, not {min_cosine}")
    df = df.select(col(id_col).alias("vec_id"), col(vector_col).alias("vector"))
    is_valid = _is_finite_nonzero("vector")
    hashed = df.filter(is_valid).withColumn("digest", _hash_vector("vector"))
    points = hashed.groupBy("digest", "vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    points = points.withColumns(
        {"node": monotonically_increasing_id(), "size": size("vector")}
    )
    points = materialize(points, "distinct-vectors")

    matches = materialize(
        _find_similar_pairs(points, min_cosine, max_tile_values), "tile-results"
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = with_components(
        points.drop("vector", "size"), matches.select("node", "other")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    nodes = materialize(
        nodes.join(degrees, "node", "left").withColumn("n_links", n_links), "nodes"
    )

    valid_df = join_skewed(hashed.drop("vector"), nodes, "digest", weight="copies")
    invalid_df = df.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    result = valid_df.select("vec_id", "n_links", "component_id").union(invalid_df)
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def compute_principal_axes(points: DataFrame, dim: int) -> np.ndarray:
    """Return the principal axes of the length-``dim`` vectors as columns, dominant axis first."""

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["vector"], dim))
            moments += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.flat[flat_indices]}
        )

    vectors = points.filter(size("vector") == dim).select("vector")
    partial_sums = vectors.mapInArrow(
        compute_second_moments, "cell long, moment double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    lower_triangle = np.zeros((dim, dim))
    lower_triangle.flat[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    return np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1].copy()


@dataclass(frozen=True)
class _CosineComparator:
    """Executor-side cosine comparison. Only vectors with the dimension of ``axes`` are rotated."""

    axes: np.ndarray
    min_cosine: float

    def leading_coordinates(self, vectors: pa.Array) -> pa.Array:
        """Project the unit vectors onto the leading axes used to sort the tiles."""
        dims = pc.list_value_length(vectors).to_numpy()
        coordinates = np.zeros((len(vectors), _SORTED_AXES))
        for dim in np.unique(dims):
            rotated = self._rotate(_to_scaled_matrix(vectors.filter(dims == dim), dim))
            coordinates[dims == dim, :dim] = rotated[:, :_SORTED_AXES]
        return pa.array(list(coordinates), pa.list_(pa.float64()))

    def compare_tiles(self, tiles: pa.Table) -> pa.Table:
        """Return the match count and local root of each matched vector in one or two tiles."""
        tiles = tiles.sort_by("position")
        tile_ids, nodes, copies = (
            tiles[name].to_numpy() for name in ("tile", "node", "copies")
        )
        vectors = _to_scaled_matrix(tiles["vector"], len(tiles["vector"][0]))
        degrees = np.zeros(len(nodes), np.int64)
        sets = DisjointSets(len(nodes))
        for rows, cols, is_match in self._linked_blocks(
            vectors, np.sum(tile_ids == tile_ids[0])
        ):
            degrees[rows] += is_match @ copies[cols]
            degrees[cols] += copies[rows] @ is_match
            left, right = np.nonzero(
                is_match & (sets.find(rows)[:, None] != sets.find(cols))
            )
            sets.union(rows[left], cols[right])
        matched = np.flatnonzero(degrees)
        return pa.table(
            {
                "node": nodes[matched],
                "other": nodes[sets.find(matched)],
                "links": degrees[matched],
            }
        )

    def _linked_blocks(
        self, vectors: np.ndarray, first_tile_size: int
    ) -> Iterator[tuple]:
        stages = _build_bound_factors(self._rotate(vectors))
        norms = np.linalg.norm(vectors, axis=1)
        for rows in _iter_blocks(0, first_tile_size):
            start = first_tile_size if first_tile_size < len(vectors) else rows[0]
            for cols in _iter_blocks(start, len(vectors)):
                left, right = self._within_reach(stages, rows, cols)
                if len(left):
                    dot_products = vectors[left] @ vectors[right].T
                    cosines = dot_products / np.outer(norms[left], norms[right])
                    yield left, right, (cosines >= self.min_cosine) & (
                        left[:, None] < right
                    )

    def _within_reach(self, stages: list, rows: np.ndarray, cols: np.ndarray) -> tuple:
        """Return the rows and columns with a pair whose cosine upper bound meets the threshold."""
        upper_bound = None
        for left, right in stages:
            delta = left[rows] @ right[cols].T
            upper_bound = delta if upper_bound is None else upper_bound + delta
            is_candidate = upper_bound >= self.min_cosine - _TOLERANCE
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            rows, cols = rows[row_mask], cols[col_mask]
            if not len(rows):
                break
            upper_bound = upper_bound[row_mask][:, col_mask]
        return rows, cols

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (
            _l2_normalize(vectors) @ self.axes
            if vectors.shape[1] == len(self.axes)
            else _l2_normalize(vectors)
        )


def _build_bound_factors(rotated: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build per-stage factors whose products sum to progressively tighter cosine upper bounds.

    Each stage adds the exact dot product over its own axes and the product of the suffix norms
    (the Cauchy-Schwarz bound), and subtracts the previous stage's product of suffix norms.
    """
    dim = rotated.shape[1]
    stages = []
    prev_norms = np.zeros((len(rotated), 1))
    start, stop = 0, max(_FIRST_STAGE_AXES, dim // 8)
    while stop < dim:
        suffix_norms = np.linalg.norm(rotated[:, stop:], axis=1, keepdims=True)
        shared = [rotated[:, start:stop], suffix_norms]
        stages.append(
            (np.hstack([*shared, prev_norms]), np.hstack([*shared, -prev_norms]))
        )
        start = stop
        stop = 2 * stop
        prev_norms = suffix_norms
    return stages


def _find_similar_pairs(
    points: DataFrame, min_cosine: float, max_tile_values: int
) -> DataFrame:
    most_common = points.groupBy("size").count().orderBy(desc("count"), "size").first()
    dim, count = most_common or (1, 0)
    comparator = _CosineComparator(compute_principal_axes(points, dim), min_cosine)
    radius = math.sqrt(2 * (1 - min_cosine + _TOLERANCE))

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return comparator.leading_coordinates(vectors)

    def compare(tiles: pa.Table) -> pa.Table:
        return comparator.compare_tiles(tiles)

    # Split small inputs into more tiles than memory requires, so each core gets a few tile pairs.
    min_tiles = math.isqrt(8 * points.sparkSession.sparkContext.defaultParallelism)
    tile_values = min(
        max_tile_values, dim * max(_BLOCK_ROWS, math.ceil(count / min_tiles))
    )
    projected = points.select(
        "node", "copies", "size", "vector", project("vector").alias("leading")
    )
    tiled = materialize(_assign_tiles(projected, radius, tile_values), "tiles")

    pairs = _find_candidate_tile_pairs(tiled, radius)
    pair_tiles = pairs.withColumn(
        "tile", explode(array_distinct(array("first", "second")))
    )
    pair_rows = tiled.drop("leading").join(
        materialize(pair_tiles, "tile-pairs"), ["size", "tile"]
    )
    pair_groups = pair_rows.groupBy("size", "first", "second")
    return pair_groups.applyInArrow(compare, "node long, other long, links long")


def _assign_tiles(points: DataFrame, radius: float, tile_values: int) -> DataFrame:
    """Assign tiles by row number in grid-cell order, so dense cells span multiple tiles."""
    order = [_grid_cell(col("leading")[axis], radius) for axis in range(_SORTED_AXES)]
    numbered = with_running_totals(
        points, [*order, col("node")], {"rows": lit(1)}, ["size"]
    )
    position = col("rows_so_far") - 1
    tile = floor(position / ceil(tile_values / col("size")))
    return numbered.select(
        *points.columns, position.alias("position"), tile.alias("tile")
    )


def _find_candidate_tile_pairs(tiled: DataFrame, radius: float) -> DataFrame:
    """Return ``(size, first, second)`` for tiles with bounding boxes at most ``radius`` apart."""
    axes = range(_SORTED_AXES)
    boxes = tiled.groupBy("size", "tile").agg(
        array(*[F.min(col("leading")[axis]) for axis in axes]).alias("low"),
        array(*[F.max(col("leading")[axis]) for axis in axes]).alias("high"),
    )
    start_cell = _grid_cell(col("low")[0], radius)
    end_cell = _grid_cell(col("high")[0] + radius, radius)
    left = boxes.withColumn("cell", explode(sequence(start_cell, end_cell))).alias("a")
    right = boxes.withColumn("cell", start_cell).alias("b")
    gaps = [
        expr(
            f"greatest(0d, a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}])"
        )
        for axis in axes
    ]
    return (
        left.join(right, ["size", "cell"])
        .filter(
            (col("a.tile") <= col("b.tile"))
            & (sum(gap**2 for gap in gaps) <= radius**2)
        )
        .select("size", col("a.tile").alias("first"), col("b.tile").alias("second"))
    )


def _grid_cell(coordinate: Column, radius: float) -> Column:
    return floor(coordinate / max(radius / 8, 0.001))


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = forall(vector_col, lambda value: F.abs(value.cast("double")) < math.inf)
    return coalesce(
        is_finite & exists(vector_col, lambda value: value != 0), lit(False)
    )


def _hash_vector(vector_col: str) -> Column:
    return unhex(sha2(col(vector_col).cast("string"), 256))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two to avoid overflow when squared."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(-1, dim)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _iter_blocks(start: int, stop: int) -> Iterator[np.ndarray]:
    for block_start in range(start, stop, _BLOCK_ROWS):
        yield np.arange(block_start, min(block_start + _BLOCK_ROWS, stop))
