import math

import numpy as np
import pytest

from mirqam.llm.embeddings import find_near_duplicate_vectors, compute_principal_axes
from tests.llm.corpus import components, with_clashing_columns
from tests.support import assert_rows_equal


def brute_force_duplicate_groups(vectors, min_cosine):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = [
        min(component)
        for component in components(len(unit_vectors), np.argwhere(adjacency).tolist())
    ]
    return [
        (i, int(adjacency[i].sum()), root, root == i) for i, root in enumerate(roots)
    ]


@pytest.mark.parametrize(
    ("size", "decay", "min_cosine", "tile_rows"),
    [(64, 1.0, 0.95, 700), (64, 0.7, 0.95, 50), (2, 1.0, 0.99999, 40)],
)
def test_near_duplicates_match_brute_force(table, size, decay, min_cosine, tile_rows):
    rng = np.random.default_rng(size)
    base_vectors = rng.normal(size=(700, size))
    near_threshold = base_vectors[:300] + 0.33 * rng.normal(size=(300, size))
    dense_cluster = base_vectors[0] + 0.05 * rng.normal(size=(600, size))
    duplicates = base_vectors[[1] * 100 + [2, 2]]
    vectors = np.vstack(
        [base_vectors, near_threshold, dense_cluster, duplicates]
    ) * decay ** np.arange(size)
    vectors = rng.permutation(vectors).astype(np.float32)

    vectors_df = table(
        enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, min_cosine=min_cosine, max_tile_values=tile_rows * size
    )
    assert_rows_equal(result_df, brute_force_duplicate_groups(vectors, min_cosine))


def test_handles_edge_case_vectors_and_ids(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.1]),
        (22, [-1.0, -1.0]),
        (23, [1.0, 1.0, 0.0]),
        (24, [1.0, 1.0, -0.0]),
    ]
    vectors_df = with_clashing_columns(
        table(rows, "vec_id long, embedding array<double>")
    )
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df),
        [
            *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (None, 3, 20, False),
            (22, 0, 22, True),
            (23, 1, 23, True),
            (24, 1, 23, False),
        ],
    )


def test_principal_axes_are_sorted_by_descending_variance(table):
    vectors = np.random.default_rng(0).normal(size=(500, 4)) * [0.1, 5, 0.1, 1]
    axes = compute_principal_axes(
        table(zip(vectors.tolist()), "vector array<double>"), 4
    )
    assert np.abs(axes[:, :2]).argmax(axis=0).tolist() == [1, 3]
    assert np.allclose(axes.T @ axes, np.eye(4))
