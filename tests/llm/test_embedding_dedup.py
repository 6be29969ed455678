"""Tests that embedding deduplication matches a brute-force pairwise comparison."""

import numpy as np
import pytest

from rxlake.llm import embedding_dedup
from rxlake.llm.embedding_dedup import (
    _compare_tiles,
    _store_blocks,
    _tiles,
    near_duplicate_vectors,
    compute_principal_axes,
)
from rxlake.sources.tables import create_small_df
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors() -> np.ndarray:
    """Generate clusters with mixed norms and cosines around 0.95, a transitively linked arc, and exact duplicates."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(25, 24))
    clusters = centroids[rng.integers(0, 25, 1300)] + rng.normal(
        scale=0.25, size=(1300, 24)
    )
    arc = np.pad(
        np.column_stack([np.cos(np.arange(10) / 4), np.sin(np.arange(10) / 4)]),
        ((0, 0), (0, 22)),
    )
    vectors = np.vstack([clusters * rng.uniform(0.01, 100, (1300, 1)), arc])
    return rng.permutation(np.vstack([vectors, vectors[:40], vectors[[7] * 600]]))


@pytest.mark.parametrize(
    ("block_rows", "readable"), [(None, True), (8192, True), (150, True), (150, False)]
)
def test_degrees_and_components_match_brute_force(
    spark, request, monkeypatch, block_rows, readable
):
    if block_rows == 150:
        request.getfixturevalue("like_a_cluster")
    if not readable:
        monkeypatch.setattr(
            embedding_dedup.filesystem, "as_uri", lambda spark, path: "unknown://folder"
        )
    vectors = make_clustered_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = near_duplicate_vectors(
        create_small_df(spark, enumerate(vectors.tolist()), SCHEMA),
        block_rows=block_rows,
    )
    assert collect_sorted_tuples(result_df) == [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


@pytest.mark.parametrize("dimensions", [16, 384])
def test_distinguishes_pairs_just_above_and_below_threshold(spark, dimensions):
    rng, vectors = np.random.default_rng(3), []
    for cosine in [0.95 + 1e-12, 0.95 - 1e-12] * 40:
        base, orthogonal = np.linalg.qr(rng.normal(size=(dimensions, 2)))[0].T
        vectors += [
            base.tolist(),
            (cosine * base + np.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    result_df = near_duplicate_vectors(
        create_small_df(spark, enumerate(vectors), SCHEMA)
    )
    assert [degree for _, degree, _, _ in collect_sorted_tuples(result_df)] == [
        1,
        1,
        0,
        0,
    ] * 40


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 0.0]]
    rows = [
        *enumerate([*invalid_vectors, *invalid_vectors], 10),
        (1, [1e200, 0.0]),
        (2, [1e-200, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        (None, [0.0, 1.0]),
        (4, [0.0, 1.0]),
        (4, [0.0, 1.0]),
    ]
    assert collect_sorted_tuples(
        near_duplicate_vectors(
            with_conflicting_columns(
                create_small_df(spark, rows, SCHEMA), "vector", "kept"
            )
        )
    ) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (4, 1, 4, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 22)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(create_small_df(spark, [], SCHEMA)).collect() == []


def test_prunes_block_pairs_far_apart_on_first_principal_axis(spark):
    vectors = np.random.default_rng(2).normal(scale=0.05, size=(400, 6))
    vectors[:, 3] += np.repeat([-1, 1], 200)
    vectors_df = create_small_df(
        spark, enumerate(vectors.tolist()), "first long, vector array<double>"
    )
    axes = compute_principal_axes(vectors_df.select("vector"), 6)
    assert abs(axes[3, 0]) > 0.999
    blocks_df, blocks_dir = _store_blocks(
        vectors_df.selectExpr("*", "1L AS copies"), axes, 100, 6
    )
    tiles_df = _tiles(blocks_df, 0.95).selectExpr("low - 6", "high - 6")
    assert collect_sorted_tuples(tiles_df) == [
        (0, 0),
        (0, 1),
        (1, 1),
        (2, 2),
        (2, 3),
        (3, 3),
    ]
    assert "vector" not in get_physical_plan(
        _compare_tiles(blocks_df, blocks_dir, axes, 0.95)
    )


def test_high_dimensional_vectors_match_without_padding_other_vectors(spark):
    high_dim = np.random.default_rng(4).normal(size=(2, 200_000))
    vectors = [
        [1.0, 0.0],
        [1.0, 0.1],
        [0.0, 1.0],
        [-1.0, 0.0],
        *np.vstack([high_dim, high_dim[0] + high_dim[1] / 9]).tolist(),
    ]
    result_df = near_duplicate_vectors(
        create_small_df(spark, enumerate(vectors), SCHEMA)
    )
    assert [row[1:3] for row in collect_sorted_tuples(result_df)] == [
        (1, 0),
        (1, 0),
        (0, 2),
        (0, 3),
        (1, 4),
        (0, 5),
        (1, 4),
    ]
