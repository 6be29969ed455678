"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rxlake.llm import near_dedup
from rxlake.llm.near_dedup import (
    ShingleSets,
    bands_needed,
    drop_near_duplicates,
    near_duplicate_groups,
    build_shingle_sets,
    compute_similarity_sketches,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_hash_collision_texts,
    documents,
    random_words,
    reference_near_duplicates,
    make_edge_case_texts,
    random_prose,
    reference_shingles,
    with_conflicting_columns,
)
from tests.support import rows_of, collect_sorted_tuples


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return words


def make_boundary_texts() -> list[str | None]:
    """Build near-threshold variants, an edit chain, texts sharing a passage, and pairs at and just below 85% similarity."""
    rng = random.Random(2)
    base = random_words(rng, 200)
    passage = random_words(rng, 100)
    chain = [random_words(rng, 200)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    at_threshold, below_threshold = (
        [f"{letter}{i}" for i in range(104)] for letter in "xy"
    )
    texts = [
        *(apply_random_edits(rng, base, rng.randrange(6)) for _ in range(70)),
        *chain,
        *(
            random_words(rng, rng.randrange(25))
            + passage
            + random_words(rng, rng.randrange(9))
            for _ in range(50)
        ),
        at_threshold,
        at_threshold[:89],
        below_threshold,
        below_threshold[:88],
    ]
    texts = [
        *map(" ".join, texts),
        *make_edge_case_texts(rng),
        None,
        "",
        "ONE",
        "a B c",
        "A\tb\nC ",
        "a b",
        "É",
        "é",
        "z " * 50,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "block_shingles"), [(85, 2**18), (80, 2**12)])
def test_groups_match_brute_force(spark, request, percent, block_shingles):
    if block_shingles < 2**18:
        request.getfixturevalue("like_a_cluster")
    texts = make_boundary_texts()
    groups_df = near_duplicate_groups(
        documents(spark, texts), percent / 100, block_shingles=block_shingles
    )
    assert collect_sorted_tuples(groups_df) == [
        (
            doc_id,
            len(reference_shingles(texts[doc_id])),
            component_id,
            doc_id == component_id,
        )
        for doc_id, component_id in reference_near_duplicates(texts, percent).items()
    ]


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the input row count of each tile comparison, starting with the hub comparison."""
    row_counts = []
    original_compare = near_dedup._CandidateVerifier._compare

    def compare_spy(verifier, tiles_df):
        row_counts.append(tiles_df.count())
        return original_compare(verifier, tiles_df)

    monkeypatch.setattr(near_dedup._CandidateVerifier, "_compare", compare_spy)
    return row_counts


def make_template_pages(num_pages: int, num_slots: int) -> list[str]:
    """Generate pages from a 300-word template in which each variable slot takes one of eight values."""
    rng = random.Random(7)
    template = random_words(rng, 300)
    slot_positions = range(10, 10 + 20 * num_slots, 20)
    return [
        " ".join(
            f"{word}{rng.randrange(8)}" if i in slot_positions else word
            for i, word in enumerate(template)
        )
        for _ in range(num_pages)
    ]


def test_hub_comparison_resolves_large_clusters_and_shared_passages(spark, tile_rows):
    rng = random.Random(3)
    base = random_words(rng, 300)
    passage = random_words(rng, 80)
    near_duplicates = [apply_random_edits(rng, base, 1) for _ in range(1500)]
    non_duplicates = [passage + random_words(rng, 40) for _ in range(1500)]
    groups_df = near_duplicate_groups(
        documents(spark, map(" ".join, near_duplicates + non_duplicates))
    )
    assert [row.component_id for row in groups_df.orderBy("doc_id").collect()] == [
        0
    ] * 1500 + [*range(1500, 3000)]
    assert len(tile_rows) == 1 and tile_rows[0] < 3100


def test_template_pages_have_bounded_replication(spark, tile_rows):
    groups_df = near_duplicate_groups(
        documents(spark, make_template_pages(6000, 8)), 0.85
    )
    assert (
        collect_sorted_tuples(groups_df.groupBy("component_id").count()) == [(0, 6000)]
        and sum(tile_rows) < 12 * 6000
    )


def test_tile_rows_scale_roughly_linearly_with_template_pages(spark, tile_rows):
    def count_tile_rows(num_pages):
        tile_rows.clear()
        near_duplicate_groups(documents(spark, make_template_pages(num_pages, 8)), 0.85)
        return sum(tile_rows)

    assert count_tile_rows(8000) <= 2.3 * count_tile_rows(4000)


def test_multi_round_verification_preserves_components_of_partially_connected_cluster(
    spark, tile_rows
):
    texts = make_template_pages(500, 9)
    expected = reference_near_duplicates(texts, 85)
    groups_df = near_duplicate_groups(
        documents(spark, texts), 0.85, block_shingles=2**16
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected
    assert len(tile_rows) > 2 and 20 < len(set(expected.values())) < 400


def test_hash_collisions_do_not_link_documents(spark):
    first, second = make_hash_collision_texts()
    groups_df = near_duplicate_groups(
        documents(spark, [first, second, f"{first} {second}"])
    )
    assert collect_sorted_tuples(groups_df) == [
        (0, 56, 0, True),
        (1, 56, 1, True),
        (2, 116, 2, True),
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids_and_conflicting_columns(
    spark,
):
    first = random_prose(random.Random(4), 200)
    second = random_prose(random.Random(5), 200)
    ids = [3, 3, 9, None, 5, 5, 6, 7]
    texts = [first, first, f"{first} more", first, second, "other", None, None]
    rows = rows_of(
        drop_near_duplicates(
            with_conflicting_columns(
                documents(spark, texts, ids), "kept", "component_id"
            )
        )
    )
    assert sorted(row["doc_id"] or 0 for row in rows) == [0, 3, 5, 6, 7]
    assert_conflicting_columns_preserved(rows, "kept", "component_id")


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [10, 100, 2000])
def test_sketches_estimate_similarity_at_least_as_well_as_independent_hashes(size):
    num_pairs, num_bins = 200, 128
    hashes = np.random.default_rng(6).integers(0, 2**64, (num_pairs, size), np.uint64)
    sides = (hashes[:, : size * 9 // 10], hashes[:, size // 10 :])
    a, b = (
        compute_similarity_sketches(
            ShingleSets(side.ravel(), np.full(num_pairs, side.shape[1])), num_bins
        )
        for side in sides
    )
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.15 * (0.8 * 0.2 / num_bins) ** 0.5


def test_single_shingle_fills_all_bins_with_distinct_values():
    (sketch,) = compute_similarity_sketches(
        build_shingle_sets(pa.array(["alone"]), 5), 100
    )
    assert len(set(sketch)) == 100 and sketch.max() < np.iinfo(np.uint64).max


def test_band_count_meets_target_false_negative_rate():
    assert [
        bands_needed(0.5, 1, 1, 0.1),
        bands_needed(0.5, 1, 2, 0.1),
        bands_needed(1, 5, 3, 1e-7),
    ] == [4, 7, 3]
