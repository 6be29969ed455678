"""Test substring deduplication against a brute-force count of all sliding windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxlake.llm import substring_dedup
from rxlake.llm.substring_dedup import remove_repeated_passages, window_anchors
from rxlake.llm.words import Words
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_hash_collision_texts,
    documents,
    random_words,
    make_edge_case_texts,
    random_prose,
    reference_duplicate_positions,
    sliding_windows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import rows_of, collect_sorted_tuples


def get_window_anchors(texts, width):
    words = Words(pa.array(texts))
    window_starts = words.window_starts(width)
    run_starts, anchor_hashes = window_anchors(words.names(), window_starts, width)
    return np.repeat(anchor_hashes, np.diff(run_starts, append=len(window_starts)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("aab", max_size=30), min_size=4, max_size=4),
    st.text("abc", min_size=1),
    st.integers(1, 40),
)
def test_equal_windows_have_equal_anchors_regardless_of_context(
    contexts, pattern, width
):
    passage = (pattern * 60)[:60]
    texts = [
        " ".join(letters)
        for letters in (
            contexts[0] + passage + contexts[1],
            contexts[2] + passage + contexts[3],
            passage,
        )
    ]
    windows = [
        window for text in texts for window in sliding_windows(text.split(), width)
    ]
    anchors = [
        *get_window_anchors(texts[:2], width),
        *get_window_anchors(texts[2:], width),
    ]
    assert len(set(zip(windows, anchors, strict=True))) == len(set(windows))


def test_random_prose_has_sparse_unique_anchors():
    words = Words(pa.array([random_prose(random.Random(1), 50_000)]))
    _, anchor_hashes = window_anchors(words.names(), words.window_starts(35), 35)
    assert len(set(anchor_hashes)) == len(anchor_hashes) < 50_000 / 7


def make_boundary_texts() -> list[str | None]:
    """Build passages near the window width at varied offsets, plus runs, periodic patterns and intra-document repeats."""
    rng = random.Random(2)
    texts = []
    for length in (*range(30, 42), 120):
        passage = random_words(rng, length)
        texts += [
            random_words(rng, rng.choice((0, 1, 50))) + passage + random_words(rng, n)
            for n in (0, 40)
        ]
    repeated_passage = random_words(rng, 40)
    split_passage = random_words(rng, 60)
    texts += [
        repeated_passage + ["between"] + repeated_passage,
        split_passage,
        split_passage[:30],
        split_passage[30:],
        ["p"] * 35,
        ["q"] * 36,
        ["r", "s"] * 19,
    ]
    texts += map(str.split, make_hash_collision_texts())
    texts += [rng.choices("ab", (9, 1), k=200) for _ in range(10)]
    return [
        *(
            "".join(word + rng.choice((" ", " ", "\n", " \t")) for word in text)
            for text in texts
        ),
        *make_edge_case_texts(rng),
    ]


@pytest.mark.parametrize("width", [35, 4])
def test_removes_exactly_the_words_in_duplicate_windows(spark, request, width):
    if width != 35:
        request.getfixturevalue("like_a_cluster")
    texts = make_boundary_texts()
    rows = rows_of(
        remove_repeated_passages(documents(spark, texts), width).orderBy("doc_id")
    )
    for row, text, duplicate_positions in zip(
        rows, texts, reference_duplicate_positions(texts, width), strict=True
    ):
        words = split_on_whitespace(text)
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(duplicate_positions),
        )
        assert [
            i for span in row["removed_spans"] for i in range(*span.values())
        ] == sorted(duplicate_positions)
        assert split_on_whitespace(row["kept_text"]) == [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        assert duplicate_positions or row["kept_text"] == text


def test_only_boundaries_of_long_duplicates_are_compared_per_window(spark, monkeypatch):
    row_counts = []
    original_deduplicate = substring_dedup._one_of_each
    monkeypatch.setattr(
        substring_dedup,
        "_one_of_each",
        lambda *args: row_counts.append(args[0].count()) or original_deduplicate(*args),
    )
    rng = random.Random(3)
    passage = random_prose(rng, 5000)
    cleaned_df = remove_repeated_passages(
        documents(
            spark, [f"{random_prose(rng, 50)} {n} {passage} {n}" for n in range(4)]
        )
    )
    assert [row.n_removed for row in cleaned_df.collect()] == [5000] * 4
    num_spans, num_windows = row_counts
    assert num_spans < 20_000 / 7 and num_windows < 4 * 35


def test_preserves_whitespace_and_handles_null_or_duplicate_ids_and_conflicting_columns(
    spark,
):
    rows = [
        (1, "Title\n\na b c\tend\n"),
        (1, "same id, other text"),
        (None, "x a b c"),
        (None, "no id, no repeat"),
        (2, "a repeated row"),
        (2, "a repeated row"),
        (3, "a b"),
        (4, None),
    ]
    ids, texts = zip(*rows)
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, texts, ids), "n_words", "variant"), 3
    )
    assert collect_sorted_tuples(
        cleaned_df.select("doc_id", "kept_text", "n_words")
    ) == [
        (None, "no id, no repeat", 4),
        (None, "x ", 4),
        (1, "Title\n\nend\n", 5),
        (1, "same id, other text", 4),
        (2, "", 3),
        (2, "", 3),
        (3, "a b", 2),
        (4, None, 0),
    ]
    assert_conflicting_columns_preserved(rows_of(cleaned_df), "variant")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
