"""Test spelling variant detection against a brute-force comparison of all word pairs."""

import random
import re
from collections import Counter

import pytest

from rxlake.llm.spelling import (
    ALL_SCRIPTS,
    count_words,
    group_variants,
    build_permuterm_index,
    find_spelling_variants,
)
from rxlake.sources.tables import create_small_df
from tests.llm.corpus import documents, make_edge_case_texts, with_conflicting_columns
from tests.support import assert_same_rows, rows_of, collect_sorted_tuples


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    prefix_length = next(
        (i for i, letter in enumerate(shorter) if letter != longer[i]), len(shorter)
    )
    return shorter[prefix_length:] == longer[prefix_length + 1 :]


def brute_force_variants(counts):
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    most_frequent = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    dominant_forms = {
        word: other
        for word, other in most_frequent.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(dominant_forms[word]) if word in dominant_forms else word

    return [
        dict(
            word=word,
            form=dominant_forms.get(word),
            root=find_root(word),
            n=n,
            n_near=len(neighbors[word]),
        )
        | {"form_n": counts.get(dominant_forms.get(word))}
        for word, n in counts.items()
    ]


def run_group_variants(spark, counts):
    return group_variants(create_small_df(spark, counts.items(), "word string, n long"))


@pytest.mark.parametrize("route", ["configure", "like_a_cluster"])
def test_variants_match_brute_force(spark, request, route):
    request.getfixturevalue(route)
    rng = random.Random(1)
    stems = [
        "".join(rng.choices("abé🧪", [5, 3, 1, 1], k=rng.randint(1, 7)))
        for _ in range(700)
    ]
    # Cover both sides of the length threshold at which rotations are keyed by a digest.
    long_words = [stem[:2] + "ab" * 30 + stem[2:] for stem in stems[:300]]
    counts = {
        word: rng.choice([1, 1, 2, 3, 4, 8, 16, 40, 100])
        for word in (*stems, *long_words)
    }
    expected = brute_force_variants(counts)
    assert any(row["form"] not in (None, row["root"]) for row in expected)
    assert_same_rows(rows_of(run_group_variants(spark, counts)), expected)


def test_handles_ties_doubled_letters_and_variant_chains(spark):
    counts = {
        "letter": 12,
        "latter": 12,
        "leter": 6,
        "lter": 3,
        "lettter": 7,
        "lettre": 1,
        None: 5,
        "lettr": None,
    }
    assert collect_sorted_tuples(run_group_variants(spark, counts | {"litter": 6})) == [
        ("latter", None, "latter", 12, 2, None),
        ("leter", "letter", "letter", 6, 2, 12),
        ("letter", None, "letter", 12, 4, None),
        ("lettre", None, "lettre", 1, 0, None),
        ("lettter", None, "lettter", 7, 1, None),
        ("litter", "latter", "latter", 6, 2, 12),
        ("lter", "leter", "letter", 3, 1, 6),
    ]


def test_permuterm_index_contains_sorted_rotations(spark):
    index = build_permuterm_index(
        create_small_df(spark, [("cat", 1), ("at", 2)], "word string, rank long")
    ).collect()
    assert [row.prefix for row in index if not row.skips] == [
        "$at",
        "$cat",
        "at$",
        "at$c",
        "cat$",
        "t$a",
        "t$ca",
    ]
    assert [row.prefix for row in index if row.skips] == [
        "$a",
        "$ca",
        "at$",
        "t$",
        "t$c",
    ]


def test_count_words_extracts_letter_runs_and_lowercases_only_ascii(spark):
    docs_df = documents(spark, ["Éclair ÉCLAIR éclair2naïve", "a×b Straße—Łódź", None])
    assert dict(count_words(docs_df).collect()) == {
        "Éclair": 2,
        "éclair": 1,
        "naïve": 1,
        "a×b": 1,
        "straße": 1,
        "ód": 1,
    }
    assert "Łódź" in dict(
        count_words(docs_df, min_length=4, other_letters=ALL_SCRIPTS).collect()
    )


def test_handles_edge_case_rows(spark):
    *edge_case_texts, long_text = make_edge_case_texts(random.Random(2))
    texts = [
        *edge_case_texts * 6,
        *["x" * 69_999] * 3,
        long_text + " uniqueword" * 6 + " uniquewor" * 3,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "word", "n", "prefix"
    )
    rows_by_word = {
        row["word"]: row for row in rows_of(find_spelling_variants(docs_df))
    }
    counts = Counter(
        word for text in texts for word in re.findall("[a-z]{5,}", (text or "").lower())
    )
    assert {word: row["n"] for word, row in rows_by_word.items()} == {
        word: n for word, n in counts.items() if n >= 3
    }
    assert rows_by_word["uniquewor"]["root"] == "uniqueword"
    assert (
        rows_by_word["x" * 69_999]["form"],
        rows_by_word["x" * 70_000]["n_near"],
    ) == ("x" * 70_000, 1)
    assert find_spelling_variants(documents(spark, [])).collect() == []


def test_dominance_ratio_must_exceed_one(spark):
    with pytest.raises(ValueError, match="above 1"):
        find_spelling_variants(documents(spark, []), dominance=1)
