"""Tests for license detection, checked against a brute-force search for every template at every position."""

import math
import random
import re
from collections import Counter

import pytest

from rxlake.llm.licenses import (
    BASE_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
    build_license_index,
    detect_document_licenses,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_texts,
    random_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, rows_of, run_reference_query


def license_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def scan(spark, texts, *templates, **options):
    docs = documents(spark, texts)
    index = build_license_index(docs, *templates, **options)
    return sorted(rows_of(index.scan(docs)), key=lambda row: row["doc_id"])


def brute_force_matches(words, template, idf, drift=3, min_score=0.6):
    template_words, key_phrases = [], []
    for i, part in enumerate(re.split("[{}]", template.wording)):
        if i % 2:
            key_phrases.append((len(template_words), license_words(part)))
        template_words += license_words(part)

    def find_nearest(phrase, expected_pos):
        search_window = range(max(expected_pos - drift, 0), expected_pos + drift + 1)
        positions = [
            pos for pos in search_window if words[pos : pos + len(phrase)] == phrase
        ]
        return min(positions, key=lambda pos: abs(pos - expected_pos), default=None)

    best_scores = {}
    for template_start in range(-len(template_words) - drift, len(words) + drift):
        matched_words = [
            word
            for offset, word in enumerate(template_words)
            if find_nearest([word], template_start + offset) is not None
        ]
        score = sum(map(idf, matched_words)) / sum(map(idf, template_words))
        phrase_positions = [
            find_nearest(phrase, template_start + offset)
            for offset, phrase in key_phrases
        ]
        if score >= min_score and None not in phrase_positions:
            best_scores[min(phrase_positions)] = max(
                score, best_scores.get(min(phrase_positions), 0)
            )
    return [(start, template.label, score) for start, score in best_scores.items()]


@pytest.mark.parametrize("rare_words", [0, 3])
def test_index_scan_matches_brute_force(spark, rare_words):
    rng = random.Random(1)
    templates = [*BASE_TEMPLATES, *NOTICE_TEMPLATES]

    def make_noisy_notice():
        words = re.sub("[{}]", "", rng.choice(templates).wording).split()
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = rng.choices(
                ["the", "License", "by", "lorem", "2"], k=rng.randrange(4)
            )
        return " ".join(words)

    texts = [
        " ".join(
            f"{make_noisy_notice()} {random_prose(rng, rng.randrange(5))}"
            for _ in range(3)
        )
        for _ in range(150)
    ]
    doc_frequencies = Counter(
        word for text in texts for word in set(license_words(text))
    )

    def idf(word):
        return 1 + math.log((1 + len(texts)) / (1 + doc_frequencies[word]))

    rows = scan(spark, texts, templates, rare_words=rare_words)
    for row, words in zip(rows, map(license_words, texts)):
        expected = sorted(
            match
            for template in templates
            for match in brute_force_matches(words, template, idf)
        )
        actual = sorted(
            (match["start"], match["label"], match["score"]) for match in row["matches"]
        )
        assert actual == [
            (start, label, pytest.approx(score)) for start, label, score in expected
        ]
        assert row["labels"] == sorted({label for _, label, _ in expected}) and row[
            "n_words"
        ] == len(words)
    assert sum(0 < row["score"] < 1 for row in rows) > 5


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    texts = [
        "LICENSED under the Apache\nLicense (the version is 2.0)",
        "Licensed under the Apache Software License, Version 2.0",
        "Licensed under the Apache License, Version 1.1",
        "licensed under the GNU General Public License, version 2",
        "This text ends with all rights",
        "reserved, and that is not a phrase of either text",
        "cc by cc-by; ccby écc by",
    ]
    rows = scan(spark, texts)
    assert [row["labels"] for row in rows] == [
        ["apache-2.0"],
        [],
        [],
        ["gpl", "gpl-2.0"],
        [],
        [],
        ["cc-by"],
    ]
    assert [
        (match["start"], match["end"])
        for row in (rows[0], rows[6])
        for match in row["matches"]
    ] == [
        (3, 10),
        (0, 2),
        (2, 4),
    ]


def test_indexes_only_words_with_low_document_frequency(spark):
    docs = documents(spark, ["use of the tool", "the use", "end of the", "beerware"])
    index = build_license_index(
        docs, [LicenseTemplate("beer", "use of {the beerware}")], rare_words=1
    )
    assert [index.vocabulary[word_id].as_py() for word_id in index.postings] == [
        "beerware"
    ]


def test_scan_handles_edge_case_rows(spark):
    edge_case_texts = make_edge_case_texts(random.Random(2))
    texts = [
        *edge_case_texts,
        f"{edge_case_texts[-1]} CC0 1.0",
        "cc by " * 50_000,
        "All rights reserved",
        "All rights reserved",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 2), None, None]), "word", "texts"
    )
    rows = rows_of(build_license_index(docs).scan(docs))
    assert_conflicting_columns_preserved(rows, "word", "texts")
    assert [row["n_words"] for row in rows] == [
        len(license_words(text)) for text in texts
    ]
    assert [len(row["matches"]) for row in rows] == [0] * len(edge_case_texts) + [
        1,
        50_000,
        1,
        1,
    ]
    assert [row["score"] for row in rows[: len(edge_case_texts)]] == [0] * len(
        edge_case_texts
    ) and rows[-1] == rows[-2]
    assert scan(spark, []) == []


@pytest.mark.parametrize("wording", ["no key phrase", "an empty {...} one"])
def test_rejects_template_without_key_phrases(spark, wording):
    with pytest.raises(ValueError, match="needs key phrases"):
        scan(spark, [], [LicenseTemplate("label", wording)])


def test_job_matches_base_phrase_reference_and_labels_notices(spark, sample_dir):
    result_df = detect_document_licenses(spark, sample_dir)
    assert_same_rows(
        rows_of(result_df.drop("labels", "score")),
        run_reference_query(sample_dir, "base_license_phrases"),
    )
    labels_by_notice = {
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Released under the MIT License.": ["mit"],
        "All rights reserved.": ["reserved"],
    }
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")
    }
    for row in rows_of(result_df):
        text, labels = texts_by_id[row["doc_id"]], set(row["labels"].split(","))
        assert {
            label
            for notice, expected_labels in labels_by_notice.items()
            if notice in text
            for label in expected_labels
        } <= labels
        assert row["labels"] == "" or re.search("(?i)licen|rights", text)
