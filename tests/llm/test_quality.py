"""Test text statistics, quality rule voting, and the rule ensemble."""

import random
from math import prod

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxlake.llm.fitting import sigmoid
from rxlake.llm.quality import (
    METRICS,
    RATIOS,
    RULES,
    RuleEnsemble,
    count_texts,
    estimate_accuracies,
    fit_lasso,
    fit_rule_ensemble,
    apply_quality_rules,
    measure,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_hash_collision_texts,
    documents,
    make_labels_df,
    make_edge_case_texts,
    random_prose,
    reference_duplicate_positions,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import rows_of

# Synthetic text corruptions used to generate low-quality test documents.
CORRUPTIONS = (
    lambda text: text.replace(" ", "### "),
    lambda text: " | ".join(word for word in text.split() if len(word) > 3),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(text.split()[:3] * 40),
)


def make_mixed_quality_texts(seed, num_texts):
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.75) for _ in range(num_texts)]
    texts = [random_prose(rng, rng.randrange(80, 300)) for _ in labels]
    return [
        text if is_good else rng.choice(CORRUPTIONS)(text)
        for text, is_good in zip(texts, labels)
    ], labels


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text("aab#|é🧪   \n\n\r\x85", max_size=60),
        min_size=1,
        max_size=4,
    )
)
def test_basic_counts_match_python_reference(texts):
    counts = count_texts(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        expected = {
            "n_words": len(words),
            "word_chars": len("".join(words)),
            "n_symbols": sum(character in "#|" for character in text or ""),
            "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(reference_duplicate_positions([text], 3)[0]),
            "n_distinct_words": len(set(words)),
        }
        assert {name: counts[name][i] for name in expected} == expected


def test_hash_collisions_are_not_counted_as_duplicates():
    counts = count_texts(pa.array(["\n".join(make_hash_collision_texts())]))
    assert [
        counts[name][0]
        for name in ("n_dup_lines", "n_repeat_words", "n_distinct_words")
    ] == [0, 0, 32]


def test_word_shapes_are_counted():
    counts = count_texts(pa.array(["It is NASA's café. Go, go!! 42"]))
    expected = {
        "n_short_words": 2,
        "n_plain_words": 4,
        "n_upper_words": 1,
        "n_sentence_ends": 1,
        "n_non_letters": 7,
    }
    assert {name: counts[name][0] for name in expected} == expected


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    labels = rng.choice([1, -1], (60_000, 1), p=[0.7, 0.3])
    votes = (
        labels
        * np.where(rng.random((60_000, 5)) < accuracies, 1, -1)
        * (rng.random((60_000, 5)) < 0.6)
    )
    estimated_accuracies, prior = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    np.testing.assert_allclose(
        [*estimated_accuracies, prior], [*accuracies, 0.7], atol=0.015
    )


def test_voting_rejects_corrupted_texts_but_tolerates_one_negative_vote(spark):
    texts, labels = make_mixed_quality_texts(2, 300)
    repeated_header_text = "\n".join(
        f"Next\n{random_prose(random.Random(seed), 30)}" for seed in range(6)
    )
    rows = rows_of(
        apply_quality_rules(documents(spark, [*texts, repeated_header_text])).orderBy(
            "doc_id"
        )
    )
    assert [row["kept"] for row in rows] == [*labels, True]
    assert rows[-1]["objections"] == ["duplicate_line_share"]
    assert any(row["p_good"] < 0.5 and not row["base_failed"] for row in rows)


def test_predictions_match_per_document_expectation_maximization(spark):
    rows = rows_of(
        apply_quality_rules(documents(spark, make_mixed_quality_texts(9, 120)[0]))
    )

    def compute_vote(rule, row):
        value = row[RATIOS[rule.measure][0]] / row[RATIOS[rule.measure][1]]
        is_typical = (
            rule.typical is not None and rule.typical[0] <= value <= rule.typical[1]
        )
        return (
            int(is_typical) if rule.tolerable[0] <= value <= rule.tolerable[1] else -1
        )

    def likelihood(doc_votes, label):
        return prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(doc_votes, accuracies)
            if vote
        )

    votes, accuracies, prior = (
        [[compute_vote(rule, row) for rule in RULES] for row in rows],
        [0.8] * len(RULES),
        0.5,
    )
    for _ in range(300):
        posteriors = [
            1
            / (
                1
                + (1 - prior)
                * likelihood(doc_votes, -1)
                / (prior * likelihood(doc_votes, 1))
            )
            for doc_votes in votes
        ]
        agreement = [
            [
                p if vote > 0 else 1 - p
                for vote, p in zip(rule_votes, posteriors)
                if vote
            ]
            for rule_votes in zip(*votes)
        ]
        accuracies, prior = [
            (sum(probs) + 8) / (len(probs) + 10) for probs in agreement
        ], (sum(posteriors) + 2) / (len(posteriors) + 4)
    assert [row["p_good"] for row in rows] == pytest.approx(posteriors, abs=1e-6)
    assert [row["kept"] for row in rows] == [
        p >= 0.5 and not row["base_failed"] for p, row in zip(posteriors, rows)
    ]


def test_base_thresholds_apply_to_edge_case_rows(spark):
    rng = random.Random(3)
    half_repeated = f"{random_prose(rng, 50)} " + "ha " * 50
    texts = [
        *make_edge_case_texts(rng),
        random_prose(rng, 49),
        random_prose(rng, 50),
        half_repeated,
        half_repeated + "ha",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None, *range(len(texts) - 1)]), "kept", "n_words"
    )
    rows = rows_of(apply_quality_rules(docs_df.union(docs_df)).orderBy("doc_id"))
    assert rows[::2] == rows[1::2]
    assert [row["base_failed"] for row in rows[::2]] == [True] * 6 + [
        False,
        True,
        False,
        False,
        True,
    ]
    assert not any(row["kept"] for row in rows if row["base_failed"])
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(4)
    features = rng.random((3000, 12)) < 0.3
    targets = (
        rng.random(3000) < sigmoid(3 * features[:, 0] - 2 * features[:, 1] - 0.5)
    ).astype(float)
    intercept, weights = fit_lasso(features, targets, penalty=30)
    residuals = sigmoid(intercept + features @ weights) - targets
    assert (
        list(np.flatnonzero(weights)) == [0, 1]
        and np.abs(residuals @ features[:, 2:]).max() <= 30
    )
    np.testing.assert_allclose(
        [residuals.sum(), *residuals @ features[:, :2]], [0, -30, 30], atol=0.01
    )


@pytest.fixture(scope="module")
def ensemble(spark):
    texts, labels = make_mixed_quality_texts(5, 500)
    return fit_rule_ensemble(
        with_conflicting_columns(documents(spark, [*texts, None])),
        make_labels_df(spark, "quality", [*labels, None]),
    )


def test_sparse_ensemble_classifies_held_out_texts(spark, ensemble):
    texts, labels = make_mixed_quality_texts(6, 300)
    scored_pdf = ensemble.score(documents(spark, texts)).orderBy("doc_id").toPandas()
    assert (scored_pdf.predicted == labels).mean() > 0.98
    assert 0 < len(ensemble.weights) < 15 and str(ensemble).count(" if ") == len(
        ensemble.weights
    )


def test_compiled_expression_matches_weighted_rule_sum_including_edge_cases(
    spark, ensemble
):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *make_edge_case_texts(random.Random(7)),
                *make_mixed_quality_texts(8, 30)[0],
            ],
        ),
        "score",
    )
    rows = rows_of(
        ensemble.score(docs_df).withColumns({name: measure(name) for name in METRICS})
    )
    for row in rows:
        active_weights = [
            w
            for rule, w in ensemble.weights.items()
            if all(condition.holds(row[condition.measure]) for condition in rule)
        ]
        assert row["score"] == pytest.approx(
            sigmoid(ensemble.intercept + sum(active_weights))
        )
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([1, 1], 0.75)])
def test_score_falls_back_to_base_rate_without_both_classes(spark, known, score):
    model = fit_rule_ensemble(
        documents(spark, ["a", "b"][: len(known)]),
        make_labels_df(spark, "quality", known),
    )
    assert model.score(documents(spark, [None])).first().score == pytest.approx(score)
    assert model.score(documents(spark, [])).collect() == []


def test_duplicate_rows_at_threshold_are_all_accepted(spark):
    scored_df = RuleEnsemble(0.0, {}).score(
        documents(spark, ["same", "same"], [1, 1]), accept_from=0.5
    )
    assert [(row.score, row.predicted) for row in scored_df.collect()] == [(0.5, 1)] * 2
