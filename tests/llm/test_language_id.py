"""Tests for hierarchical language identification (family, then language), evaluated on held-out texts."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rxlake.llm.language_id import (
    OneVsOneClassifier,
    _sample_per_language,
    fit_language_model,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_prose,
    with_conflicting_columns,
)
from tests.support import rows_of, collect_sorted_tuples

# Synthetic languages. Those in the same family differ in only two syllables.
NORTHERN = "sk ol ar nd ig en et or".split()
SOUTHERN = "ci on la de ra mo te as".split()
SYLLABLES = {
    "da": [*NORTHERN, "æg", "øj"],
    "sv": [*NORTHERN, "äg", "öj"],
    "no": [*NORTHERN, "ei", "øy"],
    "es": [*SOUTHERN, "ña", "ll"],
    "pt": [*SOUTHERN, "ão", "lh"],
    "unlisted": "ка ли мо ну ре ст".split(),
}


def make_multilingual_documents(spark, seed, docs_per_language, words=60):
    rng = random.Random(seed)
    languages = [*SYLLABLES] * docs_per_language
    return documents(
        spark,
        [random_prose(rng, words, SYLLABLES[language]) for language in languages],
        lang=languages,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_df = documents(
        spark, [None, "123", "no label"], lang=["textless", "letterless", None]
    )
    return fit_language_model(
        with_conflicting_columns(
            make_multilingual_documents(spark, 1, 40).union(edge_case_df), "language"
        )
    )


def test_fits_pairwise_classifiers_between_and_within_families(model):
    assert (
        model.families.entrants == ["Germanic", "Romance", "unlisted"]
        and len(model.families.weights) == 3
    )
    assert [len(classifier.weights) for classifier in model.languages.values()] == [
        3,
        1,
        0,
    ]


def test_identifies_language_of_held_out_texts(spark, model):
    predictions = model.identify(make_multilingual_documents(spark, 2, 50)).toPandas()
    assert (
        predictions.lang_pred == predictions.lang
    ).all() and predictions.score.between(0.5, 1).all()
    assert set(predictions.family_pred[predictions.lang == "no"]) == {"Germanic"}


def reference_predict_language(classifier, text):
    """Return the class with the most one-vs-one votes on byte n-grams, and the confidence of its smallest margin."""
    words = [f" {word} ".encode() for word in re.findall(r"[^\W\d_]+", text.lower())]
    trigrams = [
        word[start : start + 3] for word in words for start in range(len(word) - 2)
    ]
    ngrams = [
        ngram
        for trigram in trigrams
        for ngram in (trigram[1:2] + bytes(1), trigram[1:], trigram)
    ]
    feature_counts = Counter(
        int.from_bytes(ngram, "big") * 2654435761 % 2**32 >> 20 for ngram in ngrams
    )
    margins = {label: [math.inf] for label in classifier.entrants}
    for (positive_label, negative_label), weights in zip(
        combinations(classifier.entrants, 2), classifier.weights
    ):
        margin = sum(
            float(weights[feature]) * math.sqrt(count / len(ngrams))
            for feature, count in feature_counts.items()
        )
        margins[positive_label].append(margin)
        margins[negative_label].append(-margin)
    prediction = max(
        margins,
        key=lambda label: (
            sum(margin > 0 for margin in margins[label]),
            min(margins[label]),
        ),
    )
    return prediction, 1 / (1 + math.exp(-4 * min(margins[prediction])))


def test_predictions_match_reference_one_vs_one_voting(spark, model):
    for row in model.identify(
        make_multilingual_documents(spark, 4, 20, words=3)
    ).collect():
        family, family_confidence = reference_predict_language(model.families, row.text)
        language, language_confidence = reference_predict_language(
            model.languages[family], row.text
        )
        assert (row.lang_pred, row.score) == (
            language,
            pytest.approx(family_confidence * language_confidence),
        )


def test_exact_tie_resolves_to_first_class():
    assert OneVsOneClassifier(["da", "no", "sv"], np.zeros((3, 2))).decide(
        np.ones((1, 2))
    ) == (["da"], [0.5])


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rng = random.Random(3)
    mostly_portuguese = f"{random_prose(rng, 3000, SYLLABLES['sv'])} {random_prose(rng, 120_000, SYLLABLES['pt'])}"
    texts = [
        None,
        "",
        " \n",
        "12 + 3 = 15 🧪",
        mostly_portuguese,
        mostly_portuguese.upper(),
    ]
    rows = rows_of(
        model.identify(
            with_conflicting_columns(documents(spark, texts), "score")
        ).orderBy("doc_id")
    )
    assert [(row["lang_pred"], round(row["score"])) for row in rows] == [
        ("und", 0)
    ] * 4 + [("pt", 1)] * 2
    assert_conflicting_columns_preserved(rows)


def test_sample_is_capped_per_language_and_deduplicated(spark):
    texts = [*(f"common {i}" for i in range(3000)), *["copied"] * 3000, "rare"]
    labelled_df = documents(
        spark, texts, lang=["en"] * 3000 + ["de"] * 3001
    ).selectExpr("text", "lang AS language")
    assert collect_sorted_tuples(
        _sample_per_language(labelled_df, 50).groupBy("language").count()
    ) == [("de", 2), ("en", 50)]


@pytest.mark.parametrize(
    ("training", "expected"), [([], ("und", 0)), (["only this"], ("en", 1))]
)
def test_handles_zero_or_one_training_language(spark, training, expected):
    fitted_model = fit_language_model(documents(spark, training))
    assert (
        fitted_model.identify(documents(spark, ["text"]))
        .select("lang_pred", "score")
        .first()
        == expected
    )
    assert fitted_model.identify(documents(spark, [])).collect() == []
