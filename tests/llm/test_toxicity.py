"""Tests for the severity model, trained on grades or binary labels and evaluated on held-out texts."""

import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from rxlake.llm.fitting import SparseRows
from rxlake.llm.toxicity import fit_cumulative_link, fit_severity_model
from rxlake.llm.words import Words
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_labels_df,
    make_edge_case_texts,
    random_prose,
    with_conflicting_columns,
)
from tests.support import rows_of

# Synthetic insults, in increasing order of severity.
INSULTS = ["", "zyxxle zyxxles", "quovvar quovvaring", "wrachet wrachets"]


def make_graded_texts(seed, count):
    rng = random.Random(seed)
    grades = [rng.choice((0, 0, 0, 1, 2, 3)) for _ in range(count)]
    return [
        f"{random_prose(rng, rng.randrange(20, 120))} {INSULTS[grade]}"
        for grade in grades
    ], grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = make_graded_texts(1, 400)
    docs_df = documents(spark, [*texts, None, "unlabelled"])
    labels_df = make_labels_df(spark, "grade", [*grades, 0, None])
    return fit_severity_model(
        with_conflicting_columns(docs_df.union(docs_df)),
        labels_df.union(labels_df),
        "grade",
    )


def test_cumulative_link_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(2)
    values = rng.normal(size=(20_000, 2))
    weights = [1.5, -0.5]
    thresholds = [-1.0, 0.5, 2.0]
    ranks = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = SparseRows(
        pa.array([[0, 1]] * len(values)), pa.array(values.tolist()), 2
    )
    np.testing.assert_allclose(
        np.concatenate(fit_cumulative_link(features, ranks, 0)),
        weights + thresholds,
        atol=0.06,
    )


def test_predicts_grades_of_held_out_texts(spark, model):
    texts, grades = make_graded_texts(3, 200)
    scored_pdf = (
        model.score(documents(spark, [text.upper() for text in texts]))
        .orderBy("doc_id")
        .toPandas()
    )
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    assert list(scored_pdf.grade) == grades and list(scored_pdf.toxic) == [
        grade > 0 for grade in grades
    ]
    assert np.abs(scored_pdf.severity - grades).mean() < 0.1


def test_severity_matches_sliding_window_reference(spark, model):
    weights = dict(zip(model.terms.tolist(), model.weights))

    @cache
    def get_term_weight(term, is_stem):
        term_id = int(Words(pa.array([term])).names().view(np.int64)[0])
        return weights.get(~term_id if is_stem else term_id, 0)

    def score_window(words):
        stems = [
            (word[:length], True)
            for word in words
            for length in (4, 6)
            if len(word) > length
        ]
        term_counts = Counter([*((word, False) for word in words), *stems])
        return sum(
            get_term_weight(*term) * (1 + math.log(count))
            for term, count in term_counts.items()
        )

    rng = random.Random(6)
    insults = " ".join(INSULTS).split()
    insults_per_doc = [rng.choices(insults, k=i % 5) for i in range(60)]
    texts = [
        " ".join(
            f"{random_prose(rng, rng.randrange(300))} {insult}"
            for insult in doc_insults
        )
        for doc_insults in insults_per_doc
    ]
    for row in model.score(documents(spark, texts)).collect():
        words = re.findall("[a-z]+", row.text.lower())
        max_score = max(
            score_window(words[start : start + 256])
            for start in range(0, max(len(words) - 128, 1), 128)
        )
        assert row.severity == pytest.approx(
            sum(
                1 / (1 + math.exp(threshold - max_score))
                for threshold in model.thresholds
            )
        )


def test_tied_toxic_texts_get_the_same_grade(spark):
    rng = random.Random(7)
    docs_df = documents(
        spark,
        [f"{random_prose(rng, 40)} {suffix}" for suffix in [""] * 60 + ["zyxxle"] * 20],
    )
    assert list(
        fit_severity_model(
            docs_df, make_labels_df(spark, "toxic", [0] * 60 + [1] * 20)
        ).grades
    ) == [0, 1]


def test_model_trained_on_binary_labels_detects_held_out_toxic_documents(
    spark, large_sample_dir
):
    docs_df = spark.read.parquet(f"{large_sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    fitted_model = fit_severity_model(docs_df, labels_df.where("doc_id % 4 != 0"))
    held_out_df = labels_df.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS flagged"
    )
    scored_pdf = (
        fitted_model.score(docs_df.join(held_out_df, "doc_id")).drop("text").toPandas()
    )
    assert list(fitted_model.grades) == [0, 1, 2, 3]
    assert (
        scored_pdf.toxic[scored_pdf.flagged].mean() > 0.9
        and scored_pdf.toxic[~scored_pdf.flagged].mean() < 0.01
    )

    texts_pdf = docs_df.join(held_out_df, "doc_id").orderBy("doc_id").toPandas()
    clean_words = " ".join(texts_pdf.text[~texts_pdf.flagged]).split()
    toxic_texts = list(texts_pdf.text[texts_pdf.flagged])
    fillers = [
        " ".join(clean_words[start : start + 20_000])
        for start in range(0, len(clean_words) - 20_000, 20_000)
    ]
    padded_texts = [
        f"{text} {fillers[i % len(fillers)]}" for i, text in enumerate(toxic_texts)
    ]
    predictions = (
        fitted_model.score(documents(spark, padded_texts + fillers))
        .drop("text")
        .orderBy("doc_id")
        .toPandas()
        .toxic
    )
    assert (
        predictions[: len(padded_texts)].mean() > 0.9
        and not predictions[len(padded_texts) :].any()
    )


def test_learns_repeated_insult_with_low_document_frequency(spark):
    rng = random.Random(5)
    suffixes = [""] * 180 + ["zyxxle"] * 17 + ["quovvar quovvar quovvar"] * 3
    docs_df = documents(
        spark, [f"{random_prose(rng, 60)} {suffix}" for suffix in suffixes]
    )
    fitted_model = fit_severity_model(
        docs_df,
        make_labels_df(spark, "toxic", [int(bool(suffix)) for suffix in suffixes]),
    )
    scored_df = fitted_model.score(
        documents(
            spark, [random_prose(rng, 60), f"{random_prose(rng, 60)} quovvar quovvar"]
        )
    )
    assert [row.toxic for row in scored_df.orderBy("doc_id").collect()] == [False, True]


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    rng = random.Random(4)
    texts = [*make_edge_case_texts(rng), f"{random_prose(rng, 3000)} {INSULTS[3]}"]
    rows = rows_of(
        model.score(with_conflicting_columns(documents(spark, texts), "toxic")).orderBy(
            "doc_id"
        )
    )
    assert [row["toxic"] for row in rows] == [False] * (len(texts) - 1) + [True]
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(("grades", "severity"), [([], 0), ([None, 0], 0), ([2, 2], 2)])
def test_empty_or_single_class_labels_give_constant_severity(spark, grades, severity):
    fitted_model = fit_severity_model(
        documents(spark, ["a", "b"][: len(grades)]),
        make_labels_df(spark, "toxic", grades),
    )
    assert fitted_model.score(documents(spark, ["c"])).select(
        "severity", "toxic"
    ).first() == (severity, severity > 0)
    assert fitted_model.score(documents(spark, [])).collect() == []
