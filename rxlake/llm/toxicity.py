"""Score toxicity severity with cumulative-link ordinal regression (McCullagh, 1980) on sparse word features.

A text's score is the maximum over its passages, so surrounding clean text cannot dilute a toxic passage.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from rxlake.llm.batches import Arrays, map_slices, with_computed
from rxlake.llm.fitting import SparseRows, sample_labelled_documents, minimise, sigmoid
from rxlake.llm.words import Words, lengths_to_offsets, combine, run_starts
from rxlake.sources.scratch import ScratchScope, materialize_with_metrics

# A text's terms are its words plus their prefixes of these byte lengths, which match inflected forms.
STEM_BYTES = (4, 6)
# Minimum G statistic for selecting a term as a feature. About 1 in 10,000 neutral terms reaches it by chance.
MIN_EVIDENCE = 15.1
# Labels are per document, so training alternates this many times between selecting top passages and fitting.
_REFITS = 3


@dataclass(frozen=True)
class SeverityModel:
    """P(grade > `grades[k]`) = sigmoid(features . `weights` - `thresholds[k]`), with increasing thresholds.

    `terms` holds the term hash of each feature. Features come from the text's highest-scoring passage. Passages have
    `passage_words` words and overlap by half. Grade 0 is clean, and every higher grade is toxic.
    """

    grades: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    passage_words: int

    def score(
        self, docs: DataFrame, *, reject_from: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Add `severity` (expected grade), `grade` (median), `p_toxic` and `toxic` (`p_toxic >= reject_from`).

        Texts are not truncated, and rows are scored independently. A null or empty text is scored as having no toxic
        terms. Duplicate rows get identical results, and empty input gives an empty result.
        """
        scored = with_computed(
            docs,
            self._predict,
            "severity double, grade int, p_toxic double",
            col(text_column),
        )
        return scored.withColumn("toxic", col("p_toxic") >= reject_from)

    def _predict(self, texts: pa.Array) -> Arrays:
        bounds, passage_indices, columns, values = _extract_features(
            texts, self.terms, self.passage_words
        )
        scores = np.maximum.reduceat(
            np.bincount(passage_indices, values * self.weights[columns], bounds[-1]),
            bounds[:-1],
        )
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        return {
            "severity": grade_probs @ self.grades,
            "grade": self.grades[(exceedance_probs >= 0.5).sum(axis=1)],
            "p_toxic": np.minimum(grade_probs @ (self.grades > 0), 1),
        }


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    *,
    max_training_rows: int = 20_000,
    passage_words: int = 256,
    flag_grades: int = 3,
    penalty: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Train on at most `max_training_rows` documents graded in `labels`: 0 for clean, higher for more severe.

    Spark counts the terms in the sample and selects those associated with toxic texts. One weight per feature and one
    threshold between adjacent grades are then fitted by maximum likelihood on each text's highest-scoring passage,
    with a ridge `penalty`.

    If the labels are binary (0 and 1), the positive documents are binned into `flag_grades` equal-sized grades by
    their toxic vocabulary score. Equal scores get the same grade, so ties can leave fewer grades. Severity then
    reflects that score, not an annotator's judgement. Null labels are ignored. If there is only one grade, every text
    gets it; if there are no labels, every text is scored as clean.
    """
    if passage_words < 2:
        raise ValueError("a passage needs at least two words")
    labelled_docs = sample_labelled_documents(
        docs, labels, grade_column, max_training_rows, id_column, text_column
    )
    with ScratchScope():
        sample, char_counts = materialize_with_metrics(
            labelled_docs,
            all=F.sum(F.length("text")),
            toxic=F.sum(when(col("label") > 0, F.length("text")).otherwise(0)),
        )
        has_both_classes = 0 < (char_counts["toxic"] or 0) < (char_counts["all"] or 0)
        terms = (
            _select_toxic_terms(sample, char_counts["toxic"] / char_counts["all"])
            if has_both_classes
            else np.zeros(0, np.int64)
        )
        featurize = partial(
            _build_passage_examples, terms=terms, passage_words=passage_words
        )
        schema = "label int, id long, columns array<int>, values array<double>"
        passages = map_slices(sample, featurize, schema).toArrow().sort_by("id")

    text_starts = run_starts(passages["id"].to_numpy())
    weights = np.ones(len(terms))
    grades, ranks = np.unique(
        passages["label"].to_numpy()[text_starts] if len(text_starts) else [0],
        return_inverse=True,
    )
    if len(grades) == 1:
        return SeverityModel(
            grades, terms, np.zeros(len(terms)), np.zeros(0), passage_words
        )
    for _ in range(_REFITS):
        features = _select_top_scoring_passages(passages, text_starts, weights)
        weights, thresholds = fit_cumulative_link(features, ranks, penalty)
    if list(grades) == [0, 1]:
        grades, ranks = np.unique(
            _flags_to_grades(features.times(weights), ranks, flag_grades),
            return_inverse=True,
        )
        weights, thresholds = fit_cumulative_link(features, ranks, penalty)
    return SeverityModel(grades, terms, weights, thresholds, passage_words)


def fit_cumulative_link(
    features: SparseRows, ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a proportional-odds model to ranks 0, 1, 2, ... and return its shared weights and ordered thresholds."""

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Express the thresholds as the first one plus positive gaps, so they stay ordered during optimisation.
        weights, first_threshold, raw_gaps = np.split(
            params, [features.width, features.width + 1]
        )
        return (
            weights,
            np.cumsum(np.append(first_threshold, np.logaddexp(0, raw_gaps))),
            np.append(1, sigmoid(raw_gaps)),
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gap_derivatives = unpack(params)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = features.times(weights)
        lower = cutpoints[ranks] - scores
        upper = cutpoints[ranks + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability.
        gap_factor = np.maximum(-np.expm1(lower - upper), 1e-300)
        nll = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        ).sum()
        grad_lower = sigmoid(lower) + (1 / gap_factor - 1)
        grad_upper = -sigmoid(-upper) - (1 / gap_factor - 1)
        grad_cutpoints = np.bincount(ranks, grad_lower, len(cutpoints)) + np.bincount(
            ranks + 1, grad_upper, len(cutpoints)
        )
        grad_weights = penalty * weights - features.transposed_times(
            grad_lower + grad_upper
        )
        return nll + penalty / 2 * weights @ weights, np.append(
            grad_weights, np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * gap_derivatives
        )

    return unpack(minimise(loss_and_gradient, np.zeros(features.width + ranks.max())))[
        :2
    ]


def _select_top_scoring_passages(
    passages: pa.Table, text_starts: np.ndarray, weights: np.ndarray
) -> SparseRows:
    """Return the features of each text's highest-scoring passage, taking the earliest on a tie.

    `text_starts` holds the row index of each text's first passage.
    """
    scores = SparseRows(passages["columns"], passages["values"], len(weights)).times(
        weights
    )
    top_passages = passages.take(
        np.lexsort([-scores, passages["id"].to_numpy()])[text_starts]
    )
    return SparseRows(top_passages["columns"], top_passages["values"], len(weights))


def _flags_to_grades(
    scores: np.ndarray, flags: np.ndarray, n_grades: int
) -> np.ndarray:
    """Bin flagged rows into grades 1 to `n_grades` by quantile of the binary model's scores. Other rows get 0."""
    bin_edges = np.quantile(scores[flags == 1], np.arange(1, n_grades) / n_grades)
    return flags * (1 + np.searchsorted(bin_edges, scores))


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and 64-bit hash of every term occurrence."""
    word_indices = [np.arange(len(words.starts))]
    hashes = [words.names()]
    for length in STEM_BYTES:
        long_word_indices = np.flatnonzero(words.ends - words.starts > length)
        word_indices.append(long_word_indices)
        hashes.append(
            ~words.hash_spans(
                words.starts[long_word_indices],
                words.starts[long_word_indices] + length,
            )
        )
    return np.concatenate(word_indices), np.concatenate(hashes)


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Log-scale term frequencies, so repeats within one text count far less than occurrences in separate texts."""
    return 1 + np.log(counts)


def _term_counts(texts: pa.Array, labels: pa.Array) -> Arrays:
    words = Words.of_letters(texts)
    word_indices, hashes = _extract_terms(words)
    text_indices = words.owners[word_indices]
    _, first_indices, counts = np.unique(
        combine(hashes, text_indices), return_index=True, return_counts=True
    )
    terms, term_indices = np.unique(hashes[first_indices], return_inverse=True)
    is_toxic = labels.to_numpy()[text_indices[first_indices]] > 0
    toxic, clean = (
        np.bincount(term_indices, _sublinear_tf(counts) * mask, len(terms))
        for mask in (is_toxic, ~is_toxic)
    )
    return {"term": terms.view(np.int64), "toxic": toxic, "clean": clean}


def _select_toxic_terms(sample: DataFrame, toxic_share: float) -> np.ndarray:
    """Use a G-test to select terms overrepresented in toxic documents, relative to their share of the text."""
    counts = map_slices(
        sample.select("text", "label"),
        _term_counts,
        "term long, toxic double, clean double",
    )
    # Round so that the floating-point sums do not depend on task completion order.
    totals = counts.groupBy("term").agg(
        *(F.round(F.sum(column), 6).alias(column) for column in ("toxic", "clean"))
    )
    toxic, clean = col("toxic"), col("clean")
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed / ((toxic + clean) * share))
        ).otherwise(0)
        for observed, share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    toxic_terms = totals.filter(
        (toxic > (toxic + clean) * toxic_share) & (g_statistic >= MIN_EVIDENCE)
    )
    return np.sort(toxic_terms.select("term").toArrow()["term"].to_numpy())


def _extract_features(
    texts: pa.Array, terms: np.ndarray, passage_words: int
) -> tuple[np.ndarray, ...]:
    """Return each text's passage offsets, and the passage index, term index and value of every nonzero feature."""
    words = Words.of_letters(texts)
    stride = passage_words // 2
    word_indices, hashes = _extract_terms(words)
    term_indices = (
        pc.index_in(hashes.view(np.int64), pa.array(terms)).fill_null(-1).to_numpy()
    )
    word_indices = word_indices[term_indices >= 0]
    term_indices = term_indices[term_indices >= 0]
    bounds = lengths_to_offsets(np.maximum((words.counts - 1) // stride, 1))
    text_indices = words.owners[word_indices]
    passage_indices = (
        bounds[text_indices]
        + (word_indices - words.bounds[text_indices]) // stride
        - [[0], [1]]
    )
    in_bounds = (passage_indices >= bounds[text_indices]) & (
        passage_indices < bounds[text_indices + 1]
    )
    packed_keys, counts = np.unique(
        (passage_indices << 32 | term_indices)[in_bounds], return_counts=True
    )
    return bounds, packed_keys >> 32, packed_keys & 0xFFFFFFFF, _sublinear_tf(counts)


def _build_passage_examples(
    texts: pa.Array,
    labels: pa.Array,
    ids: pa.Array,
    terms: np.ndarray,
    passage_words: int,
) -> Arrays:
    """Return one training row per passage, with its document's label and id and its sparse features."""
    bounds, passage_indices, columns, values = _extract_features(
        texts, terms, passage_words
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    offsets = lengths_to_offsets(
        np.bincount(passage_indices, minlength=len(text_indices))
    )
    columns = pa.ListArray.from_arrays(offsets, columns)
    values = pa.ListArray.from_arrays(offsets, values)
    return {
        "label": labels.take(text_indices),
        "id": ids.take(text_indices),
        "columns": columns,
        "values": values,
    }


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `labels.toxic`, and return each document's expected severity and whether it is rejected as toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = fit_severity_model(docs, labels).score(docs)
    return scored.select(
        "doc_id", "severity", "grade", "p_toxic", "toxic", (~col("toxic")).alias("kept")
    )
