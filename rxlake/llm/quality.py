"""Document quality scoring from language-independent statistics computed over the full text.

Without labels, heuristic rules vote or abstain, and a label model estimates their accuracies from the corpus. With
labels, a sparse, interpretable rule ensemble (Friedman and Popescu, 2008) is fitted and compiled to a Spark expression.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    crc32,
    exp,
    lit,
    try_divide,
    when,
)

from rxlake.llm.batches import Arrays, with_computed
from rxlake.llm.fitting import sample_labelled_documents, sigmoid
from rxlake.llm.words import Words, span_mask, number_pairs, factorize, reduce_windows
from rxlake.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": f"characters of {SYMBOLS}",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": f"words in windows of {REPEAT_WINDOW} words that the text has more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_short_words": f"words of at most {SHORT_WORD_BYTES} bytes that end in a letter, as function words do",
    "n_plain_words": "words of letters only, but for one final punctuation mark",
    "n_upper_words": "words with one of A to Z after their first character",
    "n_sentence_ends": "plain words that end in a full stop, question mark or exclamation mark",
    "n_non_letters": "ASCII digits, signs and control characters in words",
}

RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "plain_word_share": ("n_plain_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "sentence_end_share": ("n_sentence_ends", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

METRICS = ("n_words", *RATIOS)

# Bounds the data collected to the driver: one row per vote pattern, so at most 3**MAX_RULES rows.
MAX_RULES = 12

# Prior pseudo-counts: each rule is correct in 8 of 10 votes, and 2 of 4 documents are good.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_PRIOR_GOOD, _PRIOR_DOCUMENTS = 2, 4

_FEATURES_PER_SPLIT = 4
_MIN_SAMPLES_LEAF = 3
_LEARNING_RATE = 0.1


def with_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the `COUNTS` columns, computed over the full text. All counts are 0 for a null or empty text."""
    return with_computed(
        docs,
        count_texts,
        ", ".join(f"{name} long" for name in COUNTS),
        col(text_column),
    )


def measure(name: str) -> Column:
    """Compute one of the `METRICS` as a double from the `COUNTS` columns. Division by zero gives 0."""
    if name in RATIOS:
        return coalesce(try_divide(*RATIOS[name]), lit(0.0))
    return col(name).cast("double")


def _char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(data, list(characters.encode()))


def count_texts(texts: pa.Array) -> Arrays:
    """Compute the `COUNTS` for a batch of texts."""
    words = Words(texts)
    data = words.data
    last_bytes = words.data[words.ends - 1]

    def count_bytes_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, words.byte_bounds))

    # Treat all non-ASCII characters as letters.
    is_letter = ((data | 0x20) - np.uint8(ord("a")) < 26) | (data > 0x7F)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    non_letter_positions = np.flatnonzero(~is_letter & ~is_space)
    non_letter_counts = np.bincount(
        np.searchsorted(words.ends, non_letter_positions, "right"),
        minlength=len(words.ends),
    )
    is_plain = (non_letter_counts == _char_mask(last_bytes, ".,;:!?")) & is_letter[
        words.starts
    ]
    is_short = (words.ends - words.starts <= SHORT_WORD_BYTES) & is_letter[
        words.ends - 1
    ]
    word_bytes = np.bincount(
        words.owners, words.ends - words.starts, len(texts)
    ).astype(np.int64)

    return {
        "n_words": words.counts,
        "word_chars": word_bytes
        - count_bytes_per_text(np.flatnonzero(data & 0xC0 == 0x80)),
        "n_symbols": count_bytes_per_text(
            non_letter_positions[_char_mask(data[non_letter_positions], SYMBOLS)]
        ),
        "n_non_letters": count_bytes_per_text(non_letter_positions),
        "n_short_words": words.count_per_text(is_short),
        "n_plain_words": words.count_per_text(is_plain),
        "n_upper_words": words.count_per_text(_has_inner_capital(words)),
        "n_sentence_ends": words.count_per_text(
            is_plain & _char_mask(last_bytes, ".!?")
        ),
        **_repetition_counts(words),
        **_lines(words),
    }


def _has_inner_capital(words: Words) -> np.ndarray:
    upper_positions = np.flatnonzero(words.data - np.uint8(ord("A")) < 26)
    word_indices = np.searchsorted(words.ends, upper_positions, "right")
    return np.unique(word_indices[upper_positions > words.starts[word_indices]])


def _find_duplicate_pairs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicates (all but one occurrence of each value) and, for each, an index it matches."""
    order = np.argsort(values)
    matches = np.flatnonzero(np.diff(values[order]) == 0)
    return order[matches + 1], order[matches]


def _repetition_counts(words: Words) -> Arrays:
    word_keys = number_pairs(words.owners, words.numbers())
    window_starts = words.window_starts(REPEAT_WINDOW)
    repeat_starts = window_starts[
        np.concatenate(
            _find_duplicate_pairs(
                reduce_windows(word_keys, REPEAT_WINDOW, number_pairs)[window_starts]
            )
        )
    ]
    return {
        "n_distinct_words": words.counts
        - words.count_per_text(_find_duplicate_pairs(word_keys)[0]),
        "n_repeat_words": words.count_per_text(
            span_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(word_keys))
        ),
    }


def _lines(words: Words) -> Arrays:
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    buffers = [None, pa.py_buffer(line_offsets), pa.py_buffer(words.data)]
    line_codes = factorize(
        pa.Array.from_buffers(pa.large_binary(), len(line_offsets) - 1, buffers)
    )
    word_offsets = np.searchsorted(words.starts, line_offsets)
    non_blank_lines = np.flatnonzero(np.diff(word_offsets))
    first_words = word_offsets[non_blank_lines]
    duplicates, _ = _find_duplicate_pairs(
        number_pairs(words.owners[first_words], line_codes[non_blank_lines])
    )
    return {
        "n_lines": words.count_per_text(first_words),
        "n_dup_lines": words.count_per_text(first_words[duplicates]),
    }


@dataclass(frozen=True)
class Rule:
    """Labelling function that votes bad if a metric is outside `tolerable`, good if inside `typical`, or abstains."""

    measure: str
    tolerable: tuple[float, float]
    typical: tuple[float, float] | None = None

    def vote(self) -> Column:
        """Return -1 (bad), 1 (good) or 0 (abstain) based on the text statistics."""
        value = measure(self.measure)
        is_typical = value.between(*self.typical) if self.typical else lit(False)
        return (
            when(~value.between(*self.tolerable), -1).when(is_typical, 1).otherwise(0)
        )


# Thresholds assume prose in an alphabetic script. Rules that detect a single defect never cast a positive vote.
RULES = (
    Rule("symbols_per_word", (0, 0.1)),
    Rule("upper_word_share", (0, 0.3)),
    Rule("mean_word_length", (3, 10)),
    Rule("repeated_word_share", (0, 0.35)),
    Rule("duplicate_line_share", (0, 0.3)),
    Rule("non_letter_share", (0, 0.25), (0, 0.1)),
    Rule("plain_word_share", (0.65, inf), (0.85, inf)),
    Rule("distinct_word_share", (0.1, inf), (0.6, inf)),
    Rule("short_word_share", (0.08, 0.7), (0.15, 0.55)),
    Rule("sentence_end_share", (0.01, 0.3), (0.03, 0.2)),
)


@dataclass(frozen=True)
class LabelModel:
    """Weak supervision model with a class prior and per-rule accuracies. Assumes conditionally independent votes."""

    rules: Sequence[Rule]
    accuracies: np.ndarray
    good_share: float

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, given its statistics."""
        votes = (
            rule.vote() * float(weight)
            for rule, weight in zip(self.rules, _log_odds(self.accuracies))
        )
        return 1 / (1 + exp(-sum(votes, lit(float(_log_odds(self.good_share))))))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, text statistics, `objections`, `p_good`, `base_failed` and `kept`.

    `objections` lists the metrics whose rules voted against the text. `p_good` combines all votes, weighted by
    accuracies estimated from the whole corpus without labels. A document is kept if `p_good` is at least
    `min_probability`, so one negative vote does not necessarily reject it. There are only two hard filters: at least
    `min_words` words, and at most `max_repeat_percent` of them in repeated n-grams.

    Statistics cover the full text. A null or empty text has no words and fails the hard filters. Duplicate rows and
    null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    texts_df = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    stats_df = materialize(with_text_statistics(texts_df).drop("text"))
    model = fit_label_model(stats_df, rules)
    n_words = col("n_words")
    return stats_df.select(
        col("id").alias(id_column),
        *COUNTS,
        array_compact(
            array(*(when(rule.vote() < 0, rule.measure) for rule in rules))
        ).alias("objections"),
        model.probability().alias("p_good"),
        (
            (n_words < min_words)
            | (100 * col("n_repeat_words") > max_repeat_percent * n_words)
        ).alias("base_failed"),
    ).withColumn("kept", ~col("base_failed") & (col("p_good") >= min_probability))


def fit_label_model(stats_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from vote pattern frequencies across all texts with at least one word."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    votes = {f"vote_{index}": rule.vote() for index, rule in enumerate(rules)}
    patterns = (
        stats_df.filter(col("n_words") > 0)
        .withColumns(votes)
        .groupBy(*votes)
        .count()
        .toArrow()
    )
    patterns = patterns.sort_by([(name, "ascending") for name in votes])
    vote_matrix = np.column_stack([patterns[name] for name in votes])
    return LabelModel(
        rules, *estimate_accuracies(vote_matrix, patterns["count"].to_numpy())
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 1000
) -> tuple[np.ndarray, float]:
    """Estimate rule accuracies and the class prior by expectation-maximisation, weighting vote rows by `counts`."""
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    good_share = _PRIOR_GOOD / _PRIOR_DOCUMENTS
    for _ in range(max_iter):
        prev_params = np.append(accuracies, good_share)
        expected_good = counts * sigmoid(
            _log_odds(good_share) + votes @ _log_odds(accuracies)
        )
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        # Clamp at 0.5 so that a worse-than-chance rule is ignored rather than inverted.
        accuracies = np.maximum(
            (expected_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            0.5,
        )
        good_share = (expected_good.sum() + _PRIOR_GOOD) / (
            counts.sum() + _PRIOR_DOCUMENTS
        )
        if np.abs(np.append(accuracies, good_share) - prev_params).max() < 1e-9:
            break
    return accuracies, float(good_share)


def _log_odds(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability) - np.log1p(-probability)


def quality_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted vote of the quality rules."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return apply_quality_rules(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
        "objections",
    )


class Condition(NamedTuple):
    """Threshold predicate on a text metric: `> cut` if `above` is set, otherwise `<= cut`."""

    measure: str
    above: bool
    cut: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the predicate on a column or array of metric values."""
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.cut:.4g}"


Conjunction = tuple[Condition, ...]
MetricValues = Mapping[str, Column | np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model where the log-odds of good quality is `intercept` plus the `weights` of all matching rules."""

    intercept: float
    weights: Mapping[Conjunction, float]

    def probability(self) -> Column:
        """Return the predicted probability as a single Spark expression over the text statistics."""
        metrics = {name: measure(name) for name in METRICS}
        terms = [
            when(_evaluate_rule(rule, metrics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def score(
        self, docs: DataFrame, *, accept_from: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Add the text statistics, `score` (0 to 1) and `predicted` (1 if `score >= accept_from`, else 0).

        Each row is scored independently from its full text alone, so duplicate rows get identical results and empty
        input gives empty output. A null text is scored as an empty string. The `accept_from` threshold is inclusive.
        """
        scored_df = with_text_statistics(docs, text_column).withColumn(
            "score", self.probability()
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= accept_from).cast("int")
        )

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_training_rows: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> RuleEnsemble:
    """Fit a rule ensemble on the statistics of up to `max_training_rows` documents labelled 1 (good) or 0.

    Candidate rules are the paths to every node of `n_trees` boosted trees, limited to `max_depth`. Logistic regression
    with an L1 `penalty` shrinks most of their weights to zero. Null labels are ignored. If either class is missing,
    the model has no rules and predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample_df = sample_labelled_documents(
        docs, labels, label_column, max_training_rows, id_column, text_column
    )
    metrics_df = with_text_statistics(sample_df).select(
        "id", "label", *(measure(name).alias(name) for name in METRICS)
    )
    table = metrics_df.toArrow().sort_by("id")
    metrics = {name: table[name].to_numpy() for name in METRICS}
    targets = (table["label"].to_numpy() > 0).astype(float)
    rules = (
        extract_rules(metrics, targets, n_trees, max_depth)
        if 0 < targets.sum() < len(targets)
        else []
    )
    if not rules:
        return RuleEnsemble(
            float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))), {}
        )
    intercept, weights = fit_lasso(
        np.column_stack([_evaluate_rule(rule, metrics) for rule in rules]),
        targets,
        penalty,
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def extract_rules(
    metrics: MetricValues, targets: np.ndarray, n_trees: int, max_depth: int
) -> list[Conjunction]:
    """Extract rules from gradient-boosted tree paths, keeping the shortest of any that split the rows identically."""
    rng = np.random.default_rng(0)
    residuals = targets - targets.mean()
    candidates = []
    for _ in range(n_trees):
        predictions = np.zeros(len(targets))
        for path, row_indices in _grow_tree(
            metrics, residuals, np.arange(len(targets)), (), max_depth, rng
        ):
            candidates.append(path)
            predictions[row_indices] = residuals[row_indices].mean()
        residuals = residuals - _LEARNING_RATE * predictions
    distinct_rules = {}
    for rule in sorted(candidates, key=len):
        matches = _evaluate_rule(rule, metrics)
        distinct_rules.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    return list(distinct_rules.values())


def fit_lasso(
    rule_matrix: np.ndarray, targets: np.ndarray, penalty: float, max_iter: int = 50
) -> tuple[float, np.ndarray]:
    """Fit L1-penalised logistic regression with Newton steps, each solved by soft-thresholded coordinate descent."""
    features = rule_matrix.astype(np.float32)
    intercept = 0.0
    weights = np.zeros(features.shape[1])
    for _ in range(max_iter):
        prev_weights = weights.copy()
        probs = sigmoid(intercept + features @ weights)
        curvature = np.maximum(probs * (1 - probs), 1e-6)
        # Centre the features to eliminate the unpenalised intercept from the quadratic approximation.
        means = curvature @ features / curvature.sum()
        centred = (features - means.astype(np.float32)) * np.sqrt(
            curvature, dtype=np.float32
        )[:, None]
        hessian = (centred.T @ centred).astype(float)
        gradient = (probs - targets) / np.sqrt(curvature) @ centred
        for _ in range(max_iter):
            for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalty)):
                rho = hessian[j, j] * weights[j] - gradient[j]
                new_weight = np.sign(rho) * max(abs(rho) - penalty, 0) / hessian[j, j]
                gradient += hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
        intercept_step = (probs - targets).sum() / curvature.sum() + means @ (
            weights - prev_weights
        )
        intercept -= intercept_step
        if max(abs(intercept_step), np.abs(weights - prev_weights).max()) < 1e-4:
            break
    return float(intercept), weights


def _evaluate_rule(rule: Conjunction, metrics: MetricValues) -> Column | np.ndarray:
    return reduce(
        operator.and_,
        (condition.holds(metrics[condition.measure]) for condition in rule),
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _grow_tree(
    metrics: MetricValues,
    residuals: np.ndarray,
    row_indices: np.ndarray,
    path: Conjunction,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[tuple[Conjunction, np.ndarray]]:
    """Grow a regression tree from this node, yielding each descendant's path and row indices in pre-order."""
    if len(path) == max_depth or len(row_indices) < 2 * _MIN_SAMPLES_LEAF:
        return
    sampled_features = rng.permutation(list(metrics))[:_FEATURES_PER_SPLIT]
    gain, threshold, name = max(
        (
            *_find_best_split(metrics[name][row_indices], residuals[row_indices]),
            str(name),
        )
        for name in sampled_features
    )
    if gain < 1e-9:
        return
    for condition in (
        Condition(name, False, threshold),
        Condition(name, True, threshold),
    ):
        node = (*path, condition), row_indices[
            condition.holds(metrics[name][row_indices])
        ]
        yield node
        yield from _grow_tree(metrics, residuals, node[1], node[0], max_depth, rng)


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    thresholds = (values[:-1] + values[1:]) / 2
    gains = (
        left_sums**2
        * (1 / n_left + 1 / n_right)
        * (
            (thresholds < values[1:])
            & (np.minimum(n_left, n_right) >= _MIN_SAMPLES_LEAF)
        )
    )
    return float(gains.max()), float(thresholds[gains.argmax()])


def compute_quality_scores(
    spark: SparkSession, data_dir: str, accept_from: float = 0.3
) -> DataFrame:
    """Score every document with a model trained on `labels.quality`, holding out 20% of documents from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored_df = fit_rule_ensemble(docs, labels.filter(~is_held_out)).score(
        docs, accept_from=accept_from
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
