"""Hierarchical language identification: predict the language family, then the language within that family."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    count,
    crc32,
    floor,
    isnotnull,
    log2,
    posexplode,
    row_number,
    shiftrightunsigned,
    split,
    xxhash64,
)

from rxlake.llm.batches import Arrays, with_computed
from rxlake.llm.fitting import SparseRows, minimise, sigmoid
from rxlake.llm.words import Words, lengths_to_offsets
from rxlake.operators.lookup import Lookup
from rxlake.sources.scratch import materialize
from rxlake.sources.tables import create_small_df

LanguageGroup = tuple[str, ...]

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Indo-Iranian": ("bn", "fa", "hi", "mr", "ne", "pa", "ur"),
    "Uralic": ("et", "fi", "hu"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Austronesian": ("id", "ms", "tl"),
}

# A higher cardinality indicates the wrong column. The number of classifiers is quadratic in the number of families.
MAX_LANGUAGES = 256

# Maps a margin of 1, the training target for every example, to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4
# Each training text is augmented with excerpts of these word counts, so that the model also handles short texts.
_EXCERPT_WORDS = (2, 6)
_FEATURE_BITS = 12
_FEATURES = 2**_FEATURE_BITS
# Knuth's multiplier for hashing 32-bit values.
_HASH_FACTOR = 2654435761


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes in `entrants`. Each is a row of `weights`, with the first class positive."""

    entrants: Sequence[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted class and a confidence from its minimum margin, which also breaks ties."""
        n_classes = len(self.entrants)
        votes = np.zeros((n_classes, len(features)))
        min_margins = np.full((n_classes, len(features)), np.inf)
        for (positive, negative), margins in zip(
            combinations(range(n_classes), 2), self.weights @ features.T
        ):
            for class_index, margin in ((positive, margins), (negative, -margins)):
                votes[class_index] += margin > 0
                min_margins[class_index] = np.minimum(min_margins[class_index], margin)
        confidence = sigmoid(_CONFIDENCE_SLOPE * min_margins)
        predictions = (votes + confidence).argmax(axis=0)
        return (
            np.array(self.entrants, object)[predictions],
            confidence[predictions, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier (`families`) and one language classifier per family (`languages`)."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `lang_pred`, `family_pred` and `score`, the product of the family and language confidences.

        Predictions use the full text and no other column. Null texts and texts without letters get `und` with score
        0, as do all texts if the model had no training data. Exact ties are broken alphabetically. Duplicate rows
        get identical results, and empty input returns an empty result.
        """
        schema = "lang_pred string, score double, family_pred string"
        return with_computed(docs, self._predict, schema, col(text_column))

    def _predict(self, texts: pa.Array) -> Arrays:
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            features = _byte_ngram_features(texts)
            valid_rows = np.flatnonzero(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            families[valid_rows], scores[valid_rows] = self.families.decide(
                features[valid_rows]
            )
            for family, classifier in self.languages.items():
                family_rows = valid_rows[families[valid_rows] == family]
                languages[family_rows], confidence = classifier.decide(
                    features[family_rows]
                )
                scores[family_rows] *= confidence
        return {"lang_pred": languages, "score": scores, "family_pred": families}


def fit_language_model(
    docs: DataFrame,
    *,
    rows_per_language: int = 1500,
    penalty: float = 0.3,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    language_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train a model on at most `rows_per_language` distinct texts per language, sampled by text hash.

    Each SVM minimises the squared hinge loss with an L2 `penalty`, in a separate task that receives only its two
    classes. Rows with a null language or no letters are ignored, and texts are deduplicated.
    """
    labelled = docs.select(
        col(text_column).alias("text"), col(language_column).alias("language")
    )
    sample = materialize(_sample_per_language(labelled, rows_per_language))
    languages = sorted(
        row.language
        for row in sample.filter(col("rank") == 1)
        .select("language")
        .take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    hierarchy = {
        family: tuple(
            language
            for language in languages
            if family_by_language.get(language, language) == family
        )
        for family in sorted(
            {family_by_language.get(language, language) for language in languages}
        )
    }
    class_maps = [
        hierarchy,
        *(
            {language: (language,) for language in members}
            for members in hierarchy.values()
        ),
    ]
    class_pairs = [
        pair for classes in class_maps for pair in combinations(classes.values(), 2)
    ]
    weights = dict(
        zip(
            class_pairs,
            _train_pairwise_classifiers(
                sample, class_pairs, rows_per_language, penalty
            ),
        )
    )
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(
            list(classes),
            np.reshape(
                [weights[pair] for pair in combinations(classes.values(), 2)],
                (-1, _FEATURES),
            ),
        )
        for classes in class_maps
    )
    return LanguageModel(family_classifier, dict(zip(hierarchy, language_classifiers)))


def fit_linear_svm(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a linear SVM on labels 1 and -1 with balanced class weights, and return its coefficients."""
    sample_weights = (
        len(labels) / 2 / np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        hinge = np.maximum(1 - labels * features.times(weights), 0)
        loss = sample_weights @ hinge**2 + penalty / 2 * weights @ weights
        return loss, penalty * weights - features.transposed_times(
            2 * sample_weights * labels * hinge
        )

    return minimise(compute_loss_and_gradient, np.zeros(features.width), tolerance=1e-5)


def _sample_per_language(labelled: DataFrame, size: int) -> DataFrame:
    """Return the `size` distinct texts with the smallest hashes per language, with their `rank` in hash order."""
    valid = labelled.filter(isnotnull("language") & col("text").rlike(r"\p{L}"))
    valid = valid.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    # A log2 histogram of the hashes gives the sample cutoff, which avoids a full sort of each language.
    hashes = valid.select("language", "draw").distinct()
    bins = hashes.groupBy("language", floor(log2("draw"))).agg(
        count("*").alias("n"), F.max("draw").alias("last")
    )
    prior_count = F.sum("n").over(Window.partitionBy("language").orderBy("last")) - col(
        "n"
    )
    cutoffs = (
        bins.withColumn("before", prior_count)
        .filter(col("before") < size)
        .groupBy("language")
        .agg(F.max("last").alias("last"))
    )
    candidates = (
        Lookup.measure(cutoffs, ["language"])
        .attach(valid, "inner")
        .filter(col("draw") <= col("last"))
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("language").orderBy("draw", "text"))
    return candidates.select("text", "language", rank.alias("rank")).filter(
        col("rank") <= size
    )


def _train_pairwise_classifiers(
    sample: DataFrame,
    class_pairs: Sequence[tuple[LanguageGroup, LanguageGroup]],
    size: int,
    penalty: float,
) -> np.ndarray:
    """Train an SVM per pair of language groups, on about `size` texts per group, and return one weight row each."""
    assignments = [
        (language, pair_id, label, ceil(size / len(group)))
        for pair_id, pair in enumerate(class_pairs)
        for label, group in zip((1, -1), pair)
        for language in group
    ]
    assignments = create_small_df(
        sample.sparkSession,
        assignments,
        "language string, duel int, side int, quota int",
    )
    words = split("text", " ")
    excerpts = [
        array_join(F.slice(words, F.ceil(F.size(words) / 2).cast("int"), n), " ")
        for n in _EXCERPT_WORDS
    ]
    texts = sample.select(
        posexplode(array("text", *excerpts)).alias("part", "text"), "language", "rank"
    )
    examples = with_computed(
        texts,
        _sparse_ngram_features,
        "columns array<short>, values array<float>",
        col("text"),
    )

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("language", "rank", "part")]
        )
        features = SparseRows(table["columns"], table["values"], _FEATURES)
        weights = fit_linear_svm(features, table["side"].to_numpy(), penalty)
        return pa.table(
            {"duel": table["duel"][:1], "weights": [weights.astype(np.float32)]}
        )

    train_rows = (
        examples.drop("text")
        .join(broadcast(assignments), "language")
        .filter(col("rank") <= col("quota"))
    )
    classifiers = (
        train_rows.groupBy("duel")
        .applyInArrow(train, "duel int, weights array<float>")
        .toArrow()
    )
    return (
        pc.list_flatten(classifiers.sort_by("duel")["weights"])
        .to_numpy()
        .reshape(-1, _FEATURES)
    )


def _byte_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit-norm feature vector for each text.

    Features are the square roots of the relative frequencies of hashed byte n-grams (n = 1 to 3) within words.
    """
    words = Words.of_letters(texts)
    padded = np.pad(words.data, 1, constant_values=ord(" ")).astype(np.uint32)
    letter_positions = np.flatnonzero(words.data != ord(" "))
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[letter_positions]
    offsets = np.repeat(
        np.arange(len(texts)) * _FEATURES,
        np.diff(np.searchsorted(letter_positions, words.byte_bounds)),
    )
    counts = sum(
        np.bincount(
            offsets + ((trigrams & mask) * _HASH_FACTOR >> (32 - _FEATURE_BITS)),
            minlength=len(texts) * _FEATURES,
        )
        for mask in (0x00FF00, 0x00FFFF, 0xFFFFFF)
    ).reshape(len(texts), _FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sparse_ngram_features(texts: pa.Array) -> Arrays:
    features = _byte_ngram_features(texts)
    rows, columns = np.nonzero(features)
    to_list_array = partial(
        pa.ListArray.from_arrays,
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
    )
    return {
        "columns": to_list_array(columns),
        "values": to_list_array(features[rows, columns]),
    }


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a quarter of the documents out of training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "family_pred"
    )
