"""Licence notice detection using a positional inverted index of rare words.

A template is the text of a notice, with its required key phrases in braces. Its words are weighted by their inverse
document frequency (IDF) in the corpus, and the index stores the positions of the rarest ones in each template.

1. Look up every rare word of a text in the index. Each posting gives an approximate start position for a template.
2. Check each candidate start against the relative positions of the template's other words, rarest first. A candidate
   is pruned as soon as its score falls below the minimum.
3. Report a remaining candidate as a match if every key phrase matches exactly.

The rarest word of each key phrase is always indexed, so candidate generation has no false negatives.
"""

import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    lit,
    size,
)

from rxlake.llm.batches import Arrays, map_slices, with_computed
from rxlake.llm.words import Words, lengths_to_offsets, make_lowercase_table, run_starts


class LicenseTemplate(NamedTuple):
    """A licence label and one wording of its notice. Key phrases are enclosed in braces; at least one is required."""

    label: str
    wording: str


# Standalone phrases that identify a licence family regardless of context.
BASE_TEMPLATES = (
    LicenseTemplate("cc-by", "{CC BY}"),
    LicenseTemplate("gpl", "{General Public License}"),
    LicenseTemplate("reserved", "{All rights reserved}"),
)

# Standard short notices and the opening words of well-known public licences.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl-3.0", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    LicenseTemplate("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, are permitted",
    ),
    LicenseTemplate("bsd", "{SPDX-License-Identifier: BSD}"),
    LicenseTemplate("cc-by-4.0", "Licensed under {CC BY 4.0}"),
    LicenseTemplate(
        "cc-by-4.0",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate(
        "cc-by-nc", "licensed under a {Creative Commons Attribution-NonCommercial}"
    ),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate(
        "cc-by-nd", "licensed under a {Creative Commons Attribution-NoDerivatives}"
    ),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate(
        "cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike}"
    ),
    LicenseTemplate("cc0-1.0", "{CC0 1.0} Universal"),
    LicenseTemplate(
        "epl", "made available under the terms of the {Eclipse Public License}"
    ),
    LicenseTemplate("gfdl", "under the terms of the {GNU Free Documentation License}"),
    LicenseTemplate(
        "gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"
    ),
    LicenseTemplate(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation; {version 2}",
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"
    ),
    LicenseTemplate(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, {version 3}",
    ),
    LicenseTemplate(
        "isc",
        "use, copy, modify, and/or {distribute this software for any purpose with or without fee}",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate("mit", "Released under the {MIT License}"),
    LicenseTemplate("mit", "Licensed under the {MIT License}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any {person obtaining a copy}",
    ),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)

_WORD_BYTES = make_lowercase_table(string.ascii_lowercase + string.digits)
# A candidate's start position can be negative. This offset lets it be packed into the 32 bits below the text index.
_NON_NEGATIVE_OFFSET = 2**30
_RESULT_SCHEMA = "n_words long, matches array<struct<label: string, start: long, end: long, score: double>>"


class _Pattern(NamedTuple):
    """A compiled template: its word ids, their normalised IDF weights, and the spans of its key phrases."""

    label: str
    words: np.ndarray
    shares: np.ndarray
    phrases: Sequence[tuple[int, int]]


class _Occurrences:
    """Positions of vocabulary words in a batch of texts, as word offsets from the start of the batch."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        self.words = Words(texts, _WORD_BYTES)
        self.numbers = (
            pc.index_in(self.words.spellings(), vocabulary).fill_null(-1).to_numpy()
        )
        self.known = np.flatnonzero(self.numbers >= 0)
        self._by_word = self.known[np.argsort(self.numbers[self.known], kind="stable")]
        self._bounds = lengths_to_offsets(
            np.bincount(self.numbers[self.known], minlength=len(vocabulary))
        )

    def of_word(self, word_id: int) -> np.ndarray:
        """Return the sorted positions of a word."""
        return self._by_word[self._bounds[word_id] : self._bounds[word_id + 1]]

    def of_phrase(self, phrase: np.ndarray) -> np.ndarray:
        """Return the start positions of exact phrase matches that do not cross a text boundary."""
        starts = self.of_word(phrase[0])
        starts = starts[
            starts + len(phrase) <= self.words.bounds[self.words.owners[starts] + 1]
        ]
        for offset, word_id in enumerate(phrase):
            starts = starts[self.numbers[starts + offset] == word_id]
        return starts

    def nearest(
        self,
        positions: np.ndarray,
        expected: np.ndarray,
        text_idx: np.ndarray,
        drift: int,
    ) -> np.ndarray:
        """Map each expected position to the nearest of `positions` in the same text, or -1 if none is within `drift`."""
        if not len(positions):
            return np.full(len(expected), -1)
        clipped = np.clip(
            expected, self.words.bounds[text_idx], self.words.bounds[text_idx + 1]
        )
        neighbours = positions.take(
            np.searchsorted(positions, clipped) + [[-1], [0]], mode="clip"
        )
        distances = np.where(
            self.words.owners[neighbours] == text_idx,
            np.abs(neighbours - expected),
            drift + 1,
        )
        return np.where(
            distances.min(axis=0) <= drift,
            np.choose(distances.argmin(axis=0), neighbours),
            -1,
        )


@dataclass(frozen=True)
class LicenseIndex:
    """Weighted templates and an inverted index from rare `vocabulary` words to (pattern id, offset) postings."""

    vocabulary: pa.Array
    patterns: Sequence[_Pattern]
    postings: Mapping[int, Sequence[tuple[int, int]]]

    def scan(
        self,
        docs: DataFrame,
        *,
        min_score: float = 0.6,
        drift: int = 3,
        text_column: str = "text",
    ) -> DataFrame:
        """Add `n_words`, licence `matches`, their distinct sorted `labels`, and their best `score` (0 if no match).

        Words are runs of ASCII letters, digits and characters of other scripts, with A to Z lowercased. Each match has
        its template's `label`, the word span of its key phrases from `start` (zero-based) to `end` (exclusive), and a
        `score`: the fraction of the template's IDF weight that matched, at least `min_score`. A word or phrase can
        match up to `drift` words from its expected position, which tolerates an inserted name or an omitted word.
        Matches are sorted by start position, then by template order.

        Null and empty texts have no words and no matches. Long texts are not truncated, and every notice in them is
        reported. Rows are scanned independently, so duplicates get identical results. Empty input gives empty output.
        """
        search = partial(self._search, min_score=min_score, drift=drift)
        scanned = with_computed(docs, search, _RESULT_SCHEMA, col(text_column))
        matches = col("matches")
        return scanned.withColumns(
            {
                "labels": _distinct_labels(matches),
                "score": coalesce(array_max(matches["score"]), lit(0.0)),
            }
        )

    def _search(self, texts: pa.Array, min_score: float, drift: int) -> Arrays:
        hits = _Occurrences(texts, self.vocabulary)
        candidates = defaultdict(list)
        for word_id, postings in self.postings.items():
            if len(positions := hits.of_word(word_id)):
                for pattern_id, offset in postings:
                    candidates[pattern_id].append(
                        (hits.words.owners[positions] << 32)
                        + _NON_NEGATIVE_OFFSET
                        + positions
                        - offset
                    )

        verified = [(np.zeros(0, int),) * 4]
        for pattern_id, packed_origins in sorted(candidates.items()):
            expanded = np.unique(
                np.unique(np.concatenate(packed_origins))[:, None]
                + np.arange(-drift, drift + 1)
            )
            text_idx = expanded >> 32
            origins = (expanded & 0xFFFFFFFF) - _NON_NEGATIVE_OFFSET
            starts, ends, scores = _verify_candidates(
                self.patterns[pattern_id], hits, text_idx, origins, min_score, drift
            )
            verified.append((starts, ends, scores, np.full(len(starts), pattern_id)))
        columns = [np.concatenate(column) for column in zip(*verified)]
        starts, ends, scores, pattern_ids = (
            column[np.argsort(columns[0], kind="stable")] for column in columns
        )

        text_starts = hits.words.bounds[hits.words.owners[starts]]
        labels = pa.array(
            [pattern.label for pattern in self.patterns], pa.string()
        ).take(pattern_ids)
        matches = pa.StructArray.from_arrays(
            [labels, starts - text_starts, ends - text_starts, scores],
            ["label", "start", "end", "score"],
        )
        matches_per_text = pa.ListArray.from_arrays(
            np.searchsorted(starts, hits.words.bounds), matches
        )
        return {"n_words": hits.words.counts, "matches": matches_per_text}


def _verify_candidates(
    pattern: _Pattern,
    hits: _Occurrences,
    text_idx: np.ndarray,
    origins: np.ndarray,
    min_score: float,
    drift: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check candidate starts (`origins`) in their texts (`text_idx`) and return each match's start, end and score."""
    scores = np.ones(len(origins))
    for offset in np.argsort(-pattern.shares, kind="stable"):
        is_missing = (
            hits.nearest(
                hits.of_word(pattern.words[offset]), origins + offset, text_idx, drift
            )
            < 0
        )
        scores = scores - pattern.shares[offset] * is_missing
        text_idx, origins, scores = (
            values[scores >= min_score] for values in (text_idx, origins, scores)
        )
        if not len(origins):
            return origins, origins, scores

    phrase_starts = np.array(
        [
            hits.nearest(
                hits.of_phrase(pattern.words[start:end]),
                origins + start,
                text_idx,
                drift,
            )
            for start, end in pattern.phrases
        ]
    )
    has_all_phrases = (phrase_starts >= 0).all(axis=0)
    phrase_starts, scores = phrase_starts[:, has_all_phrases], scores[has_all_phrases]
    starts = phrase_starts.min(axis=0)
    ends = (phrase_starts + np.diff(pattern.phrases)).max(axis=0)
    # Adjacent candidates can match the same notice, so deduplicate by start position and keep the best score.
    order = np.lexsort([-scores, starts])
    best = order[run_starts(starts[order])]
    return starts[best], ends[best], scores[best]


def build_license_index(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*BASE_TEMPLATES, *NOTICE_TEMPLATES),
    *,
    rare_words: int = 3,
    text_column: str = "text",
) -> LicenseIndex:
    """Weight template words by their IDF across all documents, and index the `rare_words` rarest of each template.

    The more frequent half of a template's words is not indexed, except for the rarest word of each key phrase. Only
    template words are counted, so the data collected to the driver does not grow with the corpus. Null, empty and
    duplicate texts count as documents. If there are no documents, all words have equal weight.
    """
    parsed = [_parse_template(template) for template in templates]
    vocabulary = pa.array(
        sorted({word for words, _ in parsed for word in words}), pa.string()
    )
    idf = inverse_document_frequencies(docs.select(text_column), vocabulary)

    patterns, postings = [], defaultdict(list)
    for pattern_id, (template, (template_words, phrases)) in enumerate(
        zip(templates, parsed)
    ):
        word_ids = pc.index_in(template_words, vocabulary).to_numpy()
        weights = idf[word_ids]
        patterns.append(
            _Pattern(template.label, word_ids, weights / weights.sum(), phrases)
        )
        rarest_per_phrase = (
            start + weights[start:end].argmax() for start, end in phrases
        )
        rarest_overall = np.argsort(-weights, kind="stable")[
            : min(rare_words, len(word_ids) // 2)
        ]
        for offset in sorted({*rarest_overall, *rarest_per_phrase}):
            postings[int(word_ids[offset])].append((pattern_id, int(offset)))
    return LicenseIndex(vocabulary, patterns, dict(postings))


def inverse_document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the smoothed IDF of each vocabulary word: 1 + ln((1 + document count) / (1 + document frequency))."""

    def count_doc_freqs(texts: pa.Array) -> Arrays:
        hits = _Occurrences(texts, vocabulary)
        doc_word_ids = (
            np.unique(hits.words.owners[hits.known] << 32 | hits.numbers[hits.known])
            & 0xFFFFFFFF
        )
        word_ids, doc_freqs = np.unique(doc_word_ids, return_counts=True)
        # A sentinel id, one past the last word id, carries the total document count.
        return {
            "word": np.append(word_ids, len(vocabulary)),
            "texts": np.append(doc_freqs, len(texts)),
        }

    counts = np.ones(len(vocabulary) + 1)
    for word_id, doc_freq in (
        map_slices(texts, count_doc_freqs, "word int, texts long")
        .groupBy("word")
        .sum("texts")
        .collect()
    ):
        counts[word_id] += doc_freq
    return 1 + np.log(counts[-1] / counts[:-1])


def _parse_template(
    template: LicenseTemplate,
) -> tuple[list[str], list[tuple[int, int]]]:
    """Return a template's words and the (start, end) spans of its key phrases."""
    parts = Words(pa.array(re.split(r"\{([^{}]*)\}", template.wording)), _WORD_BYTES)
    phrases = list(zip(parts.bounds[1::2].tolist(), parts.bounds[2::2].tolist()))
    if not phrases or not parts.counts[1::2].all():
        raise ValueError(
            f"the template {template.wording!r} needs key phrases, each with a word in its braces"
        )
    return parts.spellings().to_pylist(), phrases


def _distinct_labels(matches: Column) -> Column:
    return array_sort(array_distinct(matches["label"]))


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, with the count and first and last positions of base template matches."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    base_labels = [template.label for template in BASE_TEMPLATES]
    base_matches = F.filter("matches", lambda match: match["label"].isin(base_labels))
    return (
        build_license_index(docs)
        .scan(docs)
        .select(
            "doc_id",
            "n_words",
            size(base_matches).cast("long").alias("n_base"),
            array_min(base_matches["start"]).alias("first_word"),
            array_max(base_matches["start"]).alias("last_word"),
            array_join(_distinct_labels(base_matches), ",").alias("base_labels"),
            array_join("labels", ",").alias("labels"),
            "score",
        )
    )
