"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

from rxlake.sources.tables import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "first",
    "name",
    "key",
    "block",
    "label",
    "count",
    "draw",
    "start",
    "rank",
    "a",
    "odd.name",
)

# The second word is crafted to have the same 64-bit hash as the first.
HASH_COLLISION_WORDS = ("responsibilities", "schsjdyy$bc%15*9")

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def random_words(
    rng: random.Random, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 3, 3))))
        for _ in range(num_words)
    ]


def random_prose(
    rng: random.Random, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate `num_words` synthetic words, grouped into ten-word sentences."""
    words = random_words(rng, num_words, syllables)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def make_edge_case_texts(rng: random.Random) -> list[str | None]:
    return [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "no\N{NO-BREAK SPACE}break 東京 🧪 \x00",
        "x" * 70_000,
        random_prose(rng, 130_000),
    ]


def make_hash_collision_texts() -> list[str]:
    """Return two texts with identical word hash sequences but no word trigram in common."""
    return [" ".join(f"{word} {i}" for i in range(30)) for word in HASH_COLLISION_WORDS]


def documents(spark, texts: Iterable[str | None], ids=None, lang="en", source="web"):
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    langs, sources = (
        [value] * len(texts) if isinstance(value, str) else value
        for value in (lang, source)
    )
    char_counts = [None if text is None else len(text) for text in texts]
    return create_small_df(
        spark,
        zip(ids, texts, langs, sources, char_counts, strict=True),
        DOCUMENT_SCHEMA,
    )


def make_labels_df(spark, column: str, values: Iterable[int | None]):
    return create_small_df(spark, enumerate(values), f"doc_id long, {column} int")


def with_conflicting_columns(df, *extra_columns: str):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(
    rows: Sequence[dict], *extra_columns: str
) -> None:
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[offset:] for offset in range(width))))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def reference_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_on_whitespace((text or "").encode().lower().decode())
    return set(sliding_windows(words, min(5, len(words))))


def reference_near_duplicates(
    texts: Sequence[str | None], threshold_percent: int
) -> dict[int, int]:
    shingle_sets = [reference_shingles(text) for text in texts]

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(a) + len(b) - overlap
        )

    pairs = combinations(range(len(shingle_sets)), 2)
    return reference_connected_components(
        range(len(shingle_sets)),
        [
            (a, b)
            for a, b in pairs
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )


def reference_duplicate_positions(
    texts: Sequence[str | None], width: int
) -> list[set[int]]:
    windows_by_doc = [
        sliding_windows(split_on_whitespace(text), width) for text in texts
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    return [
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(width)
        }
        for windows in windows_by_doc
    ]
