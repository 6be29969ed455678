"""Group spelling variants using a permuterm index (Garfield, 1976).

Each word gets a terminator and is rotated: `cat$`, `at$c`, `t$ca`, `$cat`. Every letter comes last in one rotation,
so an edit at any position becomes an edit at the end. Once the rotations are sorted, the range for the prefix `t$c`
contains `t$ca` and `t$cu`, which differ by a substitution (cat, cut), and `t$c` itself, one deletion away (ct).

All words in a prefix group are at edit distance 1 from each other, and the group size is at most the alphabet size
plus one. A single scan gives each word its neighbour count and most frequent neighbour, without generating pairs.
"""

import string
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    left,
    length,
    lit,
    nth_value,
    sequence,
    struct,
    substr,
    substring,
    when,
)

from rxlake.llm.batches import Arrays, map_slices
from rxlake.llm.words import Words, make_lowercase_table
from rxlake.operators.graph import follow_chains
from rxlake.operators.ordering import with_global_rank
from rxlake.sources.scratch import materialize, releases_scratch

LATIN_1 = r"\x{C0}-\x{FF}"
ALL_SCRIPTS = r"\pL\pM"

TERMINATOR = "$"
# Storing every rotation is quadratic in word length, so longer prefixes are replaced by a digest.
_MAX_UNHASHED_LETTERS = 64
_LETTER_BYTES = make_lowercase_table(string.ascii_lowercase)
_ROTATION_SCHEMA = "rank long, prefix string, skips boolean, doubled boolean"


def letter_runs(texts: pa.Array, other_letters: str = LATIN_1) -> Words:
    """Tokenize into maximal runs of ASCII letters (lowercased) and the character class `other_letters` (unchanged)."""
    return Words(
        pc.replace_substring_regex(texts, rf"[^\x00-\x7f{other_letters}]+", " "),
        _LETTER_BYTES,
    )


def count_words(
    docs: DataFrame,
    *,
    min_length: int = 1,
    other_letters: str = LATIN_1,
    text_column: str = "text",
) -> DataFrame:
    """Return the corpus frequency `n` of each `word` from `letter_runs` with at least `min_length` code points."""
    count_fn = partial(_count_slice, min_length=min_length, other_letters=other_letters)
    return (
        map_slices(docs.select(text_column), count_fn, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _count_slice(texts: pa.Array, min_length: int, other_letters: str) -> Arrays:
    words = letter_runs(texts, other_letters).spellings()
    counts = pc.value_counts(
        words.filter(pc.greater_equal(pc.utf8_length(words), min_length))
    )
    return {"word": counts.field("values"), "n": counts.field("counts")}


def find_spelling_variants(
    docs: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    other_letters: str = LATIN_1,
    text_column: str = "text",
) -> DataFrame:
    """Run `group_variants` on the corpus words with at least `min_length` code points and `min_count` occurrences.

    Texts are not truncated, and duplicate rows are each counted. A null or empty text has no words. Other columns are
    ignored, and empty input gives an empty result.
    """
    counts = count_words(
        docs,
        min_length=min_length,
        other_letters=other_letters,
        text_column=text_column,
    )
    return group_variants(counts.filter(col("n") >= min_count), dominance)


@releases_scratch
def group_variants(vocabulary: DataFrame, dominance: float = 2) -> DataFrame:
    """Return `word`, `form`, `root`, `n`, `n_near` and `form_n` for distinct words with a positive count `n`.

    `n_near` counts a word's neighbours: the words one code-point insertion, deletion or substitution away. `form` is
    the most frequent neighbour (ties broken by code-point order), provided it is at least `dominance` times as
    frequent as the word; otherwise `form` and its count `form_n` are null. `root` is the end of the chain of forms.
    Counts increase at every step, so chains are short and acyclic.

    Words may be any length, but must not contain the `TERMINATOR`. Rows with a null word or count are dropped.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be commoner than its variant, so the dominance has to be above 1"
        )
    valid_counts = vocabulary.select("word", "n").filter(
        col("word").isNotNull() & (col("n") > 0)
    )
    words = materialize(with_global_rank(valid_counts, [desc("n"), "word"], "rank"))
    neighbours = (
        _scan_groups(build_permuterm_index(words))
        .groupBy("rank")
        .agg(F.sum("n_near").alias("n_near"), F.min("commonest").alias("commonest"))
    )
    candidate_forms = words.select(
        col("rank").alias("commonest"), struct("word", "n").alias("near")
    )
    form = when(col("near.n") >= dominance * col("n"), col("near"))
    variants = materialize(
        words.join(
            neighbours.join(candidate_forms, "commonest"), "rank", "left"
        ).select(
            "word", "n", "n_near", form["word"].alias("form"), form["n"].alias("form_n")
        )
    )
    roots = follow_chains(
        variants.filter(col("form").isNotNull())
        .select("word", "form")
        .toDF("source", "target")
    )
    return variants.join(
        roots.select(col("source").alias("word"), "end"), "word", "left"
    ).select(
        "word",
        "form",
        coalesce("end", "word").alias("root"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        "form_n",
    )


def build_permuterm_index(words: DataFrame) -> DataFrame:
    """Build the permuterm index from `word` and `rank`, range-partitioned and sorted by `prefix`.

    Each rotation is indexed twice: in full, and without its last letter (`skips`). `doubled` is true when the skipped
    letter equals the one before it, so that deleting either gives the same word.
    """
    word = col("word")
    split_pos = col("cut")
    n_skipped = col("skipped")
    n_letters = length(word) - n_skipped
    splits = (
        words.withColumn("skipped", explode(lit([0, 1])))
        .filter(n_letters.between(0, _MAX_UNHASHED_LETTERS))
        .withColumn("cut", explode(sequence(lit(0), n_letters)))
    )
    short_rotations = splits.select(
        "rank",
        concat(
            substr(word, split_pos + n_skipped + 1),
            lit(TERMINATOR),
            left(word, split_pos),
        ).alias("prefix"),
        (n_skipped == 1).alias("skips"),
        (
            (n_skipped == 1)
            & (split_pos > 0)
            & (substring(word, split_pos, 1) == substring(word, split_pos + 1, 1))
        ).alias("doubled"),
    )
    long_words = words.filter(length(word) > _MAX_UNHASHED_LETTERS).select(
        "word", "rank"
    )
    rotations = short_rotations.unionByName(
        map_slices(long_words, _hash_long_rotations, _ROTATION_SCHEMA, max_bytes=2**15)
    )
    return rotations.repartitionByRange("prefix").sortWithinPartitions("prefix", "rank")


def _prefix_digests(word: str) -> list[bytes]:
    """Return a 128-bit cryptographic digest of each prefix of `word`, starting with the empty prefix."""
    return list(accumulate(map(str.encode, word), _digest, initial=bytes(16)))


def _digest(first: bytes, second: bytes) -> bytes:
    return blake2b(first + second, digest_size=16).digest()


def _hash_long_rotations(words: pa.Array, ranks: pa.Array) -> Arrays:
    """Build hashed index rows for prefixes over `_MAX_UNHASHED_LETTERS`, in time and space linear in word length."""

    def iter_rows() -> Iterator[tuple[int, str, bool, bool]]:
        for word, rank in zip(words.to_pylist(), ranks.to_pylist()):
            prefix_hashes = _prefix_digests(word)
            suffix_hashes = _prefix_digests(word[::-1])[::-1]
            for skips in (False, True):
                if (n_letters := len(word) - skips) > _MAX_UNHASHED_LETTERS:
                    for split_pos in range(n_letters + 1):
                        doubled = (
                            skips
                            and split_pos > 0
                            and word[split_pos - 1] == word[split_pos]
                        )
                        yield rank, _digest(
                            suffix_hashes[split_pos + skips], prefix_hashes[split_pos]
                        ).hex(), skips, doubled

    return dict(
        zip(("rank", "prefix", "skips", "doubled"), map(pa.array, zip(*iter_rows())))
    )


def _scan_groups(rotations: DataFrame) -> DataFrame:
    """Return each `rank`'s neighbour count `n_near` and most frequent neighbour `commonest` per prefix group.

    Single-row groups are dropped. Two words of equal length share at most one group. A word and its deletion share
    one group per letter of the shortened run, so only the row that is not `doubled` is counted.
    """
    rank_window = Window.partitionBy("prefix").orderBy("rank")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    skips, doubled = col("skips"), col("doubled")
    group_stats = rotations.withColumns(
        {
            "first": F.first("rank").over(group_window),
            "second": nth_value("rank", 2).over(group_window),
            "shorter": count_if(~skips).over(group_window),
            "longer": count_if(skips).over(group_window),
            "repeats": count_if(doubled).over(group_window),
        }
    )
    substitutions = col("longer") - 1
    deletions = when(doubled, 0).otherwise(col("shorter"))
    insertions = col("longer") - col("repeats")
    return group_stats.filter(col("second").isNotNull()).select(
        "rank",
        when(skips, substitutions + deletions).otherwise(insertions).alias("n_near"),
        when(col("rank") == col("first"), col("second"))
        .otherwise(col("first"))
        .alias("commonest"),
    )
