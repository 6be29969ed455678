"""Remove duplicate passages from a corpus using recompression (Jeż, JACM 2016).

Two kinds of round alternate. Run compression replaces every maximal run of a symbol with a new symbol. Pair
compression partitions the alphabet into left and right symbols and replaces each left-right pair with a new symbol.
A new symbol's name is a hash of what it replaces, and its side is a hash of its name and the round number. Names are
therefore globally consistent: all tasks agree on them without sharing a dictionary.

Each symbol also records its context, the span of words that determined it. If the context lies inside a window, the
symbol is *interior*, and every identical window has the same symbol at the same offset.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    flatten,
    least,
    lit,
    pmod,
    regexp_replace,
    sha2,
    sort_array,
    stack,
    trim,
    xxhash64,
)

from rxlake.llm.batches import (
    Arrays,
    join_lookup,
    map_slices,
    with_computed,
    temp_column_name,
)
from rxlake.llm.words import (
    Words,
    lengths_to_offsets,
    combine,
    span_mask,
    reduce_windows,
    positions_in_groups,
    run_starts,
    true_spans,
)
from rxlake.operators.lookup import Lookup
from rxlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releases_scratch,
)

# Bloom filter sizing for shared anchors: hashes per 64-bit cell, and bits set per hash.
_NAMES_PER_CELL, _BITS_PER_NAME = 4, 6

_POSITION_SCHEMA = "id long, variant int, start int"
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>, kept_text string"


class Symbols(NamedTuple):
    """A sequence of symbols, each with its hash (`names`), its length in words and its context as a word span."""

    names: np.ndarray
    lengths: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(field[indices] for field in self))


def _merge_symbols(
    symbols: Symbols, group_starts: np.ndarray, before: np.ndarray, after: np.ndarray
) -> Symbols:
    """Merge each group into one symbol whose context covers symbols `before` to `after`. The caller rehashes it."""
    return Symbols(
        symbols.names[group_starts],
        np.diff(
            np.cumsum(symbols.lengths)[np.append(group_starts[1:], 0) - 1], prepend=0
        ),
        symbols.context_starts.take(before, mode="clip"),
        symbols.context_ends.take(after, mode="clip"),
    )


def compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Merge runs and return the sequence and the new symbols' indices. A maximal run depends on both neighbours."""
    group_starts = run_starts(symbols.names)
    run_lengths = np.diff(group_starts, append=len(symbols.names))
    merged = _merge_symbols(
        symbols, group_starts, group_starts - 1, group_starts + run_lengths
    )
    runs = np.flatnonzero(run_lengths > 1)
    merged.names[runs] = combine(merged.names[runs], run_lengths[runs])
    return merged, runs


def compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs and return the sequence and the new symbols' indices.

    An unpaired symbol's context includes the neighbour it could have paired with.
    """
    is_left = combine(symbols.names, round_number).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    group_starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    after = group_starts + is_left[group_starts]
    merged = _merge_symbols(symbols, group_starts, after - 1, after)
    pairs = np.flatnonzero(is_pair_start[group_starts])
    merged.names[pairs] = combine(merged.names[pairs], symbols.names[after[pairs]])
    return merged, pairs


def _iter_new_symbols(word_hashes: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield each round's new symbols whose context is at most `max_context` words."""
    # The sentinel at each end has an out-of-range context, so any symbol that depends on it exceeds the limit.
    positions = np.concatenate(
        [
            [-max_context - 1],
            np.arange(len(word_hashes)),
            [len(word_hashes) + max_context],
        ]
    )
    symbols = Symbols(
        np.pad(word_hashes, 1), np.ones_like(positions), positions, positions + 1
    )
    yield symbols.take(np.arange(1, len(positions) - 1))
    for round_number in count():
        symbols, new_indices = (
            compress_pairs(symbols, round_number)
            if round_number % 2
            else compress_runs(symbols)
        )
        within_limit = symbols.context_ends - symbols.context_starts <= max_context
        if not within_limit.any():
            return
        yield symbols.take(new_indices[within_limit[new_indices]])


def window_anchors(
    word_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive windows by anchor, and return each group's first index in `window_starts` and anchor hash.

    A window's anchor is the longest symbol whose context is at most half a window and starts in the window's first
    half. It is hashed together with its context, so identical windows have the same anchor hash at the same offset.
    """
    max_context = (width + 1) // 2
    symbols = Symbols(
        *map(np.concatenate, zip(*_iter_new_symbols(word_hashes, max_context)))
    )
    # Break length ties by hash, then by latest round and position; none of these depends on the window's location.
    length_bits = max_context.bit_length()
    priority = (
        symbols.lengths.astype(np.uint64) << (64 - length_bits)
        | symbols.names >> length_bits
    )
    priority = priority >> 32 << 32 | np.arange(len(priority), dtype=np.uint64)
    max_priority = np.zeros(len(word_hashes), np.uint64)
    np.maximum.at(max_priority, symbols.context_starts, priority)
    max_priority = reduce_windows(max_priority, width - max_context + 1, np.maximum)[
        window_starts
    ]

    group_starts = run_starts(max_priority)
    anchors = symbols.take(max_priority[group_starts].astype(np.uint32))
    hashes = anchors.names
    for offset in range(max_context):
        hashes = combine(
            hashes,
            word_hashes[
                np.minimum(anchors.context_starts + offset, anchors.context_ends - 1)
            ],
        )
    return group_starts, hashes


@releases_scratch
def remove_repeated_passages(
    docs: DataFrame,
    width: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of `width` words that also occurs at another position, in the same or another document.

    Adds `n_words`, `n_removed`, `removed_spans` (0-based word offsets, end exclusive) and `kept_text`, the text
    without the removed words and their trailing whitespace. Duplicates are detected on the original input, and all
    occurrences are removed.

    1. Recompression assigns each window an anchor, a high-level symbol shared by all identical windows. The roughly
       ten windows around one anchor form its span. Only spans whose anchor occurs more than once can hold duplicates.
    2. Spans with a shared anchor are compared on all their words. If a whole span is duplicated, all its windows are
       confirmed at once. This resolves the interior of every duplicate passage with one row per anchor.
    3. At the ends of a duplicate passage, an anchor's spans differ. Each distinct span is compared window by window.

    Spans and windows are compared by cryptographic digests of their words, never by symbol hashes. Counts are
    pre-aggregated before each shuffle and anchor joins are salted, so even a passage that appears in a third of the
    corpus does not create a hot key.

    A null text stays null and has no words. Texts shorter than a window are unchanged, and long texts are not
    truncated. Identical rows count as duplicates. Ids may be null or non-unique, because rows are also keyed by a hash
    of their text. Empty input gives an empty result.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    text = col(text_column)
    lookup_column = temp_column_name()
    keys = {
        "id": coalesce(col(id_column).cast("long"), xxhash64(text)),
        "variant": F.hash(text),
    }
    texts = docs.select(
        text.alias("text"), *(key.alias(name) for name, key in keys.items())
    )

    candidates = _find_shared_anchor_spans(texts, width)
    unique_windows = _find_unique_windows(candidates, texts, width).withColumn(
        "end", col("start") + 1
    )
    # Swapping a unique window's start and end subtracts it from the candidate span that contains it.
    spans = candidates.select(*keys, "start", "end").union(
        unique_windows.select(*keys, "end", "start")
    )
    joined = join_lookup(docs, _span_boundaries_per_text(spans), lookup_column, **keys)
    return with_computed(
        joined,
        partial(_remove_duplicate_spans, width=width),
        _RESULT_SCHEMA,
        text,
        col(lookup_column)["edges"],
    ).drop(lookup_column)


@releases_scratch
def _find_shared_anchor_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return all spans with a shared anchor, plus Bloom filter false positives (about 1 in 250 of the other spans)."""
    schema = f"name long, digest binary, {_POSITION_SCHEMA}, end int"
    spans = materialize(
        map_slices(texts, partial(_anchor_span_rows, width=width), schema)
    )
    shared_anchors = (
        spans.groupBy("name").count().filter(col("count") > 1).select("name")
    )
    shared_anchors, metrics = materialize_with_metrics(
        shared_anchors, names=F.count("*")
    )
    cell = pmod("name", lit(metrics["names"] // _NAMES_PER_CELL + 1))
    bits = [
        expr(f"shiftleft(1L, int((name >> {6 * i}) & 63))")
        for i in range(4, 4 + _BITS_PER_NAME)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = Lookup.measure(
        shared_anchors.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits")),
        ["cell"],
    )
    filtered = bloom_filter.attach(spans.withColumn("cell", cell), "inner").filter(
        col("bits").bitwiseAND(mask) == mask
    )
    return materialize(filtered.select(spans.columns))


def _find_unique_windows(
    candidates: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return the positions of windows that occur only once despite having a shared anchor."""
    distinct_spans = materialize(
        _one_of_each(candidates.withColumn("copies", lit(1)), "name", "digest")
    )
    unconfirmed_anchors = (
        distinct_spans.filter(col("copies") == 1).select("name").distinct()
    )
    spans_to_check = Lookup.measure(unconfirmed_anchors, ["name"]).attach(
        distinct_spans, "left_semi"
    )
    span = array("start", "end", least("copies", lit(2)).cast("int"))
    spans_per_text = spans_to_check.groupBy("id", "variant").agg(
        flatten(collect_list(span)).alias("spans")
    )
    texts_to_check = Lookup.measure(
        spans_per_text, ["id", "variant"], common_keys=False
    ).attach(texts, "inner")
    schema = f"digest binary, copies long, {_POSITION_SCHEMA}"
    windows = map_slices(
        texts_to_check.select(*texts.columns, "spans"),
        partial(_window_rows, width=width),
        schema,
    )
    return _one_of_each(windows, "digest").filter(col("copies") == 1)


def _one_of_each(rows: DataFrame, *kind: str) -> DataFrame:
    """Deduplicate on the `kind` columns, keeping an arbitrary row per key and summing `copies`."""
    first_values = [
        first(column).alias(column)
        for column in rows.columns
        if column not in (*kind, "copies")
    ]
    return rows.groupBy(*kind).agg(F.sum("copies").alias("copies"), *first_values)


def _span_boundaries_per_text(spans: DataFrame) -> DataFrame:
    """Collect each text's sorted span `edges`, alternating start and end. A start and end at one offset cancel out."""
    deltas = spans.select(
        "id",
        "variant",
        stack(lit(2), "start", lit(1), "end", lit(-1)).alias("edge", "step"),
    )
    edges = (
        deltas.groupBy("id", "variant", "edge")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    return edges.groupBy("id", "variant").agg(
        sort_array(collect_list("edge")).alias("edges")
    )


def _window_positions(
    words: Words, window_starts: np.ndarray, ids: pa.Array, variants: pa.Array
) -> Arrays:
    text_indices = words.owners[window_starts]
    return {
        "id": ids.take(text_indices),
        "variant": variants.take(text_indices),
        "start": window_starts - words.bounds[text_indices],
    }


def _anchor_span_rows(
    texts: pa.Array, ids: pa.Array, variants: pa.Array, width: int
) -> Arrays:
    """Return one row per span of windows with the same anchor, with the anchor hash and a digest of all its words."""
    words = Words(texts)
    window_starts = words.window_starts(width)
    group_starts, anchor_hashes = window_anchors(words.names(), window_starts, width)
    starts = window_starts[group_starts]
    lengths = np.diff(group_starts, append=len(window_starts))
    positions = _window_positions(words, starts, ids, variants)
    digests = words.digests(starts, starts + lengths + width - 1)
    return {
        "name": anchor_hashes.view(np.int64),
        "digest": digests,
        **positions,
        "end": positions["start"] + lengths,
    }


def _window_rows(
    texts: pa.Array, ids: pa.Array, variants: pa.Array, spans: pa.ListArray, width: int
) -> Arrays:
    """Return one row per window, with a digest of its words. `spans` holds flattened (start, end, copies) triples."""
    words = Words(texts)
    starts, ends, copies = spans.flatten().to_numpy().reshape(-1, 3).T
    lengths = ends - starts
    starts = starts + np.repeat(
        words.bounds[:-1], spans.value_lengths().to_numpy() // 3
    )
    window_starts = np.repeat(starts, lengths) + positions_in_groups(lengths)
    digests = words.digests(window_starts, window_starts + width)
    return {
        "digest": digests,
        "copies": np.repeat(copies, lengths),
        **_window_positions(words, window_starts, ids, variants),
    }


def _remove_duplicate_spans(texts: pa.Array, edges: pa.ListArray, width: int) -> Arrays:
    words = Words(texts)
    edges = edges.flatten().to_numpy() + np.repeat(
        words.bounds[:-1], edges.value_lengths().fill_null(0)
    )
    duplicate_starts = np.flatnonzero(
        span_mask(edges[::2], edges[1::2], len(words.starts))
    )
    # Pad the word offsets with a gap after each text so that spans in adjacent texts do not merge.
    padded_starts = duplicate_starts + words.owners[duplicate_starts]
    padded_bounds = words.bounds + np.arange(len(words.bounds))
    starts, ends = true_spans(
        span_mask(padded_starts, padded_starts + width, padded_bounds[-1])
    )
    span_bounds = np.searchsorted(starts, padded_bounds)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - padded_bounds[text_indices], ends - padded_bounds[text_indices]],
        ["start", "end"],
    )

    byte_starts = words.starts[starts - text_indices]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends - text_indices],
        words.byte_bounds[text_indices + 1] - 1,
    )
    return {
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_bounds]),
        "removed_spans": pa.ListArray.from_arrays(span_bounds, spans),
        "kept_text": pc.if_else(
            texts.is_valid(),
            _remove_byte_spans(words, byte_starts, byte_ends, span_bounds),
            None,
        ),
    }


def _remove_byte_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, span_bounds: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte spans removed. The spans of text i start at index `span_bounds[i]`."""
    offsets = np.sort(
        np.concatenate(
            [words.byte_bounds[:-1], starts, ends, words.byte_bounds[1:] - 1]
        )
    )
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data)]
    kept_segments = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)[::2]
    return pc.binary_join(
        pa.ListArray.from_arrays(
            span_bounds + np.arange(len(span_bounds)), kept_segments
        ),
        "",
    )


def repeated_passages(spark: SparkSession, data_dir: str, width: int = 35) -> DataFrame:
    """Return the number of words removed as duplicates from each document, and a digest of the remaining words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated = remove_repeated_passages(docs, width)
    normalized_text = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
