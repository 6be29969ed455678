"""Align the output of two tokenizers over a corpus, for model distillation or vocabulary transfer.

Both tokenizers split the same bytes: the text with a leading space. A *group* ends at each token boundary they share.
A *link* is a pair of tokens whose bytes overlap, and an id pair's *count* is its number of links across the corpus.

The corpus is deduplicated with a shuffle on the full text, so each distinct text is tokenized and aligned only once.
Its links are weighted by its number of copies, and its metrics are joined back to every copy.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    is_valid_utf8,
    isnull,
    lit,
    sha2,
    shiftright,
    spark_partition_id,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
)

from rxlake.llm.batches import join_lookup, slices, temp_column_name
from rxlake.llm.encoders import (
    Encoder,
    SpacePrefixedTexts,
    Vocabulary,
    load_byte_level_vocabulary,
    load_sentencepiece_vocabulary,
    read_model_file,
)
from rxlake.llm.words import lengths_to_offsets, run_starts
from rxlake.operators.lookup import Lookup
from rxlake.sources.scratch import materialize, releases_scratch

DEFAULT_BYTE_LEVEL_FILE = "byte_bpe_50k.json"
DEFAULT_PIECE_FILE = "piece_bpe_32k.model"

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED_SCHEMA = (
    "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<long>, links array<int>"
)
# An id pair is packed into one integer. Within a slice, the pair and its text index must fit in 63 bits.
_ID_BITS = 24
_BLOCK_BYTES = 2**23
_HOT_KEY_THRESHOLD = 32


class Alignment(NamedTuple):
    """The `documents` with their alignment metrics, and the `pair_counts`: `id_a`, `id_b`, `count` and `is_best`."""

    documents: DataFrame
    pair_counts: DataFrame


def align_tokenizers(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    *,
    groups_as: Callable[[Column], Column] = lambda groups: groups,
    text_column: str = "text",
) -> Alignment:
    """Count token id pairs across the corpus, and add these columns to the documents:

    - `n_a`, `n_b`, `n_groups` and `n_links`: the token, group and link counts.
    - `n_best`: the number of links whose pair `is_best`, i.e. has the highest count for its B id, including ties.
    - `count_sum`: the sum of the pair counts over the document's links.
    - `groups`: the ids in order, serialized as `a1,a2|b1;a3|b2,b3`; `parse_groups` converts this to arrays. It is
      several times the size of the text, so `groups_as` can be used to shrink it before it is materialized.

    A text gets zero counts and empty groups if it is null, empty or invalid UTF-8, or if it does not round-trip
    through both tokenizers. Long texts are not truncated, and duplicate rows are each counted. Duplicates are
    pre-aggregated before the shuffle and the join back is salted, so a very frequent text does not create a hot key.
    Empty input gives no documents and no pairs.
    """
    if max(len(a.token_bytes), len(b.token_bytes)) > 2**_ID_BITS:
        raise ValueError(f"a vocabulary can have at most {2**_ID_BITS} ids")
    text = col(text_column)
    valid_texts = docs.filter(_is_valid_text(text)).select(text.alias("text"))
    distinct_texts = valid_texts.groupBy("text").agg(
        _digest(col("text")).alias("digest"), count("*").alias("copies")
    )
    aligned = distinct_texts.mapInArrow(
        partial(_align_partition, a=a, b=b), _ALIGNED_SCHEMA
    )
    aligned = materialize(aligned.withColumn("groups", groups_as(col("groups"))))

    links = aligned.select(
        "digest", "copies", inline(arrays_zip("pairs", "links")).alias("pair", "links")
    )
    counts = Lookup.measure(_pair_counts(links), ["pair"])
    scores = (
        counts.attach(links, "inner")
        .groupBy("digest")
        .agg(
            F.sum(when(col("is_best"), col("links"))).alias("n_best"),
            F.sum(col("links") * col("count")).alias("count_sum"),
        )
    )
    metrics = aligned.drop("pairs", "links").join(scores, "digest", "left")
    metrics_column = temp_column_name()
    totals = {
        name: coalesce(col(metrics_column)[name], lit(0))
        for name in (*_COUNT_COLUMNS, "n_best", "count_sum")
    }
    groups = coalesce(col(metrics_column)["groups"], groups_as(lit("")))
    docs_with_metrics = _join_metrics(docs, text, materialize(metrics), metrics_column)
    id_a, id_b = (
        token_id.cast("int")
        for token_id in (shiftright("pair", _ID_BITS), col("pair") % 2**_ID_BITS)
    )
    return Alignment(
        docs_with_metrics.withColumns(totals | {"groups": groups}).drop(metrics_column),
        counts.table.select(id_a.alias("id_a"), id_b.alias("id_b"), "count", "is_best"),
    )


def parse_groups(groups: Column) -> Column:
    """Parse serialized groups into an array of structs, each with the token id arrays `a` and `b`."""

    def parse_group(group: Column) -> Column:
        a, b = (
            split(substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return struct(a.alias("a"), b.alias("b"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def _is_valid_text(text: Column) -> Column:
    return (text != "") & is_valid_utf8(text)


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _join_metrics(
    docs: DataFrame, text: Column, metrics: DataFrame, output_column: str
) -> DataFrame:
    """Join metrics to documents by text digest. Only hot keys are salted, as salting replicates the lookup table."""
    is_hot_key = col("copies") >= _HOT_KEY_THRESHOLD
    digest_column = temp_column_name()
    hot_column = temp_column_name()
    df = docs.withColumn(digest_column, when(_is_valid_text(text), _digest(text)))
    df = join_lookup(
        df,
        metrics.filter(is_hot_key),
        hot_column,
        common_keys=True,
        digest=col(digest_column),
    )
    # Already matched and invalid rows get a per-partition dummy key, which matches nothing and avoids adding skew.
    join_key = coalesce(
        when(isnull(hot_column), col(digest_column)),
        spark_partition_id().cast("string").cast("binary"),
    )
    df = join_lookup(
        df.withColumn(digest_column, join_key),
        metrics.filter(~is_hot_key),
        output_column,
        digest=col(digest_column),
    )
    return df.withColumn(output_column, coalesce(hot_column, output_column)).drop(
        digest_column, hot_column
    )


def _pair_counts(links: DataFrame) -> DataFrame:
    counts = links.groupBy("pair").agg(
        F.sum(col("links") * col("copies")).alias("count")
    )
    # Window partitions are bounded: a B id has at most one row per A id.
    max_count = F.max("count").over(Window.partitionBy(col("pair") % 2**_ID_BITS))
    return counts.withColumn("is_best", col("count") == max_count)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about `_BLOCK_BYTES`, large enough for most words to recur within a block."""
    buffer = []
    for batch in chain.from_iterable(map(slices, batches)):
        buffer.append(batch)
        if sum(batch.nbytes for batch in buffer) >= _BLOCK_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _align_partition(
    batches: Iterator[pa.RecordBatch], a: Vocabulary, b: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder_a, encoder_b = Encoder(a), Encoder(b)
    id_strings = pa.array(np.arange(max(len(a.token_bytes), len(b.token_bytes)))).cast(
        pa.string()
    )
    delimited_ids = pa.concat_arrays(
        [
            pc.binary_join_element_wise(id_strings, delimiter, "")
            for delimiter in (",", "|", ";", "")
        ]
    )
    for block in _iter_blocks(batches):
        prefixed = SpacePrefixedTexts(block["text"].cast(pa.string()))
        encoded = {
            "text": prefixed.texts,
            "a": encoder_a.encode(prefixed),
            "b": encoder_b.encode(prefixed),
        }
        for batch in slices(
            pa.record_batch(
                encoded | {name: block[name] for name in ("digest", "copies")}
            )
        ):
            is_lossless = encoder_a.restores(
                batch["a"], batch["text"]
            ) & encoder_b.restores(batch["b"], batch["text"])
            id_lists = batch.select(["a", "b"]).filter(is_lossless).columns
            aligned = pa.record_batch(
                _align(*id_lists, encoder_a.lengths, encoder_b.lengths, delimited_ids)
            )
            aligned = aligned.take(
                pa.array(np.cumsum(is_lossless) - 1, mask=~is_lossless)
            )
            yield aligned.add_column(0, "digest", batch["digest"]).add_column(
                1, "copies", batch["copies"]
            )


def _align(
    id_lists_a: pa.ListArray,
    id_lists_b: pa.ListArray,
    lengths_a: np.ndarray,
    lengths_b: np.ndarray,
    delimited_ids: pa.Array,
) -> dict[str, np.ndarray | pa.Array]:
    """Align texts whose two token id lists cover the same bytes. All texts are concatenated and aligned together."""
    ids_a = id_lists_a.flatten().to_numpy()
    ids_b = id_lists_b.flatten().to_numpy()
    n_a, n_b = (
        id_lists.value_lengths().to_numpy().astype(np.int64)
        for id_lists in (id_lists_a, id_lists_b)
    )
    offsets_a = lengths_to_offsets(lengths_a[ids_a])
    offsets_b = lengths_to_offsets(lengths_b[ids_b])

    # The bytes between two consecutive token boundaries, from either tokenizer, are the overlap of exactly one link.
    is_boundary = np.zeros((2, offsets_a[-1] + 1), bool)
    is_boundary[0, offsets_a[1:]] = is_boundary[1, offsets_b[1:]] = True
    link_ends = np.flatnonzero(is_boundary[0] | is_boundary[1])
    is_end_a = is_boundary[0, link_ends]
    is_end_b = is_boundary[1, link_ends]
    indices_a = np.cumsum(is_end_a) - is_end_a
    indices_b = np.cumsum(is_end_b) - is_end_b
    link_bounds = np.searchsorted(
        link_ends, offsets_a[lengths_to_offsets(n_a)], "right"
    )
    group_ends = np.flatnonzero(is_end_a & is_end_b)

    text_keys = np.arange(len(n_a) + 1) << 2 * _ID_BITS
    pairs = ids_a[indices_a].astype(np.int64) << _ID_BITS | ids_b[indices_b]
    pairs = np.sort(np.repeat(text_keys[:-1], np.diff(link_bounds)) | pairs)
    pair_starts = run_starts(pairs)
    pair_bounds = np.searchsorted(pairs[pair_starts], text_keys)
    serialized_groups = _format_groups(
        ids_a,
        ids_b,
        indices_a[group_ends],
        indices_b[group_ends],
        lengths_to_offsets(n_a + n_b),
        delimited_ids,
    )
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": np.diff(np.searchsorted(group_ends, link_bounds)),
        "n_links": np.diff(link_bounds),
        "groups": serialized_groups,
        "pairs": pa.ListArray.from_arrays(
            pair_bounds, pairs[pair_starts] & (4**_ID_BITS - 1)
        ),
        "links": pa.ListArray.from_arrays(
            pair_bounds, np.diff(pair_starts, append=len(pairs)).astype(np.int32)
        ),
    }


def _format_groups(
    a: np.ndarray,
    b: np.ndarray,
    last_a: np.ndarray,
    last_b: np.ndarray,
    bounds: np.ndarray,
    delimited_ids: pa.Array,
) -> pa.Array:
    """Serialize each text's groups from both sides' ids, each group's last token indices and the token `bounds`.

    `delimited_ids` contains every id four times: followed by a comma, a pipe, a semicolon, and no delimiter.
    """
    vocab_size = len(delimited_ids) // 4
    side_lengths = np.diff([last_a, last_b], prepend=-1).T.ravel()
    from_b = np.repeat(np.tile([False, True], len(last_a)), side_lengths)
    indices = np.empty(len(from_b), np.int32)
    indices[~from_b], indices[from_b] = a, b
    side_ends = np.cumsum(side_lengths) - 1
    indices[side_ends[::2]] += vocab_size
    indices[side_ends[1::2]] += 2 * vocab_size
    indices[bounds[1:] - 1] += vocab_size
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, delimited_ids.take(indices)), ""
    )


@releases_scratch
def aligned_documents(
    spark: SparkSession,
    data_dir: str,
    byte_level_path: str | None = None,
    piece_path: str | None = None,
) -> DataFrame:
    """Return each document's alignment metrics and digest for a byte-level BPE (A) and a SentencePiece model (B)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    a = load_byte_level_vocabulary(
        read_model_file(spark, byte_level_path, DEFAULT_BYTE_LEVEL_FILE)
    )
    b = load_sentencepiece_vocabulary(
        read_model_file(spark, piece_path, DEFAULT_PIECE_FILE)
    )
    aligned = align_tokenizers(
        docs,
        a,
        b,
        groups_as=lambda groups: when(groups != "", sha2(groups, 256)).otherwise(""),
    )
    return aligned.documents.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "n_best",
        "count_sum",
        col("groups").alias("groups_sha256"),
    )
