"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

Candidates come from locality-sensitive hashing (LSH) of fast similarity sketches (Dahlgaard, Knudsen and Thorup,
FOCS 2017). Every match is then verified on the full, exact shingle sets.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    every,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from rxlake.llm.batches import (
    Arrays,
    join_lookup,
    map_slices,
    with_duplicate_stats,
    temp_column_name,
)
from rxlake.llm.components import find_connected_components, merge_roots
from rxlake.llm.words import (
    ASCII_LOWER_CASE,
    Words,
    lengths_to_offsets,
    combine,
    number_pairs,
    reduce_windows,
    positions_in_groups,
    run_starts,
)
from rxlake.operators.lookup import Lookup
from rxlake.operators.ordering import first_per_key
from rxlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releases_scratch,
)

_VALUE_BITS = 48
_EMPTY_BIN = np.iinfo(np.uint64).max

# A candidate must share at least this many LSH buckets. One or two collisions can come from a common passage alone.
_MIN_SHARED_BUCKETS = 3
# A block holds about `block_shingles` shingles. Counting at least this many per document also bounds its row count.
_MIN_WEIGHT = 1024
# Approximate copies of each candidate per wave (batch of tiles), and the fraction of work left after a wave above
# which all remaining tiles are processed at once.
_COPIES_PER_WAVE, _LEFT_BY_A_WAVE = 3, 0.75
# Within a tile, shingles found in more than _COMMON documents are counted by matrix multiplication, in chunks of
# _COLUMNS_AT_ONCE columns.
_COMMON, _COLUMNS_AT_ONCE = 16, 2048


class ShingleSets(NamedTuple):
    """The concatenated hashes or ids of each text's distinct shingles, and the size of each set."""

    names: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's `width`-word shingles, with A to Z lowercased. A shorter text with any words is one shingle."""
    words = Words(texts, ASCII_LOWER_CASE)
    return _shingle_sets_from_words(words, words.names(), combine, width)


def _build_exact_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build shingle sets from collision-free ids, which are only comparable within this batch of texts."""
    words = Words(texts, ASCII_LOWER_CASE)
    return _shingle_sets_from_words(words, words.numbers() + 1, number_pairs, width)


def _shingle_sets_from_words(
    words: Words, values: np.ndarray, merge: Callable[..., np.ndarray], width: int
) -> ShingleSets:
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    # Zero-pad each text so that one with fewer than `width` words still fills a shingle.
    padded = np.zeros(len(values) + width * len(counts), values.dtype)
    padded[np.arange(len(values)) + width * words.owners] = values
    starts = np.repeat(
        words.bounds[:-1] + width * np.arange(len(counts)), counts
    ) + positions_in_groups(counts)
    shingles = reduce_windows(padded, width, merge)[starts]
    offsets = lengths_to_offsets(counts)

    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_distinct = shingles != np.roll(shingles, 1)
    is_distinct[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        shingles[is_distinct], np.diff(lengths_to_offsets(is_distinct)[offsets])
    )


def compute_similarity_sketches(shingle_sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Compute an `n_bins`-value sketch per set. Two sketches match in a bin with probability equal to Jaccard similarity.

    In each of the first `n_bins` rounds, every shingle is hashed to a bin. The next `n_bins` rounds assign all shingles
    to each bin in turn, so no bin stays empty. A bin keeps its minimum value, and the round number is stored in the
    value's high bits, so a sketch is final once all its bins are filled. For most sets this takes one round. Unlike
    densification (copying values from other bins), this keeps the fraction of matching bins within Chernoff bounds
    for sets of any size.
    """
    sketches = np.full((len(shingle_sets.sizes), n_bins), _EMPTY_BIN)
    shingles = shingle_sets.names
    text_idx = np.repeat(np.arange(len(shingle_sets.sizes)), shingle_sets.sizes)
    next_round = 0
    while len(shingles):
        rounds = np.arange(
            next_round, min(2 * next_round + 1, 2 * n_bins), dtype=np.uint64
        )[:, None]
        hashes = combine(shingles, rounds)
        bin_idx = np.where(
            rounds < n_bins, (hashes >> 32) * n_bins >> 32, rounds - n_bins
        ).astype(np.int64)
        values = rounds << _VALUE_BITS | hashes & (2**_VALUE_BITS - 1)
        np.minimum.at(
            sketches.ravel(), (text_idx * n_bins + bin_idx).ravel(), values.ravel()
        )
        has_empty_bins = (sketches == _EMPTY_BIN).any(axis=1)[text_idx]
        shingles = shingles[has_empty_bins]
        text_idx = text_idx[has_empty_bins]
        next_round = next_round + len(rounds)
    return sketches


def bands_needed(
    similarity: float, band_rows: int, min_matches: int, miss_probability: float
) -> int:
    """Return the fewest LSH bands for which P(matching bands < `min_matches`) <= `miss_probability` at `similarity`."""
    p_match = similarity**band_rows

    def false_negative_rate(bands: int) -> float:
        return sum(
            math.comb(bands, k) * p_match**k * (1 - p_match) ** (bands - k)
            for k in range(min_matches)
        )

    return next(
        bands
        for bands in count(min_matches)
        if false_negative_rate(bands) <= miss_probability
    )


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Return `bands` LSH bucket keys per sketch, each a hash of the band's index and bin values."""
    keys = np.arange(bands, dtype=np.uint64)
    for values in np.split(sketches, sketches.shape[1] // bands, axis=1):
        keys = combine(keys, values)
    return keys


@releases_scratch
def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    band_rows: int = 5,
    miss_probability: float = 1e-7,
    block_shingles: int = 2**18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each document's id, `n_shingles`, `component_id` (the minimum id in its component) and `kept` (whether the
    document has that id).

    Two documents share an edge if the Jaccard similarity of their full shingle sets is at least `threshold`. Candidates
    come from LSH banding of similarity sketches, with enough bands that a pair at the threshold is missed with
    probability at most `miss_probability`. Buckets are neither capped nor expanded into pairs:

    1. Documents with identical words are deduplicated, keeping the first as their representative.
    2. Each bucket's most central member is its hub, and buckets with the same hub form a neighbourhood. Every document
       is verified against one hub and a block of that hub's other documents, which resolves tight clusters.
    3. In neighbourhoods that still contain several components, a document can only gain an edge if enough of its
       shingles occur in other components. This prunes, also in linear time, documents that merely share a passage.
    4. The rest are compared in tiles (pairs of blocks of about `block_shingles` shingles), which return spanning trees.
       Members of a neighbourhood's largest component need not be compared with each other, so when there are many
       tiles, sampled batches (waves) run first. These connect clusters such as pages built from one template, which
       eliminates most of the other tiles. Only a large cluster that stays just below the threshold needs all its tiles.

    Texts that are null or have no words have no shingles and match nothing. Long texts are not truncated. Rows with a
    null id are not compared; they are kept, with a null component. Rows that share an id are treated as one node and
    get the same component. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        col(text_column).alias("text"), col(id_column).cast("long").alias("id")
    )
    bands = bands_needed(threshold, band_rows, _MIN_SHARED_BUCKETS, miss_probability)
    sketch_batch = partial(
        _sketch_texts, width=shingle_words, bands=bands, band_rows=band_rows
    )
    sketches = materialize(
        map_slices(
            texts,
            sketch_batch,
            "id long, n_shingles long, digest binary, buckets array<long>",
        )
    )

    duplicate_stats = with_duplicate_stats(
        sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0)), "digest"
    )
    members = materialize(
        _build_neighbourhoods(duplicate_stats.filter(col("id") == col("first")))
    )
    member_texts = Lookup.measure(
        members.select("id").distinct(), ["id"], common_keys=False
    ).attach(texts, "left_semi")
    candidates, metrics = materialize_with_metrics(
        member_texts.distinct(), count=F.count("*")
    )
    verifier = _CandidateVerifier(
        candidates, min_similarity, shingle_words, block_shingles
    )
    edges = verifier.links(members, _COPIES_PER_WAVE * metrics["count"]).union(
        duplicate_stats.select("id", "first")
    )
    return sketches.join(find_connected_components(edges), "id", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        coalesce("component", "id").alias("component_id"),
        isnull("component").alias("kept"),
    )


@releases_scratch
def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, with their original columns and one row per non-null id."""
    groups = near_duplicate_groups(docs, threshold, id_column=id_column, **options)
    status_by_id = groups.groupBy(col(id_column).alias("id")).agg(
        every("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicate_ids = materialize(
        status_by_id.filter(
            col("id").isNotNull() & (~col("kept") | (col("n") > 1))
        ).drop("n")
    )
    status_col = temp_column_name()
    flagged = join_lookup(
        docs, duplicate_ids, status_col, id=col(id_column).cast("long")
    )
    unique_docs = flagged.filter(isnull(status_col)).drop(status_col)
    if duplicate_ids.filter(col("kept")).isEmpty():
        return unique_docs
    row = struct(*(flagged[f"`{name}`"] for name in docs.columns))
    deduplicated = (
        flagged.filter(col(status_col).kept)
        .groupBy(id_column)
        .agg(min_by(row, to_json(row)).alias(status_col))
    )
    return unique_docs.unionByName(deduplicated.select(f"{status_col}.*"))


def _sketch_texts(
    texts: pa.Array, ids: pa.Array, width: int, bands: int, band_rows: int
) -> Arrays:
    words = Words(texts, ASCII_LOWER_CASE)
    shingle_sets = _shingle_sets_from_words(words, words.names(), combine, width)
    # A hash collision can only cause an undercount in texts with a repeated hash, so recount just those exactly.
    sizes = shingle_sets.sizes.copy()
    needs_recount = shingle_sets.sizes <= words.counts - width
    if needs_recount.any():
        sizes[needs_recount] = _build_exact_shingle_sets(
            texts.filter(needs_recount), width
        ).sizes
    keys = band_keys(
        compute_similarity_sketches(shingle_sets, bands * band_rows), bands
    )
    return {
        "id": ids,
        "n_shingles": sizes,
        "digest": words.digests(words.bounds[:-1], words.bounds[1:]),
        "buckets": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * bands, keys.view(np.int64).ravel()
        ),
    }


def _labelled_shingles(
    texts: pa.Array, labels: pa.Array, own: pa.Array, width: int
) -> Arrays:
    shingle_sets = build_shingle_sets(texts, width)
    text_idx = np.repeat(np.arange(len(texts)), shingle_sets.sizes)
    return {
        "shingle": shingle_sets.names.view(np.int64),
        "label": labels.take(text_idx),
        "own": own.take(text_idx),
    }


def _meets_threshold(
    overlap: Column | np.ndarray, total: Column | np.ndarray, min_ratio: Fraction
) -> Column | np.ndarray:
    """Check whether `overlap / total` is at least `min_ratio`, using exact integer arithmetic."""
    return overlap * min_ratio.denominator >= total * min_ratio.numerator


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return each candidate's `id` and `size` with the `hub` of each bucket it shares.

    A bucket's hub is the member with the highest `crowd`, the total size of that member's shared buckets.
    """
    doc_buckets = sketches.select(
        "id", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_sizes = doc_buckets.groupBy("bucket").count().filter(col("count") > 1)
    collision_stats = (
        Lookup.measure(bucket_sizes, ["bucket"])
        .attach(doc_buckets, "inner")
        .groupBy("id")
        .agg(
            F.max("n_shingles").alias("size"),
            F.sum("count").alias("crowd"),
            collect_set("bucket").alias("buckets"),
        )
    )
    candidates = materialize(
        collision_stats.filter(size("buckets") >= _MIN_SHARED_BUCKETS)
    )
    doc_buckets = candidates.select(
        "id", "size", "crowd", explode("buckets").alias("bucket")
    )
    hubs = doc_buckets.groupBy("bucket").agg(
        F.max(struct("crowd", col("id").alias("hub"))).alias("best"),
        F.count("*").alias("mates"),
    )
    return (
        Lookup.measure(hubs.filter(col("mates") > 1), ["bucket"])
        .attach(doc_buckets, "inner")
        .select("id", "size", "best.*")
        .distinct()
    )


def _filter_unresolved_neighbourhoods(members: DataFrame) -> DataFrame:
    """Keep neighbourhoods with more than one `label`, flagging members with the most frequent label as `core`."""
    label_stats = (
        members.groupBy("hub", "label")
        .count()
        .groupBy("hub")
        .agg(
            F.max(struct("count", "label"))["label"].alias("commonest"),
            F.count("*").alias("labels"),
        )
    )
    unresolved = Lookup.measure(
        label_stats.filter(col("labels") > 1).drop("labels"), ["hub"]
    ).attach(members, "inner")
    return unresolved.withColumn("core", col("label") == col("commonest")).drop(
        "commonest"
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate `texts` by exact Jaccard similarity. Documents with the same `label` are already connected."""

    texts: DataFrame
    share: Fraction
    width: int
    block_shingles: int

    def links(self, members: DataFrame, rows_per_wave: int) -> DataFrame:
        """Return edges (`a`, `b`) that connect the similar documents within each neighbourhood."""
        trees = materialize(self._compare(self._blocks_around_hubs(members)))
        edges = trees.select("id", "label").toDF("a", "b")
        members = self._able_to_link(members, trees)
        prev_n_rows = prev_n_non_core = math.inf
        for wave in count():
            tiles, n_rows, n_non_core = self._tiles(
                _filter_unresolved_neighbourhoods(members)
            )
            if not n_rows:
                return edges
            stalled = (
                n_rows > _LEFT_BY_A_WAVE * prev_n_rows
                and n_non_core > _LEFT_BY_A_WAVE * prev_n_non_core
            )
            if stalled or n_rows <= rows_per_wave:
                return edges.union(self._compare(tiles).select("id", "label"))
            is_sampled = (
                pmod(xxhash64("hub", "low", "high", lit(wave)), lit(n_rows))
                < rows_per_wave
            )
            components = find_connected_components(
                edges.union(
                    self._compare(tiles.filter(is_sampled)).select("id", "label")
                )
            )
            relabelled = members.join(components, "id", "left").withColumn(
                "label", coalesce("component", "id")
            )
            edges = components.toDF("a", "b")
            members = materialize(relabelled.drop("component"))
            prev_n_rows, prev_n_non_core = n_rows, n_non_core

    def _weight(self) -> Column:
        """Return the fraction of a block that a document occupies."""
        return least(greatest("size", lit(_MIN_WEIGHT)) / self.block_shingles, lit(1))

    def _with_texts(self, df: DataFrame) -> DataFrame:
        """Join a narrow DataFrame to the texts on `id`. The texts are not shuffled as long as `df` is small."""
        return Lookup.measure(df, ["id"], common_keys=False).attach(self.texts, "inner")

    def _compare(self, tiles: DataFrame) -> DataFrame:
        """Compare the documents within each tile.

        Returns each matched `id`, its spanning tree's root as `label`, and the number of root shingles it `lacks`.
        """
        min_similarity, width = self.share, self.width

        def compare_tile(tile: pa.Table) -> pa.Table:
            return _build_spanning_trees(tile, min_similarity, width)

        grouped = self._with_texts(tiles).groupBy("hub", "low", "high")
        return grouped.applyInArrow(compare_tile, "id long, label long, lacks long")

    def _blocks_around_hubs(self, members: DataFrame) -> DataFrame:
        """Group documents into blocks by their highest-`crowd` hub, and return one tile per block, including the hub."""
        best_hubs = members.groupBy("id", "size").agg(
            F.max(struct("crowd", "hub"))["hub"].alias("hub")
        )
        spokes = best_hubs.filter(col("id") != col("hub"))
        block_counts = spokes.groupBy("hub").agg(
            ceil(F.sum(self._weight())).alias("blocks")
        )
        joined = Lookup.measure(block_counts.filter(col("blocks") > 1), ["hub"]).attach(
            spokes
        )
        block = pmod(xxhash64("id"), coalesce("blocks", lit(1)))
        doc_and_hub_ids = explode(array("id", "hub")).alias("id")
        return joined.select(
            "hub", block.alias("low"), block.alias("high"), doc_and_hub_ids
        ).distinct()

    def _able_to_link(self, members: DataFrame, trees: DataFrame) -> DataFrame:
        """Add each member's `label` and keep those whose shingle overlap with other labels could reach the threshold.

        Some shingles of a label's root document are exclusive to that label. Each member also has all of them, except
        for at most `lacks`. A single aggregation over shingles therefore bounds every member's overlap, with no join
        back on shingle. Hash collisions only loosen the bound. No bound is applied to an id with multiple texts.
        """
        ambiguous_ids = (
            self.texts.groupBy("id").count().filter(col("count") > 1).select("id")
        )
        roots = first_per_key(
            trees.join(ambiguous_ids, "id", "left_anti"), ["id"], "label"
        )
        labelled = (
            members.join(roots, "id", "left")
            .withColumn("label", coalesce("label", "id"))
            .fillna(0, "lacks")
        )
        unresolved = materialize(
            _filter_unresolved_neighbourhoods(materialize(labelled))
        )
        members_and_roots = unresolved.select(
            explode(array("id", "label")).alias("id"), "label"
        ).distinct()
        labelled_texts = self._with_texts(members_and_roots).select(
            "text", "label", (col("id") == col("label")).alias("own")
        )
        shingle_batch = partial(_labelled_shingles, width=self.width)
        shingle_stats = (
            map_slices(
                labelled_texts, shingle_batch, "shingle long, label long, own boolean"
            )
            .groupBy("shingle")
            .agg(
                F.min("label").alias("label"),
                ((F.min("label") == F.max("label")) & bool_or("own")).alias("private"),
            )
        )
        exclusive_counts = shingle_stats.filter(col("private")).groupBy("label").count()
        exclusive_counts = Lookup.measure(
            exclusive_counts.join(ambiguous_ids.toDF("label"), "label", "left_anti"),
            ["label"],
        )
        joined = exclusive_counts.attach(unresolved)
        can_match = _meets_threshold(
            col("size") - zeroifnull("count") + col("lacks"), col("size"), self.share
        )
        return materialize(
            joined.filter(can_match).select("hub", "id", "size", "label")
        )

    def _tiles(self, members: DataFrame) -> tuple[DataFrame, int, int]:
        """Return a row per `id` and required tile (`hub`, `low`, `high`), the row count, and the non-core member count."""
        is_core = col("core")
        member_hash = xxhash64("id", "hub")
        block_counts = members.groupBy("hub").agg(
            ceil(F.sum(when(is_core, self._weight()).otherwise(0))).alias(
                "core_blocks"
            ),
            ceil(F.sum(when(is_core, 0).otherwise(self._weight()))).alias(
                "outer_blocks"
            ),
        )
        # Core blocks have negative indices and are only paired with outer (non-core) blocks.
        assignments = (
            Lookup.measure(block_counts, ["hub"])
            .attach(members, "inner")
            .select(
                "hub",
                "id",
                when(is_core, -1 - pmod(member_hash, "core_blocks"))
                .otherwise(pmod(member_hash, "outer_blocks"))
                .alias("block"),
                when(is_core, 0).otherwise(-col("core_blocks")).alias("first"),
                (col("outer_blocks") - 1).alias("last"),
            )
        )
        assignments, metrics = materialize_with_metrics(
            assignments,
            rows=F.sum(col("last") - col("first") + 1),
            outsiders=count_if(col("block") >= 0),
        )
        tiles = assignments.withColumn(
            "partner", explode(sequence("first", "last"))
        ).select(
            "hub",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            "id",
        )
        return tiles, metrics["rows"], metrics["outsiders"]


def _build_spanning_trees(
    tile: pa.Table, min_similarity: Fraction, width: int
) -> pa.Table:
    # Sort the hub first so that it is the root of its tree in every tile.
    ids = tile["id"].to_numpy()
    order = np.lexsort([ids, ids != tile["hub"].to_numpy()])
    ids, (shingle_ids, sizes) = ids[order], _build_exact_shingle_sets(
        tile["text"].combine_chunks().take(order), width
    )
    overlap = _count_shared_shingles(shingle_ids, sizes)
    roots = np.arange(len(ids))
    merge_roots(
        roots,
        *np.nonzero(
            np.triu(
                _meets_threshold(
                    overlap, sizes[:, None] + sizes - overlap, min_similarity
                ),
                1,
            )
        ),
    )
    matched = np.flatnonzero(ids != ids[roots])
    roots = roots[matched]
    return pa.table(
        {
            "id": ids[matched],
            "label": ids[roots],
            "lacks": sizes[roots] - overlap[roots, matched],
        }
    )


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a matrix with the exact intersection size of each pair of shingle sets above its diagonal."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_idx = np.repeat(np.arange(len(sizes)), sizes)[order]
    doc_freqs = np.diff(run_starts(shingles), append=len(shingles))
    is_common = np.repeat(doc_freqs > _COMMON, doc_freqs)
    counts = np.zeros((len(sizes), len(sizes)), np.int64)

    rare_shingles = shingles[~is_common]
    rare_text_idx = text_idx[~is_common]
    for lag in range(1, min(_COMMON, doc_freqs.max())):
        matches = np.flatnonzero(rare_shingles[lag:] == rare_shingles[:-lag])
        np.add.at(counts, (rare_text_idx[matches], rare_text_idx[matches + lag]), 1)

    doc_freqs = doc_freqs[doc_freqs > _COMMON]
    text_idx = text_idx[is_common]
    offsets = lengths_to_offsets(doc_freqs)
    for start in range(0, len(doc_freqs), _COLUMNS_AT_ONCE):
        chunk = doc_freqs[start : start + _COLUMNS_AT_ONCE]
        incidence = np.zeros((len(sizes), len(chunk)), np.float32)
        incidence[
            text_idx[offsets[start] : offsets[start + len(chunk)]],
            np.repeat(np.arange(len(chunk)), chunk),
        ] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group, based on five-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs, threshold)
