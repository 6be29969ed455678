"""Partition a corpus into shards of nearly equal byte size, using split points from a size-weighted key sample."""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from rxlake.llm.batches import flatten_struct, temp_column_name
from rxlake.llm.words import lengths_to_offsets, run_starts
from rxlake.sources.scratch import materialize, releases_scratch

RECORD_OVERHEAD_BYTES = 16

# The key is a text hash followed by an id hash, so duplicate texts sort together but can still be split by id.
_TEXT_BITS, _ID_BITS = 38, 24
_SAMPLES_PER_RANGE = 32


class _Ranges(NamedTuple):
    """Non-empty key ranges in sorted order, with exact row counts and byte sizes."""

    first_keys: np.ndarray
    last_keys: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray


@releases_scratch
def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    tolerance: float = 0.02,
    max_range_bytes: int = 2**30,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus 16), `shard` (zero-based) and `slot` (zero-based row number within the shard).

    The key space is split into small ranges at the quantiles of a size-weighted key sample. Exact range sizes are then
    computed, and ranges over `tolerance` times the mean shard size, or over `max_range_bytes`, are resampled and split.
    Oversized records or groups of duplicate texts go to the least-loaded shard, and each shard is then filled with
    consecutive small ranges. Given enough small ranges, shard sizes are within `tolerance` of the mean. Slots are
    numbered per range, so no task has to hold a whole shard. Only samples and range totals, which scale with the
    number of ranges, are collected to the driver. The result is independent of the input partitioning.

    Duplicate texts share a shard unless their total size exceeds one shard. A null text counts as 0 bytes. Rows with
    the same id and text, including nulls, share a key and therefore a shard. Shards may be empty if records are few
    or very large. Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text_hash = xxhash64(text_column)
    id_hash = xxhash64(id_column)
    key = shiftleft(shiftrightunsigned(text_hash, 64 - _TEXT_BITS), _ID_BITS) + pmod(
        id_hash, lit(2**_ID_BITS)
    )
    size = (
        coalesce(octet_length(text_column), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES
    )
    records_df = materialize(docs.select(key.alias("key"), size.alias("size")))

    ranges = _collect_range_stats(records_df, lit(0))
    size_limit = min(ranges.sizes.sum() / shards * tolerance, max_range_bytes)
    for iteration in count():
        needs_split = (ranges.sizes > size_limit) & (
            ranges.first_keys < ranges.last_keys
        )
        if not needs_split.any():
            break
        split_points = np.union1d(
            ranges.first_keys,
            _compute_split_points(
                records_df, ranges, needs_split, size_limit, iteration
            ),
        )
        ranges = _collect_range_stats(
            records_df,
            _lookup_by_range(
                col("key"), split_points, number=np.arange(len(split_points))
            ).number,
        )

    shard_ids = _assign_ranges_to_shards(ranges, shards, tolerance)
    order = np.argsort(shard_ids, kind="stable")
    first_slots = np.zeros_like(shard_ids)
    row_offsets = lengths_to_offsets(ranges.rows[order])[:-1]
    first_slots[order] = (
        row_offsets - row_offsets[np.searchsorted(shard_ids[order], shard_ids[order])]
    )

    range_column = temp_column_name()
    record_column = temp_column_name()
    assigned_df = docs.withColumns(
        {
            range_column: _lookup_by_range(
                key, ranges.first_keys, shard=shard_ids, first_slot=first_slots
            ),
            record_column: struct(
                key.alias("key"),
                col(id_column).alias("id"),
                text_hash,
                size.alias("size"),
            ),
        }
    )
    slot = (
        col(range_column).first_slot
        + row_number().over(Window.partitionBy(range_column).orderBy(record_column))
        - 1
    )
    shard = col(range_column).shard.cast("int")
    result = struct(
        col(record_column).size.alias("size"), shard.alias("shard"), slot.alias("slot")
    )
    return flatten_struct(
        assigned_df.withColumn(record_column, result).drop(range_column), record_column
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _assign_ranges_to_shards(
    ranges: _Ranges, shards: int, tolerance: float
) -> np.ndarray:
    """Return each range's shard id. Ranges with the same text hash are assigned as a group if they fit in a shard."""
    mean_size = ranges.sizes.sum() / shards
    is_new_text = np.diff(ranges.first_keys >> _ID_BITS, prepend=-1) > 0
    text_ids = np.cumsum(is_new_text) - 1
    group_ids = (
        np.cumsum(
            is_new_text | (np.bincount(text_ids, ranges.sizes)[text_ids] > mean_size)
        )
        - 1
    )
    sizes = np.bincount(group_ids, ranges.sizes)
    is_small = sizes <= mean_size * tolerance
    shard_ids = np.zeros(len(sizes), np.int64)

    load_heap = [(0, shard) for shard in range(shards)]
    for group_id in np.argsort(-sizes, kind="stable")[: np.sum(~is_small)]:
        load, shard_ids[group_id] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[group_id], shard_ids[group_id]))
    loads = np.bincount(shard_ids[~is_small], sizes[~is_small], shards)
    # Water-filling algorithm: find the load that the least-loaded shards reach once the small groups are added.
    target_load = np.min(
        (sizes[is_small].sum() + np.cumsum(np.sort(loads))) / np.arange(1, shards + 1)
    )
    midpoints = np.cumsum(sizes[is_small]) - sizes[is_small] / 2
    shard_ids[is_small] = np.searchsorted(
        np.cumsum(np.maximum(target_load - loads, 0))[:-1], midpoints
    )
    return shard_ids[group_ids]


def _lookup_by_range(
    key: Column, split_points: np.ndarray, **values: np.ndarray
) -> Column:
    """Return a struct of the integer `values` for the largest split point less than or equal to the key."""

    def lookup(keys: pa.Array) -> pa.Array:
        indices = np.searchsorted(split_points, keys, "right") - 1
        return pa.StructArray.from_arrays(
            [column[indices] for column in values.values()], list(values)
        )

    return arrow_udf(lookup, ", ".join(f"{name} long" for name in values))(key)


def _collect_range_stats(records_df: DataFrame, range_id: Column) -> _Ranges:
    stats_df = records_df.groupBy(range_id.alias("range")).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    return _Ranges(
        *(
            column.to_numpy()
            for column in stats_df.toArrow().sort_by("range").columns[1:]
        )
    )


def _compute_split_points(
    records_df: DataFrame,
    ranges: _Ranges,
    needs_split: np.ndarray,
    size_limit: float,
    seed: int,
) -> np.ndarray:
    """Return keys that split oversized ranges into parts of about half `size_limit`, preferably between text hashes."""
    bytes_per_sample = size_limit / _SAMPLES_PER_RANGE
    uniform_hash = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / 2**53
    sample_df = records_df.filter(uniform_hash * bytes_per_sample < col("size"))
    sample_df = sample_df.filter(
        _lookup_by_range(
            col("key"), ranges.first_keys, overfull=needs_split.astype(np.int64)
        ).overfull
        == 1
    )
    sample_table = (
        sample_df.groupBy("key")
        .agg(F.sum(greatest("size", lit(bytes_per_sample))))
        .toArrow()
        .sort_by("key")
    )
    keys, weights = (column.to_numpy() for column in sample_table.columns)
    quantiles = keys[run_starts(np.cumsum(weights) // (size_limit / 2))]

    # Always include each oversized range's last key, so every iteration splits it regardless of the sample.
    split_keys = np.append(quantiles, ranges.last_keys[needs_split])
    is_single_text = (ranges.first_keys >> _ID_BITS == ranges.last_keys >> _ID_BITS)[
        np.searchsorted(ranges.last_keys, split_keys)
    ]
    text_hashes, counts = np.unique(
        split_keys[~is_single_text] >> _ID_BITS, return_counts=True
    )
    # Isolate a text hash that spans several quantiles in its own range, which the next iteration can split by id.
    return np.concatenate(
        [
            split_keys[is_single_text],
            text_hashes << _ID_BITS,
            (text_hashes[counts > 1] + 1) << _ID_BITS,
        ]
    )


def build_shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = 40
) -> DataFrame:
    """Build the manifest for byte-balanced shards, with each document's size, checksum, shard and slot.

    Changing the shard count requires a full rebalance, so `grown_shard` is not known in advance and is always null.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    checksum = crc32(coalesce("text", lit("")))
    assigned_df = assign_shards(docs.withColumn("text_crc32", checksum), shards)
    return assigned_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
