"""Separate unique rows from duplicate candidates, so that only the candidates have to be shuffled and compared."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, xxhash64

from rxlake.operators.lookup import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from rxlake.sources.scratch import materialize_with_metrics

_BYTES_PER_HASH = 16


def split_duplicate_candidates(
    df: DataFrame,
    key_cols: Sequence[str],
    row_count: int,
    existing_df: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is unique across `df` and `existing_df`, and duplicate candidates.

    Only key hashes are shuffled. Hash collisions also become candidates, so the caller must compare candidates exactly.
    All rows are returned as candidates if most have duplicate hashes, or if those hashes are too many to broadcast.
    `df` is scanned several times.
    """
    key_hash = xxhash64(*key_cols)
    hashes_df = df.select(key_hash.alias("key_hash"), lit(True).alias("is_own"))
    if existing_df is not None:
        hashes_df = hashes_df.union(existing_df.select(key_hash, lit(False)))
    counts_df = hashes_df.groupBy("key_hash").agg(
        count_if("is_own").alias("own"), count("*").alias("all")
    )
    duplicate_hashes_df, metrics = materialize_with_metrics(
        counts_df.filter((col("own") > 0) & (col("all") > 1)),
        hashes=count("*"),
        rows=F.sum("own"),
    )
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    if (
        2 * (metrics["rows"] or 0) > row_count
        or metrics["hashes"] * _BYTES_PER_HASH > broadcast_limit
    ):
        return df.filter(lit(False)), df
    broadcast_df = broadcast(duplicate_hashes_df.select("key_hash"))
    join_condition = key_hash == broadcast_df["key_hash"]
    return df.join(broadcast_df, join_condition, "left_anti"), df.join(
        broadcast_df, join_condition, "left_semi"
    )
