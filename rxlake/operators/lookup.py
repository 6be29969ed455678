"""Lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from rxlake.sources.scratch import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.rxlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# The lookup is replicated once per salt bucket. This caps the total size, unless the minimum bucket count exceeds it.
_REPLICATION_LIMIT_BYTES = 64 * 2**30
_MIN_SALT_BUCKETS = 4
_HASHED_BYTES_PER_TASK = 16 * 2**20
_ROW_OVERHEAD_BYTES = 48


def estimate_size_in_bytes() -> Column:
    """Return an aggregate expression that estimates the in-memory size of the rows, erring on the high side."""
    return coalesce(
        F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES), lit(0)
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table whose size determines the join strategy.

    Up to `spark.rxlake.broadcastLimitBytes` it is broadcast to avoid a shuffle. Above that, both sides are shuffled
    on the join key. If the keys may be skewed (`common_keys`), salting spreads each key over a third of the shuffle
    partitions. A very large lookup gets fewer salt buckets, but never just one, and adaptive execution splits further.
    """

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int
    common_keys: bool = True

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], common_keys: bool = True
    ) -> "Lookup":
        """Materialize a lookup table and estimate its size in the same pass."""
        materialized_df, metrics = materialize_with_metrics(
            df, size=estimate_size_in_bytes()
        )
        return cls(materialized_df, keys, metrics["size"], common_keys)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup to `df` on its keys; `how` is left, inner, left_semi or left_anti."""
        conf = self.table.sparkSession.conf
        if self.size_bytes <= int(
            conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        ):
            return df.join(broadcast(self.table), list(self.keys), how)
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        if not self.common_keys:
            # A shuffle hash join avoids a sort but cannot spill, so each partition of the lookup must be small.
            strategy = (
                "shuffle_hash"
                if self.size_bytes <= num_partitions * _HASHED_BYTES_PER_TASK
                else "merge"
            )
            return df.join(self.table.hint(strategy), list(self.keys), how)
        num_salts = max(
            min(
                num_partitions // 3, _REPLICATION_LIMIT_BYTES // max(self.size_bytes, 1)
            ),
            _MIN_SALT_BUCKETS,
        )
        # Salting by partition ID spreads even identical rows and is stable across task retries.
        salted_df = df.withColumn("lookup_salt", spark_partition_id() % num_salts)
        replicated_df = self.table.withColumn(
            "lookup_salt", explode(sequence(lit(0), lit(num_salts - 1)))
        ).hint("merge")
        return salted_df.join(replicated_df, [*self.keys, "lookup_salt"], how).drop(
            "lookup_salt"
        )
