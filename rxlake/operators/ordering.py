"""Top-N selection, ranking and exact quantiles that never shuffle a whole group into one task.

For row selection, each task keeps only its top rows before the shuffle, so hot keys do not cause skew.

For ranks and quantiles the rows are range-partitioned. Only the partition sizes go through a group-wide window;
a row's position is then the total size of all preceding partitions plus its position within its own.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    exists,
    floor,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from rxlake.functions.text import ColumnOrName
from rxlake.sources.scratch import materialize

EXAMPLE_COUNT = 10


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    *order_by: ColumnOrName,
    keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns (default: all) of the first row per key, sorted by `order_by` with nulls first."""
    payload = struct(*(keep or [name for name in df.columns if name not in keys]))
    return (
        df.groupBy(*keys)
        .agg(min_by(payload, struct(*order_by)).alias("winner"))
        .select(*keys, "winner.*")
    )


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    *order_by: ColumnOrName,
    keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns (default: all) of the last row per key, sorted by `order_by` with nulls first."""
    payload = struct(*(keep or [name for name in df.columns if name not in keys]))
    return (
        df.groupBy(*keys)
        .agg(max_by(payload, struct(*order_by)).alias("winner"))
        .select(*keys, "winner.*")
    )


def top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    count: int,
    rank_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the first `count` rows, overall or per group, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    if per:
        return df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)
    return df.orderBy(*order_by).limit(count).withColumn(rank_col, row_number)


def smallest_examples(
    df: DataFrame, per: Sequence[str], value_col: str, count: int = EXAMPLE_COUNT
) -> DataFrame:
    """Collect each group's smallest values into the ascending array `examples`. Values should already be distinct."""
    smallest_df = top_rows(df.select(*per, value_col), [value_col], count, "place", per)
    return smallest_df.groupBy(*per).agg(
        array_sort(collect_list(value_col)).alias("examples")
    )


def join_with_pipe(values: ColumnOrName) -> Column:
    """Join an array into a pipe-delimited string. A null array gives the empty string."""
    return concat_ws("|", values)


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    # Range bounds come from a sample, so materialize the result to give every consumer the same partitions.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def _partition_bounds(
    partitioned_df: DataFrame, groups: Sequence[str], weight: ColumnOrName
) -> DataFrame:
    """Return the position range [`slice_start`, `slice_end`) and the group size for each group and partition."""
    group_window = Window.partitionBy(*groups)
    end_offset = F.sum("size").over(group_window.orderBy("slice"))
    return (
        partitioned_df.groupBy(*groups, "slice")
        .agg(F.sum(weight).alias("size"))
        .select(
            *groups,
            "slice",
            (end_offset - col("size")).alias("slice_start"),
            end_offset.alias("slice_end"),
            F.sum("size").over(group_window).alias("value_count"),
        )
    )


def with_global_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number without a single-partition sort. `order_by` should leave no ties."""
    partitioned_df = _range_partition(df, order_by)
    bounds_df = _partition_bounds(partitioned_df, [], lit(1))
    global_rank = col("slice_start") + F.row_number().over(
        Window.partitionBy("slice").orderBy(*order_by)
    )
    # `bounds_df` has at most one row per shuffle partition, so it is safe to broadcast.
    return partitioned_df.join(broadcast(bounds_df), "slice").select(
        *df.columns, global_rank.alias(rank_col)
    )


class Distribution:
    """Range-partitioned value counts per group, materialized once for computing exact quantiles and counts.

    `counts` has the non-null `groups` columns, a non-null `value` and its `occurrences`. Pre-aggregating equal
    values prevents a very frequent value from skewing a partition.
    """

    def __init__(self, counts_df: DataFrame, groups: Sequence[str]):
        self.groups = list(groups)
        self.counts = _range_partition(
            counts_df.select(*groups, "value", "occurrences"), [*groups, "value"]
        )

    def quantiles(self, probabilities: Mapping[str, str]) -> DataFrame:
        """Return each group's `value_count` (n) and, per named probability q, the value interpolated at position q(n-1).

        Probabilities are given as strings, such as "0.25", so that decimal values give exact decimal quantiles.
        """
        positions = [
            (col("value_count") - 1) * lit(Decimal(q)) for q in probabilities.values()
        ]
        neighbours = array(
            *(
                round_fn(pos).cast("long")
                for pos in positions
                for round_fn in (floor, ceil)
            )
        )
        bounds_df = _partition_bounds(self.counts, self.groups, "occurrences")
        target_partitions_df = bounds_df.withColumn("neighbours", neighbours).filter(
            exists(
                "neighbours",
                lambda pos: (pos >= col("slice_start")) & (pos < col("slice_end")),
            )
        )
        # `reach` is the cumulative count, so a row covers the positions [reach - occurrences, reach).
        running_window = (
            Window.partitionBy(*self.groups, "slice")
            .orderBy("value")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        cumulative_df = self.counts.join(
            target_partitions_df, [*self.groups, "slice"]
        ).withColumn(
            "reach", col("slice_start") + F.sum("occurrences").over(running_window)
        )

        def interpolate_quantile(index: int) -> Column:
            lower = F.min(
                when(col("reach") > col("neighbours")[2 * index], col("value"))
            )
            upper = F.min(
                when(col("reach") > col("neighbours")[2 * index + 1], col("value"))
            )
            return lower + (upper - lower) * (positions[index] % 1)

        return cumulative_df.groupBy(*self.groups, "value_count").agg(
            *(
                interpolate_quantile(index).alias(name)
                for index, name in enumerate(probabilities)
            )
        )
