"""Data quality metrics for any table.

Most operate on long format (one row per cell), so that one aggregation covers all columns of several tables.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from rxlake.functions.months import month_start, format_month, month_sequence
from rxlake.functions.numbers import null_to_zero, sum_where
from rxlake.functions.text import is_blank
from rxlake.operators.ordering import Distribution, smallest_examples
from rxlake.operators.repeats import split_duplicate_candidates
from rxlake.sources.scratch import materialize_with_metrics

QUARTILES = {
    "min_value": "0",
    "p25": "0.25",
    "median": "0.5",
    "p75": "0.75",
    "max_value": "1",
}
OUTLIER_BOUND_COLUMNS = ("lower_bound", "upper_bound")


def cells(frame: DataFrame, columns: Sequence[str], *kept: str) -> DataFrame:
    """Unpivot `columns` to long format: the `kept` identifier columns, `column_name` and `value` as a string."""
    strings_df = frame.select(
        *kept, *(col(f"`{name}`").cast("string").alias(name) for name in columns)
    )
    return strings_df.unpivot(list(kept), None, "column_name", "value")


def blank_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's `missing_count` of null or blank values, along with the table's `row_count`."""
    counts_df = frame.agg(
        count("*").alias("row_count"),
        *(count_if(is_blank(name)).alias(name) for name in columns),
    )
    return counts_df.unpivot("row_count", None, "column_name", "missing_count")


def distinct_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact `distinct_count` of non-empty values per string column, omitting columns that have none."""
    # Every cell is hashed, so identify columns by index rather than by name until the values are counted.
    values = (
        frame.select(posexplode(array(*columns)).alias("number", "value"))
        .filter(col("value") != "")
        .distinct()
    )
    column_name = get(lit(list(columns)), col("number")).alias("column_name")
    return (
        values.groupBy("number")
        .agg(column_name, count("*").alias("distinct_count"))
        .drop("number")
    )


def value_counts(values: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count the `occurrences` of each distinct `value` per group, including null."""
    return values.groupBy(*groups, "value").agg(count("*").alias("occurrences"))


def check_values(
    counts_df: DataFrame, groups: Sequence[str], is_valid: Column, *extra_aggs: Column
) -> DataFrame:
    """Validate `value_counts` output against a rule and summarize it per group, along with any `extra_aggs`.

    Returns the counts of blank, non-blank and invalid non-blank rows (`blank_count`, `filled_count`,
    `bad_count`), the `distinct_count` of non-blank values, and the smallest invalid values as `examples`.
    """
    is_populated = ~is_blank("value")
    validated_df = counts_df.withColumn(
        "bad_rows", when(is_populated & ~is_valid, col("occurrences")).otherwise(0)
    )
    summary_df = validated_df.groupBy(*groups).agg(
        sum_where(~is_populated, "occurrences").alias("blank_count"),
        sum_where(is_populated, "occurrences").alias("filled_count"),
        F.sum("bad_rows").alias("bad_count"),
        count_if(is_populated).alias("distinct_count"),
        *extra_aggs,
    )
    return summary_df.join(
        smallest_examples(validated_df.filter(col("bad_rows") > 0), groups, "value"),
        list(groups),
        "left",
    )


def check_months(counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Run `check_values` on months, adding `first_month`, `last_month` and the `absent_months` between the two."""
    month = month_start("value")
    summary_df = check_values(
        counts_df, groups, month.isNotNull(), collect_set(month).alias("months")
    )
    first = array_min("months")
    last = array_max("months")
    absent_months = transform(
        array_except(month_sequence(first, last), "months"),
        lambda date: format_month(date),
    )
    return summary_df.withColumns(
        {"first_month": first, "last_month": last, "absent_months": absent_months}
    ).drop("months")


def quartile_profile(counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, 1.5 * IQR outlier bounds and counts for each group of decimal `value_counts`.

    The counts are `value_count`, `neg_count`, `zero_count` and `outlier_count` (strictly outside the bounds).
    Intended for a small number of groups, such as the columns of a table, because the bounds are broadcast.
    """
    # Scale by 8 so that quartiles and bounds need no more decimal places than the values, which avoids rounding.
    distribution = Distribution(counts_df.withColumn("value", col("value") * 8), groups)
    margin = (col("p75") - col("p25")) * lit(Decimal("1.5"))
    bounds_df = distribution.quantiles(QUARTILES).withColumns(
        {"lower_bound": col("p25") - margin, "upper_bound": col("p75") + margin}
    )
    stat_cols = [*QUARTILES, *OUTLIER_BOUND_COLUMNS]
    group_stats_df = bounds_df.select(
        *groups,
        col("lower_bound").alias("low"),
        col("upper_bound").alias("high"),
        *((col(name).cast("double") / 8).alias(name) for name in stat_cols),
    )
    return (
        distribution.counts.join(broadcast(group_stats_df), list(groups))
        .groupBy(*groups, *stat_cols)
        .agg(
            F.sum("occurrences").alias("value_count"),
            sum_where(col("value") < 0, "occurrences").alias("neg_count"),
            sum_where(col("value") == 0, "occurrences").alias("zero_count"),
            sum_where(
                (col("value") < col("low")) | (col("value") > col("high")),
                "occurrences",
            ).alias("outlier_count"),
        )
    )


def duplicate_counts(
    frame: DataFrame, groups: Sequence[str], key: Sequence[str], **flags: Column
) -> DataFrame:
    """Return each group's `row_count`, excess `duplicate_rows` and `duplicate_keys`, and whether any row has each flag.

    Nulls compare equal. Partial aggregation means that even a heavily duplicated row is shuffled only once per task.
    """
    row_counts_df = frame.groupBy(*frame.columns).agg(count("*").alias("copies"))
    key_counts_df = row_counts_df.groupBy(*groups, *key).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        *(bool_or(flag).alias(name) for name, flag in flags.items()),
    )
    return key_counts_df.groupBy(*groups).agg(
        F.sum("copies").alias("row_count"),
        (F.sum("copies") - F.sum("variants")).alias("duplicate_rows"),
        (F.sum("copies") - count("*")).alias("duplicate_keys"),
        *(bool_or(name).alias(name) for name in flags),
    )


def stored_duplicate_counts(
    table: DataFrame, groups: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Compute `duplicate_counts` for a table that is cheap to rescan. Only duplicate candidates are shuffled in full."""
    group_sizes_df, metrics = materialize_with_metrics(
        table.groupBy(*groups).count(), rows=F.sum("count")
    )
    _, candidates_df = split_duplicate_candidates(
        table, [*groups, *key], metrics["rows"] or 0
    )
    duplicate_counts_df = duplicate_counts(candidates_df, groups, key).drop("row_count")
    return (
        group_sizes_df.unionByName(duplicate_counts_df, allowMissingColumns=True)
        .groupBy(*groups)
        .agg(
            F.sum("count").alias("row_count"),
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ("duplicate_rows", "duplicate_keys")
            ),
        )
    )


def profile_data_quality(
    frame: DataFrame, groups: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Return `duplicate_counts` plus `columns_with_missing`, the number of columns with a null or blank value."""
    missing_flags = {
        f"gap_in_{name}": is_blank(name) if dtype == "string" else isnull(name)
        for name, dtype in frame.dtypes
        if name not in groups
    }
    columns_with_missing = sum(col(flag).cast("int") for flag in missing_flags)
    return (
        duplicate_counts(frame, groups, key, **missing_flags)
        .withColumn("columns_with_missing", columns_with_missing)
        .drop(*missing_flags)
    )
