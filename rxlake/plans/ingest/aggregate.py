"""Conform a feed's records to the common schema and aggregate them by month, location and product."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rxlake.feeds import MEASURES, GEOGRAPHY_COLUMNS, Feed
from rxlake.functions.numbers import TOTAL_TYPE, number_or_zero
from rxlake.functions.text import or_empty
from rxlake.operators.frames import require_columns

COMMON_KEY = ("year_month", *GEOGRAPHY_COLUMNS, "ods_code", "product_code")
COMMON_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in ("feed", *COMMON_KEY)),
        *(f"{measure} {TOTAL_TYPE}" for measure in MEASURES),
    ]
)


def _conform_column(name: str, source: str) -> Column:
    return (number_or_zero if name in MEASURES else or_empty)(source).alias(name)


def conform(lines: DataFrame, feed: Feed, *extra: str) -> DataFrame:
    """Select the feed's keys and measures, renamed to the common schema, plus any `extra` columns.

    Null keys become empty strings; other keys are unchanged. Non-numeric measures become 0.
    """
    require_columns(lines, feed.required_columns, f"feed {feed.name}")
    return lines.select(
        *(
            _conform_column(name, source)
            for name, source in {**feed.keys, **feed.measures}.items()
        ),
        *extra,
    )


def select_keys_and_measures(
    df: DataFrame, keys: Iterable[str], measures: Iterable[str]
) -> DataFrame:
    """Select the keys followed by the measures, defaulting missing measure columns to 0."""
    existing_cols = df.columns
    measure_cols = [
        name if name in existing_cols else lit(0).cast(TOTAL_TYPE).alias(name)
        for name in measures
    ]
    return df.select(*keys, *measure_cols)


def aggregate_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Group by the feed's keys and compute exact sums of all six measures. Measures the feed lacks are 0."""
    totals_df = (
        conform(lines, feed)
        .groupBy(*feed.keys)
        .agg(*(F.sum(name).alias(name) for name in feed.measures))
    )
    return select_keys_and_measures(totals_df, feed.keys, MEASURES)


def union_aggregates(aggregates: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union feed aggregates, renaming the product key to `product_code` and filling missing keys with empty strings."""

    def align_schema(feed: Feed, df: DataFrame) -> DataFrame:
        df = df.withColumnRenamed(feed.product, "product_code")
        return df.select(
            *(key if key in df.columns else lit("").alias(key) for key in COMMON_KEY),
            *MEASURES,
        )

    feed_dfs = [
        align_schema(feed, df).select(lit(feed.name).alias("feed"), "*")
        for feed, df in aggregates.items()
    ]
    return reduce(DataFrame.unionByName, feed_dfs)
