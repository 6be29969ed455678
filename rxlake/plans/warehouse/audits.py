"""Audits of the data backfilled, changed or dropped by each mapping and cleaning step, plus reference tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from rxlake.feeds import FEED_NAMES, FEED_ROWS, FEEDS, PRIMARY_CARE_FEEDS
from rxlake.functions.numbers import (
    null_to_zero,
    percent,
    safe_divide,
    rounded_ratio,
    sum_where,
)
from rxlake.functions.text import strip
from rxlake.operators.frames import fill_missing_groups
from rxlake.operators.ordering import join_with_pipe
from rxlake.plans.lookups.crosswalk import release_ranks
from rxlake.plans.warehouse import cleaning
from rxlake.plans.warehouse.catalog import Warehouse
from rxlake.plans.warehouse.mapping import (
    PRODUCT_KEY,
    filter_classified,
    drop_intermediate_columns,
    filter_unclassified,
)
from rxlake.sources.outputs import OutputFolder
from rxlake.sources.scratch import releases_scratch


def _count_rows_per_feed(facts: DataFrame, key: str) -> DataFrame:
    return facts.groupBy(key).agg(
        *(
            count_if(col("feed") == name).alias(f"{name.lower()}_rows")
            for name in FEED_NAMES
        )
    )


def compute_coverage_by_release(codes: DataFrame, passes: DataFrame) -> DataFrame:
    """Count, per lookup, the codes still unmapped before each release and the codes that it backfills.

    `codes` has one row per `lookup` and code, with the `source_file` that maps it, if any. `passes` gives the
    `pass_no` of each `source_file` in each `lookup`.
    """
    filled_counts = codes.groupBy("lookup", "source_file").agg(
        count("*").alias("newly_filled")
    )
    # The full join keeps unmapped codes as a final row with a null `pass_no`, so that the total includes them.
    counts = passes.join(filled_counts, ["lookup", "source_file"], "full").fillna(
        0, ["newly_filled"]
    )
    lookup_window = Window.partitionBy("lookup")
    total = F.sum("newly_filled").over(lookup_window)
    running_total = F.sum("newly_filled").over(
        lookup_window.orderBy(asc_nulls_last("pass_no"))
    )
    return counts.select(
        "lookup",
        "source_file",
        "pass_no",
        (total - running_total + col("newly_filled")).alias("missing_before"),
        "newly_filled",
        null_to_zero(safe_divide(running_total, total)).alias("mapped_share"),
    ).filter(col("pass_no").isNotNull())


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage added by each older crosswalk release, for both primary-care feeds and the dimension."""
    warehouse = Warehouse(spark, data_dir)
    feed_dfs = [
        warehouse.conformed(feed).select(lit(feed.name).alias("lookup"), "bnf_code")
        for feed in PRIMARY_CARE_FEEDS
    ]
    presentations = reduce(DataFrame.unionByName, feed_dfs)
    forward_mapping = (
        presentations.withColumn("bnf_code", strip("bnf_code"))
        .distinct()
        .join(warehouse.products_by_presentation, "bnf_code", "left")
    )
    reverse_mapping = (
        warehouse.product_codes.select(*PRODUCT_KEY)
        .distinct()
        .join(
            warehouse.presentations_by_product.withColumnRenamed(
                "snomed_code", "vmp_amp"
            ),
            "vmp_amp",
            "left",
        )
    )
    codes = forward_mapping.select("lookup", "source_file").union(
        reverse_mapping.select(lit("PRODUCTS"), "source_file")
    )
    pass_structs = [
        struct(lit(lookup).alias("lookup"), col(rank_col).alias("pass_no"))
        for lookup, rank_col in {
            "EPD": "rank_by_date",
            "PCA": "rank_by_date",
            "PRODUCTS": "rank_by_time",
        }.items()
    ]
    passes = release_ranks(warehouse.source("code_crosswalk")).select(
        inline(array(*pass_structs)), "source_file"
    )
    return compute_coverage_by_release(codes, passes)


@releases_scratch
def unmapped_code_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feed, the product codes with no matching presentation and the fact rows affected."""
    warehouse = Warehouse(spark, data_dir)
    feed_dfs = [
        warehouse.facts(feed).select(lit(feed.name).alias("feed"), "*")
        for feed in FEEDS
    ]
    facts = reduce(DataFrame.unionByName, feed_dfs)
    codes = facts.groupBy("feed", strip("vmp_amp").alias("vmp_amp")).count()
    is_missing = col("missing")
    feed_counts = (
        cleaning.flag_unresolved(codes, warehouse.presentations_by_product, "missing")
        .groupBy("feed")
        .agg(
            F.sum("count").alias("fact_rows"),
            sum_where(is_missing, "count").alias("affected_rows"),
            count_if(is_missing).alias("missing_codes"),
        )
    )
    total_missing = F.sum("missing_codes").over(Window.partitionBy())
    return fill_missing_groups(feed_counts, ["feed"], FEED_ROWS).withColumns(
        {
            "missing_share_pct": null_to_zero(
                rounded_ratio(col("missing_codes") * 100, total_missing, 1)
            ).cast("double"),
            "affected_pct": percent("affected_rows", "fact_rows"),
        }
    )


def short_product_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return the legacy short codes still in the facts, as candidates for the supersession list."""
    warehouse = Warehouse(spark, data_dir)
    codes = cleaning.union_and_flag_excluded(
        warehouse.product_codes_by_feed(), warehouse.presentations_by_product
    )
    legacy_codes = codes.filter(
        ~col("excluded")
        & (col("vmp_amp") != "")
        & (length("vmp_amp") < cleaning.CURRENT_CODE_LENGTH)
    )
    distinct_codes = legacy_codes.select("vmp_amp").distinct()
    return (
        OutputFolder(spark, out_dir)
        .save("short_product_codes", distinct_codes, csv_order=["vmp_amp"])
        .rows
    )


@releases_scratch
def unclassified_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products without a therapeutic chapter, with the number of rows dropped from each feed."""
    warehouse = Warehouse(spark, data_dir)
    products = (
        filter_unclassified(warehouse.dimension)
        .select("vmp_amp", "bnf_code", "bnf_presentation")
        .distinct()
    )
    row_counts = _count_rows_per_feed(
        warehouse.traced_facts().filter(col("generic")), "vmp_amp"
    )
    return products.join(row_counts, "vmp_amp", "left").fillna(0)


@releases_scratch
def product_level_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by product level and feed, to show what the generics-only filter drops."""
    warehouse = Warehouse(spark, data_dir)
    facts = cleaning.union_and_flag_excluded(
        {feed: warehouse.facts(feed) for feed in FEEDS},
        warehouse.presentations_by_product,
    )
    return _count_rows_per_feed(facts.filter(~col("excluded")), "vmp_amp_type")


@releases_scratch
def cleaning_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's fact row counts by cleaning outcome: excluded, not generic, unclassified or kept."""
    counts = (
        Warehouse(spark, data_dir)
        .traced_facts()
        .groupBy("feed")
        .agg(*cleaning.step_count_exprs())
    )
    return fill_missing_groups(counts, ["feed"], FEED_ROWS)


@releases_scratch
def care_board_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and region used for each care board in the hospital facts."""
    return Warehouse(spark, data_dir).board_geography()


def product_code_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every product in the facts with the feeds that use it. Missing products are those without a `bnf_code`."""
    warehouse = Warehouse(spark, data_dir)
    feed_names = join_with_pipe(array_sort(collect_set("feed")))
    products = warehouse.product_codes.groupBy(*PRODUCT_KEY).agg(
        feed_names.alias("feeds")
    )
    presentations = warehouse.presentations_by_product.select(
        col("snomed_code").alias("vmp_amp"), "bnf_code"
    )
    return products.join(presentations, "vmp_amp", "left")


def clean_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension for the clean facts: classified products only, without intermediate columns."""
    return drop_intermediate_columns(
        filter_classified(Warehouse(spark, data_dir).dimension)
    )
