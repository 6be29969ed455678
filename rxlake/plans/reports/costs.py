"""Cost and volume reports by month, geography and therapeutic chapter, plus cross-feed reconciliation.

Facts are pre-aggregated by product before joining the dimension. Ranking ties are broken by name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    desc,
    grouping_id,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from rxlake.feeds import COST_COLUMNS, EPD, FEEDS, PCA, SCMD, Feed
from rxlake.functions.months import month_start, parse_month
from rxlake.functions.numbers import (
    correlation,
    number_or_zero,
    null_to_zero,
    percent,
    sum_where,
)
from rxlake.functions.text import trim_to_null
from rxlake.operators.frames import parse_or_drop, fill_missing_groups
from rxlake.operators.ordering import top_rows
from rxlake.plans.warehouse.catalog import Warehouse
from rxlake.plans.warehouse.mapping import with_attributes
from rxlake.sources.scratch import materialize, releases_scratch

REPORT_QUARTER = ("202503", "202504", "202505")
REPORT_MONTH = "202502"
TREND_MEASURES = ("items", "total_quantity", "nic", "actual_cost")

_HIERARCHY_LEVELS = ("bnf_chapter", "bnf_section", "bnf_paragraph")

# Pairs of monthly series that are expected to be correlated.
COMPARISONS = {
    "epd_cost_pca_nic": ((EPD, "actual_cost"), (PCA, "nic")),
    "epd_cost_scmd_cost": ((EPD, "actual_cost"), (SCMD, "actual_cost")),
    "epd_quantity_scmd_quantity": ((EPD, "total_quantity"), (SCMD, "total_quantity")),
}


def case_by_feed(value_for: Callable[[Feed], Column | str]) -> Column:
    """Build a conditional expression that selects a value based on the row's `feed`."""
    return coalesce(
        *(when(col("feed") == feed.name, value_for(feed)) for feed in FEEDS)
    )


def feed_cost() -> Column:
    """Return the cost measure for the row's feed: list cost for dispensing, actual cost otherwise."""
    return case_by_feed(lambda feed: col(feed.cost))


def _rank_descending(measure: str, tiebreaker: str) -> Column:
    """Rank by `measure` descending. The window is unpartitioned, as inputs have one row per region or chapter."""
    return row_number().over(Window.orderBy(desc(measure), tiebreaker))


def sum_by_month(
    facts: DataFrame, *keys: str, measures: Sequence[str] = TREND_MEASURES
) -> DataFrame:
    """Sum cleaned facts by feed, `keys` and `month_start`, dropping invalid months."""
    totals = facts.groupBy("feed", *keys, "year_month").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return parse_or_drop(totals, month_start=month_start("year_month")).select(
        "feed", *keys, "month_start", *measures
    )


def summarize_regions(facts: DataFrame) -> DataFrame:
    """Rank regions by cost and by the percentage of fact rows in shortage, excluding blank region names."""
    regions = (
        facts.filter(col("region_name") != "")
        .groupBy("region_name")
        .agg(
            F.sum("actual_cost").alias("actual_cost"),
            F.count("*").alias("fact_rows"),
            F.sum("generic_shortage").alias("flagged_rows"),
        )
    )
    return regions.withColumn(
        "shortage_rate_pct", percent("flagged_rows", "fact_rows")
    ).withColumns(
        {
            "cost_rank": _rank_descending("actual_cost", "region_name"),
            "shortage_rank": _rank_descending("shortage_rate_pct", "region_name"),
        }
    )


def rank_chapters_by_cost(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Rank therapeutic chapters by actual cost, excluding products missing from the dimension."""
    product_totals = facts.groupBy("vmp_amp").agg(
        F.sum("actual_cost").alias("actual_cost")
    )
    products = with_attributes(product_totals, dimension, "bnf_chapter")
    chapters = products.groupBy("bnf_chapter").agg(
        F.sum("actual_cost").alias("actual_cost")
    )
    return chapters.withColumn(
        "cost_rank", _rank_descending("actual_cost", "bnf_chapter")
    )


def get_top_products_in_top_chapter(
    facts: DataFrame, dimension: DataFrame, count: int
) -> DataFrame:
    """Return the top products by cost in the highest-cost chapter, excluding those with missing BNF attributes."""
    attribute_cols = (*_HIERARCHY_LEVELS, "bnf_presentation")
    product_totals = facts.groupBy("vmp_amp").agg(
        F.sum("actual_cost").alias("actual_cost")
    )
    products = materialize(with_attributes(product_totals, dimension, *attribute_cols))
    top_chapter = (
        products.groupBy("bnf_chapter")
        .agg(F.sum("actual_cost").alias("actual_cost"))
        .orderBy(desc("actual_cost"), "bnf_chapter")
        .limit(1)
    )
    complete = products.filter(" AND ".join(f"{name} != ''" for name in attribute_cols))
    candidates = complete.join(top_chapter, "bnf_chapter", "left_semi").select(
        "vmp_amp", *attribute_cols, "actual_cost"
    )
    return top_rows(candidates, [desc("actual_cost"), "vmp_amp"], count, "cost_rank")


def get_top_boards(facts: DataFrame, count: int) -> DataFrame:
    """Return the top care boards ranked separately by quantity and by cost, excluding blank board names."""
    measures = ["total_quantity", "actual_cost"]
    boards = (
        facts.filter(col("icb_name") != "")
        .groupBy("icb_name")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    amounts = boards.unpivot("icb_name", measures, "measure", "amount").select(
        "measure", "icb_name", "amount"
    )
    return top_rows(
        amounts, [desc("amount"), "icb_name"], count, "board_rank", per=["measure"]
    )


def get_top_chapters(facts: DataFrame, dimension: DataFrame, count: int) -> DataFrame:
    """Return the top chapters for each feed, ranked by that feed's volume measure."""
    volumes = facts.withColumn("amount", case_by_feed(lambda feed: col(feed.volume)))
    product_totals = volumes.groupBy("feed", "vmp_amp").agg(
        F.sum("amount").alias("amount")
    )
    products = with_attributes(product_totals, dimension, "bnf_chapter")
    chapters = products.groupBy("feed", "bnf_chapter").agg(
        case_by_feed(lambda feed: feed.volume).alias("measure"),
        F.sum("amount").alias("amount"),
    )
    return top_rows(
        chapters, [desc("amount"), "bnf_chapter"], count, "chapter_rank", per=["feed"]
    )


def rollup_costs(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Roll up cost, shortage cost and product count per feed and valid month, from paragraph (depth 3) to total (0)."""
    month_keys = ("feed", "year_month")
    cost = feed_cost()
    products = (
        parse_or_drop(facts, year_month=parse_month("year_month"))
        .groupBy(*month_keys, "vmp_amp")
        .agg(
            F.sum(cost).alias("cost"),
            sum_where(col("generic_shortage") == 1, cost).alias("shortage_cost"),
        )
    )
    enriched = with_attributes(
        products, dimension, *_HIERARCHY_LEVELS, how="left"
    ).fillna("", list(_HIERARCHY_LEVELS))
    grouping_sets = [
        [*month_keys, *_HIERARCHY_LEVELS[:depth]]
        for depth in range(len(_HIERARCHY_LEVELS) + 1)
    ]
    # Each product maps to one hierarchy path, so the row count equals the distinct product count at every depth.
    totals = enriched.groupingSets(grouping_sets, *month_keys, *_HIERARCHY_LEVELS).agg(
        (len(_HIERARCHY_LEVELS) - bit_count(grouping_id())).alias("depth"),
        F.sum("cost").alias("cost"),
        F.sum("shortage_cost").alias("shortage_cost"),
        F.count("*").alias("products"),
    )
    return totals.select(
        *month_keys, "depth", *_HIERARCHY_LEVELS, "cost", "shortage_cost", "products"
    ).fillna("", list(_HIERARCHY_LEVELS))


@releases_scratch
def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national monthly items, quantity and costs for each feed. Missing months are not filled."""
    return sum_by_month(
        Warehouse(spark, data_dir, measures=TREND_MEASURES).clean_amounts()
    )


@releases_scratch
def regional_cost_and_shortage(
    spark: SparkSession, data_dir: str, months: Sequence[str] = REPORT_QUARTER
) -> DataFrame:
    """Rank regions by combined prescribing and hospital cost, and by shortage rate, for the given months."""
    return summarize_regions(
        Warehouse(spark, data_dir).clean_facts([EPD, SCMD], months)
    )


@releases_scratch
def hospital_cost_by_chapter(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Break down one month's hospital cost by therapeutic chapter, as a first step in investigating a spike."""
    warehouse = Warehouse(spark, data_dir)
    return rank_chapters_by_cost(
        warehouse.clean_amounts([SCMD], [month]),
        warehouse.dimension_for([SCMD], [month]),
    )


@releases_scratch
def top_chapter_drilldown(
    spark: SparkSession, data_dir: str, month: str = REPORT_MONTH, count: int = 10
) -> DataFrame:
    """Return the top products in the chapter with the highest hospital cost for the given month."""
    warehouse = Warehouse(spark, data_dir)
    facts = warehouse.clean_amounts([SCMD], [month])
    dimension = warehouse.dimension_for([SCMD], [month])
    return get_top_products_in_top_chapter(facts, dimension, count)


@releases_scratch
def top_hospital_boards(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = REPORT_QUARTER,
    count: int = 10,
) -> DataFrame:
    """Return the top care boards by hospital quantity (in mixed units) and by cost for the given months."""
    return get_top_boards(Warehouse(spark, data_dir).clean_facts([SCMD], months), count)


@releases_scratch
def top_chapters_by_feed(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = REPORT_QUARTER,
    count: int = 10,
) -> DataFrame:
    """Return the top therapeutic chapters by prescribing, dispensing and hospital volume for the given months."""
    warehouse = Warehouse(spark, data_dir)
    return get_top_chapters(
        warehouse.clean_amounts(FEEDS, months),
        warehouse.dimension_for(FEEDS, months),
        count,
    )


@releases_scratch
def hierarchy_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cost and shortage cost, with subtotals at each level of the BNF hierarchy."""
    warehouse = Warehouse(spark, data_dir, measures=COST_COLUMNS)
    return rollup_costs(warehouse.clean_amounts(), warehouse.dimension)


def correlate_feeds(facts: DataFrame, *keys: str) -> DataFrame:
    """Compute Pearson's r per key and comparison over the valid months present in both feeds, without imputation.

    Conditional aggregation pivots the feeds in a single pass, which avoids joining the series.
    """

    def sum_for_feed(feed: Feed, measure: str) -> Column:
        return F.sum(when(col("feed") == feed.name, col(measure)))

    pairs = (
        struct(
            lit(name).alias("comparison"),
            sum_for_feed(*left).alias("left"),
            sum_for_feed(*right).alias("right"),
        )
        for name, (left, right) in COMPARISONS.items()
    )
    monthly = facts.groupBy(*keys, "year_month").agg(array(*pairs).alias("pairs"))
    valid_pairs = (
        parse_or_drop(monthly, year_month=parse_month("year_month"))
        .select(*keys, inline("pairs"))
        .dropna()
    )
    return valid_pairs.groupBy(*keys, "comparison").agg(
        F.count("*").cast("int").alias("common_months"),
        correlation("left", "right").alias("pearson_r"),
    )


def reconcile_primary_care(prescribed: DataFrame, dispensed: DataFrame) -> DataFrame:
    """Reconcile items and list cost between the two raw feeds by month, care board and presentation."""
    join_keys = ["year_month", "icb_code", "bnf_code"]

    def aggregate_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
        parsed = parse_or_drop(
            raw_df,
            year_month=parse_month("year_month"),
            icb_code=trim_to_null("icb_code"),
            bnf_code=trim_to_null(feed.keys["bnf_code"]),
        )
        agg_exprs = (
            F.sum(number_or_zero(name)).alias(f"{feed.name.lower()}_{name}")
            for name in ("items", "nic")
        )
        return parsed.groupBy(*join_keys).agg(*agg_exprs)

    presence = (
        when(isnull("pca_nic"), "epd_only")
        .when(isnull("epd_nic"), "pca_only")
        .otherwise("both")
    )
    return (
        aggregate_feed(prescribed, EPD)
        .join(aggregate_feed(dispensed, PCA), join_keys, "full")
        .select(
            *join_keys,
            presence.alias("presence"),
            "epd_items",
            "pca_items",
            (null_to_zero("epd_items") - null_to_zero("pca_items")).alias("items_gap"),
            "epd_nic",
            "pca_nic",
            (null_to_zero("epd_nic") - null_to_zero("pca_nic")).alias("nic_gap"),
        )
    )


@releases_scratch
def feed_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate national monthly prescribing with dispensing and with hospital use."""
    national = correlate_feeds(Warehouse(spark, data_dir).clean_amounts())
    return fill_missing_groups(
        national, ["comparison"], [(name,) for name in COMPARISONS], ["common_months"]
    )


@releases_scratch
def product_feed_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each product's prescribing with its dispensing and its hospital use."""
    return correlate_feeds(Warehouse(spark, data_dir).clean_amounts(), "vmp_amp")


def prescribed_vs_dispensed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prescribed and dispensed totals, including keys present in only one feed."""
    prescribed = spark.read.parquet(f"{data_dir}/{EPD.table}.parquet")
    dispensed = spark.read.parquet(f"{data_dir}/{PCA.table}.parquet")
    return reconcile_primary_care(prescribed, dispensed)
