"""Shortage impact reports: frequency, duration, cost and exposure.

An episode is a sequence of consecutive months with a price concession. Exposure is computed from the raw feed rows:
practice exposure from prescribing data, and supplier concentration from dispensing data.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    isnotnull,
    lag,
    lit,
    lower,
    min_by,
    row_number,
    struct,
    when,
)

from rxlake.feeds import EPD, PCA, get_feed
from rxlake.functions.months import (
    month_index,
    month_start,
    format_month,
    month_sequence,
    parse_month,
)
from rxlake.functions.numbers import (
    number_or_zero,
    null_to_zero,
    percent,
    safe_divide,
    rounded_ratio,
    sum_where,
    to_number,
)
from rxlake.functions.text import trim_to_null, strip
from rxlake.operators.frames import parse_or_drop
from rxlake.operators.lookup import Lookup
from rxlake.operators.ordering import top_rows, with_global_rank
from rxlake.plans.lookups.crosswalk import GENERIC, products_by_presentation
from rxlake.plans.reports.costs import sum_by_month
from rxlake.plans.warehouse.catalog import Warehouse
from rxlake.plans.warehouse.cleaning import replace_superseded, shortage_months
from rxlake.plans.warehouse.mapping import with_attributes
from rxlake.sources.scratch import materialize, releases_scratch

BASELINE_MONTHS = 3


def _top_by_flagged_rows(df: DataFrame, key: str, count: int) -> DataFrame:
    flagged_counts = (
        df.groupBy(key)
        .agg(F.sum("flagged_rows").alias("flagged_rows"))
        .filter(col("flagged_rows") > 0)
    )
    return top_rows(
        flagged_counts, [desc("flagged_rows"), key], count, "shortage_rank"
    ).drop("flagged_rows")


def summarize_shortages(facts: DataFrame) -> DataFrame:
    """Return each feed's shortage row count, shortage rate, affected product count and list cost in shortage."""
    # Unflagged rows share one null key per feed; partial aggregation reduces them to a single row per task.
    product_if_flagged = when(col("generic_shortage") == 1, col("vmp_amp")).alias(
        "product"
    )
    products = facts.groupBy("feed", product_if_flagged).agg(
        F.count("*").alias("rows"), F.sum("nic").alias("nic")
    )
    is_flagged = isnotnull("product")
    return products.groupBy("feed").agg(
        sum_where(is_flagged, "rows").alias("total_shortage_instances"),
        percent(sum_where(is_flagged, "rows"), F.sum("rows")).alias(
            "shortage_rate_pct"
        ),
        F.count("product").alias("products_affected"),
        sum_where(is_flagged, "nic").alias("total_cost_impact"),
    )


def rank_products(facts: DataFrame) -> DataFrame:
    """Rank products with any shortage by flagged row count, including their shortage rate and total list cost."""
    flagged_count = F.sum("generic_shortage")
    products = facts.groupBy("vmp_amp").agg(
        flagged_count.alias("shortage_count"),
        rounded_ratio(flagged_count, F.count("*"), 2)
        .cast("decimal(3,2)")
        .alias("shortage_rate"),
        bround(F.sum("nic"), 2).cast("decimal(38,2)").alias("total_nic"),
    )
    sort_order = [desc("shortage_count"), "vmp_amp"]
    ranked = with_global_rank(
        products.filter(col("shortage_count") > 0), sort_order, "shortage_rank"
    )
    return ranked.withColumn("in_top_20", col("shortage_rank") <= 20)


def split_cost_by_shortage_flag(facts: DataFrame, count: int) -> DataFrame:
    """Split monthly list cost by shortage flag for the `count` most flagged products, dropping invalid months."""
    is_flagged = col("generic_shortage") == 1
    monthly_costs = materialize(
        facts.groupBy("vmp_amp", "year_month").agg(
            sum_where(~is_flagged, "nic").alias("nic_not_in_shortage"),
            sum_where(is_flagged, "nic").alias("nic_in_shortage"),
            count_if(is_flagged).alias("flagged_rows"),
        )
    )
    top_products = monthly_costs.join(
        _top_by_flagged_rows(monthly_costs, "vmp_amp", count), "vmp_amp", "left_semi"
    )
    return top_products.filter(parse_month("year_month").isNotNull()).drop(
        "flagged_rows"
    )


def build_presentation_panel(
    facts: DataFrame, dimension: DataFrame, count: int, month_count: int
) -> DataFrame:
    """Build a zero-filled panel of the `count` most flagged presentation names over the latest months in the facts."""
    flagged_facts = facts.withColumnRenamed("generic_shortage", "flagged_rows")
    measures = ["actual_cost", "flagged_rows"]
    products = flagged_facts.groupBy("vmp_amp", "year_month").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    enriched = with_attributes(products, dimension, "bnf_presentation", how="left")
    keys = ["bnf_presentation", "month_start"]
    totals = materialize(
        enriched.withColumn("month_start", month_start("year_month"))
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures)),
    )

    latest_months = (
        totals.select("month_start")
        .distinct()
        .orderBy(desc_nulls_last("month_start"))
        .limit(month_count)
    )
    top_presentations = _top_by_flagged_rows(
        totals.filter(col("bnf_presentation") != ""), "bnf_presentation", count
    )
    grid = top_presentations.withColumn(
        "months", latest_months.select(collect_list("month_start")).scalar()
    )
    return (
        grid.withColumn("month_start", explode("months"))
        .join(totals, keys, "left")
        .select(
            *keys,
            "shortage_rank",
            coalesce("actual_cost", lit(0)).alias("actual_cost"),
            when(col("flagged_rows") > 0, 1).otherwise(0).alias("generic_shortage"),
        )
    )


@releases_scratch
def shortage_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortage KPIs for each feed. Hospitals report no list cost, so their cost impact is 0."""
    return summarize_shortages(
        Warehouse(spark, data_dir, measures=["nic"]).clean_facts()
    )


@releases_scratch
def product_shortage_ranking(
    spark: SparkSession, data_dir: str, feed: str = "PCA"
) -> DataFrame:
    """Rank products by how many of a feed's fact rows were in shortage."""
    return rank_products(
        Warehouse(spark, data_dir, measures=["nic"]).clean_facts([get_feed(feed)])
    )


@releases_scratch
def shortage_cost_pivot(
    spark: SparkSession, data_dir: str, feed: str = "PCA", count: int = 5
) -> DataFrame:
    """Compare monthly cost in and out of shortage for the products most often in shortage."""
    facts = Warehouse(spark, data_dir, measures=["nic"]).clean_facts([get_feed(feed)])
    return split_cost_by_shortage_flag(facts, count)


@releases_scratch
def shortage_presentation_panel(
    spark: SparkSession, data_dir: str, count: int = 10, month_count: int = 29
) -> DataFrame:
    """Return a dense, chart-ready panel of prescribing cost and shortage status for the most flagged presentations."""
    warehouse = Warehouse(spark, data_dir, measures=["actual_cost"])
    return build_presentation_panel(
        warehouse.clean_facts([EPD]), warehouse.dimension, count, month_count
    )


def find_episodes(concessions: DataFrame) -> DataFrame:
    """Return one row per product and episode, with its duration, gap since the previous episode and peak price."""
    parsed = parse_or_drop(
        concessions, vmp=trim_to_null("vmp"), month=month_start("year_month")
    )
    prices = parsed.groupBy("vmp", "month").agg(
        F.max(to_number("price_concession")).alias("price")
    )
    product_window = Window.partitionBy("vmp")
    # Gaps and islands: month index minus row number is constant within a run and grows by the length of each gap.
    runs = prices.withColumn(
        "run", month_index("month") - row_number().over(product_window.orderBy("month"))
    )
    episodes = runs.groupBy("vmp", "run").agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.count("*").cast("int").alias("month_count"),
        F.max("price").alias("peak_price"),
    )
    episode_window = product_window.orderBy("run")
    return episodes.select(
        "vmp",
        format_month("first").alias("start_month"),
        format_month("last").alias("end_month"),
        "month_count",
        row_number().over(episode_window).alias("episode_no"),
        (col("run") - lag("run").over(episode_window)).alias("months_since_previous"),
        "peak_price",
        (col("last") == parsed.select(F.max("month")).scalar()).alias("is_ongoing"),
    )


def _explode_episode_months(episodes: DataFrame) -> DataFrame:
    """Explode to one row per baseline or episode (`during`) month, turning a range join into an equi-join."""
    start_date = month_start("start_month")
    months = explode(
        month_sequence(
            add_months(start_date, -BASELINE_MONTHS), month_start("end_month")
        )
    )
    return episodes.withColumn("month_start", months).withColumn(
        "during", col("month_start") >= start_date
    )


def compute_excess_cost(episodes: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute excess cost for each episode with facts, relative to the unit cost in its unflagged baseline months."""
    monthly = sum_by_month(
        facts, "vmp_amp", "generic_shortage", measures=["actual_cost", "total_quantity"]
    )
    episode_months = _explode_episode_months(episodes)
    in_episode = col("during")
    in_baseline = ~in_episode & (col("generic_shortage") == 0)
    keys = ["vmp", "start_month", "end_month"]
    totals = (
        episode_months.join(
            monthly.withColumnRenamed("vmp_amp", "vmp"), ["vmp", "month_start"]
        )
        .groupBy(*keys)
        .agg(
            bool_or(in_episode).alias("has_facts"),
            sum_where(in_episode, "actual_cost").alias("actual_cost"),
            sum_where(in_episode, "total_quantity").alias("total_quantity"),
            sum_where(in_baseline, "actual_cost").alias("cost_before"),
            sum_where(in_baseline, "total_quantity").alias("quantity_before"),
        )
    )
    baseline_unit_cost = when(
        (col("cost_before") > 0) & (col("quantity_before") > 0),
        safe_divide("cost_before", "quantity_before"),
    )
    expected_cost = when(
        col("total_quantity") > 0, col("total_quantity") * baseline_unit_cost
    )
    return totals.filter(col("has_facts")).select(
        *keys,
        "actual_cost",
        "total_quantity",
        baseline_unit_cost.alias("baseline_unit_cost"),
        safe_divide("actual_cost", expected_cost).alias("uplift_ratio"),
        (col("actual_cost") - expected_cost).alias("excess_cost"),
    )


def compute_substitution(
    episodes: DataFrame, facts: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Compare monthly items for a product and other generics of the same substance, before and during each episode.

    Items are averaged over the months present in the feed, and are null if there are none. Items for the other
    generics are the substance total minus the product's own items, which avoids a self-join on products.
    """
    substance_col = "bnf_chemical_substance_code"
    totals = sum_by_month(facts, "vmp_amp", measures=["items"])
    products = materialize(
        with_attributes(totals, dimension, substance_col, how="left")
    )
    substance_items = products.groupBy(substance_col, "month_start").agg(
        F.sum("items").alias("all_items")
    )
    product_items = products.select(col("vmp_amp").alias("vmp"), "month_start", "items")
    substance_lookup = (
        products.filter(col(substance_col) != "")
        .select(col("vmp_amp").alias("vmp"), substance_col)
        .distinct()
    )
    # Safe to broadcast: a feed has at most 1,200 months.
    feed_months = broadcast(products.select("month_start").distinct())
    episode_months = (
        _explode_episode_months(episodes)
        .join(feed_months, "month_start")
        .join(substance_lookup, "vmp")
    )
    monthly = episode_months.join(
        substance_items, [substance_col, "month_start"], "left"
    ).join(product_items, ["vmp", "month_start"], "left")

    item_exprs = {
        "own": null_to_zero("items"),
        "other": null_to_zero("all_items") - null_to_zero("items"),
    }
    periods = {"before": ~col("during"), "during": col("during")}
    averages = monthly.groupBy("vmp", "start_month", "end_month", substance_col).agg(
        F.count("all_items").alias("prescribed_months"),
        *(
            safe_divide(sum_where(in_period, items), count_if(in_period)).alias(
                f"{group}_items_{period}"
            )
            for group, items in item_exprs.items()
            for period, in_period in periods.items()
        ),
    )
    share_before, share_during = (
        safe_divide(
            f"other_items_{period}",
            col(f"own_items_{period}") + col(f"other_items_{period}"),
        )
        for period in periods
    )
    return (
        averages.filter(col("prescribed_months") > 0)
        .drop("prescribed_months")
        .withColumn("share_shift", share_during - share_before)
    )


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive monthly price concessions into episodes and flag the ongoing ones."""
    return find_episodes(spark.read.parquet(f"{data_dir}/price_concessions.parquet"))


@releases_scratch
def shortage_excess_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each episode's excess prescribing cost relative to the baseline unit cost."""
    warehouse = Warehouse(spark, data_dir)
    return compute_excess_cost(
        find_episodes(warehouse.source("price_concessions")),
        warehouse.clean_amounts([EPD]),
    )


@releases_scratch
def shortage_substitution(
    spark: SparkSession, data_dir: str, with_repeats: bool = False
) -> DataFrame:
    """Show whether prescribers switched to other generics of the same substance during a shortage.

    `share_shift` is the change in the other generics' share of the substance's items; a positive value means that
    demand shifted to them. `with_repeats` adds the repeat prescriptions to the prescribing feed.
    """
    warehouse = Warehouse(spark, data_dir, with_repeats=with_repeats)
    episodes = find_episodes(warehouse.source("price_concessions"))
    return compute_substitution(
        episodes, warehouse.clean_amounts([EPD]), warehouse.dimension
    )


def build_shortage_lookup(
    products: DataFrame, supersessions: DataFrame, concessions: DataFrame
) -> Lookup:
    """Build a lookup from (`year_month`, `bnf_code`) to `short_generic`, the generic in shortage that month."""
    generics = products.filter(col("vmp_amp_type") == GENERIC).select(
        "bnf_code", strip("vmp_amp").alias("vmp_amp")
    )
    shortages = replace_superseded(generics, supersessions).join(
        shortage_months(concessions), "vmp_amp"
    )
    join_keys = ["year_month", "bnf_code"]
    return Lookup.measure(
        shortages.select(*join_keys, col("vmp_amp").alias("short_generic")), join_keys
    )


def compute_practice_exposure(lines: DataFrame, shortage_lookup: Lookup) -> DataFrame:
    """Sum prescribed items and cost per practice and month, both overall and for generics in shortage."""
    keys = ["practice_code", "year_month"]
    parsed = parse_or_drop(
        lines,
        practice_code=trim_to_null("practice_code"),
        year_month=parse_month("year_month"),
    )
    generic_totals = (
        shortage_lookup.attach(parsed.withColumn("bnf_code", strip("bnf_code")))
        .groupBy(*keys, "short_generic")
        .agg(
            *(
                F.sum(number_or_zero(name)).alias(name)
                for name in ("items", "actual_cost")
            )
        )
    )
    in_shortage = isnotnull("short_generic")
    practice_totals = generic_totals.groupBy(*keys).agg(
        F.sum("items").alias("items"),
        F.sum("actual_cost").alias("actual_cost"),
        sum_where(in_shortage, "items").alias("shortage_items"),
        sum_where(in_shortage, "actual_cost").alias("shortage_cost"),
        F.count("short_generic").alias("shortage_products"),
    )
    return practice_totals.withColumn(
        "shortage_item_pct", percent("shortage_items", "items")
    )


def compute_supplier_concentration(lines: DataFrame) -> DataFrame:
    """Compute the supplier count, top supplier share and Herfindahl-Hirschman index (HHI) per generic and month."""
    keys = ["generic_code", "year_month"]
    parsed = parse_or_drop(
        lines,
        generic_code=trim_to_null("generic_bnf_equivalent_code"),
        year_month=parse_month("year_month"),
        supplier=lower(trim_to_null("supplier_name")),
        quantity=to_number("total_quantity"),
    )
    suppliers = (
        parsed.filter(col("quantity") > 0)
        .groupBy(*keys, "supplier")
        .agg(F.sum("quantity").alias("quantity"))
    )
    total_quantity = F.sum("quantity")
    return suppliers.groupBy(*keys).agg(
        total_quantity.alias("total_quantity"),
        F.count("*").alias("suppliers"),
        min_by("supplier", struct(-col("quantity"), "supplier")).alias("top_supplier"),
        safe_divide(F.max("quantity"), total_quantity).alias("top_share"),
        (F.sum(F.pow("quantity", 2)) / F.pow(total_quantity, 2)).alias("concentration"),
    )


@releases_scratch
def practice_shortage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each practice's monthly prescribing was affected by shortages."""
    lines = spark.read.parquet(f"{data_dir}/{EPD.table}.parquet")
    crosswalk = spark.read.parquet(f"{data_dir}/code_crosswalk.parquet")
    supersessions = spark.read.parquet(f"{data_dir}/vmp_supersessions.parquet")
    concessions = spark.read.parquet(f"{data_dir}/price_concessions.parquet")
    shortage_lookup = build_shortage_lookup(
        products_by_presentation(crosswalk), supersessions, concessions
    )
    return compute_practice_exposure(lines, shortage_lookup)


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each generic's monthly supplier concentration. Relying on few suppliers increases shortage risk."""
    return compute_supplier_concentration(
        spark.read.parquet(f"{data_dir}/{PCA.table}.parquet")
    )
