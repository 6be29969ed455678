"""Year-over-year cost change, decomposed into volume, price and product entry/exit effects."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    lit,
)

from rxlake.feeds import COST_COLUMNS
from rxlake.functions.months import format_month
from rxlake.functions.numbers import safe_divide, sum_where
from rxlake.plans.reports.costs import feed_cost, sum_by_month
from rxlake.plans.warehouse.catalog import Warehouse
from rxlake.plans.warehouse.mapping import with_attributes
from rxlake.sources.scratch import materialize, releases_scratch


def compute_growth_drivers(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute `cost_growth_drivers` from cleaned facts and the product dimension.

    Each monthly product total is exploded into two rows: one for its own month and one shifted forward a year. A
    single aggregation then yields current and prior-year values, even for products present in only one year.
    """
    measures = ["cost", "total_quantity", "generic_shortage"]
    monthly = materialize(
        sum_by_month(
            facts.withColumn("cost", feed_cost()), "vmp_amp", measures=measures
        )
    )
    month_keys = ["feed", "month_start"]
    is_prior = col("is_prior")
    # The collected set is bounded: a feed has at most 1,200 months.
    available_months = collect_set("month_start").over(Window.partitionBy("feed"))
    calendar = (
        monthly.select(*month_keys).distinct().withColumn("delivered", available_months)
    )
    yoy_months = calendar.filter(
        array_contains("delivered", add_months("month_start", -12))
    ).select(*month_keys)

    exploded = monthly.withColumn("is_prior", explode(lit([False, True])))
    exploded = exploded.withColumn(
        "month_start", add_months("month_start", 12 * is_prior.cast("int"))
    )
    products = (
        exploded.join(broadcast(yoy_months), month_keys, "left_semi")
        .groupBy(*month_keys, "vmp_amp")
        .agg(
            sum_where(~is_prior, "cost").alias("cost"),
            sum_where(is_prior, "cost").alias("prior_cost"),
            sum_where(~is_prior, "total_quantity").alias("quantity"),
            sum_where(is_prior, "total_quantity").alias("prior_quantity"),
            (F.max("generic_shortage") > 0).alias("was_short"),
        )
    )

    is_comparable = (col("quantity") > 0) & (col("prior_quantity") > 0)
    had_shortage = col("was_short")
    cost_change = col("cost") - col("prior_cost")
    volume_effect = (col("quantity") - col("prior_quantity")) * safe_divide(
        "prior_cost", "prior_quantity"
    )
    enriched = with_attributes(products, dimension, "bnf_chapter", how="left").fillna(
        "", ["bnf_chapter"]
    )
    return enriched.groupBy(
        "feed", format_month("month_start").alias("year_month"), "bnf_chapter"
    ).agg(
        F.sum("cost").alias("cost"),
        F.sum("prior_cost").alias("prior_cost"),
        count_if(is_comparable).alias("comparable_products"),
        sum_where(is_comparable, volume_effect).alias("volume_effect"),
        sum_where(is_comparable & had_shortage, cost_change - volume_effect).alias(
            "shortage_price_effect"
        ),
        sum_where(is_comparable & ~had_shortage, cost_change - volume_effect).alias(
            "other_price_effect"
        ),
        sum_where(~is_comparable, cost_change)
        .cast("double")
        .alias("entry_exit_effect"),
    )


@releases_scratch
def cost_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each therapeutic chapter's year-over-year cost change, per feed and month with data in both years.

    A product is comparable if its quantity is positive in both months. Its quantity change, valued at the prior-year
    unit cost, is the `volume_effect`. The remainder is attributed to price: `shortage_price_effect` if it was in
    shortage in either month, otherwise `other_price_effect`. The cost change of non-comparable products is the
    `entry_exit_effect`. The four effects sum to `cost` minus `prior_cost`. Products missing from the dimension are
    grouped under an empty `bnf_chapter`.
    """
    warehouse = Warehouse(spark, data_dir, measures=["total_quantity", *COST_COLUMNS])
    return compute_growth_drivers(warehouse.clean_amounts(), warehouse.dimension)
