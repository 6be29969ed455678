"""Product-level and national monthly time series: features, seasonality, stationarity tests and demand clustering."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    size,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from rxlake.feeds import EPD, FEEDS, Feed
from rxlake.functions.months import month_range, month_start, parse_month
from rxlake.functions.numbers import number_or_zero, null_to_zero
from rxlake.functions.text import trim_to_null
from rxlake.operators import series
from rxlake.operators.frames import parse_or_drop
from rxlake.operators.series import (
    SeriesSpec,
    forward_fill_months,
    decompose,
    collect_series,
    rolling_statistics,
    with_adf,
    with_features,
    with_kpss,
)
from rxlake.operators.training import DEFAULT_SEED, TrainingSet
from rxlake.plans.reports.costs import feed_cost, sum_by_month
from rxlake.plans.warehouse.catalog import Warehouse
from rxlake.sources.scratch import materialize_with_metrics, releases_scratch

PRODUCT_SERIES = series.SeriesSpec(("feed", "product_code"))

NATIONAL_SERIES = SeriesSpec(("feed",))

# Minimum fraction of months with demand for a presentation to be included in clustering.
MIN_ACTIVE_SHARE = 0.75


def aggregate_monthly_costs(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute the exact total `cost` per feed, trimmed `product_code` and valid month with data. Codes are not mapped.

    The result is partitioned by series key, as required by all downstream windows and aggregations.
    """

    def aggregate_feed(feed: Feed, raw_df: DataFrame) -> DataFrame:
        return raw_df.groupBy(
            col(feed.keys[feed.product]).alias("product_code"), "year_month"
        ).agg(F.sum(number_or_zero(feed.measures[feed.cost])).alias("cost"))

    # Pre-aggregate on the raw keys so they are parsed once per group rather than once per row.
    per_feed = [
        aggregate_feed(feed, df).select(lit(feed.name).alias("feed"), "*")
        for feed, df in tables.items()
    ]
    raw_totals = reduce(DataFrame.unionByName, per_feed)
    parsed = parse_or_drop(
        raw_totals,
        product_code=trim_to_null("product_code"),
        month_start=month_start("year_month"),
    )
    return (
        parsed.repartition(*PRODUCT_SERIES.keys)
        .groupBy(*PRODUCT_SERIES.keys, "month_start")
        .agg(F.sum("cost").alias("cost"))
    )


def build_cost_series(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Build `monthly_cost_series` for the given feeds."""
    tables = {
        feed: spark.read.parquet(f"{data_dir}/{feed.table}.parquet") for feed in feeds
    }
    return series.forward_fill_months(aggregate_monthly_costs(tables), PRODUCT_SERIES)


def _build_features(
    spark: SparkSession, data_dir: str, exprs: Mapping[str, Column]
) -> DataFrame:
    return series.with_features(
        build_cost_series(spark, data_dir, FEEDS), PRODUCT_SERIES, exprs
    ).drop("is_filled")


def _load_observed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {
        feed: spark.read.parquet(f"{data_dir}/{feed.table}.parquet") for feed in FEEDS
    }
    return collect_series(aggregate_monthly_costs(tables), PRODUCT_SERIES)


def _select_test_results(results: DataFrame, test_name: str) -> DataFrame:
    status = when(col(f"{test_name}.statistic").isNull(), "untestable").otherwise("ok")
    return results.select(
        *PRODUCT_SERIES.keys, "month_count", status.alias("status"), f"{test_name}.*"
    )


def monthly_cost_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly cost from its first to its last observed month, forward-filling gaps."""
    return build_cost_series(spark, data_dir, FEEDS)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing three-month mean and standard deviation, and the monthly change, of each product's cost."""
    return _build_features(spark, data_dir, series.rolling_statistics(PRODUCT_SERIES))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cost at lags of 1, 2, 3, 6 and 12 months, with absolute and relative changes."""
    return _build_features(spark, data_dir, series.lag_feature_exprs(PRODUCT_SERIES))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling-window statistics of each product's cost and compare the current month against them."""
    return _build_features(
        spark, data_dir, series.rolling_feature_exprs(PRODUCT_SERIES)
    )


def trend_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope, momentum and acceleration of each product's cost, plus the calendar quarter."""
    return _build_features(
        spark,
        data_dir,
        series.trend_feature_exprs(PRODUCT_SERIES) | series.calendar_feature_exprs(),
    )


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's cost into trend, annual seasonality and residual. Needs at least two years of data."""
    return decompose(build_cost_series(spark, data_dir, FEEDS), PRODUCT_SERIES).drop(
        "is_filled"
    )


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each product's observed monthly costs for a unit root (augmented Dickey-Fuller)."""
    return _select_test_results(with_adf(_load_observed_series(spark, data_dir)), "adf")


def kpss_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each product's observed monthly costs for level stationarity (KPSS)."""
    return _select_test_results(
        with_kpss(_load_observed_series(spark, data_dir)), "kpss"
    )


def _load_national_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = Warehouse(spark, data_dir).clean_amounts()
    return sum_by_month(facts.withColumn("cost", feed_cost()), measures=["cost"])


@releases_scratch
def national_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ADF and KPSS on each feed's national cost, skipping missing months. The two tests may disagree."""
    results = with_kpss(
        with_adf(collect_series(_load_national_costs(spark, data_dir), NATIONAL_SERIES))
    )
    aliases = {
        "statistic": "statistic",
        "p_value": "p_value",
        "is_stationary": "stationary",
    }
    result_cols = [
        col(test)[field].alias(f"{test}_{name}")
        for test in ("adf", "kpss")
        for field, name in aliases.items()
    ]
    return results.select("feed", "month_count", *result_cols)


@releases_scratch
def national_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's forward-filled national cost with rolling statistics and seasonal decomposition."""
    filled = forward_fill_months(_load_national_costs(spark, data_dir), NATIONAL_SERIES)
    smoothed = with_features(
        filled, NATIONAL_SERIES, rolling_statistics(NATIONAL_SERIES)
    )
    return decompose(smoothed, NATIONAL_SERIES).drop("status")


def build_demand_profiles(
    raw_df: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Compute `mean_items` and a mean-normalized `profile` of monthly items per regularly prescribed `bnf_code`."""
    months = month_range(first_month, last_month)
    raw_totals = raw_df.groupBy("bnf_code", "year_month").agg(
        F.sum(number_or_zero("items")).alias("items")
    )
    parsed = parse_or_drop(
        raw_totals,
        bnf_code=trim_to_null("bnf_code"),
        year_month=parse_month("year_month"),
    )
    in_range = parsed.filter(
        col("year_month").between(first_month, last_month)
    ).repartition("bnf_code")
    code_stats = (
        in_range.groupBy("bnf_code", "year_month")
        .agg(F.sum("items").alias("items"))
        .groupBy("bnf_code")
        .agg(
            map_from_entries(collect_list(struct("year_month", "items"))).alias(
                "by_month"
            ),
            count_if(col("items") > 0).alias("active_months"),
            F.sum("items").cast("double").alias("total"),
        )
    )
    active_codes = code_stats.filter(
        (col("active_months") >= MIN_ACTIVE_SHARE * len(months)) & (col("total") > 0)
    )
    total = col("total")
    profile = transform(
        lit(months),
        lambda month: null_to_zero(col("by_month")[month]) / total * len(months),
    )
    return active_codes.select(
        "bnf_code", (total / len(months)).alias("mean_items"), profile.alias("profile")
    )


def cluster_profiles(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Assign each profile a k-means `cluster_id` and compute its Euclidean `distance` to the cluster centroid."""
    profiles, metrics = materialize_with_metrics(
        profiles, count=count("*"), width=F.max(size("profile"))
    )
    # MLlib fails if it finds fewer than k initial centroids, and each init step is only guaranteed to add one.
    clusters = profiles.select("profile").distinct().limit(clusters).count()
    if clusters > 1:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        estimator = KMeans(
            k=clusters,
            initSteps=clusters,
            seed=seed,
            maxIter=100,
            tol=1e-2,
            predictionCol="cluster_id",
        )
        model = estimator.fit(
            TrainingSet(features_df, ["bnf_code"], metrics["count"]).in_stable_order(
                "features"
            )
        )
        assignments = model.transform(features_df)
    else:
        assignments = profiles.withColumn("cluster_id", lit(0))
    mean_exprs = [avg(col("profile")[i]) for i in range(metrics["width"] or 1)]
    centroids = assignments.groupBy("cluster_id").agg(
        array(*mean_exprs).alias("centre")
    )
    squared_diffs = zip_with("profile", "centre", lambda x, y: F.pow(x - y, 2))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: `centroids` has one row per cluster.
    return assignments.join(broadcast(centroids), "cluster_id").select(
        "bnf_code", "mean_items", "cluster_id", distance.alias("distance")
    )


@releases_scratch
def demand_clusters(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "202306",
    last_month: str = "202505",
    clusters: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster presentations by monthly prescribing profile to separate stable, rising, falling and seasonal demand."""
    profiles = build_demand_profiles(
        spark.read.parquet(f"{data_dir}/{EPD.table}.parquet"), first_month, last_month
    )
    return cluster_profiles(profiles, clusters, seed)
