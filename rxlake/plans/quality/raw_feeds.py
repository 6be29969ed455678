"""Data quality checks on the raw feeds.

All are exact except the `approx_` jobs, which use mergeable sketches for one scan, bounded memory and a small shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    nullif,
    percentile_approx,
    row_number,
    signum,
    struct,
    substring,
    when,
    xxhash64,
)

from rxlake.feeds import EPD, FACT_MEASURES, FEEDS, PCA, SCMD, Feed
from rxlake.functions.months import file_period, month_index, month_start, parse_month
from rxlake.functions.numbers import (
    number_or_zero,
    percent,
    safe_divide,
    sum_where,
    to_number,
)
from rxlake.functions.text import is_blank, trim_to_null, strip
from rxlake.operators import profiling
from rxlake.operators.frames import parse_or_drop, fill_missing_groups
from rxlake.operators.lookup import Lookup
from rxlake.operators.ordering import Distribution, join_with_pipe
from rxlake.plans.ingest.aggregate import conform, select_keys_and_measures
from rxlake.session import map_concurrently
from rxlake.sources.scratch import releases_scratch
from rxlake.sources.tables import create_small_df

_PREPARATION_CLASSES = ["01", "02", "03", "04", "05"]

# The values allowed in each categorical column, by table.
DOMAINS = {
    "code_crosswalk": {"product_level": ["VMP", "VMPP", "AMP", "AMPP"]},
    EPD.table: {"unidentified": ["Y", "N"]},
    PCA.table: {
        "prep_class": _PREPARATION_CLASSES,
        "prescribed_prep_class": _PREPARATION_CLASSES,
    },
}

_COLUMN_KEY = ["feed", "column_name"]
_MEASURE_KEY = ["feed", "measure"]
_ALL_COLUMNS = [(feed.name, name) for feed in FEEDS for name in feed.columns]
_ALL_MEASURES = [(feed.name, name) for feed in FEEDS for name in feed.measures.values()]

# HyperLogLog sketches use 2^14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

UNIDENTIFIED_PRACTICE = "-"


def _get_measure_values(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    per_feed = [
        profiling.cells(df, list(feed.measures.values())).select(
            lit(feed.name).alias("feed"), "*"
        )
        for feed, df in tables.items()
    ]
    values = reduce(DataFrame.unionByName, per_feed)
    return values.withColumnRenamed("column_name", "measure")


def feed_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each feed's columns that have null or blank values, most missing first. Strings like `n/a` are not missing."""
    tables = {
        feed: spark.read.parquet(f"{data_dir}/{feed.table}.parquet") for feed in FEEDS
    }
    per_feed = [
        profiling.blank_counts(df, feed.columns).select(
            lit(feed.name).alias("feed"), "*"
        )
        for feed, df in tables.items()
    ]
    missing_counts = reduce(DataFrame.unionByName, per_feed)
    rank_window = Window.partitionBy("feed").orderBy(
        desc("missing_count"), "column_name"
    )
    return missing_counts.filter(col("missing_count") > 0).select(
        *_COLUMN_KEY,
        "missing_count",
        percent("missing_count", "row_count").alias("missing_pct"),
        row_number().over(rank_window).alias("missing_rank"),
    )


@releases_scratch
def feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and duplicate natural keys in each feed, across all source files."""
    tables = {
        feed: spark.read.parquet(f"{data_dir}/{feed.table}.parquet") for feed in FEEDS
    }

    def count_duplicates(feed: Feed) -> DataFrame:
        feed_counts = profiling.stored_duplicate_counts(
            tables[feed].select(*feed.columns), [], feed.line_key
        )
        return feed_counts.select(lit(feed.name).alias("feed"), "*")

    counts = reduce(
        DataFrame.unionByName, map_concurrently(spark, count_duplicates, FEEDS)
    )
    return counts.fillna(0).select(
        "*", (col("duplicate_keys") == 0).alias("key_unique_ok")
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of non-empty raw values in every feed column."""
    tables = {
        feed: spark.read.parquet(f"{data_dir}/{feed.table}.parquet") for feed in FEEDS
    }
    per_feed = [
        profiling.distinct_counts(df, feed.columns).select(
            lit(feed.name).alias("feed"), "*"
        )
        for feed, df in tables.items()
    ]
    counts = reduce(DataFrame.unionByName, per_feed)
    return fill_missing_groups(counts, _COLUMN_KEY, _ALL_COLUMNS).select(
        "*", (col("distinct_count") <= 1).alias("is_constant")
    )


def month_parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse rate, sample invalid values and gaps in the month range for each table with a month column."""
    table_names = [*(feed.table for feed in FEEDS), "price_concessions"]
    tables = [
        (name, spark.read.parquet(f"{data_dir}/{name}.parquet")) for name in table_names
    ]
    per_table = [
        df.select(lit(name).alias("table_name"), strip("year_month").alias("value"))
        for name, df in tables
    ]
    months = reduce(DataFrame.unionByName, per_table)
    results = profiling.check_months(
        profiling.value_counts(months, ["table_name"]), ["table_name"]
    )
    parsed_count = col("filled_count") - col("bad_count")
    return fill_missing_groups(
        results, ["table_name"], [(name,) for name in table_names]
    ).select(
        "table_name",
        "filled_count",
        parsed_count.alias("parsed_count"),
        percent(parsed_count, "filled_count", if_empty=100.0).alias("parsed_ok_pct"),
        join_with_pipe("examples").alias("bad_examples"),
        "first_month",
        "last_month",
        join_with_pipe("absent_months").alias("absent_months"),
    )


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values outside each categorical column's allowed set. Matching is case- and whitespace-sensitive."""
    key = ["table_name", "column_name"]
    tables = [
        (name, spark.read.parquet(f"{data_dir}/{name}.parquet")) for name in DOMAINS
    ]
    per_table = [
        profiling.cells(df, list(DOMAINS[name])).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in tables
    ]
    values = reduce(DataFrame.unionByName, per_table)
    allowed_values = {
        (table, name): domain
        for table, columns in DOMAINS.items()
        for name, domain in columns.items()
    }
    is_valid = coalesce(
        *(
            when(
                (col("table_name") == table) & (col("column_name") == name),
                col("value").isin(domain),
            )
            for (table, name), domain in allowed_values.items()
        )
    )
    results = profiling.check_values(profiling.value_counts(values, key), key, is_valid)
    return fill_missing_groups(results, key, allowed_values).select(
        *key,
        "blank_count",
        col("distinct_count").alias("unique_count"),
        col("bad_count").alias("unknown_count"),
        join_with_pipe("examples").alias("unknown_values"),
    )


def measure_sign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative, zero, positive, blank and unparsable values of each measure."""
    tables = {
        feed: spark.read.parquet(f"{data_dir}/{feed.table}.parquet") for feed in FEEDS
    }
    values = _get_measure_values(tables).withColumns(
        {"sign": signum(to_number("value")), "blank": is_blank("value")}
    )
    counts = values.groupBy(*_MEASURE_KEY).agg(
        count_if(col("sign") < 0).alias("neg_count"),
        count_if(col("sign") == 0).alias("zero_count"),
        count_if(col("sign") > 0).alias("positive_count"),
        count_if("blank").alias("blank_count"),
        count_if(col("sign").isNull() & ~col("blank")).alias("unparsable_count"),
    )
    return fill_missing_groups(counts, _MEASURE_KEY, _ALL_MEASURES)


def coherence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source file, count rows with a negative measure and rows with total quantity below per-item quantity."""
    tables = {
        feed: spark.read.parquet(f"{data_dir}/{feed.table}.parquet") for feed in FEEDS
    }
    per_feed = [
        select_keys_and_measures(
            conform(df, feed, "source_file"), ["source_file"], FACT_MEASURES
        ).select(lit(feed.name).alias("feed"), "*")
        for feed, df in tables.items()
    ]
    records = reduce(DataFrame.unionByName, per_feed)
    counts_by_file = records.groupBy("feed", "source_file").agg(
        count("*").alias("line_count"),
        count_if(least(*FACT_MEASURES) < 0).alias("negative_lines"),
        count_if(col("total_quantity") < col("quantity")).alias(
            "total_lt_quantity_count"
        ),
    )
    return counts_by_file.withColumn(
        "total_lt_quantity_pct", percent("total_lt_quantity_count", "line_count")
    )


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, cost and maximum delay of late-arriving rows per feed and valid month.

    Late rows arrive in a later month's file. The delay shows how long totals keep changing after first publication.
    """

    def aggregate_by_file(feed: Feed, df: DataFrame) -> DataFrame:
        cost = number_or_zero(feed.measures[feed.cost])
        return df.groupBy("year_month", "source_file").agg(
            count("*").alias("lines"), F.sum(cost).alias("cost")
        )

    tables = {
        feed: spark.read.parquet(f"{data_dir}/{feed.table}.parquet") for feed in FEEDS
    }
    per_feed = [
        aggregate_by_file(feed, df).select(lit(feed.name).alias("feed"), "*")
        for feed, df in tables.items()
    ]
    file_totals = reduce(DataFrame.unionByName, per_feed)
    delay = month_index(month_start(file_period("source_file"))) - month_index(
        month_start("year_month")
    )
    valid_totals = parse_or_drop(
        file_totals, year_month=parse_month("year_month"), delay=greatest(delay, lit(0))
    )
    is_late = col("delay") > 0
    return valid_totals.groupBy("feed", "year_month").agg(
        F.sum("lines").alias("line_count"),
        sum_where(is_late, "lines").alias("late_lines"),
        F.sum("cost").alias("cost"),
        sum_where(is_late, "cost").alias("late_cost"),
        F.max("delay").alias("longest_delay_months"),
    )


@releases_scratch
def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact range, quartiles and IQR outliers of each measure, ignoring non-numeric values."""
    tables = {
        feed: spark.read.parquet(f"{data_dir}/{feed.table}.parquet") for feed in FEEDS
    }
    raw_counts = profiling.value_counts(_get_measure_values(tables), _MEASURE_KEY)
    profile = profiling.quartile_profile(
        parse_or_drop(raw_counts, value=to_number("value")), _MEASURE_KEY
    )
    return fill_missing_groups(
        profile, _MEASURE_KEY, _ALL_MEASURES, ["value_count", "outlier_count"]
    ).select(
        *_MEASURE_KEY,
        "value_count",
        *profiling.QUARTILES,
        *profiling.OUTLIER_BOUND_COLUMNS,
        "outlier_count",
        percent("outlier_count", "value_count").alias("outlier_pct"),
    )


def find_unit_cost_spikes(df: DataFrame, factor: float) -> DataFrame:
    """Return the hospital rows whose unit cost exceeds `factor` times the exact median for their product."""
    measures = {name: to_number(source) for name, source in SCMD.measures.items()}
    with_unit_cost = (
        parse_or_drop(df, vmp_code=trim_to_null("vmp_snomed_code"), **measures)
        .filter((col("total_quantity") > 0) & (col("actual_cost") > 0))
        .select(
            "year_month",
            "ods_code",
            "vmp_code",
            *measures,
            safe_divide("actual_cost", "total_quantity").alias("unit_cost"),
        )
    )
    unit_cost_counts = profiling.value_counts(
        with_unit_cost.withColumnRenamed("unit_cost", "value"), ["vmp_code"]
    )
    medians = Distribution(unit_cost_counts, ["vmp_code"]).quantiles(
        {"median_unit_cost": "0.5"}
    )
    with_median = (
        Lookup.measure(medians, ["vmp_code"])
        .attach(with_unit_cost)
        .select(
            *with_unit_cost.columns,
            "median_unit_cost",
            (col("unit_cost") / col("median_unit_cost")).alias("times_median"),
        )
    )
    return with_median.filter(col("times_median") > factor)


@releases_scratch
def hospital_cost_spikes(
    spark: SparkSession, data_dir: str, factor: float = 10.0
) -> DataFrame:
    """Find hospital rows priced far above their product's median unit cost; one such error can distort monthly totals."""
    return find_unit_cost_spikes(
        spark.read.parquet(f"{data_dir}/{SCMD.table}.parquet"), factor
    )


def compute_monthly_quartiles(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse each string measure and compute its exact count and range and approximate quartiles per valid month."""
    parsed = parse_or_drop(df, year_month=parse_month("year_month")).select(
        "year_month", *(to_number(name).cast("double").alias(name) for name in measures)
    )
    agg_exprs = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            percentile_approx(name, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"),
            F.max(name).alias("max_value"),
        )
        for name in measures
    ]
    monthly_stats = parsed.groupBy("year_month").agg(inline(array(*agg_exprs)))
    return monthly_stats.filter(col("value_count") > 0).select(
        "measure",
        "year_month",
        "value_count",
        "min_value",
        col("q")[0].alias("p25"),
        col("q")[1].alias("median"),
        col("q")[2].alias("p75"),
        "max_value",
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's exact non-empty count, approximate distinct count and whether it is constant.

    The scan compares hashes, which is twice as fast as comparing strings. Two different hashes prove that a column
    is not constant; only the rare column with a single hash is rescanned, to rule out a hash collision.
    """
    hashes = df.select(
        *(when(col(name) != "", xxhash64(name)).alias(name) for name in columns)
    )
    agg_exprs = [
        struct(
            count(name).alias("filled"),
            hll_sketch_estimate(hll_sketch_agg(name, SKETCH_BITS)).alias("estimate"),
            (F.min(name) == F.max(name)).alias("one_hash"),
        ).alias(name)
        for name in columns
    ]
    column_stats = hashes.agg(*agg_exprs).first().asDict()
    checks = [
        (F.min(nullif(name, lit(""))) == F.max(name)).alias(name)
        for name in columns
        if column_stats[name].one_hash
    ]
    is_constant = df.agg(*checks).first().asDict() if checks else {}
    rows = [
        (name, stats.filled, stats.estimate, is_constant.get(name, not stats.filled))
        for name, stats in column_stats.items()
    ]
    schema = "column_name string, filled_count bigint, approx_distinct bigint, is_constant boolean"
    return create_small_df(df.sparkSession, rows, schema)


def estimate_distinct_practices(df: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct practice count per substance and period (month, year or `ALL`).

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """
    valid_records = parse_or_drop(
        df,
        substance_code=trim_to_null("bnf_chemical_substance"),
        month=parse_month("year_month"),
        practice=trim_to_null("practice_code"),
    ).filter(col("practice") != UNIDENTIFIED_PRACTICE)
    monthly_sketches = valid_records.groupBy("substance_code", "month").agg(
        count("*").alias("lines"),
        hll_sketch_agg("practice", SKETCH_BITS).alias("practices"),
    )
    with_period = monthly_sketches.withColumn(
        "period", explode(array("month", substring("month", 1, 4), lit("ALL")))
    )
    return with_period.groupBy("substance_code", "period").agg(
        F.sum("lines").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("practices")).alias("approx_practices"),
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quartiles of every measure, for feeds that are too large to sort."""
    tables = {
        feed: spark.read.parquet(f"{data_dir}/{feed.table}.parquet") for feed in FEEDS
    }
    per_feed = [
        compute_monthly_quartiles(df, list(feed.measures.values())).select(
            lit(feed.name).alias("feed"), "*"
        )
        for feed, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, per_feed)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every feed column."""
    tables = {
        feed: spark.read.parquet(f"{data_dir}/{feed.table}.parquet") for feed in FEEDS
    }
    estimates = map_concurrently(
        spark, lambda feed: estimate_cardinality(tables[feed], feed.columns), tables
    )
    per_feed = [
        df.select(lit(feed.name).alias("feed"), "*")
        for feed, df in zip(tables, estimates)
    ]
    return reduce(DataFrame.unionByName, per_feed)


def approx_practice_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many practices prescribe each substance, as an indicator of shortage impact."""
    return estimate_distinct_practices(
        spark.read.parquet(f"{data_dir}/{EPD.table}.parquet")
    )
