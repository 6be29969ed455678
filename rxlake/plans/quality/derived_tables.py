"""Data quality checks on the facts and the product dimension, and the full report covering both.

Spark aggregates the tables to a few metrics per column; only those are collected to the driver to build the report.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from numbers import Real
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from rxlake.feeds import FACT_KEY, FACT_MEASURES, FEED_NAMES, FEED_ROWS
from rxlake.functions.months import parse_month
from rxlake.functions.numbers import TOTAL_TYPE, percent
from rxlake.operators import profiling
from rxlake.operators.frames import parse_or_drop, fill_missing_groups
from rxlake.operators.ordering import join_with_pipe, smallest_examples
from rxlake.operators.profiling import profile_data_quality
from rxlake.plans.lookups.crosswalk import BRANDED, GENERIC
from rxlake.plans.warehouse.catalog import Warehouse
from rxlake.plans.warehouse.cleaning import CLEAN_COLUMNS
from rxlake.plans.warehouse.mapping import (
    DIMENSION_COLUMNS,
    PRODUCT_KEY,
    drop_intermediate_columns,
)
from rxlake.session import run_concurrently
from rxlake.sources.outputs import OutputFolder
from rxlake.sources.scratch import materialize, releases_scratch
from rxlake.sources.tables import create_small_df

DIMENSION_DATASET = "MAP"

ALLOWED_VALUES = {"vmp_amp_type": [GENERIC, BRANDED], "generic_shortage": ["0", "1"]}
CROSS_DATASET_SECTION = "cross_dataset"

_COLUMN_KEY = ["dataset", "column_name"]
_MEASURE_COUNTS = ["neg_count", "zero_count", "outlier_count"]
_CROSS_METRICS = ("total_lt_quantity_count", "unmatched_codes", "consistency_pct")


def compute_key_coverage(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return one row with the facts' distinct product count, their dimension coverage and sample unmatched codes."""
    dimension_keys = dimension.select(*PRODUCT_KEY, lit(True).alias("covered"))
    fact_keys = materialize(
        facts.select(*PRODUCT_KEY)
        .distinct()
        .join(dimension_keys, list(PRODUCT_KEY), "left")
    )
    examples = smallest_examples(
        fact_keys.filter(col("covered").isNull()), [], "vmp_amp"
    ).scalar()
    return fact_keys.select(
        count("*").alias("total_keys"), count("covered").alias("covered_keys")
    ).withColumns(
        {
            "covered_pct": percent("covered_keys", "total_keys"),
            "missing_examples": join_with_pipe(examples),
        }
    )


def check_referential_integrity(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """For each feed, count and sample the codes missing from the dimension, and count matched (code, type) pairs."""
    product_types = collect_set("vmp_amp_type")
    codes = (
        facts.groupBy("feed", "vmp_amp")
        .agg(product_types.alias("used"))
        .join(
            dimension.groupBy("vmp_amp").agg(product_types.alias("listed")),
            "vmp_amp",
            "left",
        )
    )
    codes = materialize(codes)
    counts = codes.groupBy("feed").agg(
        count("*").alias("unique_codes"),
        count_if(isnull("listed")).alias("unmatched_codes"),
        F.sum(array_size("used")).alias("in_src"),
        F.sum(array_size(array_intersect("used", "listed"))).alias("in_both"),
    )
    samples = smallest_examples(
        codes.filter(col("listed").isNull()), ["feed"], "vmp_amp"
    )
    return fill_missing_groups(
        counts.join(samples, "feed", "left"), ["feed"], FEED_ROWS
    ).select(
        "feed",
        "unique_codes",
        "unmatched_codes",
        percent("unmatched_codes", "unique_codes").alias("unmatched_pct"),
        col("examples").alias("sample_unmatched"),
        "in_src",
        dimension.select(count("*")).scalar().alias("in_map"),
        "in_both",
        percent("in_both", "in_src").alias("consistency_pct"),
    )


@releases_scratch
def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the dimension's coverage of the generic products in the facts, using their current codes."""
    warehouse = Warehouse(spark, data_dir)
    warehouse.compute_once("product_codes", "presentations_by_product")
    return compute_key_coverage(
        warehouse.traced_products().filter(col("generic")), warehouse.dimension
    )


@releases_scratch
def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product codes missing from the dimension, and product type consistency, for each clean feed."""
    warehouse = Warehouse(spark, data_dir)
    warehouse.compute_once("product_codes", "presentations_by_product")
    warehouse.compute_once("dimension")
    integrity_metrics = check_referential_integrity(
        warehouse.traced_products().filter(col("kept")), warehouse.dimension
    )
    return integrity_metrics.withColumn(
        "sample_unmatched", join_with_pipe("sample_unmatched")
    )


@releases_scratch
def quality_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, columns with missing values and duplicates for each feed's generic facts and the dimension (`MAP`).

    Runs on the facts before unclassified products are dropped, because the results inform that decision.
    """
    warehouse = Warehouse(spark, data_dir)
    facts = (
        warehouse.traced_facts()
        .filter(col("generic"))
        .select(*CLEAN_COLUMNS)
        .withColumnRenamed("feed", "dataset")
    )
    dimension = drop_intermediate_columns(warehouse.dimension).select(
        lit(DIMENSION_DATASET).alias("dataset"), "*"
    )
    metrics = profile_data_quality(facts, ["dataset"], FACT_KEY).union(
        profile_data_quality(dimension, ["dataset"], PRODUCT_KEY)
    )
    column_count = (
        when(col("dataset") == DIMENSION_DATASET, len(dimension.columns)).otherwise(
            len(facts.columns)
        )
        - 1
    )
    return fill_missing_groups(
        metrics, ["dataset"], [*FEED_ROWS, (DIMENSION_DATASET,)]
    ).select(
        "dataset",
        "row_count",
        column_count.alias("column_count"),
        "columns_with_missing",
        "duplicate_rows",
        "duplicate_keys",
    )


class _TableSpec(NamedTuple):
    """A table of one or more `datasets`, identified by a leading `dataset` column, with its key and expected columns."""

    rows: DataFrame
    datasets: Sequence[str]
    key: Sequence[str]
    expected: Sequence[str]

    @property
    def types(self) -> dict[str, str]:
        return dict(self.rows.dtypes[1:])


def _collect_as_dict(
    summary: DataFrame, key_columns: Sequence[str]
) -> dict[tuple, dict]:
    """Collect a summary with one row per dataset or column into a dict keyed by `key_columns`."""
    rows = (row.asDict() for row in summary.collect())
    return {tuple(row.pop(name) for name in key_columns): row for row in rows}


def _check_columns(
    counts: DataFrame, columns: Sequence[tuple[str, str]]
) -> dict[tuple, dict]:
    name = col("column_name")
    is_valid = coalesce(
        when(name == "year_month", parse_month("value").isNotNull()),
        *(
            when(name == column, col("value").isin(allowed))
            for column, allowed in ALLOWED_VALUES.items()
        ),
        lit(True),
    )
    results = fill_missing_groups(
        profiling.check_values(counts, _COLUMN_KEY, is_valid), _COLUMN_KEY, columns
    )
    valid_pct = percent(
        col("filled_count") - col("bad_count"), "filled_count", if_empty=100.0
    )
    return _collect_as_dict(results.withColumn("ok_pct", valid_pct), _COLUMN_KEY)


def _profile_measures(
    counts: DataFrame, columns: Sequence[tuple[str, str]]
) -> dict[tuple, dict]:
    raw_counts = counts.filter(col("column_name").isin(*FACT_MEASURES))
    profile = profiling.quartile_profile(
        parse_or_drop(raw_counts, value=col("value").try_cast(TOTAL_TYPE)), _COLUMN_KEY
    )
    measures = [(dataset, name) for dataset, name in columns if name in FACT_MEASURES]
    return _collect_as_dict(
        fill_missing_groups(
            profile.drop("value_count"), _COLUMN_KEY, measures, _MEASURE_COUNTS
        ),
        _COLUMN_KEY,
    )


def _build_column_section(name: str, checks: Mapping, profile: Mapping) -> dict:
    section = {
        "missing_count": checks["blank_count"],
        "cardinality": checks["distinct_count"],
        **profile,
    }
    examples = checks["examples"] or []
    if name == "year_month":
        section.update(parsed_ok_pct=checks["ok_pct"], bad_examples=examples)
    if name in ALLOWED_VALUES:
        section.update(unknown_count=checks["bad_count"], unknown_values=examples)
    return section


def _describe_columns(tables: Sequence[_TableSpec]) -> dict[tuple, dict]:
    """Build the report section for every (dataset, column) from a single value-count aggregation."""
    columns = [
        (dataset, name)
        for table in tables
        for dataset in table.datasets
        for name in table.types
    ]
    values = reduce(
        DataFrame.unionByName,
        [profiling.cells(table.rows, list(table.types), "dataset") for table in tables],
    )
    counts = materialize(profiling.value_counts(values, _COLUMN_KEY))
    checks, profiles = run_concurrently(
        counts.sparkSession,
        partial(_check_columns, counts, columns),
        partial(_profile_measures, counts, columns),
    )
    return {
        key: _build_column_section(key[1], checks[key], profiles.get(key, {}))
        for key in columns
    }


def _count_duplicates(tables: Sequence[_TableSpec]) -> dict[tuple, dict]:
    per_table = [
        profiling.stored_duplicate_counts(table.rows, ["dataset"], table.key)
        for table in tables
    ]
    counts = reduce(DataFrame.unionByName, per_table)
    all_counts = fill_missing_groups(
        counts,
        ["dataset"],
        [(dataset,) for table in tables for dataset in table.datasets],
    )
    return _collect_as_dict(
        all_counts.withColumnRenamed("row_count", "rows"), ["dataset"]
    )


def _build_cross_dataset_section(
    facts: DataFrame, dimension: DataFrame
) -> dict[str, dict]:
    integrity_metrics = check_referential_integrity(
        facts.select("feed", *PRODUCT_KEY).distinct(), dimension
    )
    violation_counts = facts.groupBy("feed").agg(
        count_if(col("total_quantity") < col("quantity")).alias(
            "total_lt_quantity_count"
        )
    )
    metrics_by_feed = _collect_as_dict(
        integrity_metrics.join(violation_counts, "feed", "left").fillna(0), ["feed"]
    )
    return {
        feed: {**metrics, "sample_unmatched": metrics["sample_unmatched"] or []}
        for (feed,), metrics in sorted(metrics_by_feed.items())
    }


def build_report(facts: DataFrame, dimension: DataFrame) -> dict:
    """Build the nested report, with sections for each feed in the clean `facts`, the dimension and cross-dataset checks.

    Both inputs are read several times, so they should be materialized.
    """
    facts_with_dataset = facts.select(col("feed").alias("dataset"), "*").drop("feed")
    tables = [
        _TableSpec(facts_with_dataset, FEED_NAMES, FACT_KEY, CLEAN_COLUMNS[1:]),
        _TableSpec(
            dimension.select(lit(DIMENSION_DATASET).alias("dataset"), "*"),
            [DIMENSION_DATASET],
            PRODUCT_KEY,
            DIMENSION_COLUMNS,
        ),
    ]
    columns, duplicate_counts, cross_dataset_section = run_concurrently(
        facts.sparkSession,
        partial(_describe_columns, tables),
        partial(_count_duplicates, tables),
        partial(_build_cross_dataset_section, facts, dimension),
    )

    def build_section(table: _TableSpec, dataset: str) -> dict:
        column_metrics = {name: columns[dataset, name] for name in table.types}
        return {
            "cols": len(column_metrics),
            **duplicate_counts[(dataset,)],
            "expected_columns_missing": [
                name for name in table.expected if name not in column_metrics
            ],
            "columns_per_type": dict(Counter(table.types.values())),
            "constant_columns": [
                name
                for name, metrics in column_metrics.items()
                if metrics["cardinality"] <= 1
            ],
            "columns": column_metrics,
        }

    sections = {
        dataset: build_section(table, dataset)
        for table in tables
        for dataset in table.datasets
    }
    return {**sections, CROSS_DATASET_SECTION: cross_dataset_section}


def flatten_report_metrics(
    report: Mapping,
) -> Iterator[tuple[str, str, str, float | None]]:
    """Yield the report's metrics as (dataset, column, metric, value). Dataset-level metrics use `*` as the column."""
    for dataset, section in report.items():
        if dataset == CROSS_DATASET_SECTION:
            continue
        cross_metrics = report[CROSS_DATASET_SECTION].get(dataset, {})
        dataset_metrics = {
            **section,
            **{
                name: cross_metrics[name]
                for name in _CROSS_METRICS
                if name in cross_metrics
            },
        }
        for column, metrics in {"*": dataset_metrics, **section["columns"]}.items():
            for metric, value in metrics.items():
                if value is None or isinstance(value, Real):
                    yield dataset, column, metric, (
                        None if value is None else float(value)
                    )


@releases_scratch
def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the quality report as one JSON document and return its metrics in long format."""
    warehouse = Warehouse(spark, data_dir)
    warehouse.compute_once("dimension")
    report = build_report(materialize(warehouse.clean_facts()), warehouse.dimension)
    OutputFolder(spark, out_dir).save_document("quality_report", report)
    schema = "dataset string, column_name string, metric string, metric_value double"
    return create_small_df(spark, flatten_report_metrics(report), schema)
