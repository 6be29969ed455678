"""Jobs that write the facts, the dimension and the clean facts, and the restartable refresh that runs them all.

Each job reuses upstream results from the output folder and recomputes missing or stale ones from the source
tables. Row counts are written to the `stages` log.
"""

import logging
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from rxlake.errors import MissingInputError, ReconciliationError
from rxlake.feeds import (
    COST_COLUMNS,
    FACT_KEY,
    FACT_MEASURES,
    FEED_NAMES,
    FEEDS,
    PRIMARY_CARE_FEEDS,
    SCMD,
    Feed,
    get_feeds,
)
from rxlake.functions.months import PARTITION, month_partition
from rxlake.functions.numbers import TOTAL_TYPE
from rxlake.functions.text import strip
from rxlake.operators.frames import fill_missing_groups
from rxlake.plans.ingest.aggregate import aggregate_feed, conform, union_aggregates
from rxlake.plans.ingest.jobs import aggregate_table, ingest_lines
from rxlake.plans.warehouse import cleaning
from rxlake.plans.warehouse.catalog import (
    CLEAN_DIMENSION_TABLE,
    DIMENSION_TABLE,
    MISSING_TABLE,
    Warehouse,
    clean_table,
    facts_table,
    quarantine_table,
)
from rxlake.plans.warehouse.mapping import (
    filter_classified,
    drop_intermediate_columns,
    split_missing,
)
from rxlake.session import map_concurrently, run_concurrently
from rxlake.sources.outputs import OutputFolder, by_month
from rxlake.sources.scratch import materialize_with_metrics, releases_scratch
from rxlake.sources.tables import create_small_df

_FACT_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in ("feed", *FACT_KEY)),
        *(f"{measure} {TOTAL_TYPE}" for measure in FACT_MEASURES),
    ]
)

log = logging.getLogger(__name__)

_TABLE_NAME_BY_STEP = {
    "ingested": aggregate_table,
    "quarantined": quarantine_table,
    "mapped": facts_table,
    "clean": clean_table,
}


def _open(spark: SparkSession, data_dir: str, out_dir: str | None) -> Warehouse:
    return Warehouse(spark, data_dir, OutputFolder(spark, out_dir))


def store_facts(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Split the feed's aggregate into fact and quarantine tables, write both, and return the facts."""
    output = warehouse.store
    warehouse.compute_once(feed)
    aggregate = warehouse.aggregate(feed)
    if feed is SCMD:
        mapped_df = by_month(warehouse.map_aggregate(feed, aggregate))
    else:
        # Few presentations share a product, so a single shuffle both aggregates the rows and clusters them by month.
        mapped_df = warehouse.map_aggregate(feed, aggregate, ["year_month", "icb_code"])
        mapped_df = mapped_df.withColumn(PARTITION, month_partition())
    saved_facts, saved_quarantine, input_count = run_concurrently(
        warehouse.spark,
        partial(warehouse.save, facts_table(feed), mapped_df, monthly=True),
        partial(
            warehouse.save,
            quarantine_table(feed),
            warehouse.unmappable(feed, aggregate),
        ),
        aggregate.count,
    )
    output.note(
        "stages",
        stage="map",
        feed=feed.name,
        loaded=input_count,
        quarantined=saved_quarantine.row_count,
        written=saved_facts.row_count,
    )
    return saved_facts.rows


def store_primary_care_facts(
    warehouse: Warehouse, feeds: Sequence[Feed] = PRIMARY_CARE_FEEDS
) -> DataFrame:
    """Run `store_facts` concurrently for primary-care feeds and union the results, resolving the crosswalk once."""
    warehouse.compute_once(*feeds, "products_by_presentation")
    fact_dfs = map_concurrently(warehouse.spark, partial(store_facts, warehouse), feeds)
    labeled_dfs = [
        df.select(lit(feed.name).alias("feed"), "*")
        for feed, df in zip(feeds, fact_dfs)
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def store_dimension(warehouse: Warehouse) -> DataFrame:
    """Write the product dimension and the `missing_products` table, and return the dimension."""
    output = warehouse.store
    products, metrics = materialize_with_metrics(
        warehouse.described_products(), count=count("*")
    )
    if not metrics["count"]:
        raise MissingInputError("no feed has facts")
    dimension, missing_df = split_missing(products)

    def compute_hospital_impact() -> dict[str, int]:
        if not warehouse.has_facts(SCMD):
            return {}
        codes = (
            warehouse.facts(SCMD)
            .select(strip("vmp_amp").alias("vmp_amp"))
            .join(missing_df, "vmp_amp", "left_semi")
        )
        impact_df = codes.select(
            count_distinct("vmp_amp").alias("missing_hospital_codes"),
            count("*").alias("hospital_rows_hit"),
        )
        return impact_df.first().asDict()

    saved_dimension, saved_missing, impact = run_concurrently(
        warehouse.spark,
        partial(warehouse.save, DIMENSION_TABLE, dimension),
        partial(warehouse.save, MISSING_TABLE, missing_df),
        compute_hospital_impact,
    )
    output.note(
        "stages",
        stage="dimension",
        written=saved_dimension.row_count,
        missing=saved_missing.row_count,
        **impact,
    )
    return saved_dimension.rows


def store_clean_facts(warehouse: Warehouse) -> DataFrame:
    """Write each feed's clean facts and the `clean_dimension`, and return the clean facts of all feeds."""
    output = warehouse.store
    feeds_to_compute = (
        feed for feed in FEEDS if not warehouse.has_stored(facts_table(feed))
    )
    warehouse.compute_once(
        *feeds_to_compute, "products_by_presentation", "presentations_by_product"
    )
    warehouse.compute_once("dimension")

    def save_feed(feed: Feed) -> DataFrame:
        observation = Observation()
        flagged_df = warehouse.traced_facts([feed])
        # Stored facts are already partitioned by month when read, so they need no repartitioning.
        is_partitioned = warehouse.has_stored(facts_table(feed))
        flagged_df = (
            flagged_df.withColumn(PARTITION, month_partition())
            if is_partitioned
            else by_month(flagged_df)
        )
        flagged_df = flagged_df.observe(observation, *cleaning.step_count_exprs())
        saved_facts = warehouse.save(
            clean_table(feed),
            cleaning.select_clean_facts(flagged_df, PARTITION).drop("feed"),
            monthly=True,
        )
        output.note("stages", stage="clean", feed=feed.name, **observation.get)
        return saved_facts.rows

    save_dimension = partial(
        warehouse.save,
        CLEAN_DIMENSION_TABLE,
        drop_intermediate_columns(filter_classified(warehouse.dimension)),
    )
    *clean_dfs, _ = run_concurrently(
        warehouse.spark, *(partial(save_feed, feed) for feed in FEEDS), save_dimension
    )
    labeled_dfs = [
        df.select(lit(feed.name).alias("feed"), "*")
        for feed, df in zip(FEEDS, clean_dfs)
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


@releases_scratch
def map_primary_care(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feeds: Sequence[str] = ("EPD", "PCA"),
) -> DataFrame:
    """Map prescribing and dispensing presentations to products; write fact and quarantine tables and return the facts.

    A feed whose aggregate or crosswalk is missing is recorded in the `feed_failures` log and skipped.
    """
    selected_feeds = get_feeds(feeds)
    if SCMD in selected_feeds:
        raise ValueError("the hospital feed is mapped by map_secondary_care")
    warehouse = _open(spark, data_dir, out_dir)
    ready_feeds = []
    for feed in selected_feeds:
        if warehouse.has_aggregate(feed) and warehouse.has_source("code_crosswalk"):
            ready_feeds.append(feed)
        else:
            warehouse.store.report_failed_feed(
                feed.name, "not mapped, as its aggregate or the crosswalk is absent"
            )
    return (
        store_primary_care_facts(warehouse, ready_feeds)
        if ready_feeds
        else create_small_df(spark, [], _FACT_SCHEMA)
    )


@releases_scratch
def map_secondary_care(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll up hospital issues from trusts to care boards; write fact and quarantine tables and return the facts.

    Board names come from the prescribing facts, so this fails if either feed is missing.
    """
    return store_facts(_open(spark, data_dir, out_dir), SCMD)


def unmapped_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the aggregate rows of all feeds whose presentation or trust has no lookup match."""
    warehouse = _open(spark, data_dir, out_dir)

    def save_quarantine(feed: Feed) -> DataFrame:
        return warehouse.save(
            quarantine_table(feed),
            warehouse.unmappable(feed, warehouse.aggregate(feed)),
        ).rows

    return union_aggregates(
        dict(zip(FEEDS, map_concurrently(spark, save_quarantine, FEEDS)))
    )


@releases_scratch
def build_product_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the products in the facts, enriched with their presentation and the latest hierarchy."""
    return store_dimension(_open(spark, data_dir, out_dir))


@releases_scratch
def clean_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the clean facts of all feeds: classified generics with current codes and shortage flags."""
    return store_clean_facts(_open(spark, data_dir, out_dir))


class Stage(NamedTuple):
    """A refresh stage and its output tables."""

    run: Callable[[Warehouse], object]
    tables: Sequence[str]


def _ingest_feeds(warehouse: Warehouse) -> None:
    """Write each feed's aggregate. An empty source table is logged as a failure and produces an empty aggregate."""

    def ingest_feed(feed: Feed) -> None:
        lines = warehouse.source(feed.table)
        try:
            ingest_lines(
                lines, feed, warehouse.store, warehouse.origin_of(aggregate_table(feed))
            )
        except MissingInputError as error:
            warehouse.store.report_failed_feed(feed.name, error)
            warehouse.save(aggregate_table(feed), aggregate_feed(lines, feed))

    map_concurrently(warehouse.spark, ingest_feed, FEEDS)


STAGES = {
    "ingest": Stage(_ingest_feeds, [*map(aggregate_table, FEEDS)]),
    "map_primary_care": Stage(
        store_primary_care_facts,
        [
            *map(facts_table, PRIMARY_CARE_FEEDS),
            *map(quarantine_table, PRIMARY_CARE_FEEDS),
        ],
    ),
    "map_secondary_care": Stage(
        partial(store_facts, feed=SCMD), [facts_table(SCMD), quarantine_table(SCMD)]
    ),
    "dimension": Stage(store_dimension, [DIMENSION_TABLE, MISSING_TABLE]),
    "clean": Stage(
        store_clean_facts, [*map(clean_table, FEEDS), CLEAN_DIMENSION_TABLE]
    ),
}


def run_stages(warehouse: Warehouse, redo_from: str | None = None) -> None:
    """Run all stages starting at the first incomplete one or at `redo_from`, whichever comes first.

    A stage is complete if the latest complete version of each of its tables was built from the current sources.
    """
    if redo_from not in (None, *STAGES):
        raise ValueError(
            f"unknown stage {redo_from!r}; choose from {', '.join(STAGES)}"
        )
    should_run = False
    for name, (run, tables) in STAGES.items():
        is_complete = all(
            warehouse.store.origin(table) == warehouse.origin_of(table)
            for table in tables
        )
        should_run = should_run or name == redo_from or not is_complete
        if should_run:
            run(warehouse)
        else:
            log.info("stage %s is already finished", name)


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return row counts and cost totals per feed, for its raw lines and each of its stage output tables."""

    def select_costs(df: DataFrame) -> DataFrame:
        cost_cols = [
            (col(name) if name in df.columns else lit(0)).cast(TOTAL_TYPE).alias(name)
            for name in COST_COLUMNS
        ]
        return df.select(lit(1).alias("row_count"), *cost_cols)

    def union_stage_costs(feed: Feed) -> DataFrame:
        stored_costs = {
            stage: select_costs(warehouse.store.load(table_name_fn(feed)))
            for stage, table_name_fn in _TABLE_NAME_BY_STEP.items()
        }
        costs_by_stage = {
            "raw": select_costs(conform(warehouse.source(feed.table), feed)),
            **stored_costs,
        }
        stage_dfs = [
            df.select(lit(stage).alias("stage"), "*")
            for stage, df in costs_by_stage.items()
        ]
        return reduce(DataFrame.unionByName, stage_dfs)

    group_cols = ["feed", "stage"]
    labeled_dfs = [
        union_stage_costs(feed).select(lit(feed.name).alias("feed"), "*")
        for feed in FEEDS
    ]
    totals = (
        reduce(DataFrame.unionByName, labeled_dfs)
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            *(F.sum(name).alias(name) for name in COST_COLUMNS),
        )
    )
    return fill_missing_groups(
        totals, group_cols, product(FEED_NAMES, ["raw", *_TABLE_NAME_BY_STEP])
    )


def validate_reconciliation(reconciliation: DataFrame) -> None:
    """Raise `ReconciliationError` if any cost was lost or gained between a feed's lines and its facts."""
    totals = {(row.feed, row.stage): row for row in reconciliation.collect()}
    for feed, cost_col in product(FEED_NAMES, COST_COLUMNS):
        raw, ingested, quarantined, mapped, _ = (
            totals[feed, stage][cost_col] for stage in ("raw", *_TABLE_NAME_BY_STEP)
        )
        if raw != ingested or Fraction(ingested) != Fraction(mapped) + Fraction(
            quarantined
        ):
            raise ReconciliationError(
                f"{feed} {cost_col}: {raw=!s}, {ingested=!s}, {mapped=!s}, {quarantined=!s}"
            )


@releases_scratch
def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    redo_from: str | None = None,
    plain_csv: bool = False,
) -> DataFrame:
    """Run the ingest, mapping, dimension and cleaning stages; return row counts and costs per feed and stage.

    A rerun with the same `out_dir` resumes after the last completed stage, or recomputes everything from
    `redo_from`. It fails unless raw costs equal ingested costs, and those equal mapped plus quarantined costs.
    The CSV copies of aggregates, facts and clean facts are compressed with gzip, unless `plain_csv` is set.
    """
    output = OutputFolder(spark, out_dir, compress_csv=not plain_csv)
    output.note("refreshes", status="started", data_dir=str(data_dir))
    try:
        warehouse = Warehouse(spark, data_dir, output)
        run_stages(warehouse, redo_from)
        reconciliation = output.save(
            "reconciliation", reconcile(warehouse), csv=False
        ).rows
        validate_reconciliation(reconciliation)
    except Exception as error:
        output.note("refreshes", status="failed", error=str(error))
        raise
    output.note("refreshes", status="succeeded")
    return reconciliation
