"""Central catalog that defines how each derived table is built from the source tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from rxlake.errors import MissingInputError
from rxlake.feeds import (
    EPD,
    FACT_KEY,
    FACT_MEASURES,
    FEEDS,
    MEASURES,
    PRIMARY_CARE_FEEDS,
    SCMD,
    Feed,
)
from rxlake.functions.text import strip
from rxlake.operators.frames import require_columns
from rxlake.operators.lookup import Lookup
from rxlake.plans.ingest.aggregate import conform, select_keys_and_measures
from rxlake.plans.ingest.jobs import aggregate_table
from rxlake.plans.ingest.manifest import (
    format_status_counts,
    count_changes_since_ingest,
    landing_path_key,
)
from rxlake.plans.lookups.crosswalk import (
    presentations_by_product,
    products_by_presentation,
)
from rxlake.plans.warehouse import cleaning, mapping
from rxlake.plans.warehouse.mapping import PRODUCT_KEY, enrich_products, split_missing
from rxlake.session import map_concurrently
from rxlake.sources.outputs import OutputFolder, SavedTable
from rxlake.sources.scratch import materialize, materialize_with_metrics
from rxlake.sources.tables import table_fingerprints

log = logging.getLogger(__name__)

SOURCE_TABLES = (
    *(feed.table for feed in FEEDS),
    "code_crosswalk",
    "trust_register",
    "bnf_hierarchy",
    "vmp_supersessions",
    "price_concessions",
)
DUPLICATES_TABLE = "epd_repeat_lines"
DIMENSION_TABLE = "product_dimension"
MISSING_TABLE = "missing_products"
CLEAN_DIMENSION_TABLE = "clean_dimension"


def facts_table(feed: Feed) -> str:
    """Return the output table name for the feed's mapped facts."""
    return f"{feed.name}_facts"


def quarantine_table(feed: Feed) -> str:
    """Return the output table name for the feed's unmapped rows."""
    return f"{feed.name}_quarantine"


def clean_table(feed: Feed) -> str:
    """Return the output table name for the feed's clean facts."""
    return f"{feed.name}_clean"


# Upstream dependencies of each stored table.
INPUTS = {
    **{aggregate_table(feed): [feed.table] for feed in FEEDS},
    **{
        facts_table(feed): [aggregate_table(feed), "code_crosswalk"]
        for feed in PRIMARY_CARE_FEEDS
    },
    **{
        quarantine_table(feed): [aggregate_table(feed), "code_crosswalk"]
        for feed in PRIMARY_CARE_FEEDS
    },
    facts_table(SCMD): [aggregate_table(SCMD), "trust_register", facts_table(EPD)],
    quarantine_table(SCMD): [aggregate_table(SCMD), "trust_register"],
    **dict.fromkeys(
        (DIMENSION_TABLE, MISSING_TABLE),
        [*map(facts_table, FEEDS), "code_crosswalk", "bnf_hierarchy"],
    ),
    **{
        clean_table(feed): [DIMENSION_TABLE, "vmp_supersessions", "price_concessions"]
        for feed in FEEDS
    },
    CLEAN_DIMENSION_TABLE: [DIMENSION_TABLE],
}
_FEED_OF_AGGREGATE = {aggregate_table(feed): feed for feed in FEEDS}


def _prefilter_months(df: DataFrame, months: Sequence[str] | None) -> DataFrame:
    """Prefilter to `months` with a substring match, which tolerates padding and supports Parquet predicate pushdown."""
    return (
        df.filter(reduce(or_, (col("year_month").contains(month) for month in months)))
        if months
        else df
    )


def _filter_months(clean_df: DataFrame, months: Sequence[str] | None) -> DataFrame:
    return (
        clean_df
        if months is None
        else clean_df.filter(col("year_month").isin(list(months)))
    )


class Warehouse:
    """Provides the derived tables of a data folder as DataFrames.

    A table that an earlier job saved in `store` (by default the data folder itself) is read from there, unless its
    inputs have since changed. Other tables are derived from the sources, and Spark prunes the feeds, columns and
    joins that a report does not use. Reports can therefore run directly on raw data, run much faster after a
    refresh, and never mix stale and fresh tables. `with_repeats` adds the repeat prescriptions to their feed.
    Spark cannot prune columns across a materialization, so a report should specify the `measures` that it needs.

    Lookups grow with the number of products, so broadcast joins are chosen by size and never forced.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store: OutputFolder | None = None,
        with_repeats: bool = False,
        measures: Sequence[str] = MEASURES,
    ):
        self.spark, self.data_dir = spark, data_dir
        self._unwanted = [name for name in MEASURES if name not in measures]
        self.store = store or OutputFolder(spark, data_dir)
        # Fingerprint before reading, so that a file arriving in between makes the output stale instead of being missed.
        self._signatures = table_fingerprints(spark, data_dir, SOURCE_TABLES)
        paths = [f"{data_dir}/{name}.parquet" for name in self._signatures]
        self._sources = dict(
            zip(
                self._signatures,
                map_concurrently(spark, lambda path: spark.read.parquet(path), paths),
            )
        )
        if with_repeats:
            repeat_lines = spark.read.parquet(f"{data_dir}/{DUPLICATES_TABLE}.parquet")
            self._sources[EPD.table] = self.source(EPD.table).unionByName(repeat_lines)
            self._signatures[EPD.table] += table_fingerprints(
                spark, data_dir, [DUPLICATES_TABLE]
            )[DUPLICATES_TABLE]
        self._computed: dict[Feed | str, DataFrame] = {}
        self._sums: dict[Feed, DataFrame] = {}
        self._reported_stale: set[str] = set()
        self._landed_differences: dict[str, dict[str, int]] = {}
        self._narrow_dimensions: dict[tuple, DataFrame] = {}

    def origin_of(self, name: str) -> dict[str, str]:
        """Return the table's current lineage: the fingerprint of each upstream source, including via stored tables."""
        lineage = {}
        for table in INPUTS[name]:
            if table in INPUTS:
                lineage |= (
                    self.store.origin(table)
                    if self.has_stored(table)
                    else self.origin_of(table)
                )
            elif self.has_source(table):
                lineage[table] = self._signatures[table]
            elif self._landed_differences.get(table):
                # This sentinel matches no stored lineage, so it invalidates all tables downstream of a stale aggregate.
                lineage[table] = "awaits a sync"
        return lineage

    def has_stored(self, name: str) -> bool:
        """Return whether the table is stored and none of its inputs are known to have changed."""
        if (stored_lineage := self.store.origin(name)) is None:
            return False
        if (feed := _FEED_OF_AGGREGATE.get(name)) and landing_path_key(
            feed
        ) in stored_lineage:
            return self._matches_landed_files(feed, stored_lineage)
        if self.origin_of(name).items() <= stored_lineage.items():
            return True
        if name not in self._reported_stale:
            self._reported_stale.add(name)
            log.warning(
                "%s in %s was made from other sources, and is not used",
                name,
                self.store.root,
            )
        return False

    def _matches_landed_files(self, feed: Feed, lineage: Mapping[str, str]) -> bool:
        """Check an aggregate against its landing files, once per job, and log which source of the feed is used."""
        name = aggregate_table(feed)
        landing_dir = lineage[landing_path_key(feed)]
        if feed.table not in self._landed_differences:
            changes = self._landed_differences[feed.table] = count_changes_since_ingest(
                self.store, feed, landing_dir
            )
            used_source = f"the files in {landing_dir}"
            unused_source = f"the table {feed.table}"
            if changes:
                log.warning(
                    "%s is stale until sync_landed_files has run; %s: %s",
                    name,
                    used_source,
                    format_status_counts(changes),
                )
                used_source, unused_source = unused_source, used_source
            if self.has_source(feed.table):
                log.warning(
                    "%s comes from %s, and not from %s",
                    feed.name,
                    used_source,
                    unused_source,
                )
        return not self._landed_differences[feed.table]

    def stored(
        self, name: str, months: Sequence[str] | None = None
    ) -> DataFrame | None:
        """Return the stored table if it is up to date, else None. `months` enables partition pruning."""
        return self.store.load(name, months) if self.has_stored(name) else None

    def save(self, name: str, df: DataFrame, monthly: bool = False) -> SavedTable:
        """Save a table together with its lineage."""
        if self._unwanted:
            raise ValueError(
                f"{name} cannot be stored without {', '.join(self._unwanted)}"
            )
        return self.store.save(name, df, monthly=monthly, origin=self.origin_of(name))

    def compute_once(self, *tables: Feed | str) -> None:
        """Materialize tables concurrently, so that a job can reuse them without recomputation.

        Pass a feed to materialize its aggregate, or a property name such as "dimension" for any other table.
        """

        def materialize_table(table: Feed | str) -> None:
            if isinstance(table, str):
                self._computed[table] = materialize(getattr(self, table))
                setattr(self, table, self._computed[table])
            elif self.has_source(table.table) and not self.has_stored(
                aggregate_table(table)
            ):
                self._computed[table] = materialize(self.aggregate(table))

        map_concurrently(
            self.spark,
            materialize_table,
            [table for table in tables if table not in self._computed],
        )

    def has_source(self, name: str) -> bool:
        """Return whether the source table exists in the data folder."""
        return name in self._sources

    def source(self, name: str) -> DataFrame:
        """Return a source table, or raise `MissingInputError` if it does not exist."""
        if not self.has_source(name):
            raise MissingInputError(f"table {name} is not in {self.data_dir}")
        return self._sources[name]

    @cached_property
    def products_by_presentation(self) -> DataFrame:
        """The lookup from presentation code to product."""
        return products_by_presentation(self.source("code_crosswalk"))

    @cached_property
    def presentations_by_product(self) -> DataFrame:
        """The lookup from product code to presentation."""
        return presentations_by_product(self.source("code_crosswalk"))

    @cached_property
    def boards_by_trust(self) -> DataFrame:
        """The lookup from hospital trust to care board."""
        return mapping.boards_by_trust(self.source("trust_register"))

    def has_aggregate(self, feed: Feed) -> bool:
        """Return whether the feed's aggregate is stored or can be derived."""
        return self.has_source(feed.table) or self.has_stored(aggregate_table(feed))

    def has_facts(self, feed: Feed) -> bool:
        """Return whether the feed's facts are stored or can be derived. Hospital facts depend on prescribing facts."""
        is_derivable = self.has_aggregate(feed) and (
            feed is not SCMD or self.has_facts(EPD)
        )
        return is_derivable or self.has_stored(facts_table(feed))

    def _measures(self, feed: Feed) -> list[str]:
        return [name for name in feed.measures if name not in self._unwanted] or [
            feed.cost
        ]

    def _totals(self, feed: Feed) -> list[Column]:
        return [F.sum(name).alias(name) for name in self._measures(feed)]

    def _ready_aggregate(
        self, feed: Feed, months: Sequence[str] | None
    ) -> DataFrame | None:
        precomputed = (
            self._computed[feed]
            if feed in self._computed
            else self.stored(aggregate_table(feed), months)
        )
        return (
            None
            if precomputed is None
            else _prefilter_months(precomputed, months).select(
                *feed.keys, *self._measures(feed)
            )
        )

    def conformed(self, feed: Feed, months: Sequence[str] | None = None) -> DataFrame:
        """Return the feed's keys and measures from its precomputed aggregate, or else from its conformed source rows.

        Here and below, `months` is a pruning hint: the scan skips most, but not necessarily all, rows of other months.
        """
        precomputed = self._ready_aggregate(feed, months)
        if precomputed is not None:
            return precomputed
        return conform(_prefilter_months(self.source(feed.table), months), feed).select(
            *feed.keys, *self._measures(feed)
        )

    def aggregate(self, feed: Feed, months: Sequence[str] | None = None) -> DataFrame:
        """Return the feed's own measures summed by its key columns."""
        precomputed = self._ready_aggregate(feed, months)
        if precomputed is not None:
            return precomputed
        return self.conformed(feed, months).groupBy(*feed.keys).agg(*self._totals(feed))

    def board_geography(self) -> DataFrame:
        """Return each care board's name and region, which only the prescribing feed provides."""
        prescribing = self._stored_facts(EPD)
        if prescribing is None:
            prescribing = mapping.filter_mappable_lines(
                self.conformed(EPD), self.products_by_presentation
            )
        return mapping.board_geography(prescribing)

    def map_aggregate(
        self, feed: Feed, aggregate: DataFrame, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Map a feed's aggregate to facts. `partition_cols` is passed to `aggregate_primary_care_facts`."""
        if feed is SCMD:
            return mapping.aggregate_secondary_care_facts(
                aggregate, self.boards_by_trust, self.board_geography()
            )
        return mapping.aggregate_primary_care_facts(
            aggregate, self.products_by_presentation, partition_cols
        )

    def unmappable(self, feed: Feed, aggregate: DataFrame) -> DataFrame:
        """Return the unmatched aggregate rows that `map_aggregate` drops, with all six measures."""
        if feed is SCMD:
            unmatched = mapping.get_unmatched_trust_rows(
                aggregate, self.boards_by_trust
            )
        else:
            unmatched = mapping.get_unmatched_product_rows(
                aggregate, self.products_by_presentation
            )
        return select_keys_and_measures(unmatched, feed.keys, MEASURES)

    def _stored_facts(
        self, feed: Feed, months: Sequence[str] | None = None
    ) -> DataFrame | None:
        if (stored := self.stored(facts_table(feed), months)) is None:
            return None
        require_columns(stored, (*FACT_KEY, *FACT_MEASURES), facts_table(feed))
        return stored

    def facts(self, feed: Feed, months: Sequence[str] | None = None) -> DataFrame:
        """Return the feed aggregated by month, care board and product."""
        if (stored := self._stored_facts(feed, months)) is not None:
            return stored
        # Hospital rows are already at the grain of their aggregate, so pre-aggregating them has no benefit.
        return self.map_aggregate(
            feed, (self.conformed if feed is SCMD else self.aggregate)(feed, months)
        )

    def _sum_by_product(self, feed: Feed, months: Sequence[str] | None) -> DataFrame:
        """Aggregate a feed by month and product. Unfiltered results are materialized and reused for product codes."""
        if feed is SCMD:
            mapped = mapping.with_boards(
                self.conformed(feed, months), self.boards_by_trust
            )
            totals = mapped.groupBy("year_month", *PRODUCT_KEY).agg(*self._totals(feed))
        else:
            presentations = (
                self.conformed(feed, months)
                .groupBy("year_month", "bnf_code")
                .agg(*self._totals(feed))
            )
            totals = mapping.with_products(presentations, self.products_by_presentation)
        if months is None:
            totals = self._sums[feed] = materialize(totals.drop("bnf_code", "adqusage"))
        return totals

    def _facts_without_place(
        self, feed: Feed, months: Sequence[str] | None
    ) -> DataFrame:
        stored = self._stored_facts(feed, months)
        df = self._sum_by_product(feed, months) if stored is None else stored
        return select_keys_and_measures(df, ["year_month", *PRODUCT_KEY], FACT_MEASURES)

    def _product_codes(
        self,
        feed: Feed,
        months: Sequence[str] | None = None,
        among: Lookup | None = None,
    ) -> DataFrame:
        """Return the trimmed product codes in the feed's facts, with duplicates. `among` filters them at the scan."""
        if feed in self._sums:
            df = self._sums[feed]
        elif (stored := self._stored_facts(feed, months)) is not None:
            df = stored
        elif feed is SCMD:
            df = mapping.with_boards(self.conformed(feed, months), self.boards_by_trust)
        else:
            lines = self.conformed(feed, months)
            products = self.products_by_presentation
            if among:
                products = among.attach(
                    products.withColumn("vmp_amp", strip("vmp_amp")), "left_semi"
                )
                lines = mapping.filter_mappable_lines(lines, products)
            df = mapping.with_products(lines.select("bnf_code").distinct(), products)
        codes = df.select(strip("vmp_amp").alias("vmp_amp"), "vmp_amp_type")
        return among.attach(codes, "left_semi") if among else codes

    @cached_property
    def product_codes(self) -> DataFrame:
        """The distinct (`feed`, trimmed `vmp_amp`, `vmp_amp_type`) in the facts, derived from totals or codes only."""
        codes_by_feed = {
            feed.name: self._product_codes(feed)
            for feed in FEEDS
            if self.has_facts(feed)
        }
        if not codes_by_feed:
            raise MissingInputError("no feed has facts")
        feed_dfs = [
            df.select(lit(name).alias("feed"), "*")
            for name, df in codes_by_feed.items()
        ]
        return reduce(DataFrame.unionByName, feed_dfs).distinct()

    def product_codes_by_feed(self) -> dict[Feed, DataFrame]:
        """Split `product_codes` into one DataFrame per feed."""
        return {
            feed: self.product_codes.filter(col("feed") == feed.name).drop("feed")
            for feed in FEEDS
        }

    def described_products(self) -> DataFrame:
        """Return all enriched products, before they are split into the dimension and the missing products."""
        return enrich_products(
            self.product_codes,
            self.presentations_by_product,
            self.source("bnf_hierarchy"),
        )

    @cached_property
    def dimension(self) -> DataFrame:
        """The product dimension."""
        stored = self.stored(DIMENSION_TABLE)
        # Spark greatly overestimates join output sizes. The rebalance adds a shuffle that gives AQE the actual size.
        return (
            split_missing(self.described_products())[0].hint("rebalance")
            if stored is None
            else stored
        )

    def dimension_for(
        self, feeds: Sequence[Feed], months: Sequence[str] | None
    ) -> DataFrame:
        """Return a superset of the dimension rows that the feeds' facts can reference in the given months.

        Building the full dimension requires the distinct codes from all months of all feeds. Products that occur in
        the given months can be confirmed from those months alone. Only the successor of a superseded code may be
        absent from the dimension, so the remaining data is searched with a semi-join for just those successors, if any.
        """
        if (
            months is None
            or "dimension" in self._computed
            or self.has_stored(DIMENSION_TABLE)
        ):
            return self.dimension
        cache_key = (*feeds, *months)
        if cache_key not in self._narrow_dimensions:
            self._narrow_dimensions[cache_key] = self._narrow_dimension(feeds, months)
        return self._narrow_dimensions[cache_key]

    def _narrow_dimension(
        self, feeds: Sequence[Feed], months: Sequence[str]
    ) -> DataFrame:
        codes = reduce(
            DataFrame.unionByName, (self._product_codes(feed, months) for feed in feeds)
        ).distinct()
        candidates = cleaning.with_successors(codes, self.source("vmp_supersessions"))
        enriched = enrich_products(
            candidates,
            self.presentations_by_product,
            self.source("bnf_hierarchy"),
            "in_use",
        )
        products, unconfirmed = materialize_with_metrics(
            split_missing(enriched)[0], count=count_if(~col("in_use"))
        )
        # Most superseded codes come from the hospital feed, so searching it first is most likely to avoid more scans.
        for feed in (SCMD, *PRIMARY_CARE_FEEDS):
            if unconfirmed["count"] and self.has_facts(feed):
                successor_lookup = Lookup.measure(
                    products.filter(~col("in_use")).select(*PRODUCT_KEY), PRODUCT_KEY
                )
                matched = (
                    self._product_codes(feed, among=successor_lookup)
                    .distinct()
                    .withColumn("found", lit(True))
                )
                flagged = products.join(matched, list(PRODUCT_KEY), "left")
                flagged = flagged.withColumn(
                    "in_use", coalesce("found", "in_use")
                ).drop("found")
                products, unconfirmed = materialize_with_metrics(
                    flagged, count=count_if(~col("in_use"))
                )
        return products.filter(col("in_use")).drop("in_use")

    def traced_products(self) -> DataFrame:
        """Return `product_codes` with the cleaning flags, for checks that need no months or measures."""
        codes = self.product_codes_by_feed()
        supersessions = self.source("vmp_supersessions")
        return cleaning.with_product_cleaning_flags(
            codes, self.presentations_by_product, supersessions, self.dimension
        )

    def traced_facts(
        self, feeds: Sequence[Feed] = FEEDS, months: Sequence[str] | None = None
    ) -> DataFrame:
        """Return all fact rows with the cleaning flags."""
        if months is None:
            # Materialize the aggregates so that the facts, product codes and board names share one scan per feed.
            self.compute_once(
                *(feed for feed in feeds if not self.has_stored(facts_table(feed)))
            )
        return self._trace({feed: self.facts(feed, months) for feed in feeds}, months)

    def _trace(
        self, facts: Mapping[Feed, DataFrame], months: Sequence[str] | None
    ) -> DataFrame:
        supersessions = self.source("vmp_supersessions")
        concessions = self.source("price_concessions")
        dimension = self.dimension_for(list(facts), months)
        return cleaning.with_fact_cleaning_flags(
            facts, self.presentations_by_product, supersessions, concessions, dimension
        )

    def _stored_clean_facts(
        self, feeds: Sequence[Feed], months: Sequence[str] | None
    ) -> DataFrame | None:
        stored_by_feed = {
            feed.name: self.stored(clean_table(feed), months) for feed in feeds
        }
        if any(df is None for df in stored_by_feed.values()):
            return None
        feed_dfs = [
            df.select(lit(name).alias("feed"), "*")
            for name, df in stored_by_feed.items()
        ]
        return reduce(DataFrame.unionByName, feed_dfs)

    def clean_facts(
        self, feeds: Sequence[Feed] = FEEDS, months: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the feeds' analysis-ready facts, optionally filtered to exactly the given months (`yyyyMM`)."""
        clean_df = self._stored_clean_facts(feeds, months)
        if clean_df is None:
            clean_df = cleaning.select_clean_facts(self.traced_facts(feeds, months))
        return _filter_months(clean_df, months).drop(*self._unwanted)

    def clean_amounts(
        self, feeds: Sequence[Feed] = FEEDS, months: Sequence[str] | None = None
    ) -> DataFrame:
        """Return rows without geography columns whose totals match `clean_facts` per feed, month and product.

        Use this for reports that sum measures but do not count rows. Dropping geography early shrinks every shuffle.
        """
        clean_df = self._stored_clean_facts(feeds, months)
        if clean_df is None:
            facts = map_concurrently(
                self.spark, lambda feed: self._facts_without_place(feed, months), feeds
            )
            clean_df = self._trace(dict(zip(feeds, facts)), months).filter(col("kept"))
        amounts = _filter_months(clean_df, months).select(
            "feed", "year_month", "vmp_amp", *FACT_MEASURES, "generic_shortage"
        )
        return amounts.drop(*self._unwanted)
