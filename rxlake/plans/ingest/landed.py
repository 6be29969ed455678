"""Ingest landed CSV files and keep their aggregates in sync as files are added, overwritten or removed.

An overwritten file's previous contribution cannot be recomputed, so per-file partial sums are stored in
`FEED_file_sums`, partitioned by month. Later runs parse only new and changed files, re-aggregate only the months
affected by the old or new file contents, and carry over the other months unchanged.

The aggregate and its manifest are committed atomically, so an interrupted run leaves the previous version current.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    lit,
    split,
    struct,
)

from rxlake.errors import MissingInputError
from rxlake.feeds import FEED_NAMES, Feed, get_feeds
from rxlake.functions.months import PARTITION, file_period, month_partition
from rxlake.functions.numbers import TOTAL_TYPE, null_to_zero
from rxlake.functions.text import file_name
from rxlake.operators.lookup import Lookup
from rxlake.plans.ingest.aggregate import COMMON_SCHEMA, union_aggregates
from rxlake.plans.ingest.delivery import (
    FILE_METADATA_COLUMNS,
    FeedBatch,
    LandingSource,
    get_landing_source,
)
from rxlake.plans.ingest.jobs import (
    LEDGER_SCHEMA,
    IngestResult,
    aggregate_table,
    file_summary_exprs,
    store_aggregate,
    sum_by_key,
    merge_partial_sums,
)
from rxlake.plans.ingest.manifest import (
    CHANGED,
    DIFFERENCES,
    MANIFEST,
    MANIFEST_SCHEMA,
    NEW,
    UNCHANGED,
    diff_manifest,
    format_status_counts,
    landing_path_key,
    read_manifest,
)
from rxlake.session import map_concurrently, run_concurrently
from rxlake.sources.outputs import OutputFolder, by_month, new_version
from rxlake.sources.scratch import materialize_with_metrics, releases_scratch
from rxlake.sources.tables import create_small_df

log = logging.getLogger(__name__)

SYNC_SCHEMA = (
    f"path string, feed string, status string, records_before long, records_after long, cost_before {TOTAL_TYPE}, "
    f"cost_after {TOTAL_TYPE}, stored_rows long, stored_cost {TOTAL_TYPE}"
)

Outcome = TypeVar("Outcome")


class LandedFeed:
    """Maintains one feed's aggregate in an output folder from its landed files."""

    def __init__(self, landing: LandingSource, feed: Feed, output: OutputFolder):
        self.landing = landing
        self.feed = feed
        self.output = output
        self._sums_folder = f"{output.root}/{feed.name}_file_sums"

    def rebuild(self) -> IngestResult:
        """Rebuild the stored aggregate from all files. Raises `MissingInputError` if there are none."""
        batch = self.landing.read(self.feed, partial(sum_by_key, self.feed))
        version = new_version()
        manifest, summary = self._summarise(self._manifest_of(batch, version))
        if not summary["count"]:
            raise MissingInputError(f"feed {self.feed.name} has no input")
        self._keep_record(batch, version)
        return self._store(
            by_month(merge_partial_sums(batch.rows, self.feed)),
            manifest,
            summary,
            version,
        )

    def sync(self) -> DataFrame:
        """Refresh the aggregate if it is missing or stale, and return a report of all current and removed files."""
        spark = self.output.spark
        manifest = read_manifest(self.output, self.feed)
        if manifest is None:
            self.rebuild()
            diff = diff_manifest(
                create_small_df(spark, [], MANIFEST_SCHEMA),
                read_manifest(self.output, self.feed),
            )
        else:
            count_exprs = {
                status: count_if(col("status") == status) for status in DIFFERENCES
            }
            diff, status_counts = materialize_with_metrics(
                diff_manifest(manifest, self.landing.listing(self.feed)), **count_exprs
            )
            if any(status_counts.values()):
                log.warning(
                    "%s has gone stale; files: %s",
                    aggregate_table(self.feed),
                    format_status_counts(status_counts),
                )
                self.output.note(
                    "stale_aggregates", feed=self.feed.name, **status_counts
                )
                self._update(diff)
        return self._report(diff)

    def _update(self, diff: DataFrame) -> None:
        feed = self.feed
        status = col("status")
        version = new_version()
        batch = self.landing.read(
            feed, partial(sum_by_key, feed), diff.filter(status.isin(NEW, CHANGED))
        )
        unchanged = diff.filter(status == UNCHANGED).drop("status")
        manifest, summary = self._summarise(
            unchanged.unionByName(self._manifest_of(batch, version))
        )
        self._keep_record(batch, version)

        new_entries = manifest.filter(col("sums_version") == version)
        stale_entries = diff.filter(status != UNCHANGED)
        months = (
            new_entries.select(explode("months"))
            .union(stale_entries.select(explode("months")))
            .distinct()
        )
        affected_months = [month for (month,) in months.collect()]
        sums = batch.rows.unionByName(
            self._stored_sums(unchanged, affected_months, batch.rows)
        )
        unaffected_rows = self.output.load_partitions(aggregate_table(feed)).filter(
            ~col(PARTITION).isin(affected_months)
        )
        self._store(
            by_month(merge_partial_sums(sums, feed)).unionByName(unaffected_rows),
            manifest,
            summary,
            version,
        )

    def _manifest_of(self, batch: FeedBatch, version: str) -> DataFrame:
        # Group first so each distinct `year_month` string is parsed once per file rather than once per row.
        cost_by_raw_month = batch.rows.groupBy("path", "year_month").agg(
            F.sum(self.feed.cost).alias("cost")
        )
        file_stats = cost_by_raw_month.groupBy("path").agg(
            F.sum("cost").alias("cost"),
            array_sort(collect_set(month_partition())).alias("months"),
        )
        return batch.files.join(file_stats, "path", "left").select(
            "path",
            *FILE_METADATA_COLUMNS,
            col("raw_row_count").alias("records"),
            null_to_zero("cost").alias("cost"),
            "months",
            lit(version).alias("sums_version"),
        )

    def _summarise(self, manifest: DataFrame) -> tuple[DataFrame, dict]:
        return materialize_with_metrics(
            manifest,
            **file_summary_exprs(col("records"), file_period(file_name("path"))),
        )

    def _keep_record(self, batch: FeedBatch, version: str) -> None:
        """Write the per-file partial sums and append to the file audit log."""
        writer = by_month(batch.rows).write.partitionBy(PARTITION)
        run_concurrently(
            self.output.spark,
            partial(writer.parquet, f"{self._sums_folder}/{version}"),
            partial(self.output.append_log, "file_audit", batch.audit()),
        )

    def _stored_sums(
        self, manifest: DataFrame, months: Collection[str], template_df: DataFrame
    ) -> DataFrame:
        """Read the partial sums of the manifest's files for the given months, scanning only the required partitions."""
        file_months = manifest.select(
            "path", "sums_version", explode("months").alias("month")
        )
        file_months = file_months.filter(col("month").isin(list(months)))
        partitions = file_months.select("sums_version", "month").distinct().collect()
        if not partitions:
            return template_df.limit(0)
        partition_paths = [
            f"{self._sums_folder}/{version}/{PARTITION}={month}"
            for version, month in partitions
        ]
        version = element_at(split("_metadata.file_path", "/"), -3)
        sums = (
            self.output.spark.read.schema(template_df.schema)
            .parquet(*partition_paths)
            .withColumn("sums_version", version)
        )
        current_versions = Lookup.measure(
            file_months.drop("month").distinct(), ["path", "sums_version"]
        )
        return current_versions.attach(sums, "left_semi").drop("sums_version")

    def _store(
        self, aggregate: DataFrame, manifest: DataFrame, summary: dict, version: str
    ) -> IngestResult:
        origin = {
            landing_path_key(self.feed): self.landing.location,
            f"{self.feed.name} ingest": version,
        }
        return store_aggregate(
            self.feed, aggregate, summary, self.output, origin, {MANIFEST: manifest}
        )

    def _report(self, diff: DataFrame) -> DataFrame:
        aggregate = self.output.load(aggregate_table(self.feed))
        current_stats = read_manifest(self.output, self.feed).select(
            "path", struct("records", "cost").alias("after")
        )
        return diff.join(current_stats, "path", "left").select(
            "path",
            lit(self.feed.name).alias("feed"),
            "status",
            null_to_zero("records").alias("records_before"),
            null_to_zero("after.records").alias("records_after"),
            null_to_zero("cost").alias("cost_before"),
            null_to_zero("after.cost").alias("cost_after"),
            aggregate.select(count("*")).scalar().alias("stored_rows"),
            aggregate.select(null_to_zero(F.sum(self.feed.cost)))
            .scalar()
            .alias("stored_cost"),
        )


def _for_each_feed(
    action: Callable[[LandedFeed], Outcome],
    landing: LandingSource,
    feeds: Sequence[str],
    output: OutputFolder,
) -> dict[Feed, Outcome]:
    """Run `action` on each feed concurrently and return the successful results.

    Failures are logged. If no feed succeeds, the first error other than `MissingInputError` is raised.
    """

    def try_action(feed: Feed) -> Outcome | Exception:
        try:
            return action(LandedFeed(landing, feed, output))
        except Exception as error:
            output.report_failed_feed(feed.name, error)
            return error

    selected_feeds = get_feeds(feeds)
    results = dict(
        zip(selected_feeds, map_concurrently(output.spark, try_action, selected_feeds))
    )
    succeeded = {
        feed: result
        for feed, result in results.items()
        if not isinstance(result, Exception)
    }
    errors = [
        results[feed]
        for feed in selected_feeds
        if not (feed in succeeded or isinstance(results[feed], MissingInputError))
    ]
    if errors and not succeeded:
        raise errors[0]
    return succeeded


def sync_feeds(
    landing: LandingSource, output: OutputFolder, feeds: Sequence[str] = FEED_NAMES
) -> DataFrame:
    """Sync feeds from an existing `LandingSource` (a folder or table of files). See `sync_landed_files`."""
    reports = _for_each_feed(LandedFeed.sync, landing, feeds, output).values()
    return reduce(
        DataFrame.unionByName, reports, create_small_df(output.spark, [], SYNC_SCHEMA)
    )


@releases_scratch
def ingest_feed_files(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    feeds: Sequence[str] = FEED_NAMES,
) -> DataFrame:
    """Ingest the landed monthly CSV files of the selected feeds and return the union of their stored aggregates.

    Columns may be reordered, renamed, added or missing from file to file. A feed that fails or has no files
    is recorded in the `feed_failures` log and does not stop the others. Each aggregate is stored with a manifest of
    its files, which downstream jobs use to detect staleness.
    """
    ingested = _for_each_feed(
        LandedFeed.rebuild,
        get_landing_source(spark, base_dir),
        feeds,
        OutputFolder(spark, out_dir),
    )
    if not ingested:
        return create_small_df(spark, [], COMMON_SCHEMA)
    return union_aggregates(
        {feed: result.aggregate for feed, result in ingested.items()}
    )


@releases_scratch
def ingest_run_ledger(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    feeds: Sequence[str] = FEED_NAMES,
) -> DataFrame:
    """Ingest the landed files and return this run's ledger records: periods, input and output row counts, and paths."""
    output = OutputFolder(spark, out_dir)
    ingested = _for_each_feed(
        LandedFeed.rebuild, get_landing_source(spark, base_dir), feeds, output
    )
    return output.stamp(
        create_small_df(
            spark, [result.record for result in ingested.values()], LEDGER_SCHEMA
        )
    )


@releases_scratch
def sync_landed_files(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    feeds: Sequence[str] = FEED_NAMES,
) -> DataFrame:
    """Update the aggregates in `out_dir` to match a full ingest, reading only new and changed landed files.

    Returns one row per current or removed file. Its `status` is `new`, `removed`, `changed` or `unchanged`, based on
    size, modification time and, for a table of files, content. Each row also has the file's record count and cost
    before and after the sync (0 if absent or unreadable), and the row count and cost of the feed's stored aggregate.
    Stale aggregates are reported in the `stale_aggregates` log. No tables are written for a feed with no file changes.
    """
    return sync_feeds(
        get_landing_source(spark, base_dir), OutputFolder(spark, out_dir), feeds
    )
