"""Incremental updates to stored aggregates: load new files and upsert revisions without a full rebuild."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from rxlake.feeds import PCA, SCMD, Feed
from rxlake.functions.months import parse_month
from rxlake.functions.numbers import TOTAL_TYPE, number_or_zero
from rxlake.functions.text import is_blank, strip
from rxlake.operators.ordering import last_per_key
from rxlake.plans.ingest.aggregate import conform
from rxlake.session import run_concurrently
from rxlake.sources import filesystem
from rxlake.sources.monthly_table import MonthlyTable
from rxlake.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

_KEY = list(SCMD.keys)
_MEASURE_FIELDS = f"total_quantity: {TOTAL_TYPE}, actual_cost: {TOTAL_TYPE}"
_PROVISIONAL_TYPE = f"struct<{_MEASURE_FIELDS}>"
# Structs compare field by field, so the greatest revision has the latest `published_at`, with ties broken by `row_ord`.
_REVISION_TYPE = f"struct<published_at: timestamp, row_ord: bigint, {_MEASURE_FIELDS}>"


class IncrementalAggregate:
    """A feed's aggregate stored under `root`, with a ledger of the files loaded into it.

    The ledger is committed atomically with the data, so each file is counted exactly once, even if it is resubmitted
    or a run is interrupted.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        self.spark, self.feed = spark, feed
        self.table = MonthlyTable(spark, root)

    def loaded_files(self) -> DataFrame:
        """Return the ledger: every loaded `source_file` with its `line_count`."""
        return self.table.read_pages("ledger", "source_file string, line_count bigint")

    def load(self, input_lines: DataFrame) -> int:
        """Load the lines of files that are not yet in the ledger, and return the number of new files."""
        files = input_lines.groupBy("source_file").agg(count("*").alias("line_count"))
        new_files, metrics, ledger_metadata = self.table.write_page(
            "ledger",
            files.join(self.loaded_files(), "source_file", "left_anti"),
            count=count("*"),
            least=F.min("source_file"),
            greatest=F.max("source_file"),
        )
        log.info("%s: %d new files", self.feed.name, metrics["count"])
        if metrics["count"] or not self.table.exists:
            # The range predicate lets the scan skip data from previously loaded files.
            lines_in_range = input_lines.filter(
                col("source_file").between(metrics["least"], metrics["greatest"])
            )
            lines = conform(
                lines_in_range.join(new_files, "source_file", "left_semi"),
                self.feed,
                "source_file",
            )
            lines_with_count = lines.withColumn("line_count", lit(1))
            file_sums = lines_with_count.groupBy(*self.feed.keys, "source_file").agg(
                *(F.sum(name).alias(name) for name in self.feed.measures),
                F.sum("line_count").alias("line_count"),
            )
            file_sums = file_sums.withColumns(
                {"first_file": col("source_file"), "last_file": col("source_file")}
            )
            self.table.upsert(
                self._combine(file_sums),
                lambda stored, changes: self._combine(stored.unionByName(changes)),
                **ledger_metadata,
            )
        return metrics["count"]

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.feed.keys).agg(
            *(F.sum(name).alias(name) for name in (*self.feed.measures, "line_count")),
            F.min("first_file").alias("first_file"),
            F.max("last_file").alias("last_file"),
        )


def incremental_month_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    monthly_runs: int = 2,
) -> DataFrame:
    """Incrementally load dispensing files in delivery order, and return the stored aggregate.

    Older files are backfilled in one batch, then the latest `monthly_runs` files are loaded one at a time. A final
    pass over all files loads any that are still missing from the ledger.
    """
    lines = spark.read.parquet(f"{data_dir}/{PCA.table}.parquet")
    aggregate = IncrementalAggregate(
        spark, f"{OutputFolder(spark, out_dir).root}/PCA_incremental", PCA
    )
    file_col = col("source_file")
    latest_files = sorted(
        row.source_file
        for row in lines.select(file_col)
        .distinct()
        .orderBy(file_col.desc())
        .take(monthly_runs)
    )
    if latest_files:
        aggregate.load(lines.filter(file_col < latest_files[0]))
    for file in latest_files:
        aggregate.load(lines.filter(file_col == file))
    aggregate.load(lines)
    return aggregate.table.read()


def key_rejection_reason() -> Column:
    """Return the reason a hospital line's key is invalid (`bad_month` or `blank_key`), or null if it is valid."""
    has_blank_key = is_blank("ods_code") | is_blank("vmp_snomed_code")
    return when(parse_month("year_month").isNull(), "bad_month").when(
        has_blank_key, "blank_key"
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with invalid keys, unchanged except for an added `reason` column."""
    return lines.withColumn("reason", key_rejection_reason()).filter(
        col("reason").isNotNull()
    )


def _parse_valid_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
    return lines.filter(key_rejection_reason().isNull()).select(
        *(strip(source).alias(key) for key, source in SCMD.keys.items()),
        *(
            number_or_zero(source).alias(measure)
            for measure, source in SCMD.measures.items()
        ),
        *extra_cols,
    )


def _select_provisional_and_revision(
    df: DataFrame, provisional: Column, revision: Column
) -> DataFrame:
    return df.select(
        *_KEY,
        provisional.cast(_PROVISIONAL_TYPE).alias("provisional"),
        revision.cast(_REVISION_TYPE).alias("revision"),
    )


def _merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        stored.alias("stored")
        .join(changes.alias("changes"), _KEY, "full")
        .select(
            *_KEY,
            coalesce("changes.provisional", "stored.provisional").alias("provisional"),
            greatest("changes.revision", "stored.revision").alias("revision"),
        )
    )


class HospitalMeasuresTable:
    """Hospital measures by month, trust and generic product, stored under `root`.

    Each key stores both its provisional measures and its latest revision, so applying revisions is idempotent and
    independent of ordering and batching.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = MonthlyTable(spark, root)

    def store_provisional(self, lines: DataFrame, **metadata: str) -> None:
        """Overwrite the provisional measures with a full snapshot's totals. Absent keys are dropped unless revised."""
        sums = (
            _parse_valid_lines(lines)
            .groupBy(*_KEY)
            .agg(*(F.sum(name).alias(name) for name in SCMD.measures))
        )
        measures = _select_provisional_and_revision(
            sums, struct(*SCMD.measures), lit(None)
        )
        if self.table.exists:
            revised = self.table.read().filter(col("revision").isNotNull())
            measures = _merge(
                _select_provisional_and_revision(revised, lit(None), col("revision")),
                measures,
            )
        self.table.replace(measures, **metadata)

    def apply_revisions(self, revisions: DataFrame) -> None:
        """Upsert the latest revision per key, by `published_at` and `row_ord`. Only affected months are rewritten."""
        order_cols = ["published_at", "row_ord"]
        latest = last_per_key(
            _parse_valid_lines(revisions, *order_cols), _KEY, *order_cols
        )
        self.table.upsert(
            _select_provisional_and_revision(
                latest, lit(None), struct(*order_cols, *SCMD.measures)
            ),
            _merge,
        )

    def current(self) -> DataFrame:
        """Return the current measures with their `status` (provisional, updated or inserted) and `published_at`."""
        status = (
            when(isnull("revision"), "provisional")
            .when(isnull("provisional"), "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            *_KEY,
            *(
                coalesce(f"revision.{name}", f"provisional.{name}").alias(name)
                for name in SCMD.measures
            ),
            status.alias("status"),
            "revision.published_at",
        )


def merge_hospital_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the provisional hospital measures, apply the latest published revisions, and return the result.

    Lines from either table with an invalid month or a blank trust or product code are quarantined in `SCMD_rejected`.
    """
    lines = spark.read.parquet(f"{data_dir}/{SCMD.table}.parquet")
    revisions = spark.read.parquet(f"{data_dir}/scmd_revisions.parquet")
    output = OutputFolder(spark, out_dir)
    measures = HospitalMeasuresTable(spark, f"{output.root}/SCMD_revised")

    def merge_revisions() -> None:
        fingerprint = filesystem.path_fingerprint(
            spark, f"{data_dir}/{SCMD.table}.parquet"
        )
        if measures.table.notes.get("provisional") != fingerprint:
            measures.store_provisional(lines, provisional=fingerprint)
        measures.apply_revisions(revisions)

    rejected = get_rejected_lines(lines).unionByName(
        get_rejected_lines(revisions), allowMissingColumns=True
    )
    run_concurrently(
        spark, merge_revisions, lambda: output.save("SCMD_rejected", rejected)
    )
    return measures.current()
