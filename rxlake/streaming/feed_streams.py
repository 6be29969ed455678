"""Streaming jobs over the feeds: live aggregates, validation of incoming lines, and deduplication of resent lines.

A duplicate can arrive years after the original, so deduplication state can never expire. The stored lines act as that
state: each batch is deduplicated and checked against the fingerprints stored for its months. Unlike streaming
`dropDuplicates`, this collapses duplicates before the shuffle, so heavily repeated lines do not cause skew.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from rxlake.errors import MissingInputError
from rxlake.feeds import EPD, PCA, SCMD, Feed
from rxlake.functions.months import PARTITION, file_period, month_partition, parse_month
from rxlake.functions.numbers import TOTAL_TYPE, number_or_zero, sum_where, to_number
from rxlake.functions.text import or_empty, strip
from rxlake.operators.frames import parse_or_drop
from rxlake.operators.lookup import Lookup
from rxlake.operators.ordering import top_rows
from rxlake.operators.repeats import split_duplicate_candidates
from rxlake.plans.ingest.aggregate import conform
from rxlake.plans.ingest.incremental import key_rejection_reason
from rxlake.plans.lookups.crosswalk import products_by_presentation
from rxlake.plans.shortages.impact import build_shortage_lookup
from rxlake.sources import filesystem
from rxlake.sources.monthly_table import MonthlyTable, upsert_by
from rxlake.sources.outputs import OutputFolder
from rxlake.sources.scratch import ScratchScope, held, releases_scratch
from rxlake.sources.tables import has_table, create_small_df

_BOARD_MONTH = ["year_month", "icb_code"]

REJECTION_REASONS = ("bad_month", "blank_key", "bad_measure")

_COUNT_COLUMNS = (
    "line_count",
    *(
        f"{category}_lines"
        for category in (*REJECTION_REASONS, "accepted", "negative", "late")
    ),
)

_TOTALS_SCHEMA = f"year_month string, lines bigint, cost {TOTAL_TYPE}"


@dataclass(frozen=True)
class StreamOptions:
    """Batch size and trigger settings for a stream.

    `files_per_batch` limits the size of a micro-batch. With an `interval`, such as "5 minutes", the job runs until
    it is stopped; without one, it processes the available data and returns.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def stream_lines(
    spark: SparkSession, data_dir: str, feed: Feed, pace: StreamOptions
) -> DataFrame:
    """Read the feed as a stream with an explicit all-string schema."""
    if not has_table(spark, data_dir, feed.table):
        raise MissingInputError(f"table {feed.table} is not in {data_dir}")
    path = f"{data_dir}/{feed.table}.parquet"
    if not filesystem.is_folder(spark, path):
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        path = re.sub(r"(.)$", r"[\1]", path)
    reader = spark.readStream.schema(
        ", ".join(f"{name} string" for name in (*feed.columns, "source_file"))
    )
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    return reader.parquet(path)


def exactly_once_writer(
    stream_df: DataFrame, table: MonthlyTable, commit: Callable[..., None]
) -> DataStreamWriter:
    """Return a writer that calls `commit(batch_df, batch=batch_id)` exactly once per micro-batch.

    `commit` must record `batch` in the table's `notes`, so a committed batch is skipped if Spark replays it on restart.
    """

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes.get("batch", -1):
            commit(batch_df, batch=batch_id)
        else:
            # A stateful query updates its state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(commit_once).option(
        "checkpointLocation", f"{table.root}/progress"
    )


def run(pace: StreamOptions, writer: DataStreamWriter) -> None:
    """Run the streaming query until it finishes, fails or is interrupted."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stored_rows(table: MonthlyTable, template_df: DataFrame) -> DataFrame:
    """Read the table, or return an empty DataFrame with the schema of `template_df` if nothing is committed yet."""
    return (
        table.read()
        if table.exists
        else create_small_df(table.spark, [], template_df.schema)
    )


def stream_ingest_epd(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Merge incoming prescribing lines into the stored aggregate, and return it when the stream finishes.

    The aggregate has too many keys to keep in streaming state indefinitely, so the stored table acts as the state:
    each batch is aggregated separately and merged into the affected month partitions.
    """
    pace = StreamOptions(files_per_batch, interval)
    table = MonthlyTable(
        spark, f"{OutputFolder(spark, out_dir).root}/EPD_live_aggregate"
    )
    lines = conform(stream_lines(spark, data_dir, EPD, pace), EPD)
    sum_exprs = [F.sum(name).alias(name) for name in EPD.measures]

    def merge_totals(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(updates_df).groupBy(*EPD.keys).agg(*sum_exprs)

    def upsert_batch(batch_df: DataFrame, **notes: int) -> None:
        table.upsert(batch_df.groupBy(*EPD.keys).agg(*sum_exprs), merge_totals, **notes)

    run(pace, exactly_once_writer(lines, table, upsert_batch))
    return stored_rows(table, lines.groupBy(*EPD.keys).agg(*sum_exprs))


def aggregate_board_shortages(
    lines: DataFrame, products: Lookup, shortages: Lookup
) -> DataFrame:
    """Sum total and in-shortage dispensing lines and list cost per valid month and care board (batch or streaming)."""
    parsed_df = parse_or_drop(lines, year_month=parse_month("year_month")).select(
        "year_month",
        or_empty(strip("icb_code")).alias("icb_code"),
        strip("bnf_presentation_code").alias("bnf_code"),
        number_or_zero("nic").alias("nic"),
    )
    return (
        shortages.attach(products.attach(parsed_df))
        .groupBy(*_BOARD_MONTH)
        .agg(
            count("*").alias("line_count"),
            count_if(isnull("vmp_amp")).alias("unmapped_lines"),
            count("short_generic").alias("shortage_lines"),
            F.sum("nic").alias("nic"),
            sum_where(isnotnull("short_generic"), "nic").alias("shortage_nic"),
        )
    )


@releases_scratch
def stream_shortage_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain and return a materialized view of how much of each care board's monthly dispensing is in shortage.

    Running totals per month and board are kept in streaming state. Lookup tables are read once, at startup.
    """
    pace = StreamOptions(files_per_batch, interval)
    crosswalk = spark.read.parquet(f"{data_dir}/code_crosswalk.parquet")
    supersessions = spark.read.parquet(f"{data_dir}/vmp_supersessions.parquet")
    concessions = spark.read.parquet(f"{data_dir}/price_concessions.parquet")
    products = Lookup.measure(
        products_by_presentation(crosswalk).drop("source_file"), ["bnf_code"]
    )
    shortages = build_shortage_lookup(products.table, supersessions, concessions)
    totals = aggregate_board_shortages(
        stream_lines(spark, data_dir, PCA, pace), products, shortages
    )
    table = MonthlyTable(spark, f"{OutputFolder(spark, out_dir).root}/shortage_monitor")
    run(
        pace,
        exactly_once_writer(
            totals, table, partial(table.upsert, merge=upsert_by(_BOARD_MONTH))
        ).outputMode("update"),
    )
    return stored_rows(table, totals)


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add a `reason` column to hospital lines: the first of `REJECTION_REASONS` that applies, or null if valid."""
    quantity, cost = map(to_number, SCMD.measures.values())
    measure_reason = when(quantity.isNull() | cost.isNull(), "bad_measure")
    return lines.withColumn("reason", coalesce(key_rejection_reason(), measure_reason))


def scorecard(validated_df: DataFrame) -> DataFrame:
    """Count each source file's lines by outcome, plus accepted lines that are negative or predate the file's month."""
    is_accepted = isnull("reason")
    is_negative = least(*map(to_number, SCMD.measures.values())) < 0
    is_late = parse_month("year_month") < file_period("source_file")
    return validated_df.groupBy("source_file").agg(
        count("*").alias("line_count"),
        *(
            count_if(col("reason") == reason).alias(f"{reason}_lines")
            for reason in REJECTION_REASONS
        ),
        count_if(is_accepted).alias("accepted_lines"),
        count_if(is_accepted & is_negative).alias("negative_lines"),
        count_if(is_accepted & is_late).alias("late_lines"),
    )


class ValidatedLinesStore:
    """Stores hospital lines under `root`: accepted lines in `table`, plus quarantine and scorecard side tables.

    Each batch is committed to all three atomically, so they stay consistent if a run is interrupted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = MonthlyTable(spark, root)

    def add(self, lines: DataFrame, **notes: int) -> None:
        """Validate and commit a batch, reading it once. Scorecard counts change only for files in this batch."""
        with held(with_rejection_reason(lines)) as validated_df:
            counts = self.table.write_page("scorecard", scorecard(validated_df))
            rejected = self.table.write_page(
                "quarantine", validated_df.filter(col("reason").isNotNull())
            )
            self.table.append(
                validated_df.filter(col("reason").isNull()).drop("reason"),
                **counts.note,
                **rejected.note,
                **notes,
            )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines as received, with their `reason`."""
        columns = (*SCMD.columns, "source_file", "reason")
        return self.table.read_pages(
            "quarantine", ", ".join(f"{name} string" for name in columns)
        )

    def scorecard(self) -> DataFrame:
        """Return the counts for each source file, summed across all batches."""
        schema = ", ".join(
            ["source_file string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
        )
        return (
            self.table.read_pages("scorecard", schema)
            .groupBy("source_file")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )


def stream_file_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Split incoming hospital lines into accepted and quarantined lines, and return the per-file scorecard.

    Use `ValidatedLinesStore` to read all three from `SCMD_checked_lines` in the output directory.
    """
    pace = StreamOptions(files_per_batch, interval)
    store = ValidatedLinesStore(
        spark, f"{OutputFolder(spark, out_dir).root}/SCMD_checked_lines"
    )
    run(
        pace,
        exactly_once_writer(
            stream_lines(spark, data_dir, SCMD, pace), store.table, store.add
        ),
    )
    return store.scorecard()


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash string columns with SHA-256, encoding them as a JSON array so null is distinct from any string."""
    return unhex(sha2(to_json(array(*columns)), 256))


def _aggregate_monthly_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(or_empty("year_month").alias("year_month")).agg(
        count("*").alias("lines"), F.sum(number_or_zero("actual_cost")).alias("cost")
    )


def append_deduplicated_lines(
    table: MonthlyTable, lines: DataFrame, **notes: int
) -> None:
    """Append distinct lines not already in the table and record the monthly totals received, in a single commit.

    A line with a unique natural key cannot be a duplicate, so it is appended without a shuffle.
    """
    received = table.write_page(
        "received",
        _aggregate_monthly_totals(lines),
        months=collect_set(month_partition()),
        lines=F.sum("lines"),
    )
    existing_df = table.read(set(received.measured["months"])) if table.exists else None
    dedup_cols = {"fingerprint": fingerprint(EPD.columns), PARTITION: month_partition()}
    with ScratchScope():
        unique_df, candidates_df = split_duplicate_candidates(
            lines, EPD.line_key, received.measured["lines"] or 0, existing_df
        )
        hashed_df = candidates_df.withColumns({**dedup_cols, "is_new": lit(True)})
        if existing_df is not None:
            seen_df = existing_df.select(
                "fingerprint",
                month_partition().alias(PARTITION),
                lit(False).alias("is_new"),
            )
            hashed_df = hashed_df.unionByName(seen_df, allowMissingColumns=True)
        # Existing fingerprints sort first, so their incoming duplicates are dropped.
        deduped_df = top_rows(
            hashed_df,
            ["is_new", "source_file"],
            1,
            "copy_no",
            per=[PARTITION, "fingerprint"],
        )
        new_df = deduped_df.filter(col("is_new")).drop("is_new", "copy_no")
        table.append(
            unique_df.withColumns(dedup_cols).unionByName(new_df),
            **received.note,
            **notes,
        )


def stream_drop_resent_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Store deduplicated prescribing lines; return kept and dropped line counts and cost per raw `year_month` value.

    Lines are duplicates if they match on every column except `source_file`.
    """
    pace = StreamOptions(files_per_batch, interval)
    table = MonthlyTable(
        spark, f"{OutputFolder(spark, out_dir).root}/EPD_distinct_lines"
    )
    lines = stream_lines(spark, data_dir, EPD, pace)
    run(
        pace,
        exactly_once_writer(
            lines,
            table,
            lambda df, **notes: append_deduplicated_lines(table, df, **notes),
        ),
    )

    received_totals = (
        table.read_pages("received", _TOTALS_SCHEMA)
        .groupBy("year_month")
        .agg(F.sum("lines").alias("lines"), F.sum("cost").alias("cost"))
    )
    deduped_totals = _aggregate_monthly_totals(stored_rows(table, lines)).toDF(
        "year_month", "kept_lines", "kept_cost"
    )
    return received_totals.join(deduped_totals, "year_month").select(
        "year_month",
        "kept_lines",
        (col("lines") - col("kept_lines")).alias("dropped_lines"),
        "kept_cost",
        (col("cost") - col("kept_cost")).alias("dropped_cost"),
    )
