"""Ingest jobs: validate landed files, aggregate each feed, store the result, and write audit logs."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from rxlake.errors import MissingColumnsError, MissingInputError
from rxlake.feeds import EPD, FEEDS, MEASURES, PCA, SCMD, Feed
from rxlake.functions.numbers import null_to_zero, to_number
from rxlake.functions.text import is_blank, null_if_token
from rxlake.operators.ordering import EXAMPLE_COUNT, join_with_pipe
from rxlake.plans.ingest.aggregate import conform, select_keys_and_measures
from rxlake.plans.ingest.delivery import (
    FeedBatch,
    count_records,
    batch_from_lines,
    header_or_empty,
    get_landing_source,
)
from rxlake.session import map_concurrently
from rxlake.sources.outputs import OutputFolder, by_month
from rxlake.sources.scratch import releases_scratch
from rxlake.sources.tables import create_small_df, table_fingerprints

NO_PERIOD = "000000"
LEDGER_SCHEMA = (
    "feed string, period_lo string, period_hi string, file_count bigint, total_input_rows bigint, "
    "aggregated_rows bigint, csv_output string, parquet_output string"
)

# Cell types in increasing precedence: a column's inferred type is the maximum over its cells.
_BLANK, _NUMBER, _TEXT = range(3)


class LedgerRecord(NamedTuple):
    """The inputs and outputs of one ingest run for one feed."""

    feed: str
    period_lo: str
    period_hi: str
    file_count: int
    total_input_rows: int
    aggregated_rows: int
    csv_output: str
    parquet_output: str


class IngestResult(NamedTuple):
    """A feed's stored aggregate and its ledger record."""

    aggregate: DataFrame
    record: LedgerRecord


def aggregate_table(feed: Feed) -> str:
    """Return the name of the feed's aggregate table in an output folder."""
    return f"{feed.name}_aggregate"


def sum_by_key(feed: Feed, records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the feed's measures, grouped by `by` and the feed's keys. Acts as a `Reducer` once `feed` is bound."""
    return (
        conform(records, feed, *by, "record_count")
        .groupBy(*by, *feed.keys)
        .agg(
            *(F.sum(name).alias(name) for name in feed.measures),
            F.sum("record_count").alias("record_count"),
        )
    )


def merge_partial_sums(
    sums: DataFrame, feed: Feed, keys_repeat: bool = True
) -> DataFrame:
    """Merge partial sums from `sum_by_key` into the final aggregate.

    Keys repeat only after partial aggregation. If they are already unique, pass `keys_repeat=False`: regrouping
    would make a task hold the rows three times.
    """
    totals = (
        sums.groupBy(*feed.keys).agg(
            *(F.sum(name).alias(name) for name in feed.measures)
        )
        if keys_repeat
        else sums
    )
    return select_keys_and_measures(totals, feed.keys, MEASURES)


def file_summary_exprs(records: Column, period: Column) -> dict[str, Column]:
    """Return aggregate expressions for a feed's file `count`, total `rows`, and `first` and `last` period."""
    return {
        "count": F.count("*"),
        "rows": null_to_zero(F.sum(records)),
        "first": F.min(period),
        "last": F.max(period),
    }


def store_aggregate(
    feed: Feed,
    aggregate: DataFrame,
    files: Mapping[str, Any],
    output: OutputFolder,
    origin: Mapping[str, str],
    beside: Mapping[str, DataFrame] | None = None,
) -> IngestResult:
    """Store an aggregate as `FEED_first_last_agg` and append a record to the run ledger.

    `aggregate` must be prepared with `by_month`, and `files` holds the results of `file_summary_exprs`.
    """
    first_period = files["first"] or NO_PERIOD
    last_period = files["last"] or NO_PERIOD
    stem = f"{feed.name}_{first_period}_{last_period}_agg"
    saved = output.save(
        aggregate_table(feed),
        aggregate,
        stem,
        monthly=True,
        origin=origin,
        beside=beside,
    )
    record = LedgerRecord(
        feed.name,
        first_period,
        last_period,
        files["count"],
        files["rows"],
        saved.row_count,
        saved.csv_path,
        saved.parquet_path,
    )
    output.note("run_ledger", **record._asdict())
    output.append_csv_log(
        "run_ledger", create_small_df(output.spark, [record], LEDGER_SCHEMA)
    )
    return IngestResult(saved.rows, record)


def ingest_lines(
    lines: DataFrame, feed: Feed, output: OutputFolder, origin: Mapping[str, str]
) -> IngestResult:
    """Audit the source files of `lines`, then aggregate the lines and store the result."""
    batch = batch_from_lines(lines, feed, partial(sum_by_key, feed))
    summary = output.append_log(
        "file_audit",
        batch.audit(),
        **file_summary_exprs(col("raw_row_count"), col("period")),
    )
    if not summary["count"]:
        raise MissingInputError(f"feed {feed.name} has no input")
    return store_aggregate(
        feed,
        by_month(merge_partial_sums(batch.rows, feed, keys_repeat=False)),
        summary,
        output,
        origin,
    )


def ingest_table(
    spark: SparkSession, data_dir: str, feed: Feed, out_dir: str | None = None
) -> DataFrame:
    """Ingest a feed's source table and return the stored aggregate. Raises `MissingInputError` if there is no input."""
    origin = table_fingerprints(spark, data_dir, [feed.table])
    if feed.table not in origin:
        raise MissingInputError(f"table {feed.table} is not in {data_dir}")
    lines = spark.read.parquet(f"{data_dir}/{feed.table}.parquet")
    return ingest_lines(lines, feed, OutputFolder(spark, out_dir), origin).aggregate


def ingest_epd(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate primary-care prescribing by month, region, care board and presentation, and store the result."""
    return ingest_table(spark, data_dir, EPD, out_dir)


def ingest_pca(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate dispensing by month, region, care board and presentation, and store the result."""
    return ingest_table(spark, data_dir, PCA, out_dir)


def ingest_scmd(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate hospital medicine issues by month, trust and generic product, and store the result.

    Stock returns and cost outliers are neither filtered nor capped.
    """
    return ingest_table(spark, data_dir, SCMD, out_dir)


@releases_scratch
def feed_file_audit(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log and return the period, record count and schema drift of every landed feed file, without ingesting it."""
    read_batch = get_landing_source(spark, base_dir).read
    output = OutputFolder(spark, out_dir)
    audits = map_concurrently(
        spark, lambda feed: read_batch(feed, count_records).audit(), FEEDS
    )
    audit = output.save(
        "file_audit", reduce(DataFrame.unionByName, audits), csv=False
    ).rows
    output.append_log("file_audit", audit)
    return audit.drop("columns_renamed", "problem")


def _missing_columns(feed: Feed) -> Column:
    """Return a file's missing required columns, pipe-delimited. Aliased columns use the alias, their common name."""
    header = header_or_empty()
    accepted_headers = sorted(
        (list(feed.headers_of(name)) for name in feed.required_columns),
        key=lambda names: names[-1],
    )
    return join_with_pipe(
        array(
            *(
                when(~arrays_overlap(header, lit(names)), names[-1])
                for names in accepted_headers
            )
        )
    )


def _infer_cell_type(cell: Column) -> Column:
    return (
        when(to_number(cell).isNotNull(), _NUMBER)
        .when(is_blank(null_if_token(cell)), _BLANK)
        .otherwise(_TEXT)
    )


def kinds_of_cells(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count records per distinct array of inferred cell types (`kinds`), which has low cardinality within a file."""
    return (
        records.withColumn("kinds", transform("cells", _infer_cell_type))
        .groupBy(*by, "kinds")
        .agg(F.sum("record_count").alias("record_count"))
    )


def check_batch_schema(batch: FeedBatch) -> DataFrame:
    """Return each file's missing required columns and column counts by type, for a batch read with `kinds_of_cells`."""
    files = batch.files.select(
        "path",
        _missing_columns(batch.feed).alias("missing_columns"),
        size(header_or_empty()).alias("width"),
    )
    column_types = (
        batch.rows.select("path", posexplode("kinds"))
        .groupBy("path", "pos")
        .agg(F.max("col").alias("kind"))
    )
    types_by_file = column_types.groupBy("path").agg(
        collect_list(struct("pos", "kind")).alias("columns")
    )
    header_columns = F.filter("columns", lambda column: column["pos"] < col("width"))
    numeric_count = null_to_zero(
        array_size(F.filter(header_columns, lambda column: column["kind"] == _NUMBER))
    )
    text_count = null_to_zero(
        array_size(F.filter(header_columns, lambda column: column["kind"] == _TEXT))
    )
    return files.join(types_by_file, "path", "left").select(
        "path",
        lit(batch.feed.name).alias("feed"),
        "missing_columns",
        (col("missing_columns") == "").alias("is_valid"),
        numeric_count.alias("numeric_columns"),
        text_count.alias("text_columns"),
        (col("width") - numeric_count - text_count).alias("empty_columns"),
    )


def _raise_if_invalid(results: DataFrame) -> None:
    invalid_files = results.filter(~col("is_valid"))
    count, missing_lists = invalid_files.agg(
        F.count("*"), collect_set("missing_columns")
    ).first()
    if count:
        missing_names = ", ".join(
            sorted({name for names in missing_lists for name in names.split("|")})
        )
        sample = invalid_files.orderBy("path").take(EXAMPLE_COUNT)
        examples = "; ".join(
            f"{file.path} lacks {file.missing_columns}" for file in sample
        )
        raise MissingColumnsError(
            f"{count} files lack required columns ({missing_names}). The first {len(sample)}: {examples}"
        )


@releases_scratch
def required_columns_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the header of every landed feed file, and count its numeric, text and empty columns.

    An empty or non-UTF-8 file is treated as missing every column. With `strict`, any invalid file raises
    `MissingColumnsError`, reporting the number of invalid files and every column missing from at least one of them.
    """
    read_batch = get_landing_source(spark, data_dir).read
    feed_results = map_concurrently(
        spark, lambda feed: check_batch_schema(read_batch(feed, kinds_of_cells)), FEEDS
    )
    results = reduce(DataFrame.unionByName, feed_results)
    if strict:
        _raise_if_invalid(results)
    return results
