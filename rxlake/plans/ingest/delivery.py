"""Read a feed's delivered data from a table of records, a table of files or a directory of files.

Files are parsed once. Each job supplies a reducer for the records, and a single pass produces both the reduced result
and the per-file metadata.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bit_or,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from rxlake.feeds import MEASURES, Feed
from rxlake.functions.headers import find_position_by_priority
from rxlake.functions.months import file_period
from rxlake.functions.numbers import sum_where
from rxlake.functions.text import file_name, matches_glob
from rxlake.operators.frames import require_columns
from rxlake.operators.lookup import Lookup
from rxlake.operators.ordering import join_with_pipe
from rxlake.sources import delimited, filesystem
from rxlake.sources.csv_folder import (
    BAD_BYTES,
    LEADING_QUOTE,
    LIKE_HEADER,
    OPEN_QUOTE,
    CsvFiles,
    has_flag_bit,
)
from rxlake.sources.scratch import materialize
from rxlake.sources.tables import has_table, create_small_df

# Columns used to detect changes to a landed file.
FILE_METADATA_COLUMNS = ("size", "modified_at", "checksum")
FILE_METADATA_SCHEMA = "path string, size long, modified_at timestamp, checksum string"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Takes records with the feed's columns, all `cells` if they come from files, and a `record_count` of 1. The result
# must preserve the grouping columns named by the second argument and each group's total `record_count`.
Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]


class FeedBatch(NamedTuple):
    """A feed's `files` (`path`, `header`, `problem`, `raw_row_count`) and the reduced `rows` from readable files.

    Landed files also include `FILE_METADATA_COLUMNS`.
    """

    feed: Feed
    files: DataFrame
    rows: DataFrame

    def audit(self) -> DataFrame:
        """Report each file's period, record count and header differences from the common schema.

        Names are compared before any renaming, so a renamed column is listed as both added and dropped;
        `columns_renamed` gives the source-to-target mapping.
        """
        audit_names = {
            name: self.feed.audit_names.get(name, name.upper())
            for name in (*self.feed.keys, *MEASURES)
        }
        target_cols = list(audit_names.values())
        header = header_or_empty()
        renames = (
            when(
                array_contains(header, source.upper()),
                f"{source.upper()}>{audit_names[name]}",
            )
            for name, source in {**self.feed.keys, **self.feed.measures}.items()
            if source.upper() != audit_names[name]
        )
        return self.files.select(
            "path",
            lit(self.feed.name).alias("feed"),
            file_period(file_name("path")).alias("period"),
            "raw_row_count",
            join_with_pipe(header).alias("present_columns"),
            join_with_pipe(array_except(lit(target_cols), header)).alias(
                "columns_added"
            ),
            join_with_pipe(
                F.filter(header, lambda name: ~name.isin(target_cols))
            ).alias("columns_dropped"),
            join_with_pipe(array(*renames)).alias("columns_renamed"),
            "problem",
        )


def header_or_empty() -> Column:
    """Return the file's header, or an empty array if the file is unreadable."""
    return coalesce("header", array().cast("array<string>"))


def count_records(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count records per group. This is the reducer for jobs that only need file metadata."""
    return records.groupBy(*by).agg(F.sum("record_count").alias("record_count"))


def _column_positions(feed: Feed) -> list[Column]:
    return [
        find_position_by_priority("header", feed.headers_of(name)).alias(name)
        for name in feed.columns
    ]


def _with_feed_columns(records: DataFrame, feed: Feed) -> DataFrame:
    return records.withColumns(
        {name: delimited.value_at(name) for name in feed.columns}
        | {"record_count": lit(1)}
    )


def _build_batch_with_counts(
    feed: Feed, files: DataFrame, reduced_df: DataFrame
) -> FeedBatch:
    counts_df = reduced_df.groupBy("path").agg(
        F.sum("record_count").alias("raw_row_count")
    )
    return FeedBatch(
        feed,
        files.join(counts_df, "path", "left").fillna(0, "raw_row_count"),
        reduced_df,
    )


def batch_from_lines(lines_df: DataFrame, feed: Feed, reducer: Reducer) -> FeedBatch:
    """Build a batch from a table of already parsed records with a `source_file` column."""
    require_columns(lines_df, (*feed.required_columns, "source_file"), feed.table)
    header = [name.upper() for name in lines_df.columns if name != "source_file"]
    files_df = lines_df.groupBy(col("source_file").alias("path")).agg(
        count("*").alias("raw_row_count")
    )
    files_df = files_df.withColumns(
        {"header": lit(header), "problem": lit(None).cast("string")}
    )
    return FeedBatch(
        feed, files_df, reducer(lines_df.withColumn("record_count", lit(1)), [])
    )


class FileTable:
    """Landed files stored as rows of `path`, `modified_at` and binary `content`, in a table under `location`."""

    def __init__(self, files: DataFrame, location: str = ""):
        self.files, self.location = files, location

    def _of_feed(self, feed: Feed) -> DataFrame:
        files_df = self.files.filter(matches_glob(file_name("path"), feed.file_glob))
        return files_df.withColumns(
            {
                "size": octet_length("content").cast("long"),
                "checksum": sha2("content", 256),
            }
        )

    def listing(self, feed: Feed) -> DataFrame:
        """List the feed's files with their `path` and `FILE_METADATA_COLUMNS`."""
        return self._of_feed(feed).select("path", *FILE_METADATA_COLUMNS)

    def read(
        self, feed: Feed, reducer: Reducer, paths_df: DataFrame | None = None
    ) -> FeedBatch:
        """Read each of the feed's files using its own header, optionally limited to the paths in `paths_df`."""
        files_df = self._of_feed(feed)
        if paths_df is not None:
            files_df = Lookup.measure(
                paths_df.select("path"), ["path"], common_keys=False
            ).attach(files_df, "left_semi")
        file_metadata = struct("header", "problem", *FILE_METADATA_COLUMNS).alias(
            "about"
        )
        opened_df = delimited.open_files(files_df, ",")
        records_df = delimited.read_records(
            opened_df,
            "path",
            file_metadata,
            *_column_positions(feed),
            with_headers=True,
        )
        # Keep file metadata only on the header row, so that row forms its own group in the reducer.
        records_df = records_df.withColumn(
            "about", when(col("record_no") == 0, col("about"))
        )
        reduced_df = materialize(
            reducer(_with_feed_columns(records_df, feed), ["path", "about"])
        )
        metadata_df = reduced_df.filter(col("about").isNotNull()).select(
            "path", "about.*"
        )
        return _build_batch_with_counts(
            feed, metadata_df, reduced_df.filter(col("about").isNull()).drop("about")
        )


class FileFolder:
    """Landed CSV files of any size in a directory tree.

    The directory is listed once, before any reads, so a file modified mid-run is detected as changed by the next run.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self._entries = filesystem.list_files(spark, location)

    def listing(self, feed: Feed) -> DataFrame:
        """List the feed's files with their `path` and `FILE_METADATA_COLUMNS`. `checksum` is null to avoid reading them."""
        entries = (entry for entry in self._entries if entry.matches(feed.file_glob))
        rows = [
            (path, size, _EPOCH + timedelta(milliseconds=modified_ms), None)
            for path, size, modified_ms in entries
        ]
        return create_small_df(self.spark, rows, FILE_METADATA_SCHEMA)

    def read(
        self, feed: Feed, reducer: Reducer, paths_df: DataFrame | None = None
    ) -> FeedBatch:
        """Read each of the feed's files using its own header, optionally limited to the paths in `paths_df`."""
        listing_df = self.listing(feed)
        path = col("path")
        source = CsvFiles(
            self.spark,
            [file.path for file in (paths_df or listing_df).select(path).collect()],
        )
        lines_df = materialize(
            reducer(
                _with_feed_columns(source.read_lines(*_column_positions(feed)), feed),
                ["path", "marks"],
            )
        )
        header_count = sum_where(has_flag_bit(LIKE_HEADER), "record_count").alias(
            "headers"
        )
        flagged_files = (
            lines_df.filter(col("marks") > 0)
            .groupBy(path)
            .agg(bit_or("marks").alias("marks"), header_count)
            .collect()
        )
        source.confirm_headers([file.path for file in flagged_files])
        unreadable_paths = {
            file.path for file in flagged_files if file.marks & BAD_BYTES
        }
        # A repeated header line counts as a record, but only a whole-file read can distinguish it from the real header.
        reparse_paths = {
            file.path
            for file in flagged_files
            if file.marks & OPEN_QUOTE or file.headers != 1
        } - unreadable_paths

        reduced_df = lines_df.filter(
            ~has_flag_bit(LIKE_HEADER) & ~path.isin([*unreadable_paths, *reparse_paths])
        ).drop("marks")
        if reparse_paths:
            leading_quote_paths = [
                file.path for file in flagged_files if file.marks & LEADING_QUOTE
            ]
            records_df = source.read_whole(
                sorted(reparse_paths), leading_quote_paths, *_column_positions(feed)
            )
            reduced_df = reduced_df.unionByName(
                materialize(reducer(_with_feed_columns(records_df, feed), ["path"]))
            )
        metadata_df = source.files.join(listing_df, "path").select(
            path,
            when(~path.isin(list(unreadable_paths)), col("header")).alias("header"),
            when(path.isin(list(unreadable_paths)), delimited.NOT_UTF8)
            .otherwise(col("problem"))
            .alias("problem"),
            *FILE_METADATA_COLUMNS,
        )
        return _build_batch_with_counts(feed, metadata_df, reduced_df)


LandingSource = FileTable | FileFolder


def get_landing_source(spark: SparkSession, base_dir: str) -> LandingSource:
    """Return a `FileTable` if `base_dir` contains a `feed_files` table, otherwise a `FileFolder` for `base_dir`."""
    location = filesystem.qualify_path(spark, str(base_dir))
    if has_table(spark, location, "feed_files"):
        return FileTable(spark.read.parquet(f"{location}/feed_files.parquet"), location)
    return FileFolder(spark, location)
