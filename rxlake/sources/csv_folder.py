"""Read large comma-separated files with schema drift, using Spark's CSV parser.

A single read over files with reordered columns would silently swap their values. Instead, the headers are read first
and each record is parsed into a `cells` array, which jobs index using the header of the record's own file.

Files are split across tasks and parsed line by line, which is correct unless a quoted field contains a line break.
The same scan flags such lines, as well as invalid UTF-8, which the parser would mask. Only files found to contain
quoted line breaks are reread in Spark's multi-line mode, which is not splittable.
"""

import csv
import io
import re
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    from_csv,
    greatest,
    is_valid_utf8,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    substring,
    transform,
    when,
)

from rxlake.errors import ChangedInputError
from rxlake.session import map_concurrently
from rxlake.sources import filesystem
from rxlake.sources.delimited import EMPTY, NOT_UTF8
from rxlake.sources.tables import create_small_df

# Bit flags in a line's `marks` bitmask. LEADING_QUOTE means that a value may start with a literal quote.
LIKE_HEADER = 1
OPEN_QUOTE = 2
BAD_BYTES = 4
LEADING_QUOTE = 8

_HEAD_BYTES = 2**16
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"'
_LINE_WITH_REGULAR_QUOTES = rf'\A[^"]*+(?:{_QUOTED_FIELD}(?![^,])[^"]*+)*+\z'
_LINE_WITH_CLOSED_QUOTES = rf'\A(?:[^"]+|{_QUOTED_FIELD}|(?<=[^,])")*+\z'


class _FileHead(NamedTuple):
    header: list[str] | None = None
    first_line: str | None = None
    problem: str | None = None
    blank_returns: int = 0


class CsvFiles:
    """Reader for a set of CSV files of any size.

    `files` holds each file's `path` and its `header` or `problem`. Like Spark's file index, it scales with the number
    of files, not the number of records.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self.spark = spark
        heads = dict(zip(paths, map_concurrently(spark, self._read_head, paths)))
        self.readable = [path for path, head in heads.items() if head.problem is None]
        rows = [
            (filesystem.as_uri(spark, path), path, *head[:3])
            for path, head in heads.items()
        ]
        self.files = create_small_df(
            spark,
            rows,
            "uri string, path string, header array<string>, first_line string, problem string",
        )
        self._blank_returns = {path: head.blank_returns for path, head in heads.items()}
        self._with_lines = {path for path, head in heads.items() if head.first_line}
        max_fields = max((len(heads[path].header) for path in self.readable), default=1)
        self._fields = [f"field_{index}" for index in range(max_fields)]
        self._schema = ", ".join(f"{name} string" for name in self._fields)

    def _read_head(self, path: str, size: int = _HEAD_BYTES) -> _FileHead:
        head_bytes = filesystem.read_bytes(self.spark, path, size)
        text = head_bytes.decode("utf-8-sig", "surrogateescape")
        # Lone carriage returns are field data, so mask them from the parser with a surrogate placeholder.
        buffer = io.StringIO(re.sub("\r(?!\n)", "\ud800", text), newline="")
        header = next(filter(None, csv.reader(buffer)), None)
        if header and re.search("[\udc80-\udcff]", "".join(header)):
            return _FileHead(problem=NOT_UTF8)
        if len(head_bytes) == size and not buffer.read(1):
            return self._read_head(path, 2 * size)
        if not header:
            return _FileHead(problem=EMPTY)
        blank_lines, first_line = re.match(r"((?:\r?\n)*)([^\n]*)", text).groups()
        column_names = [name.replace("\ud800", "\r") for name in header]
        return _FileHead(
            column_names,
            first_line.removesuffix("\r"),
            blank_returns=blank_lines.count("\r"),
        )

    def read_lines(self, *file_cols: Column) -> DataFrame:
        """Return `path`, `file_cols` from `files`, `cells` and `marks` for each non-empty line, including headers."""
        text_df = self.spark.read.text(
            list(map(filesystem.escape_pattern, self.readable)), lineSep="\n"
        )
        value, line = col("value"), col("line")
        lines = text_df.filter(~value.isin("", "\r")).select(
            _file_uri(), _strip_trailing_cr(value).alias("line")
        )
        # Most lines have no quotes or only fully quoted fields, and can skip the handling for irregular quotes.
        is_quoted = col("is_quoted")
        is_irregular = col("is_irregular")
        lines = lines.withColumn("is_quoted", line.contains('"'))
        lines = lines.withColumn(
            "is_irregular", is_quoted & ~line.rlike(_LINE_WITH_REGULAR_QUOTES)
        )
        flag_conditions = {
            LIKE_HEADER: line == col("first_line"),
            OPEN_QUOTE: is_irregular & ~line.rlike(_LINE_WITH_CLOSED_QUOTES),
            BAD_BYTES: ~is_valid_utf8(line),
            LEADING_QUOTE: is_quoted & line.contains('"""'),
        }
        file_metadata = self.files.select("uri", "first_line", "path", *file_cols)
        parsed_df = lines.join(broadcast(file_metadata), "uri").select(
            *file_metadata.columns[2:],
            sum(
                when(condition, bit).otherwise(0)
                for bit, condition in flag_conditions.items()
            ).alias("marks"),
            from_csv(line, self._schema, {"escape": '"', "lineSep": "\n"}).alias(
                "record"
            ),
            is_irregular,
        )
        cells = _strip_stray_quotes(
            array("record.*"), is_irregular & ~has_flag_bit(LEADING_QUOTE)
        )
        return parsed_df.withColumn("cells", cells).drop("record", "is_irregular")

    def confirm_headers(self, flagged_paths: Collection[str]) -> None:
        """Raise `ChangedInputError` unless `read_lines` flagged a line in every file, as it does for unchanged headers.

        Without this check, a changed file could be parsed with a stale header or have its records silently dropped.
        """
        if missing_paths := sorted(self._with_lines.difference(flagged_paths)):
            raise ChangedInputError(
                f"the scan did not find the header of {len(missing_paths)} file(s), first {missing_paths[0]}"
            )

    def read_whole(
        self,
        paths: Collection[str],
        leading_quote_paths: Collection[str],
        *file_cols: Column,
    ) -> DataFrame:
        """Read files with quoted line breaks, returning `path`, `file_cols` and `cells` for each data record.

        Only LF can be used as the record separator here, so a trailing carriage return is stripped from the last field
        afterwards, even in the rare case that it was inside the quotes.
        """
        reader = self.spark.read.options(
            header=True, multiLine=True, escape='"', lineSep="\n"
        ).schema(self._schema)

        def read_csv(*file_paths: str) -> DataFrame:
            return reader.csv(list(map(filesystem.escape_pattern, file_paths))).select(
                _file_uri(), *self._fields
            )

        # Spark treats a leading empty CRLF line as the header. Read such files individually to skip rows by index.
        row_index = monotonically_increasing_id() % 2**33
        offset_dfs = [
            read_csv(path).filter(row_index >= skip_rows)
            for path in paths
            if (skip_rows := self._blank_returns[path])
        ]
        regular_df = read_csv(
            *(path for path in paths if not self._blank_returns[path])
        )
        records = reduce(DataFrame.unionByName, offset_dfs, regular_df)
        field_count = greatest(
            lit(0),
            *(when(isnotnull(name), n) for n, name in enumerate(self._fields, 1)),
        )
        records = records.select(
            "uri", array(*self._fields).alias("cells"), field_count.alias("width")
        )

        def strip_line_ending(cell: Column, index: Column) -> Column:
            return when(index == col("width") - 1, _strip_trailing_cr(cell)).otherwise(
                cell
            )

        file_metadata = self.files.select("uri", "path", *file_cols)
        is_blank = (col("width") == 1) & (col("cells")[0] == "\r")
        cells = _strip_stray_quotes(
            transform("cells", strip_line_ending),
            ~col("path").isin(list(leading_quote_paths)),
        )
        joined_df = records.filter(~is_blank).join(broadcast(file_metadata), "uri")
        return joined_df.select(*file_metadata.columns[1:], cells.alias("cells"))


def has_flag_bit(bit: int) -> Column:
    """Return whether `bit` is set in the `marks` bitmask."""
    return col("marks").bitwiseAND(bit) != 0


def _file_uri() -> Column:
    return col("_metadata.file_path").alias("uri")


def _strip_trailing_cr(text: Column) -> Column:
    all_but_last_byte = substring(text.cast("binary"), 1, octet_length(text) - 1).cast(
        "string"
    )
    return when(text.endswith("\r"), all_but_last_byte).otherwise(text)


def _strip_stray_quotes(cells: Column, should_strip: Column) -> Column:
    """Strip the quotes Spark leaves on fields like `"4" gauze`. Only safe if no value starts with a literal quote."""

    def strip_quotes(cell: Column) -> Column:
        return when(
            cell.startswith('"'), regexp_replace(cell, r'(?s)\A"(.*)"', "$1")
        ).otherwise(cell)

    return when(should_strip, transform(cells, strip_quotes)).otherwise(cells)
