"""Parse CSV files stored in a binary `content` column, each with its own header and delimiter.

Spark's CSV source requires physical files with a common layout, so these are parsed with built-in string functions.
Each file is first split into blocks of complete records, which are repartitioned across tasks, so one huge file
parallelizes as evenly as many small ones.

The format is UTF-8 with an optional byte-order mark and LF or CRLF line endings. Empty lines are skipped. A field
that starts with a double quote may contain delimiters, line breaks and doubled quotes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring_index,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

from rxlake.functions.text import ColumnOrName, column, null_if_token

DELIMITERS = (",", ";", "\t", "|")
RECORDS_PER_BLOCK = 2000

NOT_UTF8, EMPTY = "not UTF-8", "empty"

# In these patterns <D> is a placeholder for the delimiter.
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_QUOTED = rf'"{_INSIDE_QUOTES}"?+'
_RECORD = rf'(?:[^"\r\n]+|(?<![^<D>\n]){_QUOTED}|"|\r(?!\n))++'
_DELIMITED_FIELD = rf"<D>((?:{_QUOTED})?+[^<D>]*+)"
_BEFORE_HEADER = r"\A\x{FEFF}?+(?:\r?\n)*+"


def _build_pattern(template: str, delimiter: ColumnOrName = "delimiter") -> Column:
    return replace(lit(template), lit("<D>"), concat(lit("\\"), delimiter))


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, rf'\A"({_INSIDE_QUOTES})', 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, rf"\A{_QUOTED}", "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def split_fields(record: ColumnOrName, delimiter: ColumnOrName = "delimiter") -> Column:
    """Split a record into an array of unquoted fields."""
    record = column(record)
    quoted_fields = regexp_extract_all(
        concat(delimiter, record), _build_pattern(_DELIMITED_FIELD, delimiter), 1
    )
    plain_fields = split(record, _build_pattern("<D>", delimiter))
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        plain_fields
    )


def _detect_delimiter(line: Column) -> Column:
    candidates = lit(list(DELIMITERS))
    remaining_lengths = transform(
        candidates, lambda delimiter: length(replace(line, delimiter))
    )
    return element_at(
        candidates,
        array_position(remaining_lengths, array_min(remaining_lengths)).cast("int"),
    )


def open_files(files: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Replace `content` with the file's decoded `text`, `delimiter`, `header` array and `problem`.

    The delimiter defaults to the most frequent of `DELIMITERS` in the first line, with ties broken by list order.
    A file that is empty or not valid UTF-8 has `problem` set and no text or header.
    """
    raw_text = col("content").cast("string")
    decoded_df = files.withColumn(
        "text", regexp_replace(try_validate_utf8(raw_text), _BEFORE_HEADER, "")
    ).drop("content")
    text = col("text")
    annotated_df = decoded_df.withColumns(
        {
            "problem": when(text.isNull(), NOT_UTF8).when(text == "", EMPTY),
            "delimiter": (
                lit(delimiter)
                if delimiter
                else _detect_delimiter(substring_index(text, "\n", 1))
            ),
        }
    )
    return annotated_df.withColumn(
        "header", split_fields(regexp_substr(text, _build_pattern(_RECORD)))
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin into at least one partition per core, to balance rows that are expensive to process."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, df.rdd.getNumPartitions()))


def read_records(
    decoded_df: DataFrame,
    *file_cols: ColumnOrName,
    only_if: Column | None = None,
    with_headers: bool = False,
) -> DataFrame:
    """Parse the output of `open_files` into one row per data record: `file_cols`, 1-based `record_no` and `cells`.

    `only_if` filters files on the `open_files` columns. A regular filter would be pushed down and decode them twice.
    `with_headers` adds a row with `record_no` 0 for every file, even an unreadable one.
    """
    text = col("text") if only_if is None else when(only_if, col("text"))
    block_pattern = _build_pattern(
        rf"(?:{_RECORD}(?:\r?\n)*+){{1,{RECORDS_PER_BLOCK}}}+"
    )
    files = decoded_df.select(*file_cols, "delimiter", text.alias("text"))
    file_col_names = files.columns[:-2]
    blocks = files.select(
        *file_col_names,
        "delimiter",
        posexplode_outer(regexp_extract_all("text", block_pattern, 0)).alias(
            "block_no", "block"
        ),
    )
    records = repartition_evenly(blocks).select(
        *file_col_names,
        "delimiter",
        "block_no",
        posexplode_outer(regexp_extract_all("block", _build_pattern(_RECORD), 0)).alias(
            "place", "record"
        ),
    )
    record_no = coalesce(
        col("block_no").cast("long") * RECORDS_PER_BLOCK + col("place"), lit(0)
    )
    parsed_df = records.select(
        *file_col_names,
        record_no.alias("record_no"),
        split_fields("record").alias("cells"),
    )
    return parsed_df if with_headers else parsed_df.filter(col("record_no") > 0)


def cell_at(position: ColumnOrName) -> Column:
    """Return the cell at a 1-based position, or null if the position is null or the record is too short."""
    return try_element_at("cells", column(position))


def value_at(position: ColumnOrName) -> Column:
    """Return `cell_at(position)`, converting empty cells and null tokens such as `NA` to null."""
    return null_if_token(cell_at(position))
