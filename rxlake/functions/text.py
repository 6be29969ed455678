"""Helpers for cleaning codes, names and file paths."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lpad,
    ltrim,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

ColumnOrName = Column | str

# Characters with the Unicode White_Space property. Spark's built-in `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent null in source CSV files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Placeholders that spreadsheet exports write for missing codes.
NULL_CODES = ("", "nan", "None")

PRESENTATION_CODE_WIDTH = 15

_CODE_SUFFIX_PATTERN = r"(?:\.0)?\s*+\z"
_VALID_CODE_PATTERN = rf"(?Us)\A\s*+(?!(?:{'|'.join(NULL_CODES)}){_CODE_SUFFIX_PATTERN})([0-9A-Z]++|.*?){_CODE_SUFFIX_PATTERN}"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace. The result is never null."""
    text = or_empty(text)
    # The range check short-circuits for nearly all values, avoiding the trim.
    return ~text.between("!", "~") & (ltrim(text, lit(WHITE_SPACE)) == "")


def null_if_token(text: ColumnOrName, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Replace exact matches of `tokens` with null, leaving other values unchanged."""
    text = column(text)
    # Avoid `isin`: codegen emits a branch per token, which across a dozen columns exceeds the JIT's method size limit.
    return when(~array_contains(lit(list(tokens)), text), text)


def clean_code(code: ColumnOrName) -> Column:
    """Clean a spreadsheet-exported code: strip whitespace and one trailing `.0`, and map `nan` or `None` to null."""
    return nullif(regexp_extract(code, _VALID_CODE_PATTERN, 1), lit(""))


def pad_code(code: ColumnOrName, width: int = PRESENTATION_CODE_WIDTH) -> Column:
    """Restore leading zeros by padding to `width`. Unlike plain `lpad`, this never truncates longer codes."""
    return lpad(code, greatest(length(code), lit(width)), "0")


def file_name(path: ColumnOrName) -> Column:
    """Extract the file name from a path."""
    return substring_index(path, "/", -1)


def matches_glob(text: ColumnOrName, glob: str) -> Column:
    """Check whether the entire text matches a case-sensitive glob. Only the `*` wildcard is supported."""
    return column(text).rlike(
        r"(?s)\A" + ".*".join(map(re.escape, glob.split("*"))) + r"\z"
    )
