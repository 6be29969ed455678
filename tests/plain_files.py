"""Pure-Python reference parser for delivered files, used to verify the Spark readers."""

import csv
import io
import re
from decimal import Decimal
from fnmatch import fnmatchcase

from tests.support import read_rows

NULL_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}


def parse_csv(
    content: bytes, delimiters: str
) -> tuple[list[str] | None, list[list[str]]]:
    """Return the header (None if unreadable) and the records, padded or truncated to the header's width."""
    try:
        text = content.decode("utf-8-sig").lstrip("\r\n")
    except UnicodeDecodeError:
        return None, []
    delimiter = max(delimiters, key=text.split("\n")[0].count)
    records = [
        record
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if record
    ]
    if not records:
        return None, []
    num_columns = len(records[0])
    return records[0], [
        (record + [""] * num_columns)[:num_columns] for record in records[1:]
    ]


def parse_matching_files(
    data_dir: str, table: str, glob: str, delimiters: str = ",;\t|"
):
    """Yield (path, header, records) for each file in the table whose name matches `glob`."""
    for file in read_rows(data_dir, table):
        if fnmatchcase(file["path"].rpartition("/")[2], glob):
            yield file["path"], *parse_csv(file["content"], delimiters)


def parse_cell(cell: str) -> str | None:
    return None if cell in NULL_TOKENS else cell


def is_number(cell: str) -> bool:
    match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell.strip()
    )
    return bool(match) and abs(Decimal(cell.strip())) < 10**22
