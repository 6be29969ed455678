"""Read the first sheet of `.xlsx` workbooks. Numeric cells stay strings because long codes do not fit in a double."""

import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rxlake.sources.delimited import repartition_evenly

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BLOCK = 2000
_STRING_LIST_TYPE = pa.list_(pa.string())
_BLOCK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "problem": pa.string(),
        "header": _STRING_LIST_TYPE,
        "rows": pa.list_(
            pa.struct({"sheet_row": pa.int64(), "cells": _STRING_LIST_TYPE})
        ),
    }
)
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
)


def read_first_sheets(files_df: DataFrame) -> DataFrame:
    """Parse (`path`, `content`) into blocks of `path`, `problem`, `header` and `rows` of (`sheet_row`, `cells`).

    Every workbook yields at least one block; a corrupt one yields only its `path` and `problem`. Zip archives are
    not splittable, so each task reads whole workbooks. The format limits a sheet to 1,048,576 rows.
    """
    return repartition_evenly(files_df.select("path", "content")).mapInArrow(
        _read_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                rows = list(
                    _iter_sheet_rows(zipfile.ZipFile(io.BytesIO(content.as_py())))
                ) or [(1, [])]
                blocks = [
                    {
                        "path": path,
                        "header": rows[0][1],
                        "rows": rows[start : start + _ROWS_PER_BLOCK],
                    }
                    for start in range(1, max(len(rows), 2), _ROWS_PER_BLOCK)
                ]
            except _CORRUPT_FILE_ERRORS as error:
                blocks = [{"path": path, "problem": f"not a valid workbook: {error}"}]
            yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _iter_sheet_rows(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, list[str | None]]]:
    sheet_part, strings_part = _locate_parts(archive)
    shared_strings = (
        [_extract_text(item) for item in _iter_elements(archive, strings_part, "si")]
        if strings_part
        else []
    )
    row_number = 0
    for row in _iter_elements(archive, sheet_part, "row"):
        row_number = int(row.get("r", row_number + 1))
        cells, col_number = {}, 0
        for cell in row.iterfind("{*}c"):
            col_number = (
                _column_number(cell.get("r")) if cell.get("r") else col_number + 1
            )
            cells[col_number] = _cell_text(cell, shared_strings) or None
        yield row_number, [
            cells.get(col_number) for col_number in range(1, max(cells, default=0) + 1)
        ]


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet (in workbook order) and the shared strings table, if any."""
    parts, strings_part = {}, None
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        parts[rel.get("Id")] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        ).lstrip("/")
        if rel.attrib["Type"].endswith("/sharedStrings"):
            strings_part = parts[rel.get("Id")]
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = [value for name, value in first_sheet.items() if name.endswith("}id")][0]
    return parts[rel_id], strings_part if strings_part in archive.namelist() else None


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    inline_string = cell.find("{*}is")
    value = cell.findtext("{*}v")
    if inline_string is not None:
        return _extract_text(inline_string)
    return shared_strings[int(value)] if value and cell.get("t") == "s" else value


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate plain text and rich text runs, ignoring phonetic hints."""
    return "".join(
        node.text or ""
        for node in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= 16384:
        raise ValueError(f"bad cell address {address}")
    return number
