"""Parse spreadsheets (.xlsx) into rows of cells, preserving row and column positions."""

import io
import pickle
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.python_rows import flat_map_rows
from tallyhouse.sources.files import has_extension

_ROW_SCHEMA = pa.schema(
    {
        "tab_index": pa.int32(),
        "tab": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)
_READABLE_MARKER_ROW = (None, None, None, None)
_ROWS_PER_CHUNK = 1000
_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Return the rows of `parse_workbook_rows`, plus a null marker row per readable workbook."""
    workbooks = files.filter(has_extension("xlsx") & F.isnotnull("file_bytes"))
    return flat_map_rows(
        workbooks, _read, ["file_bytes"], _ROW_SCHEMA, keep=["file_id", "folder"]
    )


def parse_workbook_rows(files: DataFrame) -> DataFrame:
    """Return one row per non-empty sheet row, with raw cell values as strings from column A.

    Empty cells are null. A corrupt workbook produces no rows.
    """
    return decode_workbooks(files).filter(F.isnotnull("row_no"))


def _read(data: bytes) -> Iterator[tuple]:
    """Yield a workbook's rows only after the entire file has parsed successfully.

    Rows are buffered in compressed chunks, so the buffer is roughly the size of the file.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            chunks = batched(_rows(archive), _ROWS_PER_CHUNK)
            compressed_chunks = [
                zlib.compress(pickle.dumps(chunk), level=1) for chunk in chunks
            ]
    except MemoryError:
        raise
    except Exception:
        # A corrupt file can raise almost any exception from the archive, codecs or XML parser.
        return
    yield _READABLE_MARKER_ROW
    for chunk in compressed_chunks:
        yield from pickle.loads(zlib.decompress(chunk))


def _rows(archive: zipfile.ZipFile) -> Iterator[tuple]:
    def iter_elements(part_path: str, tag: str) -> Iterator[ElementTree.Element]:
        for _, element in ElementTree.iterparse(archive.open(part_path)):
            element.tag = element.tag.rpartition("}")[2]
            if element.tag == tag:
                yield element
                element.clear()

    part_paths = {
        rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[
            1:
        ]
        for rel in iter_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    strings_path = "xl/sharedStrings.xml"
    shared_strings = (
        list(map(_text, iter_elements(strings_path, "si")))
        if strings_path in archive.namelist()
        else []
    )
    for tab_index, sheet in enumerate(iter_elements("xl/workbook.xml", "sheet")):
        sheet_attrs = {key.rpartition("}")[2]: value for key, value in sheet.items()}
        row_no = 0
        for row in iter_elements(part_paths[sheet_attrs["id"]], "row"):
            row_no = _check_sheet_bounds(int(row.get("r", row_no + 1)), _LAST_ROW)
            if cells := _parse_cells(row, shared_strings):
                yield tab_index, sheet_attrs["name"], row_no, cells


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> list[str | None]:
    values_by_column, column_no = {}, 0
    for cell in row.findall("c"):
        column_no = _column_number(cell.get("r", "")) or column_no + 1
        value = cell.findtext("v", "")
        match cell.get("t"):
            case "s" if value:
                value = shared_strings[int(value)]
            case "inlineStr":
                value = "".join(map(_text, cell.findall("is")))
        if value.strip(" \t\n\r\f\v"):
            values_by_column[column_no] = value
    return [
        values_by_column.get(column_no)
        for column_no in range(1, max(values_by_column, default=0) + 1)
    ]


def _text(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic runs."""
    return "".join(element.findtext("t", "") for element in (item, *item.findall("r")))


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    return _check_sheet_bounds(number, _LAST_COLUMN)


def _check_sheet_bounds(number: int, upper_bound: int) -> int:
    if not 0 <= number <= upper_bound:
        raise ValueError(f"a sheet has no row or column {number}")
    return number
