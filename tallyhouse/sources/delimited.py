"""Parse delimited text files of unknown encoding into numbered rows of cells.

Spark's CSV reader is unsuitable: it uses one encoding and delimiter for all files, drops blank
lines and doesn't number rows, and row position is significant here.

The task that reads a file only decodes it and finds record boundaries with a single fast regex,
producing chunks with a known record count. Parsing the chunks into cells, which is most of the
work, and all downstream processing are then distributed across tasks by chunk.
"""

import codecs
import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.python_rows import flat_map_rows
from tallyhouse.sources.files import LEGACY_FOLDERS, has_extension, under

RECORDS_PER_CHUNK = 4096

_CHUNK_SCHEMA = pa.schema(
    {"text": "string", "first": "int32", "delimiter": "string", "quoted": "bool"}
)
_RECORD_SCHEMA = pa.schema({"row_no": pa.int32(), "cells": pa.list_(pa.string())})


def parse_delimited_records(files: DataFrame) -> DataFrame:
    """Parse all records, including blank ones. List exports (.iif) are unquoted, tab-delimited."""
    input_cols = ["file_bytes", under(LEGACY_FOLDERS), has_extension("iif")]
    downloaded = files.filter(F.isnotnull("file_bytes"))
    passthrough_cols = ["file_id", "folder"]
    chunks = flat_map_rows(
        downloaded,
        _pieces,
        input_cols,
        _CHUNK_SCHEMA,
        passthrough_cols,
        is_costly=False,
    )
    return flat_map_rows(
        chunks, _parse_chunk, _CHUNK_SCHEMA.names, _RECORD_SCHEMA, passthrough_cols
    )


def parse_csv_rows(files: DataFrame) -> DataFrame:
    """Parse the .csv files and drop blank records. Cell values are not trimmed."""
    return parse_delimited_records(files.filter(has_extension("csv"))).filter(
        has_nonblank_cell()
    )


def has_nonblank_cell() -> Column:
    return F.array_join("cells", "").rlike(r"\S")


def split_into_chunks(
    text: str, chunk_size: int, delimiter: str, quoted: bool
) -> Iterator[str]:
    """Split `text` into chunks of exactly `chunk_size` records; the last may have fewer.

    A cell is quoted only if it starts with a quote. A quoted cell may contain line breaks and
    doubled quotes, and extends to the end of the text if it is unterminated.
    """
    quoted_cell_pattern = rf'(?<![^{re.escape(delimiter)}\r\n])"[^"]*+(?:""[^"]*+)*+"?'
    record_pattern = (
        rf'(?:[^"\r\n]++|{quoted_cell_pattern}|")*+' if quoted else r"[^\r\n]*+"
    )
    chunk_pattern = rf"(?:(?!\Z){record_pattern}(?:\r\n?|\n|\Z)){{1,{chunk_size}}}+"
    return (match[0] for match in re.finditer(chunk_pattern, text))


def _pieces(data: bytes, is_legacy: bool, is_list: bool) -> Iterator[tuple]:
    text = _decode(data, is_legacy)
    delimiter = "\t" if is_list else "," if is_legacy else _detect_delimiter(text)
    chunks = split_into_chunks(text, RECORDS_PER_CHUNK, delimiter, not is_list)
    for index, chunk in enumerate(chunks):
        yield chunk, index * RECORDS_PER_CHUNK + 1, delimiter, not is_list


def _parse_chunk(
    text: str, first: int, delimiter: str, quoted: bool
) -> Iterator[tuple]:
    csv.field_size_limit(sys.maxsize)
    lines = io.StringIO(text, newline="")
    quoting = csv.QUOTE_MINIMAL if quoted else csv.QUOTE_NONE
    return enumerate(csv.reader(lines, delimiter=delimiter, quoting=quoting), first)


def _decode(data: bytes, is_legacy: bool) -> str:
    if data.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return data.decode("utf-16", "replace")
    data = data.removeprefix(codecs.BOM_UTF8)
    # The legacy desktop software used the system code page. The Latin-1 fallback accepts any bytes.
    for encoding in ("utf-8", "cp1252", "latin-1") if is_legacy else ():
        try:
            return data.decode(encoding)
        except UnicodeDecodeError:
            continue
    return data.decode("utf-8", "replace")


def _detect_delimiter(text: str) -> str:
    """Infer the delimiter from the first delimited line, since a title may precede it."""
    sample_lines = islice(io.StringIO(text, newline=""), 50)
    line = next((line for line in sample_lines if "\t" in line or "," in line), "")
    return "\t" if line.count("\t") > line.count(",") else ","
