"""Round-trip tests that write known rows to files and read them back with Spark."""

import codecs
import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.sources.delimited import (
    split_into_chunks,
    parse_delimited_records,
    parse_csv_rows,
)
from tallyhouse.sources.files import file_key, read_drop_folder
from tallyhouse.sources.workbook import decode_workbooks, parse_workbook_rows
from tests.files import make_pdf, make_workbook
from tests.helpers import assert_same_rows, october_time, make_df, rows, make_drop_file

pytestmark = pytest.mark.usefixtures("spark")
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def table_strategy(cell_strategy, min_cells=0):
    return st.lists(
        st.lists(cell_strategy, min_size=min_cells, max_size=30),
        min_size=4,
        max_size=12,
    )


def make_drop_files_df(path, contents):
    return make_df(
        [make_drop_file(str(i), path, data) for i, data in enumerate(contents)],
        "drop_files",
    )


@few_examples
@given(table_strategy(st.text('aé€ ,"\t\r\n', max_size=6)))
def test_delimited_files_round_trip_in_every_encoding(table):
    table = [["Title"], [], ["left", "right"], *table]

    def to_csv(delimiter):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter).writerows(table)
        return buffer.getvalue()

    contents = [
        to_csv(",").encode("utf-8-sig"),
        to_csv("\t").encode("utf-16"),
        codecs.BOM_UTF16_BE + to_csv(",").encode("utf-16-be"),
    ]
    files_df = make_drop_files_df("device/billing/a.CSV", contents).union(
        make_drop_files_df("legacy/x/a.csv", [to_csv(",").encode("cp1252")])
    )
    non_blank_rows = [
        (row_no, cells)
        for row_no, cells in enumerate(table, 1)
        if "".join(cells).strip()
    ]
    assert_same_rows(
        rows(parse_csv_rows(files_df), "row_no", "cells"), non_blank_rows * 4
    )


@settings(max_examples=3000, deadline=None, derandomize=True, database=None)
@given(
    st.text('a,\t""\r\n', max_size=40),
    st.integers(1, 3),
    st.sampled_from(",\t"),
    st.booleans(),
)
def test_chunking_preserves_records_for_any_quoting(
    text, chunk_size, delimiter, quoted
):
    def parse_records(csv_text):
        quoting = csv.QUOTE_MINIMAL if quoted else csv.QUOTE_NONE
        return list(
            csv.reader(
                io.StringIO(csv_text, newline=""), delimiter=delimiter, quoting=quoting
            )
        )

    records = parse_records(text)
    chunks = split_into_chunks(text, chunk_size, delimiter, quoted)
    assert list(map(parse_records, chunks)) == [
        records[i : i + chunk_size] for i in range(0, len(records), chunk_size)
    ]


def test_large_file_is_parsed_across_multiple_partitions():
    table = [[f'line\n"{n}"', "", str(n**9)] if n % 50 else [] for n in range(60_000)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(table)
    records_df = parse_delimited_records(
        make_drop_files_df("legacy/x/a.csv", [buffer.getvalue()])
    )
    actual = sorted(rows(records_df, "row_no", "cells", F.spark_partition_id()))
    assert [record[:2] for record in actual] == list(enumerate(table, 1))
    assert len({partition_id for *_, partition_id in actual}) >= 4


def test_invalid_utf8_decoding_depends_on_folder():
    files_df = make_drop_files_df("legacy/x/a.csv", [b"\x80\x81,a\tb\tc"]).union(
        make_drop_files_df("device/billing/a.csv", [b"\x80,a"])
    )
    assert_same_rows(
        rows(parse_csv_rows(files_df), "cells"),
        [(["\x80\x81", "a\tb\tc"],), (["�", "a"],)],
    )


@few_examples
@given(table_strategy(st.none() | st.floats(0, 9e4) | st.text("aé<& \n", max_size=6)))
def test_workbooks_round_trip_with_blank_cells_and_rows(table):
    expected = []
    for row_no, values in enumerate(table, 1):
        cells = [
            str(value) if value is not None and str(value).strip() else None
            for value in values
        ]
        while cells and cells[-1] is None:
            cells.pop()
        expected += [(1, " Second ", row_no, cells)] if cells else []
    contents = [
        make_workbook({"Empty": [], " Second ": table}, inline)
        for inline in (False, True)
    ]
    actual_df = parse_workbook_rows(make_drop_files_df("sheets/x/a.xlsx", contents))
    assert_same_rows(
        rows(actual_df, "tab_index", "tab", "row_no", "cells"), expected * 2
    )


def test_corrupt_workbooks_are_skipped_without_error():
    valid_workbook = make_workbook({"Tab": [["a"]]})
    # An empty workbook, followed by synthetic files that are deliberately corrupted.
    contents = [
        make_workbook({"Tab": []}),
        None,
        b"",
        b"<html>",
        valid_workbook[:200],
        valid_workbook.replace(b"<v>0</v>", b"<v>7</v>"),
    ]
    assert rows(
        decode_workbooks(make_drop_files_df("sheets/x/a.xlsx", contents)),
        "file_id",
        "row_no",
    ) == [("0", None)]


def test_file_key_includes_file_version():
    files = [
        make_drop_file("a", "statements/a.pdf", None, md5_checksum="abc"),
        make_drop_file("b", "statements/a.pdf", None, modified_at=october_time(3, 23)),
        make_drop_file(
            "c", "sheets/deferrals/a.xlsx", None, md5_checksum="abc", file_version=7
        ),
    ]
    assert rows(make_df(files, "drop_files"), file_key()) == [
        ("a:abc",),
        ("b:2026-10-03T23:00:00Z",),
        ("c:7",),
    ]


def test_reads_nested_drop_folder_as_uploads_table(spark, tmp_path):
    folder = tmp_path / "drop zone" / "device" / "billing"
    folder.mkdir(parents=True)
    (folder / "May charges.csv").write_text("a,b")
    files_df = read_drop_folder(spark, str(tmp_path / "drop zone"))
    assert files_df.dtypes == make_df([], "drop_files").dtypes
    assert rows(files_df, "folder", "file_name", "file_bytes") == [
        ("device/billing", "May charges.csv", b"a,b")
    ]
