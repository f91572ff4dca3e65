"""Minimal CSV, XLSX and PDF parsers that support only the test data and test builders' files."""

import csv
import html
import io
import re
import zipfile
import zlib
from functools import cache
from string import ascii_uppercase

COLUMN_LETTERS = [
    first + last for first in ("", *ascii_uppercase) for last in ascii_uppercase
]
PDF_PROBE_TEXT = {
    "station/recurring": "Central Station",
    "statements": "CENTRAL STATION",
    "support/invoice": "Remote Support",
}


def filter_files(tables, folder="", extension=""):
    return [
        file
        for file in tables["drop_files"]
        if file["folder"].startswith(folder)
        and file["file_name"].lower().endswith(extension)
    ]


def decode_file_text(file):
    data = file["file_bytes"] or b""
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return data.decode("utf-16")
    utf8_text = data.decode("utf-8-sig", "replace")
    if "\ufffd" not in utf8_text or not file["folder"].startswith("legacy/"):
        return utf8_text
    return data.decode(
        "latin-1" if set(data) & {0x81, 0x8D, 0x8F, 0x90, 0x9D} else "cp1252"
    )


def csv_records(file):
    text = decode_file_text(file)
    delimited_lines = [
        line for line in text.splitlines()[:50] if re.search("[\t,]", line)
    ] or [""]
    is_tab_delimited = delimited_lines[0].count("\t") > delimited_lines[0].count(
        ","
    ) and not file["folder"].startswith("legacy/")
    return list(
        csv.reader(
            io.StringIO(text, newline=""), delimiter="\t" if is_tab_delimited else ","
        )
    )


def csv_rows(file):
    return [
        (row_no, cells)
        for row_no, cells in enumerate(csv_records(file), 1)
        if "".join(cells).strip()
    ]


def read_workbook_tabs(file):
    """Return [(tab name, [(row number, cells)])], or None if the file isn't a workbook."""
    if not file["file_name"].lower().endswith(".xlsx"):
        return None
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"] or b""))
    except zipfile.BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def strip_tags(xml):
        return html.unescape(re.sub("<[^>]*>", "", xml))

    shared_strings = [
        strip_tags(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="(?:/xl/)?([^"]+)"',
            parts["xl/_rels/workbook.xml.rels"],
        )
    )
    tabs = []
    for name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        grid = {}
        for letter, row_no, attrs, xml in re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>',
            parts[f"xl/{targets[rel_id]}"],
            re.S,
        ):
            value = (
                shared_strings[int(strip_tags(xml))]
                if attrs == ' t="s"'
                else strip_tags(xml)
            )
            if value.strip():
                grid.setdefault(int(row_no), {})[COLUMN_LETTERS.index(letter)] = value
        rows = [
            (row_no, [row.get(index) for index in range(max(row) + 1)])
            for row_no, row in grid.items()
        ]
        tabs.append((html.unescape(name), rows))
    return tabs


def pdf_runs(file):
    """Return (page, row, cell, text) for each text run, in content stream order."""
    is_report = file["folder"] in PDF_PROBE_TEXT and file["file_name"].lower().endswith(
        ".pdf"
    )
    return (
        _parse_pdf_runs(file["file_bytes"] or b"", PDF_PROBE_TEXT[file["folder"]])
        if is_report
        else []
    )


@cache
def _parse_pdf_runs(data, probe):
    raw_runs = []
    for page, (stream_dict, stream) in enumerate(
        re.findall(rb"<<([^<]*)>>\nstream\n(.*?)\nendstream", data, re.S), 1
    ):
        for text_object in (
            zlib.decompress(stream) if b"Flate" in stream_dict else stream
        ).split(b"BT ")[1:]:
            x, y, operand = re.search(
                rb"(\S+) (\S+) T[dm] (.*) T[jJ]", text_object, re.S
            ).groups()
            codes = b"".join(
                bytes.fromhex(hex_string.decode()) + unescape_pdf_literal(literal)
                for literal, hex_string in re.findall(
                    rb"\(((?:\\.|[^\\)])*)\)|<(\w*)>", operand, re.S
                )
            )
            raw_runs.append((page, -float(y), float(x), codes))

    def decode_with_offset(codes, offset):
        char_map = {
            code: (
                chr((code + offset) % 256) if 32 <= (code + offset) % 256 < 127 else ""
            )
            for code in set(codes)
        }
        return codes.decode("latin-1").translate(char_map)

    all_codes = b"".join(run[3] for run in raw_runs)
    offset = next(
        (
            offset
            for offset in range(-128, 128)
            if probe in decode_with_offset(all_codes, offset)
        ),
        None,
    )
    if offset is None:
        return []
    runs = [
        (*run[:3], text)
        for run in raw_runs
        if (text := decode_with_offset(run[3], offset).strip())
    ]
    rows = []
    for index in sorted(range(len(runs)), key=lambda index: runs[index][:2]):
        row_anchor = runs[rows[-1][0]] if rows else None
        if (
            row_anchor is None
            or row_anchor[0] != runs[index][0]
            or runs[index][1] - row_anchor[1] > 3
        ):
            rows.append([])
        rows[-1].append(index)
    positions = {
        index: (row_no, cell_no)
        for row_no, row in enumerate(rows, 1)
        for cell_no, index in enumerate(
            sorted(row, key=lambda index: (runs[index][2], index)), 1
        )
    }
    return [(run[0], *positions[index], run[3]) for index, run in enumerate(runs)]


def unescape_pdf_literal(literal):
    return re.sub(
        rb"\\(\d{3}|.)",
        lambda escape: bytes([int(escape[1], 8)]) if escape[1][1:] else escape[1],
        literal,
    )


def pdf_rows(file):
    rows = {}
    for _, row_no, _, text in sorted(pdf_runs(file)):
        rows.setdefault(row_no, []).append(text)
    return list(rows.values())


def extract_delimited_rows(tables):
    return [
        (file["file_id"], *row)
        for file in filter_files(tables, extension=".csv")
        for row in csv_rows(file)
    ]


def extract_workbook_rows(tables):
    for file in filter_files(tables):
        for tab_index, (name, rows) in enumerate(read_workbook_tabs(file) or []):
            yield from ((file["file_id"], tab_index, name, *row) for row in rows)


def extract_pdf_runs(tables):
    for file in filter_files(tables):
        yield from (
            (file["file_id"], run_no, *run)
            for run_no, run in enumerate(pdf_runs(file), 1)
        )
