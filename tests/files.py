"""Builders for small XLSX and PDF files, plus sample report contents.

All names, addresses and account numbers are synthetic test data.
"""

import io
import zipfile
import zlib
from xml.sax.saxutils import escape, quoteattr

from tests.brute_force.decoding import COLUMN_LETTERS


def make_workbook(rows_by_sheet, inline=False):
    """Build an .xlsx file from {sheet name: rows}. Worksheet parts are numbered in reverse order."""
    shared_strings, parts = [], {}

    def render_cell(address, value):
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        runs = "".join(
            f"<r><t>{escape(fragment)}</t></r>" for fragment in (value[:2], value[2:])
        )
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        cells = (
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip(COLUMN_LETTERS, values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    sheets, relationships = [], []
    for index, (name, rows) in enumerate(rows_by_sheet.items()):
        part_path = f"worksheets/sheet{len(rows_by_sheet) - index}.xml"
        body = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        parts[f"xl/{part_path}"] = (
            f'<worksheet xmlns="urn:main"><sheetData>{body}</sheetData></worksheet>'
        )
        sheets.append(f'<sheet name={quoteattr(name)} r:id="link{index}"/>')
        relationships.append(
            f'<Relationship Id="link{index}" Target="{"/xl/" * inline}{part_path}"/>'
        )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns:r="urn:links"><sheets>{"".join(sheets)}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(relationships)}</Relationships>"
    )
    if shared_strings:
        parts["xl/sharedStrings.xml"] = f"<sst>{''.join(shared_strings)}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_pdf_from_streams(*streams, compress=False):
    filter_entry = b"/Filter /FlateDecode" if compress else b""
    objects = (
        b"%d 0 obj\n<< %s >>\nstream\n%s\nendstream\nendobj\n"
        % (object_number, filter_entry, zlib.compress(stream) if compress else stream)
        for object_number, stream in enumerate(streams, 1)
    )
    return b"%PDF-1.4\n" + b"".join(objects)


def make_pdf(*pages, offset=0, compress=False, backwards=False):
    """Build a PDF from pages of rows of cells, with slightly misaligned text baselines.

    A nonzero `offset` shifts the font's character codes by that amount.
    """

    def encode_string(text):
        if offset:
            return (
                "<"
                + "".join(f"{(ord(char) - offset) % 256:04x}" for char in text)
                + ">"
            )
        return (
            "("
            + "".join(f"\\{char}" if char in "()\\" else char for char in text)
            + ")"
        )

    def render_page(rows):
        runs = [
            f"BT /F1 7 Tf {30 + 140 * column} {800 - 12 * line - 1.5 * (column % 2)} Td "
            f"{encode_string(text)} Tj ET"
            for line, cells in enumerate(rows)
            for column, text in enumerate(cells)
        ]
        return "\n".join(reversed(runs) if backwards else runs).encode()

    return make_pdf_from_streams(*map(render_page, pages), compress=compress)


def parse_grid(text):
    """Parse semicolon-delimited lines into rows of cells."""
    return [
        [cell.strip() for cell in line.split(";")] for line in text.strip().splitlines()
    ]


STATEMENT = """
    CENTRAL STATION; Stmt Date:; 09/25/26
    Total Amount Due =; 1,020.40
    Customer Activations; Invoice No.: SI1
    ADA VANE; 1 ELM ST; A10001 Setup; 09/16/26 - 09/30/26; 6.50
    Total Activations:; 6.50
    BO QUILL; 2 OAK ST; A10002 Monitoring; 09/10/26 - 09/30/26; -5.83
    Total Disconnects; -5.83
    NOT; IN; Any section; 09/10/26 - 09/30/26; 9.99
    Current Recurring Charges; Invoice No.: SI2
    CY AND DI; 3 ASH ST; A10003 Alarm with; 10/01/26 - 09/30/27; 1,000.00
    MARLOW
    Radio
    EVE; NORTHCOTT
    4 FIR ST; Backup; 10/01/26 - 10/31/26; 3.25
    TRUST
    Total Recurring Charges; 1,003.25
    Totals; 1.00; 6.50; 1.00; -5.83; 2.00; 1,003.25; 1,020.40
"""

RECURRING_REPORT = """
    Central Station; Recurring
    MON; Before any customer; 01/02/03; 10/25/26; 11/01/26; 1M; 9.99
    BANK-; Customer No.:; 7-1  ADA VANE; Pmt Mthd:; Bill Price:; 26.00
    DRAFT
    MON; Monitoring; 05/12/98; 10/25/26; 11/01/26; 1Y; 4.58333; No; A1000 1
    OLD; Two dates; 05/12/98; 10/25/26; 1M; 1.00
    7-2  BO QUILL AND; Customer No.:; Monitoring No.:; 52
    SONS
    CEL; Backup; 01/02/20; 10/25/26; 11/01/26; 3M; 1,200.50
"""

ITEM_INVOICE = """
    Remote Support Partners
    Remote Support Service -- Standard; Vane, Ada | Boat House; and 35; 40 Demo Pl; Elm, VA 23000
    1; 14.50; 0.00; 14.50
    Remote Support Service -- Standard; Too few numbers; 1; 14.50
    Remote Support Service -- Priority; Quill, Bo; Sample Road 12; 1; 26.50; 0.00; 26.50
    1; 2; 3; 4; 5; Footer, VA 99999
"""

TIERED_INVOICE = """
    Remote Support Partners; Summary | 9.99; 9.99; SERVICE DETAIL; IN1
    Standard; 2 services | 24.99 each | RS-1; CLIENT, LOCATION & SERVICE ADDRESS; ACCOUNT; AMOUNT
    Ada Vane; 5 Elm St, Unit 2, Elm, VA, 23000; Vane, Ada *** | Pool House; and Barn; $24.99
    Page 1 of 2; SERVICE DETAIL; IN1; Standard  CONTINUED; 2 services|24.99 each|RS-1
    Bo Quill; 1.00; Quill, Bo | Home; 24.99; Standard subtotal; 49.98
    Priority; 1 services | 13.99 each | RS-2; Oak Road 7, Ash, NC; Marlow, Cy |; 13.99
    PLATFORM AND INCLUDED SERVICES; Platform | Fee; 99.00
"""
