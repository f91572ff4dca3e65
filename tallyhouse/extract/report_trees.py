"""Flatten financial statements from the ledger API, whose sections can nest to any depth."""

import json
import re
from collections.abc import Iterator
from decimal import Decimal
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.fields import field_sql
from tallyhouse.functions.numbers import EXACT_DECIMAL, to_money, sum_or_zero
from tallyhouse.operators.python_rows import flat_map_rows

PAGE_KEY = ("run_id", "report", "page_no")
TOLERANCE = Decimal("0.01")

_LINE_SCHEMA = pa.schema(
    {
        "row_seq": pa.int32(),
        "depth": pa.int32(),
        "sections": pa.list_(pa.string()),
        "report_group": pa.string(),
        "line_type": pa.string(),
        "adds_to": pa.int32(),
        "total_of": pa.int32(),
        "label": pa.string(),
        "account_id": pa.string(),
        "amounts": pa.list_(pa.string()),
    }
)
_PLAIN_NUMBER_PATTERN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)", re.ASCII)


def extract_statement_lines(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per line and period column of each page (`response_body`, parsed as `body`).

    Only the tree traversal runs in Python. It assigns each section an ID: `adds_to` is the section
    that a line rolls up into, and `total_of` is the non-empty section that a total summarizes.
    """
    pages_with_periods = pages.withColumn("periods", _parse_column_periods())
    lines = flat_map_rows(
        pages_with_periods,
        _flatten_report,
        ["response_body"],
        _LINE_SCHEMA,
        [*PAGE_KEY, *passthrough_cols, "periods"],
    )
    return (
        lines.select("*", F.posexplode("periods").alias("column", "period"))
        .filter("column > 0 AND period.first IS NOT NULL AND period.last IS NOT NULL")
        .withColumns(
            {
                "period_start": parse_iso_date("period.first"),
                "period_end": parse_iso_date("period.last"),
                "section_path": F.array_join(F.array_remove("sections", ""), " > "),
                "amount": F.get("amounts", "column").try_cast(EXACT_DECIMAL),
            }
        )
        .drop("periods", "period", "sections", "amounts")
    )


def find_section_differences(lines: DataFrame) -> DataFrame:
    """Return each section and month whose line sum differs from its reported total by over a cent.

    A subsection contributes its own reported total, so each discrepancy is flagged only once.
    """
    section_roles = F.stack(F.lit(2), "adds_to", F.lit(False), "total_of", F.lit(True))
    is_total = F.col("is_total")
    computed_total = sum_or_zero("amount", ~is_total)
    reported_total = sum_or_zero("amount", is_total)
    total_line = F.max(F.when(is_total, F.struct("row_seq", "section_path")))
    return (
        lines.select("*", section_roles.alias("section", "is_total"))
        .filter(F.isnotnull("section"))
        .groupBy(*PAGE_KEY, "section", "column", "period_start")
        .agg(
            total_line.alias("total_line"),
            to_money(computed_total).alias("computed"),
            to_money(reported_total).alias("printed"),
            (
                total_line.isNotNull()
                & (F.abs(computed_total - reported_total) > TOLERANCE)
            ).alias("is_off"),
        )
        .filter("is_off")
        .select(*PAGE_KEY, "total_line.*", "period_start", "computed", "printed")
    )


def _parse_column_periods() -> Column:
    """Extract the start and end date of each statement column from its metadata."""

    def metadata_value_sql(name: str) -> str:
        name_predicate = f"{field_sql('text', 'entry', 'Name')} = '{name}'"
        entries = f"filter({field_sql('items', 'heading', 'MetaData')}, entry -> {name_predicate})"
        return field_sql("text", f"get({entries}, 0)", "Value")

    headings = field_sql("items", "body", "Columns.Column")
    period = f"struct({metadata_value_sql('StartDate')} AS first, {metadata_value_sql('EndDate')} AS last)"
    return F.expr(f"transform({headings}, heading -> {period})")


def _flatten_report(body: str) -> Iterator[tuple]:
    report = json.loads(body, parse_int=str, parse_float=_expand_scientific_notation)
    section_ids = count(1)

    def walk(
        node: object, path: tuple, parent_group: str | None, parent_id: int | None
    ) -> Iterator[tuple]:
        depth = len(path)
        for row in _get_nested(node, list, "Rows", "Row") or ():
            group = _get_nested(row, str, "group") or parent_group
            if cells := _parse_row_cells(row):
                yield depth, path, group, "account", parent_id, None, *cells
                continue
            section_id = next(section_ids)
            header = _parse_row_cells(_get_nested(row, dict, "Header"))
            child_path = (*path, header[0] if header else None)
            # Amounts posted directly to a parent account appear on its header row.
            if header and any(header[2][1:]):
                yield depth, path, group, "account", section_id, None, *header
            yield from walk(row, child_path, group, section_id)
            if summary := _parse_row_cells(_get_nested(row, dict, "Summary")):
                total_of = section_id if _get_nested(row, list, "Rows", "Row") else None
                yield depth, child_path, group, "total", parent_id, total_of, *summary

    return (
        (row_seq, *line)
        for row_seq, line in enumerate(walk(report, (), None, None), start=1)
    )


def _parse_row_cells(row: object) -> tuple | None:
    """Return a row's label, account ID and amounts, or None if it has no cells."""
    cells = _get_nested(row, list, "ColData")
    if not cells:
        return None
    values = [_get_nested(cell, str, "value") for cell in cells]
    amounts = [
        value if value and _PLAIN_NUMBER_PATTERN.fullmatch(value) else None
        for value in values
    ]
    return values[0], _get_nested(cells[0], str, "id"), amounts


def _expand_scientific_notation(number: str) -> str:
    return number if _PLAIN_NUMBER_PATTERN.fullmatch(number) else f"{float(number):.9f}"


def _get_nested(node: object, expected_type: type, *path: str):
    for key in path:
        node = node.get(key) if isinstance(node, dict) else None
    if isinstance(node, str) and not node.isascii():
        # JSON escapes can produce unpaired surrogates, which Spark strings cannot represent.
        node = node.encode(errors="replace").decode()
    return node if isinstance(node, expected_type) else None
