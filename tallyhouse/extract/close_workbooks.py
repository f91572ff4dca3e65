"""Extract deferred job costs and discounts from the manually maintained month-end workbooks."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import (
    entries_to_map,
    parse_cell_month,
    parse_cell_number,
    cell_by_header,
    cells_after,
    is_revised_tab,
    zip_with_headers,
    deduplicate_column_names,
    find_position,
    serial_to_date,
    parse_tab_month,
)
from tallyhouse.functions.numbers import MONEY, to_money, or_zero
from tallyhouse.functions.text import folded, is_true, is_upper_case, non_empty, strip
from tallyhouse.operators.documents import DocumentWindows
from tallyhouse.sources.files import in_folder

DEFERRALS_FOLDER = "sheets/deferrals"
DISCOUNTS_FOLDER = "sheets/discounts"
# Line amounts display as cents but may hold fractions, so a manual total can be off by a cent.
TOLERANCE = Decimal("0.015")

# Discount schedule tab name, and the mapping from output column to source header.
SCHEDULE_TAB = "monthly deferred"
SCHEDULE_HEADERS = {
    "discount_3yr": "3 year agreements",
    "discount_5yr": "5 year agreements",
    "discount_total": "total (month)",
    "deferred_3yr": "deferred sec disc 3 year",
    "deferred_5yr": "deferred sec disc 5 year",
    "deferred_month_total": "monthly total deferred disc",
    "deferred_cumulative": "total deferred sec disc",
    "amortized_3yr": "total amortized 3 yr",
    "amortized_5yr": "total amortized 5 yr",
    "amortization_month_total": "total monthly amortization",
    "amortized_cumulative": "total amortized",
    "balance_check": "checks & balances column",
}

_ROW_KEY = ("file_id", "tab_index", "row_no")
_CONTEXT_COLUMNS = (*_ROW_KEY, "tab", "tab_month", "is_revised", "section")


def parse_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per non-null cell, parsed as a number, date and month where possible."""
    number = parse_cell_number("cell", "double")
    return (
        _with_tab_month(sheet_rows)
        .select("*", F.posexplode("cells").alias("col_index", "cell"))
        .filter(F.isnotnull("cell"))
        .select(
            *_ROW_KEY,
            "col_index",
            number.alias("number_value"),
            serial_to_date(number).alias("serial_date"),
            parse_cell_month("cell", not_after="tab_month").alias("month_value"),
            "tab_month",
            "is_revised",
        )
    )


def extract_month_tab_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the deferral workbooks' month tab rows, with header and section forward-filled.

    A tab contains several tables. Some headers omit 'Total' and '%' although their rows have both.
    In that case the job amount is under '$ to Defer', followed by the share and the deferral.
    """
    tab_window = _tab_window()
    single_cell = F.col("lone")
    is_header = is_true(
        F.array_contains("labels", "customer")
        & F.array_contains("labels", "original month")
    )
    is_title = is_upper_case(single_cell) | single_cell.rlike(
        r"(?i)^(parts|merch)( deferral)?\z"
    )
    is_value = (
        parse_cell_number(single_cell, "double").isNotNull()
        | parse_cell_month(single_cell).isNotNull()
    )
    section = F.upper(F.regexp_replace(single_cell, r"(?i) deferral\z", ""))
    rows = (
        _with_tab_month(sheet_rows.filter(in_folder(DEFERRALS_FOLDER)))
        .filter(F.isnotnull("tab_month"))
        .withColumns(
            {
                "labels": F.transform("cells", folded),
                "lone": F.when(
                    F.size(F.array_compact("cells")) == 1,
                    strip(F.element_at("cells", -1)),
                ),
            }
        )
        .withColumns(
            {
                "is_header": is_header,
                "header": tab_window.carry("labels", is_header),
                "names": tab_window.carry(
                    deduplicate_column_names(F.col("labels")), is_header
                ),
                "section": tab_window.carry(
                    section, (F.size("cells") <= 2) & is_title & ~is_value
                ),
            }
        )
        .filter(F.isnotnull("header"))
        .withColumn("defer_at", find_position("header", "$ to defer"))
    )

    defer_pos = F.col("defer_at")
    share_pos = find_position("header", "%")
    share = parse_cell_number(F.get("cells", defer_pos))
    deferral = parse_cell_number(F.get("cells", defer_pos + 1))
    is_shifted = share_pos.isNull() & (share > 0) & (share <= 1) & deferral.isNotNull()
    rows = rows.withColumn("is_shifted", is_shifted)

    def resolve_position(offset: int, header_pos: Column) -> Column:
        return F.when(F.col("is_shifted"), defer_pos + offset).otherwise(header_pos)

    customer = strip(cell_by_header("header", "customer"))
    return rows.withColumns(
        {
            "customer_name": customer,
            "is_line": ~F.col("is_header")
            & customer.isNotNull()
            & single_cell.isNull(),
            "job_at": resolve_position(
                0,
                F.coalesce(
                    find_position("header", "total"), find_position("header", "cost")
                ),
            ),
            "share_at": resolve_position(1, share_pos),
            "defer_at": resolve_position(2, defer_pos),
        }
    )


def extract_deferral_lines(tab_rows: DataFrame) -> DataFrame:
    """Return one row per job from `extract_month_tab_rows`, with unparsed cells as JSON `notes`."""
    text_headers = {
        "project_name": "project (if any)",
        "estimate": "estimate",
        "invoice_month": "invoice month",
    }
    header_positions = (
        find_position("header", label) for label in ("customer", "original month")
    )
    parsed_positions = F.array("job_at", "share_at", "defer_at", *header_positions)
    unparsed_cells = F.transform(
        "cells",
        lambda cell, index: F.when(~is_true(F.array_contains("read", index + 1)), cell),
    )
    notes = zip_with_headers("names", unparsed_cells)
    original_month = cell_by_header("header", "original month")
    return (
        tab_rows.filter("is_line")
        .withColumn("read", parsed_positions)
        .select(
            *_CONTEXT_COLUMNS,
            "customer_name",
            parse_cell_month(original_month, not_after="tab_month").alias(
                "original_month"
            ),
            original_month.alias("original_month_text"),
            _parse_number_at("job_at", MONEY).alias("job_amount"),
            _parse_number_at("share_at", "double").alias("share_deferred"),
            _parse_number_at("defer_at", MONEY).alias("amount_to_defer"),
            *(
                strip(cell_by_header("header", label)).alias(name)
                for name, label in text_headers.items()
            ),
            F.nullif(F.to_json(entries_to_map(notes)), F.lit("{}")).alias("notes"),
        )
    )


def extract_reported_totals(tab_rows: DataFrame) -> DataFrame:
    """Reconcile each reported total in `extract_month_tab_rows` against the sum of its lines.

    A total covers the block of lines above it, unless it only matches the running total for the
    whole tab. A row containing just a number is also treated as a total.
    """
    tab_window = _tab_window()
    total_pos = find_position("labels", "total")
    labelled_total = F.get(
        F.array_compact(F.transform(cells_after("cells", total_pos), _parse_amount)), 0
    )
    is_labelled = total_pos.isNotNull()
    is_unlabelled_total = _parse_amount(F.col("lone")).isNotNull() & (
        F.col("so_far.lines") > 0
    )
    deferred_amount = F.when(F.col("is_line"), _parse_number_at("defer_at", MONEY))
    running_totals = F.struct(
        tab_window.count("is_line").alias("lines"),
        or_zero(F.sum(deferred_amount).over(tab_window.so_far)).alias("sum"),
    )
    # Block totals are the running totals minus their values at the previous header or total row.
    previous_totals = tab_window.latest_above(
        F.when(F.col("is_header") | F.col("is_total"), F.col("so_far"))
    )
    block_totals = F.struct(
        (F.col("so_far.lines") - or_zero("before.lines")).alias("lines"),
        (F.col("so_far.sum") - or_zero("before.sum")).alias("sum"),
    )

    def matches_sheet_total(totals_col: str) -> Column:
        return is_true(
            F.abs(F.col(f"{totals_col}.sum") - F.col("sheet_total")) < TOLERANCE
        )

    is_tab_total = (
        ~matches_sheet_total("block")
        & matches_sheet_total("so_far")
        & (F.col("so_far.lines") > F.col("block.lines"))
    )
    return (
        tab_rows.withColumn("so_far", running_totals)
        .withColumn(
            "is_total", F.isnull("customer_name") & (is_labelled | is_unlabelled_total)
        )
        .withColumn("before", previous_totals)
        .filter("is_total")
        .withColumns(
            {
                "block": block_totals,
                "sheet_total": F.coalesce(labelled_total, _parse_amount(F.col("lone"))),
            }
        )
        .filter(
            is_labelled | (F.col("block.lines") > 0) | matches_sheet_total("so_far")
        )
        .withColumn(
            "covered", F.when(is_tab_total, F.col("so_far")).otherwise(F.col("block"))
        )
        .select(
            *_CONTEXT_COLUMNS,
            F.when(is_tab_total, "tab").otherwise("section").alias("kind"),
            F.col("covered.lines").alias("line_count"),
            to_money("sheet_total").alias("sheet_total"),
            to_money("covered.sum").alias("lines_total"),
            to_money(F.col("covered.sum") - F.col("sheet_total")).alias("difference"),
            matches_sheet_total("covered").alias("ties"),
        )
    )


def extract_discount_schedule(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per discount schedule and month. Amounts are read as is, never recomputed."""
    labels = F.transform("cells", folded)
    header = F.when(F.array_contains(labels, SCHEDULE_HEADERS["discount_3yr"]), labels)
    amounts = (
        parse_cell_number(cell_by_header("header", label), MONEY).alias(name)
        for name, label in SCHEDULE_HEADERS.items()
    )
    note = non_empty(F.array_join(cells_after("cells", F.size("header")), " "))
    return (
        sheet_rows.filter(in_folder(DISCOUNTS_FOLDER) & (folded("tab") == SCHEDULE_TAB))
        .withColumns(
            {
                "header": _tab_window().first_above(header),
                "first": F.get(F.array_compact("cells"), 0),
            }
        )
        .withColumn("month", parse_cell_month("first"))
        .dropna(subset=["header", "month"])
        .select(*_ROW_KEY, "month", *amounts, note.alias("note"))
    )


def _tab_window() -> DocumentWindows:
    return DocumentWindows("file_id", "tab_index", order="row_no")


def _with_tab_month(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.withColumns(
        {"tab_month": parse_tab_month("tab"), "is_revised": is_revised_tab("tab")}
    )


def _parse_amount(cell: Column) -> Column:
    return parse_cell_number(cell)


def _parse_number_at(position_col: str, data_type: str) -> Column:
    return parse_cell_number(F.try_element_at("cells", position_col), data_type)
