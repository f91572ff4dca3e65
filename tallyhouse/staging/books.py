"""Staging models for bookkeeping files: legacy accounting exports and month-end workbooks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import us_date
from tallyhouse.functions.fields import (
    DerivedField,
    Fields,
    amount,
    boolean,
    day,
    describe,
    double,
    flag,
    integer,
    json_text,
    parse_payload,
    text,
)
from tallyhouse.functions.numbers import MONEY, RATE
from tallyhouse.functions.text import substring_after, non_blank, or_empty, strip
from tallyhouse.models import model
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import (
    ORDER_BY_LOADED,
    flag_superseded,
    get_top_row_per_key,
    get_latest_file_version,
    deduplicate_overlapping_exports,
)
from tallyhouse.staging.records import LOADED_AT_FIELD, filter_by_entity, record_id

SALES_REPORT = "sales-by-customer-detail"
SALES_LINES_ENTITY = "legacy_sales_lines"
# Some earlier loads wrote the sales lines to a table named after the report, as for other reports.
SALES_TABLES = (SALES_LINES_ENTITY, "qbd_sales_by_customer_detail")


def _parse_formatted_number(cell: Column, data_type: str, ignore: str = ",") -> Column:
    cleaned = F.translate(cell, ignore, "")
    return F.regexp_extract(cleaned, r"^[+-]?(\d+(\.\d*)?|\.\d+)\z", 0).try_cast(
        data_type
    )


_FILE_ID_FIELD = text("file_id", "file_id", "The file it was read from.")
# Distinguishes versions of a file that was overwritten in place. Missing from earlier loads.
_FILE_KEY_FIELD = text("_file_key", "file_key", then=or_empty)
_EXPORT_FIELDS = (
    _FILE_ID_FIELD,
    _FILE_KEY_FIELD,
    text("source_file", "file"),
    text("folder", "folder"),
    text("report", "report"),
    day("period_start", "period_start"),
    day("period_end", "period_end"),
    boolean("truncated", "truncated"),
)
_SALES_LINE_FIELDS = (
    record_id("line_key", "File and row number together."),
    _FILE_ID_FIELD,
    _FILE_KEY_FIELD,
    integer("file_row", "row", "Row number in that file."),
    text("_kind", "kind"),
    text("line_date", "cells.Date", "Date of the sale.", us_date),
    text("transaction_type", "cells.Type", "Invoice, sales receipt or credit memo."),
    text("transaction_number", "cells.Num", "Number of that document."),
    text("full_name", "cells.Name", "Customer and job as printed, joined by a colon."),
    DerivedField(
        "customer_name",
        lambda: strip(F.substring_index("full_name", ":", 1)),
        "The customer.",
    ),
    DerivedField(
        "job_name",
        lambda: non_blank(substring_after("full_name", ":")),
        "The job, if there is one.",
    ),
    text("item", "cells.Item", "Item code and description as printed."),
    DerivedField(
        "item_code", lambda: strip(F.substring_index("item", "(", 1)), "The item code."
    ),
    text("memo", "cells.Memo", "Text of the line."),
    text(
        "quantity",
        "cells.Qty",
        "Units sold.",
        lambda cell: _parse_formatted_number(cell, RATE),
    ),
    text(
        "unit_price",
        "cells.Sales Price",
        "Price per unit, or the percentage of a discount line.",
        lambda cell: _parse_formatted_number(cell, RATE, ignore=",%"),
    ),
    text(
        "amount",
        "cells.Amount",
        "Amount of the line.",
        lambda cell: _parse_formatted_number(cell, MONEY),
    ),
    LOADED_AT_FIELD,
)


@model(
    "raw_vendor",
    columns={
        **describe(_SALES_LINE_FIELDS),
        "folder": "The set of books.",
        "source_file": "Name of the export that the line is taken from.",
    },
    dated_by="line_date",
)
def legacy_sales_lines(landed: DataFrame) -> DataFrame:
    """One row per legacy accounting sales line, deduplicated across overlapping exports.

    Truncated exports were rerun over smaller date ranges, so each date is read from the
    shortest complete export that covers it.
    """
    complete_exports = parse_payload(
        filter_by_entity(landed, "legacy_files"), _EXPORT_FIELDS
    ).filter((F.col("report") == SALES_REPORT) & ~F.col("truncated"))
    latest_exports = get_top_row_per_key(
        complete_exports, ["folder", "source_file"], ORDER_BY_LOADED
    )
    join_keys = ["file_id", "_file_key"]
    export_lookup = get_top_row_per_key(
        latest_exports, join_keys, ORDER_BY_LOADED
    ).select(*join_keys, "folder", "source_file", "period_start", "period_end")
    lines = parse_payload(
        landed.filter(F.col("entity").isin(*SALES_TABLES)), _SALES_LINE_FIELDS
    ).filter((F.col("_kind") == "data") & F.col("line_date").isNotNull())
    return deduplicate_overlapping_exports(
        lookup_join(lines, export_lookup, join_keys, "inner"),
        latest_exports,
        "folder",
        "line_date",
    )


_WORKBOOK_ROW_FIELDS = (
    _FILE_ID_FIELD,
    text("version", "version", "The version of the workbook."),
    integer("sheet_row", "row", "Row number on the tab."),
    LOADED_AT_FIELD,
)
_MONTH_TAB_FIELDS = (
    day("tab_month", "tab_month", "The month that the tab closes."),
    text("tab", "tab", "Name of the tab."),
    text("section", "section", "The table on the tab, such as PARTS or MERCH."),
)
_DEFERRAL_FIELDS = (
    record_id("line_key", "File, version, tab and row together."),
    *_MONTH_TAB_FIELDS,
    flag("is_revised", "revised", "Whether the tab is a revision of its month."),
    day("original_month", "original_month", "The month in which the cost was booked."),
    text("original_month_text", "original_month_text", "That month as typed."),
    text("customer_name", "customer", "The customer."),
    text("project_name", "project", "The job."),
    text(
        "estimate_number",
        "estimate",
        "The job's estimate, without the '.0' that spreadsheets add.",
        lambda raw_value: F.regexp_replace(raw_value, r"\.0\z", ""),
    ),
    amount("job_amount", "total", "Cost of the job's equipment."),
    double("share_deferred", "percent", "The fraction of it that is deferred."),
    amount("amount_to_defer", "amount_to_defer", "The amount deferred."),
    text(
        "billing_note",
        "invoice_month",
        "When the job is expected to be invoiced, as typed.",
    ),
    json_text("notes", "notes", "The row's other cells, as JSON."),
    *_WORKBOOK_ROW_FIELDS,
)
_DEFERRAL_CHECK_FIELDS = (
    record_id("check_key", "File, version, tab and row together."),
    *_MONTH_TAB_FIELDS,
    text("total_kind", "kind", "Whether the total closes a section or the whole tab."),
    integer("line_count", "lines", "Lines that it covers."),
    amount("sheet_total", "sheet_total", "The total as typed."),
    amount("lines_total", "lines_total", "The sum of those lines."),
    amount("difference", "difference", "Sum of the lines less the typed total."),
    boolean("ties", "ok", "Whether the two agree."),
    *_WORKBOOK_ROW_FIELDS,
)
_SCHEDULE_MONTH_FIELDS = (
    day("month", "month", "The month."),
    amount(
        "discount_3yr", "discount_3yr", "Monthly share of new three-year discounts."
    ),
    amount("discount_5yr", "discount_5yr", "Monthly share of new five-year discounts."),
    amount("discount_total", "discount_total", "Monthly share of both."),
    amount(
        "deferred_3yr", "deferred_3yr", "Three-year discounts deferred in the month."
    ),
    amount(
        "deferred_5yr", "deferred_5yr", "Five-year discounts deferred in the month."
    ),
    amount(
        "deferred_month_total",
        "deferred_month_total",
        "All discounts deferred in the month.",
    ),
    amount("deferred_cumulative", "deferred_cumulative", "Discounts deferred to date."),
    amount(
        "amortized_3yr", "amortized_3yr", "Three-year discounts amortized in the month."
    ),
    amount(
        "amortized_5yr", "amortized_5yr", "Five-year discounts amortized in the month."
    ),
    amount(
        "amortization_month_total",
        "amortization_month_total",
        "All amortized in the month.",
    ),
    amount(
        "amortized_cumulative", "amortized_cumulative", "Discounts amortized to date."
    ),
    amount(
        "balance_check", "balance_check", "Deferred less amortized to date, as typed."
    ),
    text("note", "note", "The bookkeeper's remark."),
    *_WORKBOOK_ROW_FIELDS,
)


def _get_latest_workbook_rows(
    landed: DataFrame, entity: str, fields: Fields
) -> DataFrame:
    parsed_df = parse_payload(filter_by_entity(landed, entity), fields)
    return get_latest_file_version(parsed_df, "file_id", "version")


@model(
    "raw_vendor",
    columns={
        **describe(_DEFERRAL_FIELDS),
        "is_superseded": "Whether a revised tab replaces it. Leave such lines out of totals.",
    },
)
def inventory_deferrals(landed: DataFrame) -> DataFrame:
    """One row per job and month tab in the latest version of each deferral workbook."""
    lines = _get_latest_workbook_rows(landed, "deferral_lines", _DEFERRAL_FIELDS)
    return flag_superseded(lines, ["file_id", "tab_month"], "is_revised")


@model("raw_vendor", columns=describe(_DEFERRAL_CHECK_FIELDS))
def deferral_checks(landed: DataFrame) -> DataFrame:
    """One row per total entered in a deferral workbook, reconciled against the sum of its lines."""
    return _get_latest_workbook_rows(landed, "deferral_checks", _DEFERRAL_CHECK_FIELDS)


@model("raw_vendor", columns=describe(_SCHEDULE_MONTH_FIELDS))
def discount_schedule(landed: DataFrame) -> DataFrame:
    """One row per month of each discount deferral and amortization schedule, as entered."""
    return get_schedule_rows(landed)


def get_schedule_rows(landed: DataFrame) -> DataFrame:
    """Return the `discount_schedule` rows, including their ingestion metadata columns."""
    return _get_latest_workbook_rows(
        landed, "discount_schedule", _SCHEDULE_MONTH_FIELDS
    )
