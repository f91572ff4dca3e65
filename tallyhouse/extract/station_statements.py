"""Parse the station's monthly statements and reconcile their lines against the reported totals."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import (
    cell_after,
    parse_cell_number,
    find_first_match,
    build_discrepancy,
)
from tallyhouse.functions.dates import SHORT_DATE_PATTERN, short_date
from tallyhouse.functions.numbers import MONEY, sum_money
from tallyhouse.functions.text import (
    substring_after,
    regexp_extract_or_null,
    is_upper_case,
    non_blank,
    non_empty,
)
from tallyhouse.operators.documents import DocumentWindows
from tallyhouse.sources.files import in_folder
from tallyhouse.sources.pdf import STATEMENT_FOLDER, visual_rows

TOLERANCE = Decimal("0.005")

# Total row labels and headings for each section, in statement order. The disconnect section has
# no heading and starts right after the activations total.
SECTION_TOTALS = {
    "activation": "Total Activations",
    "disconnect": "Total Disconnects",
    "recurring": "Total Recurring Charges",
}
SECTION_HEADINGS = {
    "activation": "Customer Activations",
    "recurring": "Current Recurring Charges",
}
# Regex patterns for the cells of a line item.
PERIOD_PATTERN = rf"^({SHORT_DATE_PATTERN}) *- *({SHORT_DATE_PATTERN})$"
AMOUNT_PATTERN = r"^-?[\d,]+\.\d\d$"
ACCOUNT_PREFIX_PATTERN = r"^([A-Z]\d{5,}) +"


def extract_statement_rows(text_runs: DataFrame) -> DataFrame:
    """Return each statement row with its `section` and single-cell continuation rows (`wraps`)."""
    statement_window = DocumentWindows("file_id", order="row_no")
    label = F.rtrim(F.get("cells", 0), F.lit(":"))
    total_of = F.coalesce(
        *(F.when(label == text, name) for name, text in SECTION_TOTALS.items())
    )
    next_section = F.coalesce(
        *(
            F.when(F.array_contains("cells", text), name)
            for name, text in SECTION_HEADINGS.items()
        ),
        F.when(total_of == "activation", "disconnect").when(total_of.isNotNull(), ""),
    )
    is_continuation = (F.size("cells") == 1) & F.isnull("next_section")
    continuation = F.when(
        is_continuation, F.struct("row_no", F.get("cells", 0).alias("text"))
    )
    is_line = (
        F.isnotnull("section")
        & F.isnull("next_section")
        & (F.size("cells") >= 4)
        & _cell_from_right(2).rlike(PERIOD_PATTERN)
        & _cell_from_right(1).rlike(AMOUNT_PATTERN)
    )
    row_columns = (
        "row_no",
        "cells",
        "above",
        "section",
        "next_section",
        "total_of",
        "statement_date",
    )
    return (
        visual_rows(text_runs.filter(in_folder(STATEMENT_FOLDER)))
        .withColumns({"total_of": total_of, "next_section": next_section})
        .withColumns(
            {
                "section": non_empty(statement_window.carry("next_section")),
                "above": statement_window.previous("cells"),
                "statement_date": statement_window.first(
                    cell_after("cells", "Stmt Date:")
                ),
                "block": statement_window.count(~is_continuation),
            }
        )
        .groupBy("file_id", "block")
        .agg(
            F.min(F.struct(*row_columns)).alias("first"),
            F.sort_array(F.collect_list(continuation))["text"].alias("wraps"),
        )
        .select("file_id", "first.*", "wraps")
        .withColumns(
            {"is_line": is_line, "statement_date": short_date("statement_date")}
        )
    )


def extract_statement_lines(rows: DataFrame) -> DataFrame:
    """Return one row per charge or credit from `extract_statement_rows`.

    Customer names are uppercase and services are not, so case determines which field a continuation
    row belongs to. A name too long for its line starts on the previous row.
    """
    statement_window = DocumentWindows("file_id", order="row_no")
    cell_count = F.size("cells")
    raw_invoice_number = substring_after(
        find_first_match("cells", r"^Invoice No\.:"), ":"
    )
    invoice_number = statement_window.carry(
        F.coalesce(raw_invoice_number, F.lit("")), F.isnotnull("next_section")
    )
    name = F.when(cell_count > 4, F.slice("cells", 1, 1)).otherwise(
        F.filter("above", is_upper_case)
    )
    street = F.when(cell_count > 4, F.slice("cells", 2, cell_count - 4)).otherwise(
        F.slice("cells", 1, 1)
    )
    service = F.regexp_replace(_cell_from_right(3), ACCOUNT_PREFIX_PATTERN, "")
    name_continuations = F.filter("wraps", is_upper_case)
    service_continuations = F.filter("wraps", lambda text: ~is_upper_case(text))
    return (
        rows.withColumns(
            {"line_no": statement_window.count("is_line"), "invoice": invoice_number}
        )
        .filter("is_line")
        .select(
            "file_id",
            F.col("line_no").cast("int"),
            "statement_date",
            "section",
            non_empty(F.concat_ws(" ", name, name_continuations)).alias(
                "customer_name"
            ),
            F.array_join(street, " ").alias("street"),
            regexp_extract_or_null(_cell_from_right(3), ACCOUNT_PREFIX_PATTERN).alias(
                "account_number"
            ),
            F.concat_ws(" ", service, service_continuations).alias("service"),
            short_date(
                regexp_extract_or_null(_cell_from_right(2), PERIOD_PATTERN, 1)
            ).alias("period_start"),
            short_date(
                regexp_extract_or_null(_cell_from_right(2), PERIOD_PATTERN, 2)
            ).alias("period_end"),
            parse_cell_number(_cell_from_right(1), MONEY).alias("amount"),
            non_blank("invoice").alias("invoice_number"),
        )
    )


def summarize_statements(rows: DataFrame) -> DataFrame:
    """Return one row per statement with its date, totals and internal discrepancies (`problems`).

    Section totals need not sum to the amount due, which includes the previous balance.
    """
    amount = parse_cell_number(_cell_from_right(1), MONEY)
    is_summary = (F.size("cells") == 8) & (F.get("cells", 0) == "Totals")
    amount_due = cell_after("cells", "Total Amount Due =")
    first_amount_due = F.min_by(
        amount_due, F.when(amount_due.isNotNull(), F.col("row_no"))
    )

    def last_where(value: Column, condition: Column) -> Column:
        return F.max_by(value, F.when(condition, F.col("row_no")))

    def aggregate_section(section: str) -> Column:
        is_section_line = F.col("is_line") & (F.col("section") == section)
        return F.struct(
            F.count_if(is_section_line).alias("lines"),
            sum_money("amount", is_section_line).alias("sum"),
            last_where(F.col("amount"), F.col("total_of") == section).alias("printed"),
        ).alias(section)

    statements = (
        rows.withColumn("amount", amount)
        .groupBy("file_id", "statement_date")
        .agg(
            parse_cell_number(first_amount_due, MONEY).alias("total_due"),
            F.count_if("is_line").alias("line_count"),
            sum_money("amount", F.col("is_line")).alias("lines_amount"),
            last_where(F.col("cells"), is_summary).alias("summary"),
            *map(aggregate_section, SECTION_TOTALS),
        )
    )
    return statements.withColumn("problems", _find_discrepancies()).drop(
        "summary", *SECTION_TOTALS
    )


def _find_discrepancies() -> Column:
    def parse_summary_value(cell_index: int) -> Column:
        return parse_cell_number(F.get("summary", cell_index), MONEY)

    discrepancies = []
    for index, section in enumerate(SECTION_TOTALS):
        line_count, computed_total, reported_total = (
            F.col(f"{section}.{field}") for field in ("lines", "sum", "printed")
        )
        reported_count = parse_summary_value(1 + 2 * index)
        discrepancies += [
            build_discrepancy(
                F.abs(computed_total - reported_total) > TOLERANCE,
                f"sum:{section}",
                computed_total,
                reported_total,
            ),
            build_discrepancy(
                reported_total.isNull() & (line_count > 0), f"no_total:{section}"
            ),
            build_discrepancy(
                line_count != reported_count,
                f"count:{section}",
                line_count,
                reported_count,
            ),
        ]
    summary_total = parse_summary_value(7)
    amount_due = F.col("total_due")
    discrepancies += [
        build_discrepancy(
            F.abs(summary_total - amount_due) > TOLERANCE,
            "amount_due",
            summary_total,
            amount_due,
        ),
        build_discrepancy(F.isnull("summary"), "no_summary"),
        build_discrepancy(amount_due.isNull(), "no_amount_due"),
        build_discrepancy(F.isnull("statement_date"), "no_date"),
    ]
    return F.array_compact(F.array(*discrepancies))


def _cell_from_right(position: int) -> Column:
    return F.try_element_at("cells", F.lit(-position))
