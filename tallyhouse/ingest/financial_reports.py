"""Ingest the ledger's financial statements as both raw documents and flattened lines."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.extract.report_trees import (
    PAGE_KEY,
    find_section_differences,
    extract_statement_lines,
)
from tallyhouse.functions.fields import (
    extract_field,
    build_json_object,
    to_json_value,
    to_payload,
)
from tallyhouse.functions.numbers import to_money, or_zero
from tallyhouse.ingest.pulls import PullLoad
from tallyhouse.operators.joins import union_by_name
from tallyhouse.results import JobResult
from tallyhouse.session import materialize
from tallyhouse.sources.api_pages import is_successful_response
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_report_load(warehouse: Warehouse, pages: DataFrame) -> PullLoad:
    return PullLoad(warehouse, "reports", pages, lands_in="ledger")


def get_statement_pages(load: PullLoad) -> DataFrame:
    """Return the deduplicated pending pages that contain a statement."""
    return (
        load.pages()
        .filter(is_successful_response())
        .withColumns(
            {
                "report": F.col("entity"),
                "run_id": F.col("_run_id"),
                "basis": extract_field("text", "body", "Header.ReportBasis"),
            }
        )
    )


def land_financial_reports(warehouse: Warehouse, pages: DataFrame) -> JobResult:
    """Land each statement and its lines. The result's rows are the lines landed by this run.

    All lines in a pull share one load time, which staging uses to select the latest complete pull.
    A statement whose section totals don't reconcile still reflects what the ledger reported, so it
    is landed with a warning.
    """
    load = create_report_load(warehouse, pages)
    pages = get_statement_pages(load)
    lines = materialize(
        extract_statement_lines(pages, "basis", "_batch", "_run_id", "_loaded_at"),
        "lines",
    )
    mismatches = materialize(
        find_section_differences(lines).groupBy(*PAGE_KEY).count(), "mismatches"
    )
    lines = lines.withColumn("amount", to_money("amount"))
    statements = _build_statement_records(
        pages.join(mismatches, list(PAGE_KEY), "left")
    )
    load.land(union_by_name([statements, _build_line_records(lines)]))
    if mismatch_count := mismatches.count():
        log.warning(
            "%d statement(s) landed with sections that don't add up", mismatch_count
        )
    return replace(load.finish(), rows=lines)


def _build_statement_records(pages: DataFrame) -> DataFrame:
    payload = build_json_object(
        report=to_json_value("report"),
        section_mismatches=to_json_value(or_zero("count")),
        statement="response_body",
    )
    return pages.withColumns(
        {
            "entity": F.lit("reports"),
            "_source_id": F.concat_ws(":", "report", "page_no"),
            "_position": F.col("page_no").cast("string"),
            "payload": payload,
        }
    )


def _build_line_records(lines: DataFrame) -> DataFrame:
    report_fields = ("report", "basis", "period_start", "period_end")
    line_fields = (
        "row_seq",
        "depth",
        "section_path",
        "label",
        "account_id",
        "line_type",
    )
    return lines.withColumns(
        {
            "entity": F.lit("report_lines"),
            "_position": F.concat_ws(":", "page_no", "row_seq", "column"),
            "payload": to_payload(
                *report_fields, *line_fields, "amount", group="report_group"
            ),
        }
    )
