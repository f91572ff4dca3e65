"""Ingest the bookkeeper's month-end close workbooks."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.extract import close_workbooks
from tallyhouse.functions.fields import to_payload
from tallyhouse.functions.numbers import or_zero, sum_or_zero
from tallyhouse.functions.text import ColumnOrName
from tallyhouse.ingest.files import FileLoad, to_landing_records, read_manifest
from tallyhouse.ingest.pulls import log_runs
from tallyhouse.operators.joins import union_by_name
from tallyhouse.results import JobResult
from tallyhouse.session import materialize
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.files import SHEET_FOLDERS, under
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbook import decode_workbooks

log = logging.getLogger(__name__)

TABLES = ("sheet_rows", "deferral_lines", "deferral_checks", "discount_schedule")


def land_close_workbooks(
    warehouse: Warehouse, files: DataFrame, settings: Settings = DEFAULTS
) -> JobResult:
    """Land the raw rows, deferrals, total checks and discount schedule of each new workbook version.

    The workbooks are the source of record, so totals that don't reconcile still land, with a warning.
    """
    skip_reason = F.when(F.isnotnull("ok"), "unchanged")
    files = files.filter(under(SHEET_FOLDERS))
    load = FileLoad(warehouse, files, read_manifest(warehouse), skip_reason, settings)
    load.create_tables(*TABLES)
    decoded = materialize(decode_workbooks(load.pending), "sheet-rows")
    load.land(_build_landing_records(load, decoded.filter(F.isnotnull("row_no"))))

    outcomes = materialize(
        _build_file_outcomes(load, decoded.filter(F.isnull("row_no"))), "outcomes"
    )
    outcome = F.col("outcome")
    # Unreadable versions stay out of the manifest, so they are reported on every run until replaced.
    load.record(
        outcomes.filter(outcome == "loaded"), F.lit(True), *TABLES, "totals_not_tied"
    )
    _log_run(load, outcomes, settings)
    if unreconciled_count := outcomes.filter(F.col("totals_not_tied") > 0).count():
        log.warning(
            "%d workbook(s) landed with totals that don't tie", unreconciled_count
        )

    summary = outcomes.select(
        "file_id",
        "file_key",
        "outcome",
        "sheet_rows",
        "deferral_lines",
        F.col("discount_schedule").alias("schedule_months"),
        "totals_not_tied",
    )
    return JobResult(
        "close workbooks", summary, summary.filter(outcome == "unreadable")
    )


def _build_landing_records(load: FileLoad, sheet_rows: DataFrame) -> DataFrame:
    """Build the records for all four landing tables, using the field names that staging expects."""

    def build_records(
        entity: str, df: DataFrame, *fields: str, **aliased_fields: ColumnOrName
    ) -> DataFrame:
        version = F.col("file_version").cast("string")
        payload = to_payload(
            "file_id", *fields, version=version, row="row_no", **aliased_fields
        )
        position = F.concat_ws(":", "tab_index", "row_no")
        row_key = F.concat_ws(":", "_batch", position)
        return to_landing_records(
            load.about(df, "file_version"), entity, row_key, position, payload
        )

    tab_rows = close_workbooks.extract_month_tab_rows(sheet_rows)
    tab_fields = ("tab", "tab_month", "section")
    deferral_records = build_records(
        "deferral_lines",
        close_workbooks.extract_deferral_lines(tab_rows),
        *tab_fields,
        "original_month",
        "original_month_text",
        "estimate",
        "amount_to_defer",
        "invoice_month",
        revised="is_revised",
        customer="customer_name",
        project="project_name",
        total="job_amount",
        percent="share_deferred",
        notes=F.parse_json("notes"),
    )
    check_records = build_records(
        "deferral_checks",
        close_workbooks.extract_reported_totals(tab_rows),
        *tab_fields,
        "kind",
        "sheet_total",
        "lines_total",
        "difference",
        lines="line_count",
        ok="ties",
    )
    schedule = close_workbooks.extract_discount_schedule(sheet_rows)
    amount_fields = close_workbooks.SCHEDULE_HEADERS
    schedule_records = build_records(
        "discount_schedule", schedule, "month", *amount_fields, "note"
    )
    raw_records = build_records("sheet_rows", sheet_rows, "tab", "tab_index", "cells")
    return union_by_name(
        [raw_records, deferral_records, check_records, schedule_records]
    )


def _build_file_outcomes(load: FileLoad, readable_files: DataFrame) -> DataFrame:
    """Return each file's load outcome, with row counts taken from the landing tables."""
    entity = F.col("entity")
    is_failed_check = (entity == "deferral_checks") & (
        F.get_json_object("payload", "$.ok") == "false"
    )
    count_conditions = {name: entity == name for name in TABLES} | {
        "totals_not_tied": is_failed_check
    }
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    )
    return (
        load.plan.join(load.landed().groupBy("_batch").agg(*counts), "_batch", "left")
        .join(
            readable_files.select("file_id", F.lit("loaded").alias("outcome")),
            "file_id",
            "left",
        )
        .withColumn("outcome", F.coalesce("skipped", "outcome", F.lit("unreadable")))
        .withColumns({name: or_zero(name) for name in count_conditions})
    )


def _log_run(load: FileLoad, outcomes: DataFrame, settings: Settings) -> None:
    """Write row counts to the run log, which acts as a heartbeat since workbooks only change monthly."""
    totals = outcomes.agg(*(sum_or_zero(name).alias(name) for name in TABLES))
    entity_counts = totals.unpivot([], list(TABLES), "entity", "rows_loaded")
    log_entries = entity_counts.withColumns(
        {"run_id": F.lit(load.run_id), "ran_at": F.lit(settings.now)}
    )
    log_runs(load.warehouse, "vendor", log_entries)
