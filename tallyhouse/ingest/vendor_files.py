"""Ingest vendor uploads: six report types, each with its own drop folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.extract.recurring_charges import extract_recurring_charges
from tallyhouse.extract.support_invoices import keyed_accounts
from tallyhouse.extract.vendor_reports import REPORT_FORMATS, extract_report_records
from tallyhouse.functions.fields import to_payload
from tallyhouse.functions.text import is_true, non_empty
from tallyhouse.ingest.files import (
    FileLoad,
    to_landing_records,
    load_outcome,
    read_manifest,
    needs_attention,
    with_landed_counts,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.versions import get_top_row_per_key
from tallyhouse.results import JobResult
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.files import in_folder, is_larger_than
from tallyhouse.sources.pdf import INVOICE_FOLDER, RECURRING_FOLDER, pdf_runs
from tallyhouse.sources.warehouse import Warehouse

# Maps each drop folder to the landing table for its report.
REPORT_TABLES = {
    **{
        folder: report_format.entity for folder, report_format in REPORT_FORMATS.items()
    },
    RECURRING_FOLDER: "station_recurring",
    INVOICE_FOLDER: "support_accounts",
}

UPLOAD_LOG = "upload_log"
_UPLOAD_LOG_SCHEMA = """
    file_key string, file_id string, folder string, file_name string,
    status string, reason string, records bigint, _run_id string
"""


def land_uploads(
    warehouse: Warehouse, files: DataFrame, settings: Settings = DEFAULTS
) -> JobResult:
    """Land or quarantine each upload once, recording the status and reason in the upload log.

    Intended for drop folders that receive manual uploads. A rejected file is reported once and the
    sender is expected to upload a corrected one. It is only retried if it was too large and the
    size limit has since been raised. Empty files are treated as in-progress uploads and ignored.
    """
    files = files.filter(in_folder(*REPORT_TABLES) & is_larger_than(0))
    logged_uploads = read_upload_log(warehouse).selectExpr(
        "file_key", "status", "reason AS logged_reason"
    )
    is_too_large = is_larger_than(settings.max_report_bytes)
    should_retry = is_true(F.col("logged_reason") == "too_large") & ~is_too_large
    skip_reason = F.when(F.isnotnull("status") & ~should_retry, "seen").when(
        is_too_large, "too_large"
    )
    load = FileLoad(warehouse, files, logged_uploads, skip_reason, settings)
    _land_reports(load)

    # Re-saving a CSV as RTF in a text editor is common enough to get its own rejection reason.
    is_rich_text = F.decode("file_bytes", "ISO-8859-1").rlike(r"^\s*\{\\rtf")
    rich_text_files = load.pending.filter(is_rich_text).selectExpr(
        "file_id", "true AS is_rich_text"
    )
    rejection_reason = (
        F.when(F.col("skipped") == "seen", F.col("logged_reason"))
        .when(F.col("skipped") == "too_large", "too_large")
        .when(F.col("records") > 0, None)
        .when(F.col("is_rich_text"), "rich_text")
        .otherwise("no_records")
    )
    outcomes = materialize(
        with_landed_counts(warehouse, load.plan)
        .join(rich_text_files, "file_id", "left")
        .withColumn("reason", rejection_reason)
        .withColumn(
            "status", F.when(F.isnull("reason"), "processed").otherwise("rejected")
        ),
        "outcomes",
    )
    new_outcomes = outcomes.filter(~is_true(F.col("skipped") == "seen"))
    warehouse.append(
        UPLOAD_LOG, new_outcomes.select(*read_upload_log(warehouse).columns)
    )
    summary = outcomes.select("file_id", "folder", "status", "reason", "records")
    rejected = new_outcomes.dropna(subset=["reason"]).select(
        "file_id", "folder", "file_name", "reason"
    )
    return JobResult("vendor uploads", summary, rejected)


def read_upload_log(warehouse: Warehouse) -> DataFrame:
    """Return the latest attempt for each processed or quarantined upload."""
    attempts = warehouse.own(UPLOAD_LOG, _UPLOAD_LOG_SCHEMA)
    return get_top_row_per_key(
        attempts, ["file_key"], [~F.col("reason").eqNullSafe("too_large")]
    )


def land_shared_folders(
    warehouse: Warehouse, files: DataFrame, settings: Settings = DEFAULTS
) -> JobResult:
    """Land new and changed reports from folders where files stay in place, and retry failures."""
    is_too_large = is_larger_than(settings.max_report_bytes)
    skip_reason = F.when(is_too_large, "too_large").when(F.col("ok"), "already_loaded")
    files = files.filter(in_folder(*REPORT_TABLES))
    load = FileLoad(warehouse, files, read_manifest(warehouse), skip_reason, settings)
    _land_reports(load)

    is_loaded = F.isnull("skipped") & (F.col("records") > 0)
    outcomes = with_landed_counts(warehouse, load.plan).withColumns(
        {
            "outcome": load_outcome(is_loaded),
            "rows_landed": F.when(is_loaded, F.col("records")).otherwise(0),
        }
    )
    outcomes = materialize(outcomes, "outcomes")
    load.record(outcomes, is_loaded, "rows_landed")
    summary = outcomes.select("file_id", "file_key", "outcome", "rows_landed")
    return JobResult("shared folders", summary, summary.filter(needs_attention()))


def _land_reports(load: FileLoad) -> None:
    """Parse and land all six report formats, using the field names that staging expects."""
    load.create_tables(*REPORT_TABLES.values())
    files = load.pending
    parsers = (_parse_tabular_records, _parse_pdf_records)
    load.land(
        union_by_name(
            run_concurrently(
                files.sparkSession, lambda parse: parse(load, files), parsers
            )
        )
    )


def _parse_tabular_records(load: FileLoad, files: DataFrame) -> DataFrame:
    records = load.about(extract_report_records(files))
    return to_landing_records(
        records, F.col("entity"), "record_id", "row_no", F.to_json("record")
    )


def _parse_pdf_records(load: FileLoad, files: DataFrame) -> DataFrame:
    text_runs = materialize(pdf_runs(files), "runs")
    return union_by_name(
        [
            _parse_recurring_charges(load, text_runs),
            _parse_support_accounts(load, text_runs),
        ]
    )


def _parse_recurring_charges(load: FileLoad, text_runs: DataFrame) -> DataFrame:
    line_key = F.concat_ws(
        "-", *map(non_empty, ("customer_no", "resource", "account_no"))
    )
    payload = to_payload(
        LINE_KEY=line_key,
        ACCOUNT="account_no",
        CUSTOMER_NO="customer_no",
        MONITORING_NO="monitoring_no",
        SUBSCRIBER="subscriber",
        PMT_METHOD="payment_method",
        BILL_PRICE="bill_price",
        RESOURCE="resource",
        DESCRIPTION="description",
        ACTIVATED="activated",
        NEXT_INVOICE="next_invoice",
        FRQ="frequency",
        MONTHLY_AMOUNT="monthly_amount",
    )
    charges = load.about(extract_recurring_charges(text_runs))
    return to_landing_records(
        charges, REPORT_TABLES[RECURRING_FOLDER], line_key, "row_no", payload
    )


def _parse_support_accounts(load: FileLoad, text_runs: DataFrame) -> DataFrame:
    payload = to_payload(
        ACCOUNT="account_key",
        SUBSCRIBER="subscriber",
        LABEL="label",
        STREET="street",
        CITY_STATE_ZIP="city_line",
        TIER="tier",
        RATE="rate",
    )
    accounts = load.about(keyed_accounts(text_runs))
    return to_landing_records(
        accounts, REPORT_TABLES[INVOICE_FOLDER], "account_key", "item_no", payload
    )
