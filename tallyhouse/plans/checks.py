"""Reconciliation and data-quality checks."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.checks import (
    device_charges,
    discounts,
    expected_feeds,
    old_books,
    won_revenue,
)
from tallyhouse.checks.freshness import check_warehouse_freshness
from tallyhouse.checks.payload_fields import profile_warehouse
from tallyhouse.checks.staging_paths import path_findings
from tallyhouse.checks.statements import statement_differences
from tallyhouse.extract import (
    close_workbooks,
    legacy_exports,
    report_trees,
    station_statements,
    support_invoices,
)
from tallyhouse.ingest.financial_reports import create_report_load, get_statement_pages
from tallyhouse.ingest.legacy import record_year_checks
from tallyhouse.models import Tables
from tallyhouse.session import materialize
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.files import uploads
from tallyhouse.sources.pdf import INVOICE_FOLDER, STATEMENT_FOLDER, pdf_runs
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbook import parse_workbook_rows

# The first day of each of the last two quarters, and today.
FEED_CHECK_TIMES = (
    datetime(2026, 7, 1, 9, 15, tzinfo=UTC),
    datetime(2026, 10, 1, 9, 15, tzinfo=UTC),
    DEFAULTS.now,
)


def check_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the age of each feed, with a remediation step for stale feeds."""
    return check_warehouse_freshness(Warehouse.over(spark, data_dir), settings)


def check_expected_feeds(
    spark: SparkSession,
    data_dir: str,
    checked_at: Collection[datetime] = FEED_CHECK_TIMES,
) -> DataFrame:
    """Check whether each expected feed had loaded or run by each time in `checked_at`."""
    warehouse = Warehouse.over(spark, data_dir)
    return expected_feeds.check_expected_feeds(warehouse, checked_at).or_warn()


def reconcile_device_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the device vendor's latest bill against plan prices for each account."""
    return Tables.over(spark, data_dir).build(device_charges.reconcile_device_charges)


def check_discount_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discount schedule's monthly variance from its own shares and running totals."""
    return Tables.over(spark, data_dir).build(discounts.check_discount_schedule)


def check_statements_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with discrepancies within or between the financial statements."""
    return Tables.over(spark, data_dir).build(statement_differences)


def check_section_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections of fetched statements whose rows don't sum to the reported total."""
    warehouse = Warehouse.over(spark, data_dir)
    pages_df = get_statement_pages(
        create_report_load(warehouse, warehouse.raw("api_pages"))
    )
    return report_trees.find_section_differences(
        report_trees.extract_statement_lines(pages_df)
    )


def check_statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per discrepancy between a station statement and its reported totals."""
    rows_df = station_statements.extract_statement_rows(
        pdf_runs(uploads(spark, data_dir, STATEMENT_FOLDER))
    )
    return station_statements.summarize_statements(rows_df).select(
        "file_id", F.inline("problems")
    )


def check_invoice_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tiered invoices with mismatched account counts or subtotals, or duplicate keys."""
    return support_invoices.tier_problems(
        pdf_runs(uploads(spark, data_dir, INVOICE_FOLDER))
    )


def check_sheet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manually entered total in a deferral workbook with the lines above it."""
    rows_df = parse_workbook_rows(
        uploads(spark, data_dir, close_workbooks.DEFERRALS_FOLDER)
    )
    totals_df = close_workbooks.extract_reported_totals(
        close_workbooks.extract_month_tab_rows(rows_df)
    )
    return totals_df.drop("tab", "tab_month", "is_revised", "section")


def check_truncated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncated legacy exports, which must be re-exported over shorter periods."""
    files_df = uploads(spark, data_dir)
    truncated_df = (
        legacy_exports.extract_report_rows(files_df)
        .filter("truncated")
        .groupBy("file_id")
        .count()
    )
    return (
        legacy_exports.catalog_exports(files_df)
        .select(
            "file_id", "folder", "file_name", "report", "period_start", "period_end"
        )
        .join(truncated_df.withColumnRenamed("count", "rows_read"), "file_id")
    )


def reconcile_legacy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts whose year-end general ledger balance differs from the trial balance."""
    return old_books.find_ledger_differences(
        *_load_legacy_books(uploads(spark, data_dir))
    )


def check_year_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that the exports for each year of each set of legacy books are complete and consistent."""
    warehouse = Warehouse.over(spark, data_dir)
    return record_year_checks(
        warehouse, *_load_legacy_books(warehouse.raw("drop_files")), settings
    )


def _load_legacy_books(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the trial balance and ledger exports by year, and the outline rows the checks use."""
    report_types = (old_books.TRIAL_BALANCE, old_books.GENERAL_LEDGER)
    exports_df = legacy_exports.catalog_exports(files_df).filter(
        F.col("report").isin(*report_types)
    )
    outline_df = legacy_exports.filter_outline_rows(
        legacy_exports.extract_report_rows(exports_df)
    )
    rows_df = materialize(legacy_exports.with_section_paths(outline_df), "outline")
    return (
        materialize(
            old_books.get_book_years(exports_df.drop("file_bytes"), rows_df), "years"
        ),
        rows_df,
    )


def reconcile_won_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain won revenue differences between the sales mart and dashboard for each settled month."""
    return Tables.over(spark, data_dir, settings).build(
        won_revenue.won_revenue_differences
    )


def profile_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source payload field: its data types, fill rate and when it was seen."""
    return profile_warehouse(Warehouse.over(spark, data_dir))


def check_staging_paths(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the source sends the payload field that each staging column reads."""
    profile_df = materialize(profile_payload_fields(spark, data_dir), "profile")
    return path_findings(profile_df, settings.field_quiet_days)
