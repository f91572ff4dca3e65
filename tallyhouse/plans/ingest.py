"""Entry points for the ingest jobs. Each runs on a working copy and reports what it ingested."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.fields import boolean, day, integer, parse_payload
from tallyhouse.ingest import (
    billing,
    changes,
    devices,
    feeds,
    legacy,
    projects,
    statements,
    vendor_files,
    workbooks,
)
from tallyhouse.ingest.financial_reports import land_financial_reports
from tallyhouse.ingest.pulls import read_run_log
from tallyhouse.ingest.sweep import billing_worklist
from tallyhouse.ingest.timecards import land_timecards
from tallyhouse.models import Tables
from tallyhouse.operators.joins import union_with_label
from tallyhouse.results import JobResult
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Warehouse

_ENVELOPE_COLUMNS = ("entity", "_source_id", "_modified_at", "_run_id", "payload")


def ingest_crm(
    spark: SparkSession, data_dir: str, full_refresh: bool = False
) -> DataFrame:
    """Ingest the CRM records that changed since each entity's cursor."""
    return _run_page_ingest(spark, data_dir, changes.land_crm, full_refresh).select(
        *_ENVELOPE_COLUMNS
    )


def ingest_ledger(
    spark: SparkSession, data_dir: str, full_refresh: bool = False
) -> DataFrame:
    """Ingest the accounting records that changed since each entity's cursor."""
    return _run_page_ingest(spark, data_dir, changes.land_ledger, full_refresh).select(
        *_ENVELOPE_COLUMNS
    )


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CRM and the ledger, then return the run log with each pull's cursors."""
    warehouse = Warehouse.over(spark, data_dir)
    pages_df = warehouse.raw("api_pages")
    jobs = (changes.land_crm, changes.land_ledger)
    run_concurrently(spark, lambda job: job(warehouse, pages_df).or_warn(), jobs)
    run_log_cols = (
        "source_name",
        "entity",
        "run_id",
        "rows_loaded",
        "ran_at",
        "cursor_before",
    )
    return read_run_log(warehouse).select(
        *run_log_cols, F.col("watermark").alias("cursor_after")
    )


def ingest_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the billing customer and subscription lists, and the details of changed customers."""
    ingested_df = _run_page_ingest(spark, data_dir, billing.land_billing)
    return ingested_df.select(
        *_ENVELOPE_COLUMNS, billing.is_detail().alias("is_detail")
    )


def ingest_project_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest opportunities, projects and quotes from the older project API."""
    return _run_page_ingest(spark, data_dir, projects.land_project_lists).select(
        *_ENVELOPE_COLUMNS
    )


def ingest_project_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest changed projects with their proposals, and changed purchase orders."""
    return _run_page_ingest(spark, data_dir, projects.land_project_costs).select(
        *_ENVELOPE_COLUMNS
    )


def project_billing_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the nightly worklist of projects whose billing data must be refetched."""
    return Tables.over(spark, data_dir, settings).publish(billing_worklist, "worklists")


def ingest_device_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the device vendor's customers, with a stub record for each terminated account."""
    ingested_df = _run_page_ingest(spark, data_dir, devices.land_device_customers)
    is_stub = devices.is_stub().alias("is_stub")
    customers_df = parse_payload(
        ingested_df, [boolean("is_terminated", "isTerminated")]
    )
    return customers_df.select(
        "_run_id", "_source_id", is_stub, "is_terminated", "payload"
    )


def ingest_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the timecards and completion marker for each fetched day."""
    employees_field = integer(
        "employees", "employees", then=lambda count: count.cast("bigint")
    )
    ingested_df = _run_page_ingest(spark, data_dir, land_timecards)
    ingested_df = parse_payload(
        ingested_df, [day("work_date", "work_date"), employees_field]
    )
    return ingested_df.select(
        "entity", "_source_id", "_run_id", "work_date", "employees", "payload"
    )


def ingest_financial_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the financial statements, flattened to one row per line and month."""
    lines_df = _run_page_ingest(spark, data_dir, land_financial_reports)
    position_cols = (
        "run_id",
        "report",
        "page_no",
        "row_seq",
        "period_start",
        "period_end",
    )
    section_cols = ("depth", "section_path", "report_group")
    return lines_df.select(
        *position_cols, *section_cols, "label", "account_id", "line_type", "amount"
    )


def ingest_vendor_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest or quarantine each upload in the vendor drop folders."""
    return _run_file_ingest(spark, data_dir, vendor_files.land_uploads)


def ingest_folder_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new and changed vendor reports from shared folders, retrying earlier failures."""
    return _run_file_ingest(spark, data_dir, vendor_files.land_shared_folders)


def ingest_station_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each new station statement that reconciles with its reported totals."""
    return _run_file_ingest(spark, data_dir, statements.land_statements)


def ingest_legacy_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog and ingest the legacy accounting exports, flagging truncated files."""
    return _run_file_ingest(spark, data_dir, legacy.land_legacy_exports)


def ingest_close_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each new version of the month-end close workbooks."""
    return _run_file_ingest(spark, data_dir, workbooks.land_close_workbooks)


def load_web_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the finalized web event shards into one table and return a summary by date."""
    warehouse = Warehouse.over(spark, data_dir)
    events_df = feeds.load_event_shards(warehouse, warehouse.raw("web_events"))
    is_late = F.col("shard_suffix") > F.date_format("event_date", "yyyyMMdd")
    return events_df.groupBy("event_date").agg(
        F.count("*").alias("events"),
        F.count_distinct("shard_suffix").alias("shards"),
        F.count_if(is_late).alias("late_events"),
        F.timestamp_micros(F.max("event_timestamp")).alias("last_event_at"),
    )


def load_ad_account_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ad account data transfers into one table per report and return a summary by account."""
    warehouse = Warehouse.over(spark, data_dir)

    def load_report(report: str) -> DataFrame:
        return feeds.load_ad_report(warehouse, report, warehouse.raw(f"ad_{report}"))

    report_dfs = dict(
        zip(feeds.AD_REPORTS, run_concurrently(spark, load_report, feeds.AD_REPORTS))
    )
    account_summary_df = (
        union_with_label("report", **report_dfs)
        .groupBy("report", "customer_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("campaign_id").alias("campaigns"),
            F.count_distinct("transfer_date").alias("transfer_days"),
            F.max("partition_time").alias("last_transfer"),
        )
    )
    return feeds.warn_of_partial_accounts(account_summary_df)


def _run_page_ingest(
    spark: SparkSession, data_dir: str, job: Callable[..., JobResult], *job_args
) -> DataFrame:
    warehouse = Warehouse.over(spark, data_dir)
    return job(warehouse, warehouse.raw("api_pages"), *job_args).or_warn()


def _run_file_ingest(
    spark: SparkSession, data_dir: str, job: Callable[..., JobResult]
) -> DataFrame:
    warehouse = Warehouse.over(spark, data_dir)
    return job(warehouse, warehouse.raw("drop_files")).or_warn()
