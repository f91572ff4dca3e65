"""Entry points for full builds and end-to-end refreshes, from new input to a published mart."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import nightly
from tallyhouse.ingest.arrivals import FAR_FUTURE_TIMESTAMP
from tallyhouse.ingest.landing import copy_by_load_date
from tallyhouse.marts.cash import kpi_cash
from tallyhouse.models import Tables
from tallyhouse.operators.joins import union_by_name, union_with_label
from tallyhouse.refresh import refresh_audit, refresh_cash
from tallyhouse.session import run_concurrently, scratch_path
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.schemas import SOURCES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.updates import update_tables, update_with_report
from tallyhouse.transform import publish_layer, count_table_rows, transform

# Times of the morning transform runs three weeks ago and at the last report.
STAGING_CUTOFFS = (datetime(2026, 9, 23, 9, 15, tzinfo=UTC), DEFAULTS.last_report_at)
# File ingestion runs last among the nightly ingest jobs.
NIGHTLY_SETTINGS = replace(
    DEFAULTS, files_loaded_at=DEFAULTS.now.replace(hour=6, minute=50)
)


def build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all staging tables and return the row count of each."""
    return count_table_rows(
        spark, publish_layer(Tables.over(spark, data_dir), "staging")
    )


def update_staging(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = STAGING_CUTOFFS
) -> DataFrame:
    """Build staging as of the first cutoff, then update it to each later cutoff and to the present.

    Returns one row per update and table, summarizing the changes.
    """
    source_warehouse = Warehouse.over(spark, data_dir)
    landing_dir = scratch_path(spark, "landing")

    def copy_raw_table(table: str) -> None:
        copy_by_load_date(
            source_warehouse.raw(table),
            f"{landing_dir}/{table}.parquet",
            cutoffs[0].date(),
        )

    run_concurrently(
        spark,
        copy_raw_table,
        list(filter(source_warehouse.has, (f"raw_{source}" for source in SOURCES))),
    )
    warehouse = Warehouse.over(spark, landing_dir)
    update_tables(warehouse, cutoffs[0])
    return union_by_name(
        update_with_report(warehouse, cutoff).select(
            F.lit(update_no).alias("update_no"), "*"
        )
        for update_no, cutoff in enumerate([*cutoffs[1:], FAR_FUTURE_TIMESTAMP], 1)
    )


def run_nightly(
    spark: SparkSession, data_dir: str, settings: Settings = NIGHTLY_SETTINGS
) -> DataFrame:
    """Ingest all sources and run the transform.

    Returns one row per ingest job, staging table, mart and quality gate.
    """
    return nightly.run_nightly(Warehouse.over(spark, data_dir), settings).or_warn()


def transform_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the daily transform and return one row per published mart and quality gate."""
    return transform(Warehouse.over(spark, data_dir), settings).or_warn()


def refresh_cash_end_to_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the cash mart from new accounting API pages and return its KPIs before and after."""
    warehouse = Warehouse.over(spark, data_dir)
    before_df = Tables(warehouse, settings).publish(kpi_cash, "marts")
    after_df = refresh_cash(warehouse, settings).or_warn()
    balance_cols = ("ar_open_invoices", "ar_total", "ar_over_90", "ap_total")
    snapshots_df = union_with_label("snapshot", before=before_df, after=after_df)
    return snapshots_df.select(
        "snapshot", *balance_cols, "invoiced_last_30d", "collected_last_30d"
    )


def audit_from_uploads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest new rosters, invoices, statements and API pages, then republish the subscription audit.

    Returns the full audit, including the names and addresses needed for follow-up.
    """
    return refresh_audit(Warehouse.over(spark, data_dir), settings).or_warn()
