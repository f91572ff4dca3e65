"""Load the typed daily exports from the web analytics and ad platforms."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.session import materialize
from tallyhouse.sources import storage
from tallyhouse.sources.schemas import RAW_TABLE_SCHEMAS, WEB_EVENTS_SCHEMA
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.web import filter_final_shards

log = logging.getLogger(__name__)

AD_REPORTS = ("stats", "campaigns")


def read_event_shards(
    spark: SparkSession, base_path: str, suffix_glob: str = "[0-9]*"
) -> DataFrame:
    """Read the `events_<suffix>` shard directories matching `suffix_glob` into one DataFrame."""
    events_df = spark.read.schema(WEB_EVENTS_SCHEMA).parquet(
        f"{base_path}/events_{suffix_glob}"
    )
    suffix = F.regexp_extract("_metadata.file_path", r"/events_([^/]+)/[^/]+$", 1)
    return events_df.withColumn("shard_suffix", suffix)


def load_event_shards(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    """Load the final shards in `events_df`, overwriting by shard, and return the full table.

    Late-arriving events spread a date across several shards, so overwriting by date is unsafe.
    """
    table = warehouse.feed("web_events")
    table.replace_slices(filter_final_shards(events_df))
    return table.read()


def read_account_feeds(
    spark: SparkSession, base_path: str, report: str, account_ids: Iterable[int]
) -> DataFrame | None:
    """Read a report from each account's `<report>_<account_id>` directory, skipping missing ones."""
    paths = []
    for account_id in account_ids:
        if storage.exists(path := f"{base_path}/{report}_{account_id}"):
            paths.append(path)
        else:
            log.warning(
                "ad account %s has not landed its %s yet; skipping it",
                account_id,
                report,
            )
    return (
        spark.read.schema(RAW_TABLE_SCHEMAS[f"ad_{report}"]).parquet(*paths)
        if paths
        else None
    )


def load_ad_report(
    warehouse: Warehouse, report: str, report_df: DataFrame
) -> DataFrame:
    """Load an ad report, overwriting by account and transfer date, and return the full table."""
    table = warehouse.feed(f"ad_{report}")
    table.replace_slices(
        report_df.withColumn("transfer_date", utc_date("partition_time"))
    )
    return table.read()


def warn_of_partial_accounts(accounts_df: DataFrame) -> DataFrame:
    """Log a warning if any account is missing a report. Expects one row per report and account."""
    accounts_df = materialize(accounts_df, "ad-accounts")
    report_counts_df = accounts_df.groupBy("customer_id").count()
    if partial_count := report_counts_df.filter(
        F.col("count") < len(AD_REPORTS)
    ).count():
        log.warning(
            "%d ad account(s) have landed only some of their reports", partial_count
        )
    return accounts_df
