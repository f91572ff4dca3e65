"""Detect expected feeds that have never landed, which checks on existing feeds would miss."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.checks.freshness import WATCHED_TABLES, get_feed_timestamps
from tallyhouse.functions.dates import utc_date
from tallyhouse.operators.joins import union_by_name
from tallyhouse.results import JobResult
from tallyhouse.session import materialize
from tallyhouse.sources.warehouse import Warehouse

# The entities that each source should deliver.
EXPECTED_FEEDS = {
    "crm": ("accounts", "contacts", "deals", "leads", "meetings"),
    "billing": ("customers", "subscriptions"),
    "ledger": (
        "account",
        "bill",
        "budgets",
        "customer",
        "estimate",
        "invoice",
        "item",
        "payment",
        "purchase",
        "purchaseorder",
        "report_lines",
        "vendor",
    ),
    "projects": (
        "opportunities",
        "projects",
        "quotes",
        "v2_projects",
        "v2_project_proposals",
        "v2_purchase_orders",
        "v2_project_billing",
    ),
    "vendor": (
        "device_customers",
        "support_accounts",
        "station_statement_lines",
        "deferral_lines",
        "deferral_checks",
        "discount_schedule",
    ),
    "web": ("events",),
    "ads": ("stats", "campaigns"),
}
_FEED_KEY = ("source_name", "entity")


def check_expected_feeds(
    warehouse: Warehouse,
    check_times: Collection[datetime],
    expected_feeds: Mapping[str, Collection[str]] = EXPECTED_FEEDS,
) -> JobResult:
    """Report the status of each expected feed as of each check time.

    The status is 'landed' if the feed has rows of any age, 'ran_empty' if it only has a logged run,
    and 'missing' otherwise. Feeds missing at the latest check are reported as problems. A table
    that doesn't exist is treated as empty.
    """
    feeds = F.lit(
        [
            [source, entity]
            for source in expected_feeds
            for entity in expected_feeds[source]
        ]
    )
    expected_df = warehouse.spark.range(1, numPartitions=1).select(
        F.explode(feeds).alias("feed")
    )
    runs_by_feed = warehouse.raw("ingest_log", missing_ok=True).groupBy(
        *_FEED_KEY, "run_id"
    )
    input_dfs = [
        expected_df.selectExpr(
            "feed[0] AS source_name", "feed[1] AS entity", "true AS is_expected"
        ),
        runs_by_feed.agg(F.min("ran_at").alias("ran_at")),
        *(
            get_feed_timestamps(name, warehouse.raw(name, missing_ok=True))
            for name in WATCHED_TABLES
        ),
    ]
    check_structs = (
        F.struct(
            utc_date(F.lit(check_time)).alias("checked_on"),
            F.count_if(F.col("at") <= check_time).alias("landed_rows"),
            F.min(F.when(F.col("at") <= check_time, F.col("at"))).alias(
                "first_landed_at"
            ),
            F.count_if(F.col("ran_at") <= check_time).alias("logged_runs"),
        )
        for check_time in check_times
    )
    status = (
        F.when(F.col("landed_rows") > 0, "landed")
        .when(F.col("logged_runs") > 0, "ran_empty")
        .otherwise("missing")
    )
    status_df = materialize(
        union_by_name(input_dfs)
        .filter(F.col("source_name").isin(*expected_feeds))
        .groupBy(*_FEED_KEY)
        .agg(
            F.bool_or("is_expected").alias("is_expected"),
            F.array(*check_structs).alias("checks"),
        )
        .filter("is_expected")
        .select(*_FEED_KEY, F.inline("checks"))
        .select(
            "checked_on", *_FEED_KEY, "landed_rows", "first_landed_at", "logged_runs"
        )
        .withColumn("status", status),
        "feeds",
    )
    latest_df = status_df.filter(
        F.col("checked_on") == utc_date(F.lit(max(check_times)))
    )
    return JobResult(
        "expected feeds",
        status_df,
        latest_df.filter("status = 'missing'").select(*_FEED_KEY),
    )
