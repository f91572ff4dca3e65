"""Freshness checks that detect stale feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.extract import legacy_exports
from tallyhouse.functions.dates import SECONDS_PER_DAY, utc_date
from tallyhouse.functions.text import is_true
from tallyhouse.operators.joins import union_by_name
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.schemas import SOURCES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.web import filter_final_shards

MAX_AGE_DAYS = 3
# Vendor feeds delivered monthly, and their staleness threshold.
MONTHLY_FEEDS = ("support_accounts", "station_statement_lines")
MONTHLY_MAX_AGE_DAYS = 45
# Vendor feeds that are uploaded on demand and are therefore exempt from freshness checks.
OCCASIONAL_FEEDS = (
    "device_accounts",
    "device_charges",
    "station_accounts",
    "station_status",
    "station_recurring",
    "legacy_files",
    "legacy_sales_lines",
    "file_manifest",
)
WATCHED_TABLES = (
    *(f"raw_{source}" for source in SOURCES),
    "web_events",
    "ad_stats",
    "ad_campaigns",
)


def check_warehouse_freshness(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run `check_feed_freshness` on the sources available in the warehouse."""
    tables = {
        name: warehouse.raw(name) for name in WATCHED_TABLES if warehouse.has(name)
    }
    is_disabled = F.concat(F.lit("raw_"), "source_name").isin(*warehouse.disabled)
    run_log_df = warehouse.raw("ingest_log", missing_ok=True).filter(~is_disabled)
    return check_feed_freshness(tables, run_log_df, settings)


def check_feed_freshness(
    tables: Mapping[str, DataFrame],
    run_log_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per feed with its age and, if it is stale, a suggested remedy.

    An ingest run that finds no new data writes no rows, so logged runs also count as activity.
    """
    activity_dfs = [
        run_log_df.select("source_name", "entity", F.col("ran_at").alias("at"))
    ]
    activity_dfs += [_get_feed_activity(name, df) for name, df in tables.items()]
    source = F.col("source_name")
    entity = F.col("entity")
    is_monthly = (source == "vendor") & entity.isin(*MONTHLY_FEEDS)
    is_occasional = entity.isin(*OCCASIONAL_FEEDS) | entity.startswith(
        legacy_exports.FILE_PREFIX
    )
    max_age_days = F.when(is_monthly, MONTHLY_MAX_AGE_DAYS).otherwise(MAX_AGE_DAYS)
    age_micros = F.unix_micros(F.lit(settings.now)) - F.unix_micros("newest")
    is_stale = ~is_true(age_micros <= max_age_days * (SECONDS_PER_DAY * 1_000_000))
    remedy = (
        F.when(
            is_monthly,
            "Put the vendor's latest statement or invoice in its drop folder.",
        )
        .when(
            source.isin("web", "ads"),
            "Check that the platform's daily export still runs.",
        )
        .otherwise(
            F.format_string(
                "Find out why the %s ingest stopped, and run it again.", source
            )
        )
    )
    return (
        union_by_name(activity_dfs)
        .filter(~((source == "vendor") & is_occasional))
        .groupBy("source_name", "entity")
        .agg(F.max("at").alias("newest"))
        .withColumns(
            {
                "age_days": F.datediff(F.lit(settings.today), utc_date("newest")),
                "max_age_days": max_age_days,
                "is_stale": is_stale,
                "remedy": F.when(is_stale, remedy),
            }
        )
    )


def get_feed_timestamps(table_name: str, df: DataFrame) -> DataFrame:
    """Select `source_name`, `entity` and the timestamp (`at`) from one of the `WATCHED_TABLES`."""
    source, entity, timestamp = _get_feed_columns(table_name)
    df = filter_final_shards(df) if table_name == "web_events" else df
    return df.select(
        F.lit(source).alias("source_name"),
        entity.alias("entity"),
        timestamp.alias("at"),
    )


def _get_feed_activity(table_name: str, df: DataFrame) -> DataFrame:
    """Like `get_feed_timestamps`, but a web or ads export always yields one row, even if empty."""
    if table_name.startswith("raw_"):
        return get_feed_timestamps(table_name, df)
    source, entity, _ = _get_feed_columns(table_name)
    agg_exprs = (
        F.lit(source).alias("source_name"),
        entity.alias("entity"),
        F.max("at").alias("at"),
    )
    return get_feed_timestamps(table_name, df).agg(*agg_exprs)


def _get_feed_columns(table_name: str) -> tuple[str, Column, Column]:
    if table_name == "web_events":
        return "web", F.lit("events"), F.timestamp_micros("event_timestamp")
    if table_name.startswith("ad_"):
        return "ads", F.lit(table_name.removeprefix("ad_")), F.col("partition_time")
    return table_name.removeprefix("raw_"), F.col("entity"), F.col("_loaded_at")
