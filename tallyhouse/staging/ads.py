"""Staging models for the ad platform's daily data transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.numbers import to_money
from tallyhouse.models import model
from tallyhouse.operators.versions import get_top_row_per_key

COUNTED_METRICS = (
    "clicks",
    "impressions",
    "interactions",
    "conversions",
    "conversions_value",
)
METRIC_DESCRIPTIONS = {
    "cost": "Spend.",
    "clicks": "Clicks on the ads.",
    "impressions": "Times the ads were shown.",
    "interactions": "Clicks, calls and other main actions.",
    "conversions": "Conversions credited by the ad platform; they may be fractions.",
    "conversions_value": "Value of those conversions.",
}


@model(
    "ad_stats",
    columns={
        "report_date": "The day measured.",
        "campaign_id": "The campaign's id.",
        "customer_id": "The ad account.",
        **METRIC_DESCRIPTIONS,
        "loaded_at": "The transfer that the figures come from.",
    },
    dated_by="report_date",
)
def ad_campaign_daily(stats: DataFrame) -> DataFrame:
    """One row per campaign and day, aggregated from that day's transfer only.

    Later transfers repeat earlier days, so including them would double count.
    """
    return (
        stats.filter(F.col("segments_date") == utc_date("partition_time"))
        .groupBy(F.col("segments_date").alias("report_date"), "campaign_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            _from_micros(F.sum("metrics_cost_micros")).alias("cost"),
            *(F.sum(f"metrics_{metric}").alias(metric) for metric in COUNTED_METRICS),
            F.max("partition_time").alias("loaded_at"),
        )
    )


@model(
    "ad_campaigns",
    columns={
        "campaign_id": "The campaign's id.",
        "customer_id": "The ad account.",
        "campaign_name": "Its present name. Generated local services names are made readable.",
        "campaign_status": "Enabled, paused or removed.",
        "channel_type": "Search, display, local services and so on.",
        "daily_budget": "Budget per day.",
        "start_date": "The day it started.",
        "loaded_at": "The transfer that the snapshot comes from.",
    },
)
def ad_campaigns(snapshots: DataFrame) -> DataFrame:
    """One row per ad campaign, as of its latest daily snapshot."""
    snapshots = snapshots.withColumnsRenamed(
        {
            "campaign_advertising_channel_type": "channel_type",
            "partition_time": "loaded_at",
        }
    )
    order_by = ["loaded_at", "campaign_name", "campaign_status", "channel_type"]
    tiebreakers = [
        "campaign_budget_amount_micros",
        "campaign_start_date_time",
        "customer_id",
    ]
    name = F.col("campaign_name")
    is_generated = (F.col("channel_type") == "LOCAL_SERVICES") & name.startswith(
        "LocalServicesCampaign:"
    )
    return get_top_row_per_key(
        snapshots, ["campaign_id"], order_by + tiebreakers
    ).withColumns(
        {
            "campaign_name": F.when(is_generated, "Local Services Ads").otherwise(name),
            "daily_budget": _from_micros(F.col("campaign_budget_amount_micros")),
            "start_date": utc_date("campaign_start_date_time"),
        }
    )


def _from_micros(micros: Column) -> Column:
    return to_money(micros.cast("decimal(19,0)") / 1_000_000)
