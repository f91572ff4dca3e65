"""The weekly operating scorecard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.dashboard.snapshots import (
    shown_since,
    stage_spans,
    weekly_delivery,
    weekly_sales,
)
from tallyhouse.dashboard.subscriptions import weekly_churn
from tallyhouse.functions.dates import get_week_ending, week_ending
from tallyhouse.functions.numbers import RATE, sum_money, sum_or_zero
from tallyhouse.models import model
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.periods import build_week_endings
from tallyhouse.settings import Settings
from tallyhouse.staging import crm

_DEAL_COLUMNS = ("deal_id", "deal_name", "owner_name", "stage")
# These metrics stay null for weeks with no source row.
_RATE_COLUMNS = (
    "weekly_recurring_deals",
    "sales_run_rate",
    "recurring_run_rate",
    "commercial_run_rate",
    "packaged_pct",
    "on_time_pct",
    "actual_vs_billed_pct",
    "churn_pct",
)


@model(crm.deals)
def closed_revenue(deals: DataFrame, settings: Settings) -> DataFrame:
    """Return deals closed in the last 18 months with probability 100 and `test_record` false."""
    is_recent = F.col("closing_date").between(shown_since(settings), settings.today)
    return deals.filter(
        is_recent & (F.col("probability") == 100) & ~F.col("test_record")
    ).select(
        *_DEAL_COLUMNS,
        "closing_date",
        week_ending("closing_date").alias("week_ending"),
        "amount",
    )


@model(crm.deals)
def written_business(deals: DataFrame) -> DataFrame:
    """Return deals with completed design and engineering work, dated by its completion."""
    return deals.filter("uses_design AND design_completed_on IS NOT NULL").select(
        *_DEAL_COLUMNS,
        "design_completed_on",
        week_ending("design_completed_on").alias("week_ending"),
        "amount",
    )


@model(
    closed_revenue,
    written_business,
    crm.sales_trackers,
    weekly_sales,
    weekly_delivery,
    weekly_churn,
    shares=(stage_spans,),
)
def operating_scorecard(
    closed: DataFrame,
    written: DataFrame,
    trackers: DataFrame,
    sales: DataFrame,
    delivery: DataFrame,
    churn: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute 14 sales, delivery and churn metrics per week (ending Saturday) for the last 18 months."""
    first_week = get_week_ending(shown_since(settings))
    last_week = get_week_ending(settings.today)
    weekly_dfs = [
        build_week_endings(sales.sparkSession, first_week, last_week),
        closed.select("week_ending", F.col("amount").alias("closed_revenue")),
        written.select("week_ending", F.col("amount").alias("written_business")),
        trackers.select(week_ending("tracker_date").alias("week_ending"), "consults"),
        sales,
        delivery,
        churn,
    ]
    return (
        union_by_name(weekly_dfs)
        .filter(F.col("week_ending").between(first_week, last_week))
        .groupBy("week_ending")
        .agg(
            sum_money("closed_revenue").alias("closed_revenue"),
            sum_money("written_business").alias("written_business"),
            sum_or_zero("consults").alias("consults"),
            sum_or_zero("open_hours").try_cast(RATE).alias("open_hours"),
            sum_money("open_revenue").alias("open_revenue"),
            sum_money("commercial_open_revenue").alias("commercial_open_revenue"),
            *(F.max(name).alias(name) for name in _RATE_COLUMNS),
        )
    )
