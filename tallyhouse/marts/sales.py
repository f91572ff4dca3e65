"""Monthly and weekly sales funnel marts."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    month_of,
    get_week_ending,
    shift_months,
    week_ending,
)
from tallyhouse.functions.numbers import to_money, sum_money, percent
from tallyhouse.models import model
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.periods import MONTH, WEEK, fill_gaps, global_period_window
from tallyhouse.settings import Settings
from tallyhouse.staging import crm

MONTHS_AHEAD = 3
DEAL_FLOW_COLUMN_DOCS = {
    "deals_created": "Deals created.",
    "created_amount": "Their amount.",
    "deals_won": "Deals won, by closing date.",
    "won_amount": "Their amount.",
    "deals_lost": "Deals lost, by closing date.",
}
CLOSE_RATE_DOC = (
    "Won deals as a percentage of those won or lost; null if there are none."
)
_FUNNEL_COLUMN_DOCS = {
    "leads_created": "Leads created.",
    **DEAL_FLOW_COLUMN_DOCS,
    "lost_amount": "Their amount.",
}


def exclude_test_deals(deals: DataFrame) -> DataFrame:
    return deals.filter(~F.col("is_test"))


def build_deal_events(deals: DataFrame) -> DataFrame:
    """Unpivot each non-test deal into two events: 'created' and one of 'won', 'lost' or 'open'.

    An 'open' event uses the expected closing date, and events without a date are dropped. This lets
    metrics based on different dates be computed in a single aggregation, without a join.
    """
    is_open = F.col("outcome") == "open"
    outcome_date = F.when(is_open, F.col("closing_date")).otherwise(
        F.col("closed_date")
    )
    events = F.stack(
        F.lit(2), F.lit("created"), "created_date", "outcome", outcome_date
    )
    return (
        exclude_test_deals(deals)
        .select("*", events.alias("event", "day"))
        .dropna(subset=["day"])
    )


def deal_flow_aggregates() -> list[Column]:
    """Return deal count, amount and close rate aggregates for `build_deal_events` output."""
    counts = {
        event: F.count_if(F.col("event") == event)
        for event in ("created", "won", "lost")
    }
    return [
        *(count.alias(f"deals_{event}") for event, count in counts.items()),
        *(
            sum_money("amount", F.col("event") == event).alias(f"{event}_amount")
            for event in counts
        ),
        percent(counts["won"], counts["won"] + counts["lost"]).alias("close_rate_pct"),
    ]


@model(
    crm.deals,
    crm.leads,
    columns={
        "month": "The month. There are no gaps, and the last three lie ahead.",
        **_FUNNEL_COLUMN_DOCS,
        "win_rate_pct": CLOSE_RATE_DOC,
        "median_days_to_win": "Median days from creation to closing of the won deals.",
        "open_deals_closing": "Open deals due to close in the month; in a past month, overdue.",
        "open_amount_closing": "Their amount.",
        "open_expected_closing": "Their amount weighted by probability.",
    },
)
def kpi_sales_monthly(
    deals: DataFrame, leads: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate leads, created, won and lost deals, and open deals due to close, by month."""
    is_open = F.col("event") == "open"
    # The exact percentile buffers one count per distinct day value, not one entry per deal.
    median_days_to_win = F.expr(
        "percentile_disc(0.5) WITHIN GROUP "
        "(ORDER BY if(event = 'won', datediff(closed_date, created_date), NULL))"
    )
    monthly = _group_funnel_events(deals, leads, settings.today, "month", month_of).agg(
        *_funnel_aggregates(),
        median_days_to_win.cast("int").alias("median_days_to_win"),
        F.count_if(is_open).alias("open_deals_closing"),
        sum_money("amount", is_open).alias("open_amount_closing"),
        sum_money("expected_revenue", is_open).alias("open_expected_closing"),
    )
    end_month = shift_months(settings.this_month, MONTHS_AHEAD)
    series = _trim_to_history_start(monthly, "month", settings.this_month)
    filled = fill_gaps(
        series, "month", MONTH, end_month, ["close_rate_pct", "median_days_to_win"]
    )
    return filled.withColumnRenamed("close_rate_pct", "win_rate_pct")


@model(
    crm.deals,
    crm.leads,
    columns={
        "week_ending": "Saturday of the week. There are no gaps; the last week is under way.",
        **_FUNNEL_COLUMN_DOCS,
        "close_rate_pct": CLOSE_RATE_DOC,
        "won_amount_trailing_4w": "Amount won in this week and the three before it.",
    },
    details={"week_start": "Sunday of the week."},
)
def kpi_sales_weekly(
    deals: DataFrame, leads: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate sales activity by week, with the close rate and a trailing four-week won amount."""
    this_week = get_week_ending(settings.today)
    by_week = _group_funnel_events(
        deals, leads, settings.today, "week_ending", week_ending
    )
    weekly = by_week.agg(*_funnel_aggregates())
    series = _trim_to_history_start(weekly, "week_ending", this_week)
    trailing_4w_window = global_period_window("week_ending").rowsBetween(-3, 0)
    return fill_gaps(
        series, "week_ending", WEEK, this_week, ["close_rate_pct"]
    ).withColumns(
        {
            "won_amount_trailing_4w": to_money(
                F.sum("won_amount").over(trailing_4w_window)
            ),
            "week_start": F.date_sub("week_ending", 6),
        }
    )


def _group_funnel_events(
    deals: DataFrame,
    leads: DataFrame,
    today: date,
    period_column: str,
    to_period: Callable[[str], Column],
) -> GroupedData:
    """Group deal and lead events by period. A placeholder row ensures the current period exists."""
    lead_events = leads.select(
        F.lit("lead").alias("event"), F.col("created_date").alias("day")
    )
    placeholder = deals.sparkSession.range(1, numPartitions=1).select(
        F.lit(today).alias("day")
    )
    events = union_by_name([build_deal_events(deals), lead_events, placeholder]).dropna(
        subset=["day"]
    )
    return events.groupBy(to_period("day").alias(period_column))


def _funnel_aggregates() -> list[Column]:
    return [
        F.count_if(F.col("event") == "lead").alias("leads_created"),
        *deal_flow_aggregates(),
    ]


def _trim_to_history_start(
    series: DataFrame, period_column: str, default_start: date
) -> DataFrame:
    """Drop periods before the first lead or deal was created, or `default_start` if there is none.

    Closing dates are entered manually, so only creation dates are used to find the start.
    """
    creation_period = F.when(
        F.col("leads_created") + F.col("deals_created") > 0, F.col(period_column)
    )
    first_period = F.min(creation_period).over(
        global_period_window(period_column, whole=True)
    )
    with_start = series.withColumn(
        "_first", F.coalesce(first_period, F.lit(default_start))
    )
    return with_start.filter(F.col(period_column) >= F.col("_first")).drop("_first")
