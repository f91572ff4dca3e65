"""KPIs for the four company goals, each comparing one mart against its target."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import shift_months
from tallyhouse.functions.numbers import to_money, or_zero, percent
from tallyhouse.marts.audit import (
    DUPLICATE_PROFILE_FINDING,
    LEAK_FINDING,
    kpi_subscription_audit,
)
from tallyhouse.marts.cash import kpi_cash
from tallyhouse.marts.finance import kpi_financial_monthly, get_active_budget_lines
from tallyhouse.marts.sales import kpi_sales_monthly
from tallyhouse.models import model
from tallyhouse.operators.periods import period_to_date_window
from tallyhouse.settings import Settings
from tallyhouse.staging import ledger


@model(kpi_cash)
def goal_receivables(cash: DataFrame, settings: Settings) -> DataFrame:
    """Compare receivables over 90 days to their ceiling and compute the 90-day collection rate."""
    gap = F.col("ar_over_90") - settings.receivables_ceiling
    return cash.select(
        "as_of_date",
        "ar_total",
        "ar_over_90",
        percent("ar_over_90", "ar_total").alias("ar_over_90_pct"),
        percent("collected_last_90d", "invoiced_last_90d").alias("collected_90d_pct"),
        to_money(gap).alias("gap_to_ceiling"),
        (gap <= 0).alias("is_met"),
        "ar_over_one_year",
        "invoices_over_one_year",
    )


@model(kpi_financial_monthly)
def goal_net_income(monthly: DataFrame, settings: Settings) -> DataFrame:
    """Compare monthly net income to budget since January of last year.

    `is_met` is null for months that are incomplete or have no budget.
    """
    actual = F.when(F.col("is_complete_month"), F.col("net_income"))
    budget = F.when(F.col("is_complete_month"), F.col("budget_net_income"))
    ytd_window = period_to_date_window("year", "month")
    return monthly.filter(F.col("month") >= date(settings.today.year - 1, 1, 1)).select(
        "month",
        "is_complete_month",
        "net_income",
        "budget_net_income",
        to_money(actual - budget).alias("gap"),
        (actual >= budget).alias("is_met"),
        to_money(F.sum(actual).over(ytd_window)).alias("net_income_ytd"),
        to_money(F.sum(budget).over(ytd_window)).alias("budget_ytd"),
    )


@model(goal_net_income, kpi_financial_monthly, ledger.budget_lines)
def budget_coverage(
    goal: DataFrame, monthly: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Add counts of active and unmapped budget lines to each month of the net income goal."""
    line_counts = get_active_budget_lines(budgets).groupBy("month").count()
    return (
        goal.join(monthly.select("month", "budget_lines_unplaced"), "month")
        .join(line_counts, "month", "left")
        .select(
            *(
                "month",
                "net_income",
                "budget_net_income",
                "gap",
                "is_met",
                "budget_ytd",
            ),
            or_zero("count").alias("budget_lines"),
            "budget_lines_unplaced",
        )
    )


@model(kpi_sales_monthly)
def goal_won_revenue(monthly: DataFrame, settings: Settings) -> DataFrame:
    """Compare monthly won revenue to its target, from 12 months back to two months ahead.

    Open deals with a closing date in a past month are reported as overdue rather than forecast.
    """
    month = F.col("month")
    this_month = settings.this_month
    is_past_month = month < this_month
    gap = F.col("won_amount") - settings.monthly_won_target
    expected = F.col("open_expected_closing")
    period = (
        F.when(is_past_month, "complete")
        .when(month == this_month, "current")
        .otherwise("future")
    )
    in_report_range = month.between(
        shift_months(this_month, -12), shift_months(this_month, 2)
    )
    return monthly.filter(in_report_range).select(
        "month",
        period.alias("period"),
        "won_amount",
        "deals_won",
        to_money(F.when(month <= this_month, gap)).alias("gap"),
        F.when(is_past_month, gap >= 0).alias("is_met"),
        to_money(F.when(is_past_month, 0).otherwise(expected)).alias(
            "forecast_expected"
        ),
        to_money(F.when(is_past_month, expected).otherwise(0)).alias(
            "overdue_expected"
        ),
    )


@model(kpi_subscription_audit)
def goal_subscription_leak(audit: DataFrame) -> DataFrame:
    """Summarize leak and duplicate-profile findings by count, cost and match quality."""
    return (
        audit.filter(F.col("finding").isin(LEAK_FINDING, DUPLICATE_PROFILE_FINDING))
        .groupBy("finding")
        .agg(
            F.count("*").alias("accounts"),
            F.count_distinct("customer_id").alias("households"),
            to_money(F.sum("monthly_cost")).alias("monthly_cost"),
            F.count_if(F.isnull("monthly_cost")).alias("accounts_cost_unknown"),
            F.count_if(F.col("match_via") == "name").alias("matched_by_name_only"),
            F.count_if(~F.col("name_overlaps")).alias("name_does_not_overlap"),
        )
    )
