"""Entry points for dashboard metrics, computed using the dashboard's own definitions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dashboard import (
    deals,
    estimates,
    scorecard,
    snapshots,
    subscriptions,
    win_model,
)
from tallyhouse.models import Tables
from tallyhouse.settings import DEFAULTS, Settings


def deal_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each deal's age, size, labor, recurring revenue and sales activity."""
    return Tables.over(spark, data_dir, settings).build(deals.deal_profile)


def deal_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return wins, losses, deal size and sales cycle length per salesperson and year."""
    return Tables.over(spark, data_dir, settings).build(deals.deal_outcomes)


def sales_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the next 90 days of sales from the trailing year."""
    return Tables.over(spark, data_dir, settings).build(deals.sales_forecast)


def activity_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal win rate for each combination of tasks, events and calls."""
    return Tables.over(spark, data_dir).build(deals.activity_win_rates)


def lead_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead-to-deal conversions and time to convert by lead source."""
    return Tables.over(spark, data_dir).build(deals.lead_conversion)


def annualized_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annualized year-to-date won amount by week of deal creation."""
    return Tables.over(spark, data_dir).build(deals.annualized_run_rate)


def commercial_open_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open commercial deals by salesperson."""
    return Tables.over(spark, data_dir).build(deals.commercial_open_deals)


def closed_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the deals included in the scorecard's closed revenue metric."""
    return Tables.over(spark, data_dir, settings).build(scorecard.closed_revenue)


def written_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals included in the scorecard's written business metric."""
    return Tables.over(spark, data_dir).build(scorecard.written_business)


def deal_weekly_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each deal's stage as of every Saturday in the last 18 months."""
    return Tables.over(spark, data_dir, settings).build(snapshots.deal_weekly_snapshots)


def weekly_run_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return annualized run rates for sales and recurring-revenue deals as of each Saturday."""
    return Tables.over(spark, data_dir, settings).build(snapshots.weekly_run_rates)


def weekly_delivery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the jobs completed each week, with actual versus sold days and hours."""
    return Tables.over(spark, data_dir, settings).build(snapshots.weekly_delivery)


def open_hours_by_owner(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the estimated labor hours for open deals by salesperson and week."""
    return Tables.over(spark, data_dir, settings).build(snapshots.open_hours_by_owner)


def operating_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weekly scorecard of 14 sales, delivery and churn metrics."""
    return Tables.over(spark, data_dir, settings).build(scorecard.operating_scorecard)


def weekly_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return trailing twelve-month subscription churn for each week of the last three years."""
    return Tables.over(spark, data_dir, settings).build(subscriptions.weekly_churn)


def recurring_revenue_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return upcoming subscription billing and this year's invoices as shares of monthly expense."""
    return Tables.over(spark, data_dir, settings).build(
        subscriptions.recurring_revenue_coverage
    )


def subscription_lifecycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return active, cancelled and churned subscriptions and their lifetime per plan."""
    return Tables.over(spark, data_dir, settings).build(
        subscriptions.subscription_lifecycle
    )


def subscription_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly subscription revenue, split into new and existing."""
    return Tables.over(spark, data_dir).build(subscriptions.subscription_revenue)


def subscription_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime value of ended subscriptions per plan."""
    return Tables.over(spark, data_dir).build(subscriptions.subscription_lifetime_value)


def invoice_status_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return billing invoice counts and amounts by status, type and age."""
    return Tables.over(spark, data_dir, settings).build(
        subscriptions.invoice_status_metrics
    )


def invoice_period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date and year-to-date invoice counts and amounts for each invoice date."""
    return Tables.over(spark, data_dir).build(subscriptions.invoice_period_to_date)


def approx_days_to_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median days to win a deal, per month and year."""
    return Tables.over(spark, data_dir).build(estimates.approx_days_to_win)


def approx_web_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct visitor counts per week and month, by channel and overall."""
    return Tables.over(spark, data_dir).build(estimates.approx_web_users)


def deal_win_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the win probability of each valid deal and log metrics for the holdout set."""
    return Tables.over(spark, data_dir, settings).build(win_model.deal_win_model)


def deal_win_model_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the win model's evaluation metrics on the holdout set."""
    tables = Tables.over(spark, data_dir, settings)
    return tables.publish(win_model.deal_win_model_quality, "reports")
