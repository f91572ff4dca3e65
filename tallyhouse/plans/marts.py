"""Entry points for marts and their goals. Each mart is published with descriptions and read back."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts import (
    audit,
    cash,
    close,
    customers,
    finance,
    goals,
    labor,
    leak_movement,
    marketing,
    phone_index,
    projects,
    sales,
)
from tallyhouse.models import Model, Tables
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Warehouse


def kpi_subscription_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each vendor-billed account and whether it has a paying customer."""
    return _publish_mart(
        Tables.over(spark, data_dir, settings), audit.kpi_subscription_audit
    )


def kpi_cash(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish outstanding balances, aging, and recent invoicing and collections."""
    return _publish_mart(Tables.over(spark, data_dir, settings), cash.kpi_cash)


def kpi_expenses_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish spend from bills and purchases by month, account, vendor and payment type."""
    return _publish_mart(Tables.over(spark, data_dir), cash.kpi_expenses_monthly)


def kpi_sales_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the sales funnel by month, including open deals due to close."""
    return _publish_mart(
        Tables.over(spark, data_dir, settings), sales.kpi_sales_monthly
    )


def kpi_sales_weekly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish sales activity by week, with a trailing four-week won amount."""
    return _publish_mart(Tables.over(spark, data_dir, settings), sales.kpi_sales_weekly)


def kpi_marketing_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deals created, won and lost per week and marketing channel."""
    return _publish_mart(
        Tables.over(spark, data_dir), marketing.kpi_marketing_attribution
    )


def kpi_deal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid deal with its attributed channel group."""
    return _publish_mart(Tables.over(spark, data_dir), marketing.kpi_deal_attribution)


def kpi_paid_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ad spend and performance per campaign and day."""
    return _publish_mart(Tables.over(spark, data_dir), marketing.kpi_paid_media)


def kpi_website_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish web sessions, visitors and lead events per day and traffic source."""
    return _publish_mart(
        Tables.over(spark, data_dir, settings), marketing.kpi_website_traffic
    )


def kpi_crm_phone_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish CRM records and their deals, keyed by hashed phone number."""
    return _publish_mart(
        Tables.over(spark, data_dir, settings), phone_index.kpi_crm_phone_index
    )


def kpi_financial_statements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each financial statement line by month, with its account's budget."""
    return _publish_mart(
        Tables.over(spark, data_dir, settings), finance.kpi_financial_statements
    )


def kpi_financial_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish actual versus budgeted profit and loss by month and category."""
    return _publish_mart(
        Tables.over(spark, data_dir, settings), finance.kpi_financial_categories
    )


def kpi_financial_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish key financial metrics, liquidity and the budget rollup per month."""
    return _publish_mart(
        Tables.over(spark, data_dir, settings), finance.kpi_financial_monthly
    )


def kpi_financial_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly sales mix and margin for each line of business."""
    return _publish_mart(Tables.over(spark, data_dir), finance.kpi_financial_margins)


def kpi_project_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each project's quoted price with its customer's invoiced and paid amounts."""
    return _publish_mart(Tables.over(spark, data_dir), projects.kpi_project_margin)


def kpi_project_job_costing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each project's sold cost and hours versus actual purchases and visits."""
    return _publish_mart(Tables.over(spark, data_dir), projects.kpi_project_job_costing)


def kpi_project_receivables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish unpaid project invoices with the next action for each."""
    return _publish_mart(
        Tables.over(spark, data_dir, settings), projects.kpi_project_receivables
    )


def subscription_leak_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return accounts with no paying customer, including names and addresses for follow-up."""
    return Tables.over(spark, data_dir, settings).build(
        audit.subscription_leak_worklist
    )


def subscription_leak_movement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return new, resolved and ongoing revenue leakage accounts since the last report, with reasons."""
    return leak_movement.compute_movement_since_last_report(
        Warehouse.over(spark, data_dir), settings
    )


def crm_record_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone index's deals as a flat table, by account and by contact."""
    return Tables.over(spark, data_dir).build(phone_index.crm_record_deals)


def labor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly clocked hours versus hours logged on jobs."""
    return Tables.over(spark, data_dir).build(labor.labor_utilization)


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly deferred inventory and discounts, with gross and net monitoring income."""
    return Tables.over(spark, data_dir).build(close.month_end_close)


def customer_sales_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return yearly sales per customer across the legacy and current books, joined by name."""
    return Tables.over(spark, data_dir, settings).build(
        customers.customer_sales_history
    )


def marketing_cost_per_deal(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly ad spend per paid visit, per marketing deal and per won deal."""
    return Tables.over(spark, data_dir, settings).build(
        marketing.marketing_cost_per_deal
    )


def goal_receivables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare receivables aged over 90 days with their limit."""
    return Tables.over(spark, data_dir, settings).build(goals.goal_receivables)


def goal_net_income(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare net income with budget, by month and year to date."""
    return Tables.over(spark, data_dir, settings).build(goals.goal_net_income)


def goal_won_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare won revenue with the monthly target, reporting overdue open deals separately."""
    return Tables.over(spark, data_dir, settings).build(goals.goal_won_revenue)


def goal_subscription_leak(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total subscription revenue leakage and the size of the profile merge queue."""
    return Tables.over(spark, data_dir, settings).build(goals.goal_subscription_leak)


def _publish_mart(tables: Tables, mart: Model) -> DataFrame:
    return tables.publish(mart, "marts").select(*mart.headline)
