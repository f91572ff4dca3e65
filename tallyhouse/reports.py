"""Goals, reconciliations and dashboard metrics, built from the transform's published tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallyhouse.checks import device_charges, discounts, won_revenue
from tallyhouse.dashboard import (
    deals,
    estimates,
    scorecard,
    snapshots,
    subscriptions,
    win_model,
)
from tallyhouse.marts import (
    audit,
    close,
    customers,
    goals,
    labor,
    marketing,
    phone_index,
)
from tallyhouse.matching import profiles
from tallyhouse.models import Tables
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.transform import LAYERS

REPORTS = {
    model.name: model
    for model in (
        goals.goal_receivables,
        goals.goal_net_income,
        goals.goal_won_revenue,
        goals.goal_subscription_leak,
        audit.subscription_leak_worklist,
        profiles.duplicate_profile_groups,
        phone_index.crm_record_deals,
        labor.labor_utilization,
        close.month_end_close,
        customers.customer_sales_history,
        marketing.marketing_cost_per_deal,
        device_charges.reconcile_device_charges,
        discounts.check_discount_schedule,
        won_revenue.won_revenue_differences,
        scorecard.operating_scorecard,
        scorecard.closed_revenue,
        scorecard.written_business,
        snapshots.deal_weekly_snapshots,
        snapshots.weekly_run_rates,
        snapshots.weekly_delivery,
        snapshots.open_hours_by_owner,
        deals.deal_profile,
        deals.deal_outcomes,
        deals.sales_forecast,
        deals.activity_win_rates,
        deals.lead_conversion,
        deals.annualized_run_rate,
        deals.commercial_open_deals,
        subscriptions.weekly_churn,
        subscriptions.recurring_revenue_coverage,
        subscriptions.subscription_lifecycle,
        subscriptions.subscription_revenue,
        subscriptions.subscription_lifetime_value,
        subscriptions.invoice_status_metrics,
        subscriptions.invoice_period_to_date,
        estimates.approx_days_to_win,
        estimates.approx_web_users,
        win_model.deal_win_model,
        win_model.deal_win_model_quality,
    )
}


def publish_reports(
    warehouse: Warehouse, names: Collection[str], settings: Settings = DEFAULTS
) -> list[DataFrame]:
    """Overwrite the named `reports` tables. Unpublished inputs are built from raw tables."""
    tables = Tables(warehouse, settings)
    targets = [REPORTS[name] for name in names]
    upstream_models = set().union(*(report.upstream for report in targets))
    for layer, models in LAYERS.items():
        for model in upstream_models.intersection(models):
            tables.use_published(model, layer)
    return run_concurrently(
        warehouse.spark, lambda report: tables.publish(report, "reports"), targets
    )
