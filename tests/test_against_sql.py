"""Check that each entry point matches its DuckDB reference query on the shared tables."""

import duckdb
import pytest

from tallyhouse.checks import sql as checks_sql
from tallyhouse.dashboard import sql as dashboard_sql
from tallyhouse.ingest import sql as ingest_sql
from tallyhouse.marts import sql as marts_sql
from tallyhouse.matching import sql as matching_sql
from tallyhouse.plans import (
    checks,
    dashboard,
    ingest,
    marts,
    matching,
    staging,
    streams,
)
from tallyhouse.sources.schemas import RAW_TABLE_SCHEMAS
from tallyhouse.staging import sql as staging_sql
from tallyhouse.streaming import sql as streaming_sql
from tests.helpers import assert_same_rows

SQL_BY_JOB = {
    ingest.load_web_event_shards: ingest_sql.EVENTS_PER_DATE,
    ingest.load_ad_account_feeds: ingest_sql.TRANSFERS_PER_ACCOUNT,
    staging.current_records: staging_sql.CURRENT_RECORDS,
    staging.stg_crm_accounts: staging_sql.CRM_ACCOUNTS,
    staging.stg_crm_contacts: staging_sql.CRM_CONTACTS,
    staging.stg_crm_leads: staging_sql.CRM_LEADS,
    staging.stg_crm_deals: staging_sql.CRM_DEALS,
    staging.stg_crm_meetings: staging_sql.CRM_MEETINGS,
    staging.stg_billing_customers: staging_sql.BILLING_CUSTOMERS,
    staging.stg_billing_subscriptions: staging_sql.SUBSCRIPTIONS,
    staging.stg_ledger_accounts: staging_sql.LEDGER_ACCOUNTS,
    staging.stg_ledger_customers: staging_sql.LEDGER_CUSTOMERS,
    staging.stg_ledger_vendors: staging_sql.LEDGER_VENDORS,
    staging.stg_ledger_items: staging_sql.LEDGER_ITEMS,
    staging.stg_ledger_documents: staging_sql.LEDGER_DOCUMENTS,
    staging.stg_ledger_lines: staging_sql.LEDGER_LINES,
    staging.stg_ledger_budgets: staging_sql.BUDGET_LINES,
    staging.stg_report_lines: staging_sql.REPORT_LINES,
    staging.stg_project_records: staging_sql.PROJECT_RECORDS,
    staging.stg_project_proposals: staging_sql.PROJECT_PROPOSALS,
    staging.stg_project_po_lines: staging_sql.ORDER_LINES,
    staging.stg_project_billing: staging_sql.PROJECT_BILLING,
    staging.stg_timecard_hours: staging_sql.TIMECARD_HOURS,
    staging.stg_web_sessions: staging_sql.WEB_SESSIONS,
    staging.stg_ad_campaign_daily: staging_sql.AD_CAMPAIGN_DAILY,
    staging.stg_ad_campaigns: staging_sql.AD_CAMPAIGNS,
    staging.stg_vendor_accounts: staging_sql.VENDOR_ACCOUNTS,
    staging.stg_vendor_charges: staging_sql.VENDOR_CHARGES,
    staging.stg_station_statement: staging_sql.STATION_STATEMENT,
    staging.stg_legacy_sales_lines: staging_sql.LEGACY_SALES_LINES,
    staging.stg_inventory_deferrals: staging_sql.INVENTORY_DEFERRALS,
    staging.stg_inventory_deferral_checks: staging_sql.DEFERRAL_CHECKS,
    staging.stg_discount_schedule: staging_sql.DISCOUNT_SCHEDULE,
    matching.standardize_addresses: matching_sql.ADDRESS_KEYS,
    matching.standardize_identities: matching_sql.IDENTITY_KEYS,
    matching.vendor_roster: matching_sql.VENDOR_ROSTER,
    matching.address_index: matching_sql.ADDRESS_INDEX,
    matching.match_billing_customer: matching_sql.BILLING_MATCHES,
    matching.match_ledger_customer: matching_sql.LEDGER_MATCHES,
    matching.duplicate_profiles: matching_sql.DUPLICATE_PROFILES,
    matching.duplicate_profile_groups: matching_sql.PROFILE_GROUPS,
    matching.payment_evidence: matching_sql.PAYMENT_EVIDENCE,
    marts.kpi_subscription_audit: marts_sql.SUBSCRIPTION_AUDIT,
    marts.kpi_cash: marts_sql.CASH,
    marts.kpi_expenses_monthly: marts_sql.EXPENSES_MONTHLY,
    marts.kpi_sales_monthly: marts_sql.SALES_MONTHLY,
    marts.kpi_sales_weekly: marts_sql.SALES_WEEKLY,
    marts.kpi_marketing_attribution: marts_sql.MARKETING_ATTRIBUTION,
    marts.kpi_deal_attribution: marts_sql.DEAL_ATTRIBUTION,
    marts.kpi_paid_media: marts_sql.PAID_MEDIA,
    marts.kpi_website_traffic: marts_sql.WEBSITE_TRAFFIC,
    marts.kpi_crm_phone_index: marts_sql.PHONE_INDEX,
    marts.kpi_financial_statements: marts_sql.FINANCIAL_STATEMENTS,
    marts.kpi_financial_categories: marts_sql.FINANCIAL_CATEGORIES,
    marts.kpi_financial_monthly: marts_sql.FINANCIAL_MONTHLY,
    marts.kpi_financial_margins: marts_sql.FINANCIAL_MARGINS,
    marts.kpi_project_margin: marts_sql.PROJECT_MARGIN,
    marts.kpi_project_job_costing: marts_sql.JOB_COSTING,
    marts.kpi_project_receivables: marts_sql.PROJECT_RECEIVABLES,
    marts.crm_record_deals: marts_sql.RECORD_DEALS,
    marts.labor_utilization: marts_sql.LABOR_UTILIZATION,
    marts.month_end_close: marts_sql.MONTH_END_CLOSE,
    marts.customer_sales_history: marts_sql.SALES_HISTORY,
    marts.marketing_cost_per_deal: marts_sql.COST_PER_DEAL,
    marts.goal_receivables: marts_sql.RECEIVABLES_GOAL,
    marts.goal_net_income: marts_sql.NET_INCOME_GOAL,
    marts.goal_won_revenue: marts_sql.WON_REVENUE_GOAL,
    marts.goal_subscription_leak: marts_sql.SUBSCRIPTION_LEAK_GOAL,
    dashboard.deal_profile: dashboard_sql.DEAL_PROFILES,
    dashboard.deal_outcomes: dashboard_sql.DEAL_OUTCOMES,
    dashboard.sales_forecast: dashboard_sql.SALES_FORECAST,
    dashboard.activity_win_rates: dashboard_sql.ACTIVITY_WIN_RATES,
    dashboard.lead_conversion: dashboard_sql.LEAD_CONVERSION,
    dashboard.annualized_run_rate: dashboard_sql.ANNUALIZED_RUN_RATE,
    dashboard.commercial_open_deals: dashboard_sql.COMMERCIAL_OPEN_DEALS,
    dashboard.closed_revenue: dashboard_sql.CLOSED_REVENUE,
    dashboard.written_business: dashboard_sql.WRITTEN_BUSINESS,
    dashboard.deal_weekly_snapshots: dashboard_sql.WEEKLY_SNAPSHOTS,
    dashboard.weekly_run_rates: dashboard_sql.WEEKLY_RUN_RATES,
    dashboard.weekly_delivery: dashboard_sql.WEEKLY_DELIVERY,
    dashboard.open_hours_by_owner: dashboard_sql.OPEN_HOURS_BY_OWNER,
    dashboard.operating_scorecard: dashboard_sql.OPERATING_SCORECARD,
    dashboard.weekly_churn: dashboard_sql.WEEKLY_CHURN,
    dashboard.recurring_revenue_coverage: dashboard_sql.EXPENSE_COVERAGE,
    dashboard.subscription_lifecycle: dashboard_sql.SUBSCRIPTION_LIFECYCLE,
    dashboard.subscription_revenue: dashboard_sql.SUBSCRIPTION_REVENUE,
    dashboard.subscription_lifetime_value: dashboard_sql.LIFETIME_VALUE,
    dashboard.invoice_status_metrics: dashboard_sql.INVOICE_STATUS,
    dashboard.invoice_period_to_date: dashboard_sql.INVOICES_TO_DATE,
    checks.check_freshness: checks_sql.FEED_FRESHNESS,
    checks.check_expected_feeds: checks_sql.EXPECTED_FEEDS,
    checks.reconcile_device_charges: checks_sql.DEVICE_BILL,
    checks.check_discount_schedule: checks_sql.SCHEDULE_GAPS,
    checks.check_statements_tie: checks_sql.STATEMENT_DIFFERENCES,
    checks.reconcile_won_revenue: dashboard_sql.WON_REVENUE_DIFFERENCES,
    streams.stream_latest_state: streaming_sql.CRM_STATE,
    streams.stream_timecard_hours: streaming_sql.DAILY_HOURS,
    streams.stream_web_sessions: streaming_sql.SESSION_TOTALS,
}


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in RAW_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(result_of, database, job):
    expected = database.sql(SQL_BY_JOB[job]).to_arrow_table()
    actual = result_of(job)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
