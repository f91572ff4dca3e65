"""Staging: the typed, current state of every source, rebuilt from its landing table."""

from tallyhouse.staging import (
    ads,
    billing,
    books,
    crm,
    ledger,
    projects,
    timecards,
    vendors,
    web,
)

# Models published by the daily transform. The dashboards read three more models (stage
# history, sales trackers and billing invoices) directly from the landing tables.
STAGING_MODELS = (
    crm.accounts,
    crm.contacts,
    crm.deals,
    crm.leads,
    crm.meetings,
    billing.customers,
    billing.subscriptions,
    ledger.accounts,
    ledger.customers,
    ledger.vendors,
    ledger.products,
    ledger.invoices,
    ledger.invoice_lines,
    ledger.bills,
    ledger.bill_lines,
    ledger.purchase_lines,
    ledger.payments,
    ledger.estimates,
    ledger.purchase_orders,
    ledger.budget_lines,
    ledger.report_lines,
    projects.opportunities,
    projects.quoted_projects,
    projects.quotes,
    projects.projects,
    projects.proposals,
    projects.order_lines,
    projects.invoices,
    projects.change_orders,
    timecards.timecard_hours,
    web.web_sessions,
    ads.ad_campaign_daily,
    ads.ad_campaigns,
    vendors.device_customers,
    vendors.device_accounts,
    vendors.device_charges,
    vendors.support_accounts,
    vendors.station_accounts,
    vendors.station_status,
    vendors.station_recurring,
    vendors.station_statement_lines,
    books.legacy_sales_lines,
    books.inventory_deferrals,
    books.deferral_checks,
    books.discount_schedule,
)
