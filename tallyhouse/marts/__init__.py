"""Data marts: documented KPI tables built from staging for analysts and downstream tools."""

from tallyhouse.marts import (
    audit,
    cash,
    finance,
    marketing,
    phone_index,
    projects,
    sales,
)

MARTS = (
    audit.kpi_subscription_audit,
    cash.kpi_cash,
    cash.kpi_expenses_monthly,
    sales.kpi_sales_monthly,
    sales.kpi_sales_weekly,
    marketing.kpi_marketing_attribution,
    marketing.kpi_deal_attribution,
    marketing.kpi_paid_media,
    marketing.kpi_website_traffic,
    phone_index.kpi_crm_phone_index,
    finance.kpi_financial_statements,
    finance.kpi_financial_categories,
    finance.kpi_financial_monthly,
    finance.kpi_financial_margins,
    projects.kpi_project_margin,
    projects.kpi_project_job_costing,
    projects.kpi_project_receivables,
)
