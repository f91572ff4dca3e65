"""Views of the staging layer, with related models unioned together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_money
from tallyhouse.models import Model, Tables
from tallyhouse.operators.joins import union_with_label
from tallyhouse.sources.schemas import SOURCES
from tallyhouse.sources.warehouse import Warehouse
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
from tallyhouse.staging.records import get_current_versions


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version and version count of each record across all sources."""
    warehouse = Warehouse.over(spark, data_dir)
    raw_dfs = {
        source: warehouse.raw(f"raw_{source}", missing_ok=True) for source in SOURCES
    }
    return get_current_versions(union_with_label("source_name", **raw_dfs))


def stg_crm_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current CRM accounts with their address key."""
    return Tables.over(spark, data_dir).build(crm.accounts)


def stg_crm_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current CRM contacts."""
    return Tables.over(spark, data_dir).build(crm.contacts)


def stg_crm_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current CRM leads."""
    return Tables.over(spark, data_dir).build(crm.leads)


def stg_crm_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current CRM deals, each classified as won, lost or open."""
    deals = Tables.over(spark, data_dir).build(crm.deals)
    value_cols = ("amount", "probability", "expected_revenue")
    date_cols = ("created_date", "closing_date", "closed_date")
    return deals.select(
        "deal_id", "stage", "outcome", *value_cols, *date_cols, "owner_name", "is_test"
    )


def stg_crm_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current CRM meetings, flagging those that count as installation work."""
    return Tables.over(spark, data_dir).build(crm.meetings)


def stg_billing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred version of each billing profile that the source still lists."""
    customers = Tables.over(spark, data_dir).build(billing.customers)
    return customers.select(
        "customer_id", "display_name", "email", "phone", "street", "zip", "loaded_at"
    )


def stg_billing_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current subscriptions with their live flag and end date."""
    return Tables.over(spark, data_dir).build(billing.subscriptions)


def stg_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart of accounts."""
    return Tables.over(spark, data_dir).build(ledger.accounts)


def stg_ledger_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ledger customers with their balance and address key."""
    return Tables.over(spark, data_dir).build(ledger.customers)


def stg_ledger_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current vendors with their outstanding balance."""
    return Tables.over(spark, data_dir).build(ledger.vendors)


def stg_ledger_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current products and services with their income and expense accounts."""
    return Tables.over(spark, data_dir).build(ledger.products)


def stg_ledger_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headers of invoices, bills, payments, estimates and purchase orders."""
    documents = _union_entity_models(
        Tables.over(spark, data_dir),
        invoice=ledger.invoices,
        bill=ledger.bills,
        payment=ledger.payments,
        estimate=ledger.estimates,
        purchaseorder=ledger.purchase_orders,
    )
    return documents.select(
        "entity",
        "document_id",
        "txn_date",
        F.coalesce("due_date", "expiration_date").alias("due_date"),
        F.coalesce("customer_id", "vendor_id").alias("party_id"),
        F.coalesce("customer_name", "vendor_name").alias("party_name"),
        to_money("total_amount").alias("total_amount"),
        to_money(F.coalesce("balance", "unapplied_amount")).alias("balance"),
        "status",
        "is_paid",
        "modified_at",
    )


def stg_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales lines of invoices and the expense lines of bills and purchases."""
    lines = _union_entity_models(
        Tables.over(spark, data_dir),
        invoice=ledger.invoice_lines,
        bill=ledger.bill_lines,
        purchase=ledger.purchase_lines,
    )
    return lines.select(
        "entity",
        "document_id",
        "line_no",
        "line_id",
        "txn_date",
        F.coalesce("customer_id", "vendor_id", "payee_id").alias("party_id"),
        F.coalesce("customer_name", "vendor_name", "payee_name").alias("party_name"),
        "amount",
        "account_id",
        "account_name",
        "item_id",
        "quantity",
        "unit_price",
        "job_customer_id",
    )


def stg_ledger_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current budgets by account and month."""
    return Tables.over(spark, data_dir).build(ledger.budget_lines)


def stg_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines from the latest complete pull of each financial statement."""
    return (
        Tables.over(spark, data_dir).build(ledger.report_lines).drop("basis", "run_id")
    )


def stg_project_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opportunities and projects (both API versions) with their client, plus quotes."""
    records = _union_entity_models(
        Tables.over(spark, data_dir),
        opportunities=projects.opportunities,
        projects=projects.quoted_projects,
        quotes=projects.quotes,
        v2_projects=projects.projects,
    )
    return records.select(
        "entity",
        F.coalesce("opportunity_id", "project_id", "quote_id").alias("record_id"),
        F.col("number").alias("record_number"),
        F.col("name").alias("record_name"),
        F.when(F.col("entity") != "quotes", F.col("client_name")).alias("client_name"),
        "status",
        "price",
        "cost",
        "created_at",
    )


def stg_project_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale price and estimated cost of each project."""
    return Tables.over(spark, data_dir).build(projects.proposals)


def stg_project_po_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current purchase order product lines, costed and assigned to a project or stock."""
    return Tables.over(spark, data_dir).build(projects.order_lines)


def stg_project_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated project invoices and change orders."""
    billing_items = _union_entity_models(
        Tables.over(spark, data_dir),
        invoice=projects.invoices,
        change_order=projects.change_orders,
    )
    return billing_items.select(
        F.col("entity").alias("kind"),
        F.coalesce("invoice_id", "change_order_id").alias("item_id"),
        "project_id",
        "status",
        "amount",
        "open_balance",
        "is_archived",
        "billing_date",
        "due_date",
        "shared_date",
        "payment_terms",
        "has_change_order",
    )


def stg_timecard_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours per day, employee and pay item, from each day's latest completed pull."""
    return Tables.over(spark, data_dir).headline(timecards.timecard_hours)


def stg_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web sessions with their traffic source, landing page and engagement."""
    return Tables.over(spark, data_dir).headline(web.web_sessions)


def stg_ad_campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and results per campaign and day, excluding rows superseded by restatements."""
    return Tables.over(spark, data_dir).build(ads.ad_campaign_daily)


def stg_ad_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each ad campaign."""
    return Tables.over(spark, data_dir).build(ads.ad_campaigns)


def stg_vendor_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the five vendor account feeds into a common schema."""
    accounts = _union_entity_models(
        Tables.over(spark, data_dir),
        device_customers=vendors.device_customers,
        device_accounts=vendors.device_accounts,
        station_accounts=vendors.station_accounts,
        station_status=vendors.station_status,
        support_accounts=vendors.support_accounts,
    )
    contact_cols = ("subscriber_name", "street", "zip", "email", "phone")
    return accounts.select(
        "entity", "account_id", *contact_cols, "station_account", "is_active"
    )


def stg_vendor_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemized device vendor and station charges. Station charges are always recurring."""
    charges = _union_entity_models(
        Tables.over(spark, data_dir),
        device_charges=vendors.device_charges,
        station_recurring=vendors.station_recurring,
    )
    return charges.select(
        "entity",
        "charge_id",
        "account_no",
        "description",
        "frequency",
        "amount",
        F.coalesce("charge_date", "activated_on").alias("charge_date"),
        F.coalesce("is_recurring", F.lit(True)).alias("is_recurring"),
    )


def stg_station_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement lines with repaired account numbers, flagging the latest statement."""
    lines = Tables.over(spark, data_dir).build(vendors.station_statement_lines)
    statement_cols = ("statement_date", "is_latest_statement", "section")
    account_cols = ("customer_name", "street", "account_number")
    return lines.select(
        "line_key",
        *statement_cols,
        *account_cols,
        "service",
        "period_start",
        "period_end",
        "amount",
    )


def stg_legacy_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy ledger sales, taking each date from the narrowest export that covers it."""
    lines = Tables.over(spark, data_dir).build(books.legacy_sales_lines)
    sale_cols = (
        "line_date",
        "customer_name",
        "job_name",
        "item_code",
        "quantity",
        "unit_price",
        "amount",
    )
    return lines.select("line_key", "folder", "source_file", *sale_cols)


def stg_inventory_deferrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of each deferral workbook's latest version, flagging superseded ones."""
    lines = Tables.over(spark, data_dir).build(books.inventory_deferrals)
    tab_cols = ("tab_month", "is_revised", "is_superseded", "section")
    job_cols = (
        "customer_name",
        "estimate_number",
        "job_amount",
        "share_deferred",
        "amount_to_defer",
    )
    return lines.select("line_key", "file_id", *tab_cols, *job_cols)


def stg_inventory_deferral_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the entered totals in each deferral workbook's latest version with their lines."""
    return Tables.over(spark, data_dir).build(books.deferral_checks)


def stg_discount_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly rows of each discount schedule's latest version."""
    return Tables.over(spark, data_dir).build(books.discount_schedule)


def _union_entity_models(tables: Tables, **models: Model) -> DataFrame:
    return union_with_label(
        "entity", **{entity: tables.build(model) for entity, model in models.items()}
    )
