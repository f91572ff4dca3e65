"""Project marts: margin, job costing and receivables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_money, or_zero, sum_or_zero
from tallyhouse.functions.text import folded, is_true
from tallyhouse.marts.sales import exclude_test_deals
from tallyhouse.matching.customers import ledger_customers_by_name
from tallyhouse.models import model
from tallyhouse.operators.joins import with_events_since, lookup_join
from tallyhouse.settings import Settings
from tallyhouse.staging import crm, ledger, projects

UNPAID_STATUSES = ("Draft", "Sent", "Due", "Overdue")
# Smaller balances are rounding differences.
MIN_OPEN_BALANCE = 0.50
# Clients sometimes pay a few days before the invoice date.
EARLY_PAYMENT_DAYS = 7
DEFAULT_INVOICE_DATE = date(2000, 1, 1)


@model(
    projects.quoted_projects,
    ledger.customers,
    ledger.invoices,
    columns={
        **projects.quoted_projects.describe("project_id", "client_name", "status"),
        "quoted_price": "Quoted price.",
        "quoted_margin": "Always null, as this source has no cost. See kpi_project_job_costing.",
        "customer_id": "The ledger customer with the client's name; null if there is none.",
        "customer_project_count": "That customer's projects. The amounts below repeat on each.",
        "invoiced_to_date": "All that the customer has been invoiced, for any project.",
        "collected_to_date": "The part of it that is paid.",
        "ar_balance": "The part of it that is open.",
    },
    details={"project_name": "Title of the project."},
)
def kpi_project_margin(
    quoted: DataFrame, customers: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return one row per project, with its customer's invoiced and collected totals.

    Projects are matched to ledger customers by name.
    """
    quoted = quoted.withColumn("client", folded("client_name"))
    customers_by_name = ledger_customers_by_name(customers)
    project_counts = quoted.groupBy("client").agg(
        F.count("*").alias("customer_project_count")
    )
    balances = invoices.groupBy("customer_id").agg(
        to_money(sum_or_zero("total_amount")).alias("invoiced_to_date"),
        to_money(sum_or_zero("total_amount") - sum_or_zero("balance")).alias(
            "collected_to_date"
        ),
        to_money(sum_or_zero("balance")).alias("ar_balance"),
    )
    clients = customers_by_name.join(project_counts, "client").join(
        balances, "customer_id", "left"
    )
    return lookup_join(quoted, clients, "client", salt="project_id").withColumns(
        {
            "project_name": F.col("name"),
            "quoted_price": F.col("price"),
            "quoted_margin": to_money(F.col("price") - F.col("cost")),
        }
    )


def link_deals(sold_projects: DataFrame, deals: DataFrame) -> DataFrame:
    """Join each project to the deal whose manually entered estimate number is its quote number.

    Deal columns are null unless exactly one deal matches. `link_status` is 'linked' on success,
    otherwise the reason the match failed.
    """
    deal = F.struct("deal_id", "deal_name", "finish_hours_sold", "total_hours_sold")
    deals_by_quote_number = (
        exclude_test_deals(deals)
        .groupBy(F.col("estimate_number").alias("quote_number"))
        .agg(
            F.count("*").alias("deals"),
            F.when(F.count("*") == 1, F.min(deal)).alias("deal"),
        )
        .select("quote_number", "deals", "deal.*")
    )
    link_status = (
        F.when(~is_true("has_proposal"), "no proposal")
        .when(F.isnull("quote_number"), "no quote number")
        .when(F.isnull("deals"), "no deal with this estimate number")
        .when(F.col("deals") > 1, "several deals")
        .otherwise("linked")
    )
    joined = lookup_join(
        sold_projects, deals_by_quote_number, "quote_number", salt="project_id"
    )
    return joined.withColumn("link_status", link_status)


@model(
    projects.projects,
    projects.proposals,
    projects.order_lines,
    crm.deals,
    crm.meetings,
    columns={
        **projects.projects.describe("project_id"),
        **projects.proposals.describe(
            "quote_number", "sold_price", "sold_cost", "sold_margin_pct"
        ),
        "cost_above_price": "Whether it was sold below cost, which is usually a typing mistake.",
        "actual_equipment_cost": "Cost of the products ordered for it; null if none were.",
        "purchase_orders": "Orders with such products.",
        "equipment_cost_over_sold": "Actual less sold equipment cost.",
        "link_status": "'linked' if the project has exactly one CRM deal, else why not.",
        "deal_id": "That deal.",
        "job_visits": "Finished installation visits on the deal; null unless linked.",
        "hours_worked": "Their man-hours: 0 without visits, but null, unknown, unless linked.",
        "hours_over_sold": "Hours worked less finish-out hours sold.",
    },
    details={
        **projects.projects.describe(
            "number",
            "name",
            "client_name",
            "status",
            "is_archived",
            "created_at",
            "completed_at",
        ),
        **projects.proposals.describe(
            "sold_margin", "sold_product_cost", "sold_labor_cost"
        ),
        **crm.deals.describe("deal_name", "finish_hours_sold", "total_hours_sold"),
        **projects.projects.describe("loaded_at"),
    },
)
def kpi_project_job_costing(
    jobs: DataFrame,
    proposals: DataFrame,
    ordered: DataFrame,
    deals: DataFrame,
    meetings: DataFrame,
) -> DataFrame:
    """Compare each project's sold cost and hours to its actual purchases and visit hours."""
    proposals = proposals.drop("loaded_at").withColumn("has_proposal", F.lit(True))
    purchases = ordered.groupBy("project_id").agg(
        to_money(F.sum("line_cost")).alias("actual_equipment_cost"),
        F.count_distinct("purchase_order_id").alias("purchase_orders"),
    )
    visits = (
        meetings.filter("is_job_visit")
        .groupBy("deal_id")
        .agg(F.count("*").alias("visits"), F.sum("man_hours").alias("man_hours"))
    )
    sold_projects = jobs.join(proposals, "project_id", "left").join(
        purchases, "project_id", "left"
    )
    is_linked = F.isnotnull("deal_id")
    hours_worked = F.when(is_linked, or_zero("man_hours"))
    money_columns = (
        "sold_price",
        "sold_cost",
        "sold_margin",
        "sold_product_cost",
        "sold_labor_cost",
    )
    return lookup_join(
        link_deals(sold_projects, deals), visits, "deal_id", salt="project_id"
    ).withColumns(
        {
            **{name: to_money(name) for name in money_columns},
            "cost_above_price": F.col("sold_cost") > F.col("sold_price"),
            "equipment_cost_over_sold": to_money(
                F.expr("actual_equipment_cost - sold_product_cost")
            ),
            "job_visits": F.when(is_linked, or_zero("visits")),
            "hours_worked": to_money(hours_worked),
            "hours_over_sold": to_money(hours_worked - F.col("finish_hours_sold")),
        }
    )


def match_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each invoice's candidate payment count and the earliest candidate's date and customer.

    A candidate is within a cent of the invoice amount and dated at most `EARLY_PAYMENT_DAYS` before
    the invoice. Invoice amounts are whole cents, so a payment can only match the floor or ceiling
    of its own amount in cents, which allows cents to be used as the join key.
    """
    cents = F.col("total_amount") * 100
    nearest_cents = F.array(F.floor(cents).cast("bigint"), F.ceil(cents).cast("bigint"))
    keyed_payments = payments.withColumn(
        "cents", F.explode(F.array_distinct(nearest_cents))
    )
    invoice_date = F.coalesce(
        "billing_date", "shared_date", F.lit(DEFAULT_INVOICE_DATE)
    )
    keyed_invoices = invoices.withColumns(
        {
            "cents": (F.col("amount") * 100).cast("bigint"),
            "txn_date": F.date_sub(invoice_date, EARLY_PAYMENT_DAYS),
        }
    )
    payment_detail = F.struct("document_id", "customer_name")
    return with_events_since(
        keyed_invoices, keyed_payments, "cents", "txn_date", payment_detail
    ).withColumns(
        {
            "same_amount_payments": F.col("event_count"),
            "payment_date": F.col("first_event.txn_date"),
            "payment_customer": F.col("first_event.detail.customer_name"),
        }
    )


@model(
    projects.invoices,
    projects.projects,
    ledger.payments,
    columns={
        **projects.invoices.describe("invoice_id", "project_id"),
        **projects.projects.describe("client_name"),
        **projects.invoices.describe("status", "open_balance"),
        "is_past_due": "Whether it is marked overdue or its due date has passed.",
        "age_days": "Days since it was due, else billed, else sent; negative if that lies ahead.",
        "same_amount_payments": "Ledger payments of its amount, from any customer, since then.",
        "payment_date": "Date of the earliest of them.",
        "payment_customer": "Who made that payment. Compare with the client before trusting it.",
        "next_step": "check_quickbooks if it may be paid, not_sent for a draft, else collect.",
    },
    details={
        **projects.invoices.describe(
            "invoice_number",
            "payment_terms",
            "has_change_order",
            "billing_date",
            "due_date",
            "shared_date",
            "viewed_date",
            "amount",
            "paid_amount",
        ),
        "project_number": "Number of the project.",
        "project_name": "Title of the project.",
        "project_status": "Stage of the project.",
    },
)
def kpi_project_receivables(
    invoices: DataFrame, jobs: DataFrame, payments: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per project invoice not marked as paid, with a recommended next step.

    Payments are recorded in the ledger, and the project system is not always updated to match.
    """
    status = F.col("status")
    today = F.lit(settings.today)
    unpaid_invoices = invoices.filter(
        ~F.col("is_archived")
        & status.isin(*UNPAID_STATUSES)
        & (F.col("open_balance") > MIN_OPEN_BALANCE)
    )
    project_columns = (
        F.col(name).alias(f"project_{name}") for name in ("number", "name", "status")
    )
    jobs = jobs.select("project_id", "client_name", *project_columns)
    next_step = (
        F.when(F.col("same_amount_payments") > 0, "check_quickbooks")
        .when(status == "Draft", "not_sent")
        .otherwise("collect")
    )
    return lookup_join(
        match_payments(unpaid_invoices, payments), jobs, "project_id"
    ).withColumns(
        {
            "is_past_due": is_true((status == "Overdue") | (F.col("due_date") < today)),
            "age_days": F.datediff(
                today, F.coalesce("due_date", "billing_date", "shared_date")
            ),
            "paid_amount": to_money("paid_amount"),
            "next_step": next_step,
        }
    )
