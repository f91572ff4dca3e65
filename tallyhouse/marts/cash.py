"""Accounts receivable, accounts payable and expense marts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_of
from tallyhouse.functions.numbers import sum_money, or_zero
from tallyhouse.models import model
from tallyhouse.operators.joins import lookup_join, union_with_label
from tallyhouse.settings import Settings
from tallyhouse.staging import ledger


@model(
    ledger.invoices,
    ledger.bills,
    ledger.payments,
    columns={
        "as_of_date": "The day that the ages are counted to.",
        "ar_total": "Open balance of customer invoices. The five ages add up to it.",
        "ar_open_invoices": "Invoices with an open balance.",
        "ar_current": "Receivables not yet due, or without a due date.",
        "ar_1_30": "Receivables 1 to 30 days past due.",
        "ar_31_60": "Receivables 31 to 60 days past due.",
        "ar_61_90": "Receivables 61 to 90 days past due.",
        "ar_over_90": "Receivables more than 90 days past due.",
        "ar_overdue_invoices": "Open invoices that are past due.",
        "ap_total": "Open balance of suppliers' bills.",
        "ap_overdue": "The part of it that is past due.",
        "invoiced_last_30d": "Invoiced since 30 days ago, invoices dated ahead included.",
        "invoiced_last_90d": "Invoiced since 90 days ago, invoices dated ahead included.",
        "collected_last_30d": "Payments received since 30 days ago.",
        "collected_last_90d": "Payments received since 90 days ago.",
    },
    details={
        "ar_over_one_year": "The part of ar_over_90 that is more than 365 days past due.",
        "invoices_over_one_year": "Open invoices more than 365 days past due.",
    },
)
def kpi_cash(
    invoices: DataFrame, bills: DataFrame, payments: DataFrame, settings: Settings
) -> DataFrame:
    """Return a one-row snapshot of AR aging, AP balances, and recent invoicing and collections."""
    today = F.lit(settings.today)
    kind = F.col("kind")
    is_receivable = (kind == "invoice") & (F.col("balance") > 0)
    is_payable = (kind == "bill") & (F.col("balance") > 0)
    days_overdue = or_zero(F.datediff(today, "due_date"))

    def sum_recent(document_kind: str, days: int) -> Column:
        start_date = settings.today - timedelta(days=days)
        return sum_money(
            "total_amount", (kind == document_kind) & (F.col("txn_date") >= start_date)
        )

    return union_with_label("kind", invoice=invoices, bill=bills, payment=payments).agg(
        today.alias("as_of_date"),
        sum_money("balance", is_receivable).alias("ar_total"),
        F.count_if(is_receivable).alias("ar_open_invoices"),
        sum_money("balance", is_receivable & (days_overdue <= 0)).alias("ar_current"),
        sum_money("balance", is_receivable & days_overdue.between(1, 30)).alias(
            "ar_1_30"
        ),
        sum_money("balance", is_receivable & days_overdue.between(31, 60)).alias(
            "ar_31_60"
        ),
        sum_money("balance", is_receivable & days_overdue.between(61, 90)).alias(
            "ar_61_90"
        ),
        sum_money("balance", is_receivable & (days_overdue > 90)).alias("ar_over_90"),
        sum_money("balance", is_receivable & (days_overdue > 365)).alias(
            "ar_over_one_year"
        ),
        F.count_if(is_receivable & (days_overdue > 0)).alias("ar_overdue_invoices"),
        F.count_if(is_receivable & (days_overdue > 365)).alias(
            "invoices_over_one_year"
        ),
        sum_money("balance", is_payable).alias("ap_total"),
        sum_money("balance", is_payable & (days_overdue > 0)).alias("ap_overdue"),
        *(
            sum_recent("invoice", days).alias(f"invoiced_last_{days}d")
            for days in (30, 90)
        ),
        *(
            sum_recent("payment", days).alias(f"collected_last_{days}d")
            for days in (30, 90)
        ),
    )


@model(
    ledger.bill_lines,
    ledger.purchase_lines,
    ledger.products,
    ledger.accounts,
    columns={
        "month": "Month of the bill or purchase.",
        "account_id": "The expense account; for an item line, that of the item.",
        "account_name": "Name of that account.",
        "account_type": "Its type in the chart of accounts.",
        "classification": "Its classification. Not all spend is Expense; some buys assets.",
        "vendor_id": "The vendor; null if the payee is a customer or an employee.",
        "vendor_name": "Name of the vendor or payee.",
        "source": "bill or purchase.",
        "payment_type": "How a purchase was paid; null for bills.",
        "txn_count": "Bills or purchases with such lines.",
        "line_count": "Lines.",
        "amount": "Spend, net of credits.",
    },
)
def kpi_expenses_monthly(
    bill_lines: DataFrame,
    purchase_lines: DataFrame,
    products: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Aggregate bill and direct purchase spend by month, account, vendor and payment type."""
    purchase_lines = purchase_lines.withColumns(
        {
            "vendor_id": F.when(F.col("payee_type") == "Vendor", F.col("payee_id")),
            "vendor_name": F.col("payee_name"),
        }
    )
    lines = union_with_label("source", bill=bill_lines, purchase=purchase_lines).dropna(
        subset=["txn_date"]
    )
    item_accounts = products.select(
        "item_id", "expense_account_id", "expense_account_name"
    )
    monthly_spend = (
        lookup_join(lines, item_accounts, "item_id", salt="document_id")
        .groupBy(
            month_of("txn_date").alias("month"),
            F.coalesce("account_id", "expense_account_id").alias("account_id"),
            F.coalesce("account_name", "expense_account_name").alias("account_name"),
            "vendor_id",
            "vendor_name",
            "source",
            "payment_type",
        )
        .agg(
            F.count_distinct("document_id").alias("txn_count"),
            F.count("*").alias("line_count"),
            sum_money("amount").alias("amount"),
        )
    )
    chart_of_accounts = accounts.select("account_id", "account_type", "classification")
    return lookup_join(monthly_spend, chart_of_accounts, "account_id")
