"""Evidence that a customer pays for monitoring, in billing or in the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_money
from tallyhouse.functions.text import concat_distinct
from tallyhouse.models import model
from tallyhouse.operators.joins import lookup_join
from tallyhouse.staging import billing, ledger

# Income accounts that monitoring fees and their discounts are posted to.
MONITORING_ACCOUNTS = (
    "Security Monitoring Income",
    "Remote Monitoring Income",
    "Security Discounts",
)


@model(billing.subscriptions)
def live_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Aggregate active subscriptions for each billing profile that has ever had a subscription."""
    is_live = F.col("is_live")
    return (
        subscriptions.dropna(subset=["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.count_if(is_live).alias("active_subscriptions"),
            sum_money("amount", is_live).alias("subscription_amount"),
            concat_distinct(F.when(is_live, F.col("plan_name"))).alias("plan_names"),
        )
    )


@model(ledger.invoices, ledger.invoice_lines, ledger.products)
def monitoring_revenue(
    invoices: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per ledger customer invoiced for monitoring, excluding voided invoices."""
    monitoring_products = products.filter(
        F.col("income_account_name").isin(*MONITORING_ACCOUNTS)
    )
    monitoring_invoice_ids = (
        lookup_join(lines, monitoring_products, "item_id", "left_semi")
        .select("document_id")
        .distinct()
    )
    return (
        invoices.filter(F.col("total_amount") > 0)
        .dropna(subset=["customer_id"])
        .join(monitoring_invoice_ids, "document_id", "left_semi")
        .groupBy("customer_id")
        .agg(
            F.max("txn_date").alias("last_invoiced_on"),
            F.max(F.when(F.col("balance") == 0, F.col("txn_date"))).alias(
                "last_settled_on"
            ),
        )
    )
