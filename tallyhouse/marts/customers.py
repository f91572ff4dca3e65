"""Yearly sales history per customer, across the legacy books and the current ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_money, sum_money
from tallyhouse.functions.text import folded
from tallyhouse.matching.customers import ledger_customers_by_name
from tallyhouse.models import model
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.settings import Settings
from tallyhouse.staging import books, ledger

_BUYER_KEY = ("customer_id", "unmatched_name")


@model(
    books.legacy_sales_lines,
    ledger.invoice_lines,
    ledger.customers,
    columns={
        "customer_id": "The ledger customer; in the old books, the one with the same name.",
        "unmatched_name": "The lower-cased name in the old books, if no ledger customer has it.",
        "sales_year": "The calendar year.",
        "display_name": "The ledger customer's present name.",
        "line_count": "Sales lines in the year.",
        "legacy_amount": "Sales in the old books.",
        "ledger_amount": "Sales in the current ledger.",
        "amount_to_date": "Both, over this year and all earlier ones.",
        "first_sale_date": "The customer's first sale in any year.",
    },
)
def customer_sales_history(
    old_lines: DataFrame, new_lines: DataFrame, customers: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per customer and year with sales, using the system of record for each date.

    Lines are aggregated before any join, so high-volume customers do not cause join skew.
    """
    legacy_sales = _aggregate_yearly_sales(
        old_lines.filter(F.col("line_date") < settings.books_moved_on).select(
            folded("customer_name").alias("client"),
            F.col("line_date").alias("day"),
            "amount",
        ),
        "client",
        "legacy_amount",
    )
    ledger_sales = _aggregate_yearly_sales(
        new_lines.filter(F.col("txn_date") >= settings.books_moved_on).select(
            "customer_id",
            F.col("txn_date").alias("day"),
            to_money("amount").alias("amount"),
        ),
        "customer_id",
        "ledger_amount",
    )
    legacy_with_ids = lookup_join(
        legacy_sales, ledger_customers_by_name(customers), "client"
    ).withColumn("unmatched_name", F.when(F.isnull("customer_id"), F.col("client")))
    cumulative_window = Window.partitionBy(*_BUYER_KEY).orderBy("sales_year")
    total_amount = F.col("legacy_amount") + F.col("ledger_amount")
    return (
        union_by_name([legacy_with_ids, ledger_sales])
        .groupBy(*_BUYER_KEY, "sales_year")
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_money("legacy_amount").alias("legacy_amount"),
            sum_money("ledger_amount").alias("ledger_amount"),
            F.min("first_day").alias("first_day"),
        )
        .withColumns(
            {
                "amount_to_date": to_money(F.sum(total_amount).over(cumulative_window)),
                "first_sale_date": F.min("first_day").over(cumulative_window),
            }
        )
        .join(customers.select("customer_id", "display_name"), "customer_id", "left")
    )


def _aggregate_yearly_sales(
    lines: DataFrame, customer_col: str, amount_alias: str
) -> DataFrame:
    return lines.groupBy(customer_col, F.year("day").alias("sales_year")).agg(
        F.count("*").alias("line_count"),
        F.sum("amount").alias(amount_alias),
        F.min("day").alias("first_day"),
    )
