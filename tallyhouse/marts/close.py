"""Month-end close adjusting entries, built from the bookkeeper's workbooks and the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_money
from tallyhouse.marts.finance import (
    MONITORING_COLUMN_DOCS,
    PROFIT_AND_LOSS,
    max_line_amount,
    monitoring_income_aggregates,
)
from tallyhouse.models import model
from tallyhouse.operators.joins import union_with_label
from tallyhouse.operators.periods import previous_month_value, global_period_window
from tallyhouse.staging import books, ledger

DISCOUNTS_ACCOUNT = "Security Discounts"


@model(
    books.inventory_deferrals,
    books.deferral_checks,
    books.discount_schedule,
    ledger.report_lines,
    columns={
        "month": "The month.",
        "deferred_jobs": "Jobs on the month's deferral tabs, less those of a tab that was revised.",
        "inventory_deferred": "Their deferred cost. It is a balance: never add it across months.",
        "inventory_change": "Its change since the month before; null if either is unknown.",
        "totals_not_tied": "Totals on those tabs that differ from the sum of their lines.",
        "discounts_deferred": "Discounts that the schedules defer in the month.",
        "discounts_amortized": "Discounts that they amortize in the month.",
        "discount_balance": "Discounts still deferred at month end, as typed.",
        "monitoring_gross": MONITORING_COLUMN_DOCS["monitoring_gross"],
        "discounts_booked": "Discounts on monitoring in the ledger, signed as printed.",
        "monitoring_net": MONITORING_COLUMN_DOCS["monitoring_net"],
    },
)
def month_end_close(
    deferrals: DataFrame, checks: DataFrame, schedule: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row per month found in a statement or workbook. Unrecorded amounts are null."""
    combined = union_with_label(
        "origin",
        deferral=deferrals.selectExpr(
            "tab_month AS month", "is_superseded", "amount_to_defer"
        ),
        check=checks.selectExpr("tab_month AS month", "ties"),
        schedule=schedule.select(
            "month", "deferred_month_total", "amortization_month_total", "balance_check"
        ),
        statement=lines.select("month", "report", "line_type", "label", "amount"),
    )
    is_current = ~F.col("is_superseded")
    deferred_balance = F.col("inventory_deferred")
    previous_balance = previous_month_value(
        deferred_balance, global_period_window("month")
    )
    return (
        combined.dropna(subset=["month"])
        .groupBy("month")
        .agg(
            F.bool_or(F.expr("origin != 'statement' OR line_type = 'total'")).alias(
                "is_reported"
            ),
            F.count_if(is_current).alias("deferred_jobs"),
            to_money(F.sum(F.when(is_current, F.col("amount_to_defer")))).alias(
                "inventory_deferred"
            ),
            F.count_if(~F.col("ties")).alias("totals_not_tied"),
            to_money(F.sum("deferred_month_total")).alias("discounts_deferred"),
            to_money(F.sum("amortization_month_total")).alias("discounts_amortized"),
            to_money(F.sum("balance_check")).alias("discount_balance"),
            max_line_amount(PROFIT_AND_LOSS, "account", DISCOUNTS_ACCOUNT).alias(
                "discounts_booked"
            ),
            *monitoring_income_aggregates(),
        )
        .filter("is_reported")
        .withColumn("inventory_change", to_money(deferred_balance - previous_balance))
    )
