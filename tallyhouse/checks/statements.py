"""Check that the three financial statements reconcile internally and with each other."""

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_money, or_zero
from tallyhouse.marts.finance import (
    BALANCE_SHEET,
    CASH_FLOW,
    PROFIT_AND_LOSS,
    group_total,
    top_level_total,
)
from tallyhouse.models import model
from tallyhouse.operators.periods import period_to_date_window
from tallyhouse.staging import ledger

TOLERANCE = Decimal("0.01")


@model(ledger.report_lines)
def statement_differences(lines: DataFrame) -> DataFrame:
    """Return one row per month and accounting identity that is off by more than a cent."""
    amount = or_zero("amount")
    account_amount = F.when(F.col("line_type") == "account", amount)
    group_totals_df = (
        lines.dropna(subset=["month"])
        .groupBy("month", "report", "report_group")
        .agg(
            top_level_total(amount).alias("total"),
            F.sum(account_amount).alias("accounts"),
            F.max(F.when(F.col("label") == "Net Income", account_amount)).alias(
                "net_income"
            ),
        )
    )
    difference = or_zero("computed") - or_zero("printed")
    return (
        _build_identity_checks(group_totals_df)
        .unionByName(_build_group_sum_checks(group_totals_df))
        .filter(F.abs(difference) > TOLERANCE)
        .select(
            "check_name",
            "month",
            "computed",
            "printed",
            to_money(difference).alias("difference"),
        )
    )


def _build_identity_checks(group_totals_df: DataFrame) -> DataFrame:
    def get_net_income(report: str) -> Column:
        return F.max(F.when(F.col("report") == report, F.col("net_income")))

    pnl_total = partial(group_total, PROFIT_AND_LOSS)
    balance_sheet_total = partial(group_total, BALANCE_SHEET)
    operating_income, other_income, net_income = map(
        pnl_total, ("NetOperatingIncome", "NetOtherIncome", "NetIncome")
    )
    ytd_net_income = F.sum(net_income).over(period_to_date_window("year", "month"))
    identities = {
        "gross_profit": (
            pnl_total("Income") - pnl_total("COGS"),
            pnl_total("GrossProfit"),
        ),
        "operating_income": (
            pnl_total("GrossProfit") - pnl_total("Expenses"),
            operating_income,
        ),
        "other_income": (
            pnl_total("OtherIncome") - pnl_total("OtherExpenses"),
            other_income,
        ),
        "net_income": (operating_income + other_income, net_income),
        "cash_flow": (net_income, get_net_income(CASH_FLOW)),
        "year_to_date": (ytd_net_income, get_net_income(BALANCE_SHEET)),
        "balance": (
            balance_sheet_total("TotalAssets"),
            balance_sheet_total("TotalLiabilitiesAndEquity"),
        ),
    }
    check_structs = (
        F.struct(
            to_money(computed).alias("computed"), to_money(reported).alias("printed")
        ).alias(name)
        for name, (computed, reported) in identities.items()
    )
    return (
        group_totals_df.groupBy("month")
        .agg(*check_structs)
        .unpivot("month", list(identities), "check_name", "sides")
        .select("check_name", "month", "sides.*")
    )


def _build_group_sum_checks(group_totals_df: DataFrame) -> DataFrame:
    """Pair the sum of each group's accounts with its reported total.

    Operating cash flow is exempt because it starts from net income, which is a separate group.
    """
    is_exempt = (F.col("report") == CASH_FLOW) & (
        F.col("report_group") == "OperatingActivities"
    )
    comparable_df = group_totals_df.dropna(
        subset=["report_group", "accounts", "total"]
    ).filter(~is_exempt)
    return comparable_df.select(
        F.concat_ws(":", F.lit("accounts"), "report", "report_group").alias(
            "check_name"
        ),
        "month",
        to_money("accounts").alias("computed"),
        to_money("total").alias("printed"),
    )
