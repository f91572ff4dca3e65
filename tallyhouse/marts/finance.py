"""Financial statements as reported by the ledger, with budget comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import (
    to_money,
    sum_money,
    or_zero,
    percent,
    decimal_divide,
    sum_or_zero,
)
from tallyhouse.functions.text import is_true
from tallyhouse.models import model
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.operators.versions import get_top_row_per_key
from tallyhouse.settings import Settings
from tallyhouse.staging import ledger

PROFIT_AND_LOSS = "ProfitAndLoss"
BALANCE_SHEET = "BalanceSheet"
CASH_FLOW = "CashFlow"

# Metric name -> (report, report group whose total supplies the value, column description).
HEADLINE_METRICS = {
    "income": (PROFIT_AND_LOSS, "Income", "Total income."),
    "cogs": (PROFIT_AND_LOSS, "COGS", "Cost of goods sold."),
    "gross_profit": (PROFIT_AND_LOSS, "GrossProfit", "Income less cost of goods sold."),
    "expenses": (PROFIT_AND_LOSS, "Expenses", "Operating expenses."),
    "net_operating_income": (
        PROFIT_AND_LOSS,
        "NetOperatingIncome",
        "Gross profit less expenses.",
    ),
    "net_other_income": (
        PROFIT_AND_LOSS,
        "NetOtherIncome",
        "Other income less other expenses.",
    ),
    "net_income": (PROFIT_AND_LOSS, "NetIncome", "Net income of the month."),
    "current_assets": (BALANCE_SHEET, "CurrentAssets", "Current assets at month end."),
    "current_liabilities": (
        BALANCE_SHEET,
        "CurrentLiabilities",
        "Current liabilities then.",
    ),
    "bank_balance": (BALANCE_SHEET, "BankAccounts", "Cash in the bank at month end."),
    "accounts_receivable": (BALANCE_SHEET, "AR", "Receivables at month end."),
    "accounts_payable": (BALANCE_SHEET, "AP", "Payables at month end."),
    "operating_cash_flow": (CASH_FLOW, "OperatingActivities", "Cash from operations."),
    "net_cash_change": (CASH_FLOW, "CashIncrease", "Change in cash over the month."),
}
# Line of business -> (sales line label, cost line labels).
BUSINESS_LINES = {
    "equipment": ("Merchandise Sales", ("Merchandise Cost", "Legacy Cost")),
    "parts": ("Parts Sales", ("Parts Cost",)),
    "labor": ("Service Sales", ("Direct Labor", "Outsourced Labor")),
}
MONITORING_INCOME = "Security Monitoring Income"
CUSTOMER_DEPOSITS = "CUSTOMER DEPOSITS"

MONITORING_COLUMN_DOCS = {
    "monitoring_gross": "Monitoring income as invoiced.",
    "monitoring_net": "Monitoring income after the discounts and costs set off against it.",
}
_MONTH_COLUMN_DOC = {"month": "The month."}
_COMPLETE_MONTH_COLUMN_DOC = {
    "is_complete_month": "Whether the month is over; until then its figures grow."
}


def is_report_line(report: str, line_type: str) -> Column:
    return (F.col("report") == report) & (F.col("line_type") == line_type)


def max_line_amount(report: str, line_type: str, *labels: str) -> Column:
    """Return an aggregate for the maximum amount among lines with any of the given labels."""
    return F.max(
        F.when(
            is_report_line(report, line_type) & F.col("label").isin(*labels),
            F.col("amount"),
        )
    )


def monitoring_income_aggregates() -> list[Column]:
    """Return aggregates for gross (account line) and net (section total) monitoring income."""
    total_label = f"Total {MONITORING_INCOME}"
    return [
        max_line_amount(PROFIT_AND_LOSS, "account", MONITORING_INCOME).alias(
            "monitoring_gross"
        ),
        max_line_amount(PROFIT_AND_LOSS, "total", total_label).alias("monitoring_net"),
    ]


def top_level_total(amount: Column) -> Column:
    """Return an aggregate for a group's top-level total, as its subtotals share the group name."""
    nulls_last_keys = (
        key for name in ("depth", "row_seq") for key in (F.isnull(name), F.col(name))
    )
    sort_struct = F.struct(*nulls_last_keys, amount.alias("amount"))
    return F.min(F.when(F.col("line_type") == "total", sort_struct))["amount"]


def group_total(report: str, group: str) -> Column:
    """Return an aggregate for the given group's `total`. Expects one row per report and group."""
    is_group = (F.col("report") == report) & (F.col("report_group") == group)
    return F.max(F.when(is_group, F.col("total")))


def get_active_budget_lines(budget_lines: DataFrame) -> DataFrame:
    """Return the lines of active profit and loss budgets that have a non-null month."""
    is_active_pnl = F.col("is_active") & (F.col("budget_type") == PROFIT_AND_LOSS)
    active_lines = budget_lines.filter(is_active_pnl).dropna(subset=["month"])
    return active_lines.select(
        "month", "account_id", F.col("amount").alias("budget_amount")
    )


@model(
    ledger.report_lines,
    ledger.budget_lines,
    columns={
        **ledger.report_lines.describe("report", "month"),
        "is_complete_month": "Whether the month is over and the column runs to its last day.",
        **ledger.report_lines.describe(
            "row_seq",
            "section_path",
            "report_group",
            "label",
            "account_id",
            "line_type",
            "amount",
        ),
        "budget_amount": "The active budget of a profit and loss account; null if it has none.",
    },
    details=ledger.report_lines.describe("period_end", "depth", "loaded_at"),
)
def kpi_financial_statements(
    lines: DataFrame, budgets: DataFrame, settings: Settings
) -> DataFrame:
    """Return every line of the three statements by month, joined to its account's budget."""
    account_budgets = (
        get_active_budget_lines(budgets)
        .groupBy("month", F.col("account_id").alias("budgeted_account"))
        .agg(sum_money("budget_amount").alias("budget_amount"))
    )
    is_complete = (F.col("month") < settings.this_month) & (
        F.col("period_end") == F.last_day("month")
    )
    lines = lines.withColumns(
        {
            "budgeted_account": F.when(
                is_report_line(PROFIT_AND_LOSS, "account"), F.col("account_id")
            ),
            "is_complete_month": is_true(is_complete),
        }
    )
    return lookup_join(
        lines, account_budgets, ["month", "budgeted_account"], salt="row_seq"
    )


@model(
    ledger.report_lines,
    ledger.budget_lines,
    columns={
        **_MONTH_COLUMN_DOC,
        **_COMPLETE_MONTH_COLUMN_DOC,
        **ledger.report_lines.describe("report_group"),
        "category": "The top-level account or section within the group.",
        "subcategory": "The next level down; null for an account that has none.",
        "amount": "Actual amount; null if nothing was posted.",
        "budget_amount": "Budgeted amount; null if nothing was budgeted.",
    },
)
def kpi_financial_categories(
    lines: DataFrame, budgets: DataFrame, settings: Settings
) -> DataFrame:
    """Compare actual and budgeted profit and loss by month, group, category and subcategory.

    Each budget line takes the group, category and subcategory of its account's latest statement line.
    """
    depth = F.col("depth")
    sections = F.split("section_path", " > ")
    actuals = (
        lines.filter(is_report_line(PROFIT_AND_LOSS, "account"))
        .dropna(subset=["month"])
        .withColumns(
            {
                "category": F.when(depth <= 1, F.col("label")).otherwise(
                    F.get(sections, 1)
                ),
                "subcategory": F.when(depth <= 1, None)
                .when(depth == 2, F.col("label"))
                .otherwise(F.get(sections, 2)),
            }
        )
    )
    category_cols = ["report_group", "category", "subcategory"]
    latest_lines = get_top_row_per_key(
        actuals, ["account_id"], ["month", -F.col("row_seq"), *category_cols]
    )
    account_categories = latest_lines.select("account_id", *category_cols)
    categorized_budgets = lookup_join(
        get_active_budget_lines(budgets), account_categories, "account_id", "inner"
    )
    return (
        union_by_name([actuals, categorized_budgets])
        .groupBy("month", *category_cols)
        .agg(
            *(to_money(F.sum(name)).alias(name) for name in ("amount", "budget_amount"))
        )
        .withColumn("is_complete_month", F.col("month") < settings.this_month)
    )


@model(
    ledger.report_lines,
    ledger.budget_lines,
    columns={
        **_MONTH_COLUMN_DOC,
        **_COMPLETE_MONTH_COLUMN_DOC,
        **{name: description for name, (_, _, description) in HEADLINE_METRICS.items()},
        "current_ratio": "Current assets over current liabilities.",
        "working_capital": "Current assets less current liabilities.",
        "budget_income": "Budgeted income. Every budget column is null in a month without one.",
        "budget_gross_profit": "Budgeted income less cost of goods sold.",
        "budget_expenses": "Budgeted operating expenses.",
        "budget_net_operating_income": "Budgeted gross profit less expenses.",
        "budget_net_income": "Budgeted net income.",
        "budget_lines_unplaced": "Budget lines left out, as their account is on no statement.",
    },
)
def kpi_financial_monthly(
    lines: DataFrame, budgets: DataFrame, settings: Settings
) -> DataFrame:
    """Return monthly headline financials: reported totals, liquidity metrics and budget totals."""
    headline_metrics = (
        lines.filter(F.col("line_type") == "total")
        .dropna(subset=["month"])
        .groupBy("month", "report", "report_group")
        .agg(top_level_total(F.col("amount")).alias("total"))
        .groupBy("month")
        .agg(
            *(
                group_total(report, group).alias(name)
                for name, (report, group, _) in HEADLINE_METRICS.items()
            )
        )
    )
    return headline_metrics.join(
        _aggregate_budget_by_month(lines, budgets), "month", "left"
    ).withColumns(
        {
            "is_complete_month": F.col("month") < settings.this_month,
            "current_ratio": to_money(
                decimal_divide("current_assets", "current_liabilities")
            ),
            "working_capital": to_money(
                F.col("current_assets") - F.col("current_liabilities")
            ),
        }
    )


def _aggregate_budget_by_month(lines: DataFrame, budgets: DataFrame) -> DataFrame:
    """Roll up the budget to monthly P&L totals. An account in two report groups counts in both."""
    account_groups = (
        lines.filter(is_report_line(PROFIT_AND_LOSS, "account"))
        .groupBy("account_id")
        .agg(F.collect_set("report_group").alias("groups"))
    )

    def sum_budget(group: str) -> Column:
        return sum_or_zero("budget_amount", F.array_contains("groups", group))

    gross_profit = sum_budget("Income") - sum_budget("COGS")
    net_operating_income = gross_profit - sum_budget("Expenses")
    net_other_income = sum_budget("OtherIncome") - sum_budget("OtherExpenses")
    return (
        lookup_join(get_active_budget_lines(budgets), account_groups, "account_id")
        .groupBy("month")
        .agg(
            to_money(sum_budget("Income")).alias("budget_income"),
            to_money(gross_profit).alias("budget_gross_profit"),
            to_money(sum_budget("Expenses")).alias("budget_expenses"),
            to_money(net_operating_income).alias("budget_net_operating_income"),
            to_money(net_operating_income + net_other_income).alias(
                "budget_net_income"
            ),
            F.count_if(F.isnull("groups")).alias("budget_lines_unplaced"),
        )
    )


@model(
    ledger.report_lines,
    kpi_financial_monthly,
    columns={
        **_MONTH_COLUMN_DOC,
        "gross_margin_pct": "Gross profit over income.",
        "sales_merchandise": "Sales of equipment.",
        "sales_parts": "Sales of parts.",
        "sales_services": "Sales of labor.",
        "material_mix_pct": "Sales of equipment over income.",
        "parts_mix_pct": "Sales of parts over income.",
        "labor_mix_pct": "Sales of labor over income.",
        "equipment_margin_pct": "Sales of equipment less its cost, over those sales.",
        "parts_margin_pct": "Sales of parts less their cost, over those sales.",
        "labor_margin_pct": "Sales of labor less direct and outsourced labor, over those sales.",
        "monitoring_margin_pct": "Monitoring income after what is set off against it, over gross.",
        "customer_deposits": "Deposits held for work not yet done, at month end.",
    },
    details=MONITORING_COLUMN_DOCS,
)
def kpi_financial_margins(lines: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return the monthly sales mix and the margins on equipment, parts, labor and monitoring."""

    def get_account_amount(label: str) -> Column:
        """Return an account's amount, using its total line if it has sub-accounts."""
        return F.coalesce(
            max_line_amount(PROFIT_AND_LOSS, "total", f"Total {label}", label),
            max_line_amount(PROFIT_AND_LOSS, "account", label),
        )

    sales = {
        name: get_account_amount(label) for name, (label, _) in BUSINESS_LINES.items()
    }
    costs = {
        name: sum(or_zero(get_account_amount(label)) for label in labels)
        for name, (_, labels) in BUSINESS_LINES.items()
    }
    margins = lines.groupBy("month").agg(
        sales["equipment"].alias("sales_merchandise"),
        sales["parts"].alias("sales_parts"),
        sales["labor"].alias("sales_services"),
        *(
            percent(sales[name] - costs[name], sales[name]).alias(f"{name}_margin_pct")
            for name in sales
        ),
        *monitoring_income_aggregates(),
        max_line_amount(BALANCE_SHEET, "account", CUSTOMER_DEPOSITS).alias(
            "customer_deposits"
        ),
    )
    return monthly.join(margins, "month").withColumns(
        {
            "gross_margin_pct": percent("gross_profit", "income"),
            "monitoring_margin_pct": percent("monitoring_net", "monitoring_gross"),
            "material_mix_pct": percent("sales_merchandise", "income"),
            "parts_mix_pct": percent("sales_parts", "income"),
            "labor_mix_pct": percent("sales_services", "income"),
        }
    )
