"""Finance model tests using one month of statements, sample expenses and sales, and close workbooks."""

from datetime import date
from decimal import Decimal

from tallyhouse.checks.discounts import check_discount_schedule
from tallyhouse.checks.statements import statement_differences
from tallyhouse.marts import cash, close, customers, finance, goals
from tests.helpers import normalized_rows, make_df, landed, make_landing_rows

# (statement, group, depth, line type, label, amount) for August 2026.
AUGUST_REPORT_LINES = [
    ("ProfitAndLoss", "Income", 1, "account", "Merchandise Sales", 600),
    ("ProfitAndLoss", "Income", 1, "account", "Parts Sales", 100),
    ("ProfitAndLoss", "Income", 2, "account", "Service Sales", 30),
    ("ProfitAndLoss", "Income", 2, "account", "Programming", 170),
    ("ProfitAndLoss", "Income", 1, "total", "Total Service Sales", 200),
    ("ProfitAndLoss", "Income", 2, "account", "Security Monitoring Income", 120),
    ("ProfitAndLoss", "Income", 2, "account", "Security Discounts", -20),
    ("ProfitAndLoss", "Income", 1, "total", "Total Security Monitoring Income", 100),
    ("ProfitAndLoss", "Income", 0, "total", "Total Income", 1000),
    ("ProfitAndLoss", "COGS", 1, "account", "Merchandise Cost", 400),
    ("ProfitAndLoss", "COGS", 1, "account", "Legacy Cost", 50),
    ("ProfitAndLoss", "COGS", 1, "account", "Direct Labor", 150),
    ("ProfitAndLoss", "COGS", 0, "total", "Total COGS", 600.01),
    ("ProfitAndLoss", "GrossProfit", 0, "total", "Gross Profit", 400),
    ("ProfitAndLoss", "Expenses", 1, "account", "Rent", 90),
    ("ProfitAndLoss", "Expenses", 0, "total", "Total Expenses", 100),
    ("ProfitAndLoss", "NetOperatingIncome", 0, "total", "Net Operating Income", 300.02),
    ("ProfitAndLoss", "NetOtherIncome", 0, "total", "Net Other Income", 0),
    ("ProfitAndLoss", "NetIncome", 0, "total", "Net Income", 300.02),
    ("CashFlow", "OperatingActivities", 1, "account", "Net Income", 300.02),
    ("CashFlow", "OperatingActivities", 0, "total", "Net cash from operations", 7),
    ("BalanceSheet", "Equity", 2, "account", "Net Income", 300.02),
    ("BalanceSheet", "CurrentLiabilities", 2, "account", "CUSTOMER DEPOSITS", 25),
    ("BalanceSheet", "TotalAssets", 0, "total", "Total Assets", 50),
    (
        "BalanceSheet",
        "TotalLiabilitiesAndEquity",
        0,
        "total",
        "Total Liabilities and Equity",
        40,
    ),
]


def make_report_line(row_seq, line):
    fields = dict(
        zip(("report", "group", "depth", "line_type", "label", "amount"), line)
    )
    period = {"period_start": "2026-08-01", "period_end": "2026-08-31"}
    identifiers = {"row_seq": row_seq, "account_id": fields["label"]}
    return landed("report_lines", None, fields | period | identifiers)


def make_budget(is_active, **amounts):
    lines = [
        {"BudgetDate": "2026-08-01", "Amount": amount, "AccountRef": {"value": account}}
        for account, amount in amounts.items()
    ]
    return {"Active": is_active, "BudgetType": "ProfitAndLoss", "BudgetDetail": lines}


def make_line_item(detail_type, amount, **detail):
    return {
        "DetailType": f"{detail_type}LineDetail",
        "Amount": amount,
        f"{detail_type}LineDetail": detail,
    }


def make_sale(txn_date, amount):
    return {
        "TxnDate": txn_date,
        "CustomerRef": {"value": "9"},
        "Line": [make_line_item("SalesItem", amount)],
    }


def make_legacy_sale(txn_date, name, amount):
    cells = {"Date": txn_date, "Name": name, "Amount": amount}
    return {"file_id": "old", "kind": "data", "cells": cells}


def make_sheet_row(row, **cells):
    return {"file_id": "book", "version": "1", "row": row, **cells}


def make_schedule_row(row, month, month_total, cumulative, **cells):
    deferred = {"deferred_month_total": month_total, "deferred_cumulative": cumulative}
    return make_sheet_row(row, month=f"2026-{month}-01", **deferred, **cells)


WIRE = {"value": "7", "name": "Wire"}
SUPPLY = {"value": "3", "name": "Supply"}
RAW = {
    "raw_ledger": [
        *(
            make_report_line(*indexed_line)
            for indexed_line in enumerate(AUGUST_REPORT_LINES)
        ),
        *make_landing_rows(
            budgets={
                "1": make_budget(True, Rent=80),
                "2": make_budget(True, Rent=5),
                "3": make_budget(False, Rent=9),
            },
            account={
                "7": {"AccountType": "Cost of Goods Sold", "Classification": "Expense"}
            },
            item={"cable": {"ExpenseAccountRef": WIRE}},
            bill={
                "1": {
                    "TxnDate": "2026-08-31",
                    "VendorRef": SUPPLY,
                    "Line": [
                        make_line_item("AccountBasedExpense", 10, AccountRef=WIRE),
                        make_line_item(
                            "ItemBasedExpense", -4, ItemRef={"value": "cable"}
                        ),
                        make_line_item("SubTotal", 6),
                    ],
                }
            },
            purchase={
                "1": {
                    "TxnDate": "2026-09-01",
                    "PaymentType": "Cash",
                    "EntityRef": {"value": "3", "name": "Pat", "type": "Employee"},
                    "Line": [make_line_item("AccountBasedExpense", 8)],
                }
            },
            customer={
                "9": {"DisplayName": "Ada Vane"},
                "10": {"DisplayName": "ADA VANE "},
            },
            invoice={
                "1": make_sale("2022-03-31", 999),
                "2": make_sale("2022-04-01", 50),
            },
        ),
    ],
    "raw_vendor": make_landing_rows(
        legacy_files={
            "old": {
                "file_id": "old",
                "report": "sales-by-customer-detail",
                "truncated": False,
            }
        },
        legacy_sales_lines={
            "1": make_legacy_sale("12/31/2021", "ada vane:Barn", "1,000.00"),
            "2": make_legacy_sale("03/31/2022", "Ada Vane", "-20.00"),
            "3": make_legacy_sale("04/01/2022", "Ada Vane", "999.00"),
            "4": make_legacy_sale("06/01/2020", " Gone Away", "5.00"),
        },
        deferral_lines={
            "1": make_sheet_row(1, tab_month="2026-05-01", amount_to_defer=9),
            "2": make_sheet_row(2, tab_month="2026-07-01", amount_to_defer=40.005),
            "3": make_sheet_row(3, tab_month="2026-07-01", amount_to_defer=10.005),
            "4": make_sheet_row(4, tab_month="2026-08-01", amount_to_defer=999),
            "5": make_sheet_row(
                5, tab_month="2026-08-01", amount_to_defer=30, revised=True
            ),
        },
        deferral_checks={
            "1": make_sheet_row(6, tab_month="2026-08-01", ok=False),
            "2": make_sheet_row(7, tab_month="2026-08-01"),
        },
        discount_schedule={
            "1": make_schedule_row(
                1, "05", 100, 100, deferred_3yr=100, discount_3yr=2.79
            ),
            "2": make_schedule_row(2, "07", 60, 500, deferred_5yr=60, discount_5yr=1.02)
            | {"amortized_cumulative": 9},
            "3": make_schedule_row(
                3, "08", 20, 525, amortization_month_total=4, amortized_cumulative=13
            )
            | {"balance_check": 512},
            "4": make_schedule_row(4, "08", 1, 1),
        },
    ),
}


def test_active_budgets_are_summed_and_joined_by_account(built):
    statements_df = built(finance.kpi_financial_statements)
    assert statements_df.count() == len(AUGUST_REPORT_LINES)
    assert normalized_rows(
        statements_df.dropna(subset="budget_amount"), "label", "amount", "budget_amount"
    ) == {("Rent", 90, 85)}
    assert normalized_rows(statements_df.select("is_complete_month").distinct()) == {
        (True,)
    }


def test_margins_use_total_line_for_accounts_with_subaccounts(built):
    assert normalized_rows(built(finance.kpi_financial_margins)) == {
        ("2026-08-01", 40, 600, 100, 200, 60, 10, 20, 25, 100, 25, 83.3, 25, 120, 100)
    }


def test_statement_reconciliation_has_one_cent_tolerance(built):
    assert normalized_rows(built(statement_differences)) == {
        ("operating_income", "2026-08-01", 300, 300.02, -0.02),
        ("accounts:ProfitAndLoss:Expenses", "2026-08-01", 90, 100, -10),
        ("balance", "2026-08-01", 50, 40, 10),
    }


def test_items_map_to_expense_account_and_employees_have_no_vendor_id(built):
    assert normalized_rows(
        built(cash.kpi_expenses_monthly), *cash.kpi_expenses_monthly.headline
    ) == {
        (
            "2026-08-01",
            "7",
            "Wire",
            "Cost of Goods Sold",
            "Expense",
            "3",
            "Supply",
            "bill",
            None,
        )
        + (1, 2, 6),
        (
            "2026-09-01",
            None,
            None,
            None,
            None,
            None,
            "Pat",
            "purchase",
            "Cash",
            1,
            1,
            8,
        ),
    }


def test_sales_history_switches_from_legacy_to_ledger_at_cutover(built):
    assert normalized_rows(built(customers.customer_sales_history)) == {
        ("9", None, 2021, "Ada Vane", 1, 1000, 0, 1000, "2021-12-31"),
        ("9", None, 2022, "Ada Vane", 2, -20, 50, 1030, "2021-12-31"),
        (None, "gone away", 2020, None, 1, 5, 0, 5, "2020-06-01"),
    }


def test_month_end_close_compares_only_consecutive_months(built):
    assert normalized_rows(built(close.month_end_close)) == {
        ("2026-05-01", 1, 9, None, 0, 100, None, None, None, None, None),
        ("2026-07-01", 2, 50.02, None, 0, 60, None, None, None, None, None),
        ("2026-08-01", 1, 30, -20.02, 1, 21, 4, 512, 120, -20, 100),
    }


def test_discount_schedule_check_has_one_cent_tolerance(built):
    assert normalized_rows(built(check_discount_schedule)) == {
        ("book", "2026-05-01", 0.01, None, None, None, None, True),
        ("book", "2026-07-01", None, 0.02, None, None, None, False),
        ("book", "2026-08-01", None, None, 5, 0, 0, False),
    }


def test_net_income_goal_evaluates_only_complete_budgeted_months(spark):
    rows = [
        (date(2024, 12, 1), True, Decimal(1), Decimal(1)),
        (date(2025, 12, 1), True, Decimal(7), None),
        (date(2026, 8, 1), True, Decimal(10), Decimal(10)),
        (date(2026, 9, 1), True, Decimal(4), Decimal(5)),
        (date(2026, 10, 1), False, Decimal(99), Decimal(5)),
    ]
    amounts_ddl = "net_income decimal(18,2), budget_net_income decimal(18,2)"
    monthly_df = make_df(rows, f"month date, is_complete_month boolean, {amounts_ddl}")
    assert normalized_rows(goals.goal_net_income(monthly_df)) == {
        ("2025-12-01", True, 7, None, None, None, 7, None),
        ("2026-08-01", True, 10, 10, 0, True, 10, 10),
        ("2026-09-01", True, 4, 5, -1, False, 14, 15),
        ("2026-10-01", False, 99, 5, None, None, 14, 15),
    }
