"""Tests for mart and dashboard edge cases that the shared test data may not cover."""

from datetime import date

import pytest

from tallyhouse import Tables
from tallyhouse.checks.freshness import check_warehouse_freshness
from tallyhouse.marts import cash, finance, phone_index, projects, sales
from tallyhouse.settings import LeadEvents, Settings
from tests.helpers import append_raw_rows, october_time, landed, rows


def build(warehouse, model, **raw_tables):
    append_raw_rows(warehouse, **raw_tables)
    return Tables(warehouse).build(model)


def test_cash_returns_single_row_of_zeros_for_empty_input(warehouse):
    [(as_of, *metrics)] = rows(build(warehouse, cash.kpi_cash, raw_ledger=[]))
    assert (as_of, set(metrics)) == (date(2026, 10, 14), {0})


def test_funnel_starts_at_current_month_when_creation_times_are_missing(warehouse):
    deal = landed("deals", "1", {"Stage": "Closed Won", "Closing_Date": "2020-01-01"})
    monthly_rows = rows(
        build(warehouse, sales.kpi_sales_monthly, raw_crm=[deal]),
        "month",
        "deals_won",
        "win_rate_pct",
    )
    assert monthly_rows == [
        (date(*month, 1), 0, None)
        for month in ((2026, 10), (2026, 11), (2026, 12), (2027, 1))
    ]


def test_account_in_two_groups_is_budgeted_in_both_totals_but_one_category(warehouse):
    def make_report_line(month, group, line_type):
        fields = {
            "report": "ProfitAndLoss",
            "period_start": month,
            "group": group,
            "line_type": line_type,
        }
        return landed(
            "report_lines",
            None,
            fields | {"account_id": "7", "label": "Vans", "depth": 1},
        )

    budget_lines = [
        {"BudgetDate": "2026-01-01", "Amount": 10, "AccountRef": {"value": account_id}}
        for account_id in ("7", "unseen")
    ]
    ledger_records = [
        make_report_line("2026-01-01", "COGS", "account"),
        make_report_line("2026-01-01", "COGS", "total"),
        make_report_line("2026-02-01", "Expenses", "account"),
        landed(
            "budgets",
            "1",
            {
                "Active": True,
                "BudgetType": "ProfitAndLoss",
                "BudgetDetail": budget_lines,
            },
        ),
    ]
    monthly_df = build(
        warehouse, finance.kpi_financial_monthly, raw_ledger=ledger_records
    )
    assert rows(monthly_df, "budget_net_income", "budget_lines_unplaced") == [(-20, 1)]
    categories_df = build(warehouse, finance.kpi_financial_categories).filter(
        "budget_amount IS NOT NULL"
    )
    assert rows(categories_df, "report_group", "amount", "budget_amount") == [
        ("Expenses", None, 10)
    ]


def test_payment_matches_invoice_within_one_cent_and_up_to_one_week_early(warehouse):
    invoices = [
        {
            "id": str(amount),
            "status": "Sent",
            "totalAmount": amount,
            "billingDate": "2026-10-08T00:00:00",
        }
        for amount in (99.99, 100.0, 100.01)
    ]
    payment_details = {
        "b": (100.004, "2026-10-01"),
        "a": (100, "2026-10-01"),
        "too early": (100, "2026-09-30"),
    }
    payments = [
        landed(
            "payment",
            key,
            {"TotalAmt": amount, "TxnDate": txn_date, "CustomerRef": {"name": key}},
        )
        for key, (amount, txn_date) in payment_details.items()
    ]
    billing_records = [landed("v2_project_billing", "p", {"invoices": invoices})]
    receivables_df = build(
        warehouse,
        projects.kpi_project_receivables,
        raw_projects=billing_records,
        raw_ledger=payments,
    )
    assert rows(
        receivables_df, "invoice_id", "same_amount_payments", "payment_customer"
    ) == [
        ("100.0", 2, "a"),
        ("100.01", 1, "b"),
        ("99.99", 0, None),
    ]


def test_deal_matched_by_both_contact_and_account_is_deduplicated(warehouse):
    # The phone number is fictional.
    contact = {
        "Phone": "804-555-0142",
        "Mobile": "(804) 555 0142",
        "Account_Name": {"id": "firm"},
    }
    records = [
        landed("contacts", "ada", contact),
        landed("leads", "ada", contact),
        landed(
            "deals",
            "both",
            {
                "Account_Name": {"id": "firm"},
                "Contact_Name": {"id": "ada"},
                "Created_Time": october_time(1).isoformat(),
            },
        ),
        landed("deals", "undated", {"Contact_Name": {"id": "ada"}}),
        landed("deals", "test", {"Contact_Name": {"id": "ada"}, "Test_Record": True}),
    ]
    index_df = build(warehouse, phone_index.kpi_crm_phone_index, raw_crm=records)
    assert rows(index_df, "record_type", "records_sharing_phone", "deals.deal_id") == [
        ("contact", 2, ["undated", "both"]),
        ("lead", 2, []),
    ]
    assert "5550142" not in str(rows(index_df))


def test_source_with_recent_run_but_no_new_rows_is_fresh(warehouse):
    append_raw_rows(
        warehouse,
        raw_crm=[
            landed("quiet", "1", {}),
            landed("stopped", "1", {}, loaded=10),
            landed("just", "1", {}, loaded=11),
        ],
        raw_vendor=[
            landed("support_accounts", "1", {}),
            landed("station_status", "1", {}),
        ],
        ingest_log=[("crm", "quiet", "run", 0, october_time(13), None)],
        ad_stats=[],
    )
    freshness = check_warehouse_freshness(warehouse, Settings(now=october_time(14)))
    assert rows(freshness, "entity", "age_days", "is_stale") == [
        ("just", 3, False),
        ("quiet", 1, False),
        ("stats", None, True),
        ("stopped", 4, True),
        ("support_accounts", 13, False),
    ]


def test_rejects_lead_event_that_is_not_a_key_event():
    with pytest.raises(ValueError, match="quote_request"):
        LeadEvents(form=("quote_request",))
