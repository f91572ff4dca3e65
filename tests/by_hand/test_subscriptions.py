"""Tests for billing models, device charge reconciliation and revenue leakage.

The billing data has three subscriptions and five invoices.
"""

from decimal import Decimal

from tallyhouse.checks.device_charges import reconcile_device_charges
from tallyhouse.dashboard import subscriptions
from tallyhouse.marts.goals import goal_subscription_leak
from tallyhouse.marts.leak_movement import leak_movement
from tests.helpers import normalized_rows, make_df, make_landing_rows

BILLED_NO_SUBSCRIPTION = "BILLED_NO_SUBSCRIPTION"


def make_invoice(*values):
    field_names = (
        "subscription_id status invoice_date due_date sub_total total discount_percent"
    )
    return dict(zip(field_names.split(), values))


def make_device(price, **fields):
    return {"servicePlanInfo": {"totalServicePrice": price}, **fields}


def make_charge(customer_id, charge_date, amount, charge_type="FutureService"):
    charge_fields = {
        "Charge Date": charge_date,
        "Charge Amount": amount,
        "Charge Type": charge_type,
    }
    return {"Customer ID": customer_id, **charge_fields}


RAW = {
    "raw_billing": make_landing_rows(
        subscriptions={
            "live": {
                "status": "live",
                "plan_name": "Gold",
                "amount": 55,
                "customer_id": "1",
            }
            | {"activated_at": "2026-01-10", "created_time": "2026-01-15T09:00:00Z"}
            | {"next_billing_at": "2026-11-30"},
            "expired": {"status": "expired", "plan_name": "Gold", "customer_id": "2"}
            | {"activated_at": "2025-01-04", "created_time": "2025-01-10T09:00:00Z"}
            | {"expires_at": "2025-10-10", "cancelled_at": "2020-01-01"},
            "unstarted": {"status": "cancelled", "cancelled_at": "2026-03-01"}
            | {"created_time": "2026-01-02T09:00:00Z"},
        },
        invoices={
            "1": make_invoice("live", "Paid", "2026-01-31", "2026-02-10", 50, 55, 10),
            "2": make_invoice("expired", "Open", "2026-09-24", "2026-10-14", 30, 30),
            "3": make_invoice("live", "Draft", "2026-09-23", "2026-09-23", 50, 55),
            "4": make_invoice("", "Open", "2026-09-24", "2026-10-13", 200, 220),
            "5": make_invoice("", "Paid", "2025-12-31", None, None, 9),
        },
    ),
    "raw_vendor": make_landing_rows(
        device_customers={
            "agrees": make_device(12.5),
            "differs": make_device(
                10, pendingTerminationDateUtc="2026-11-01T00:00:00Z"
            ),
            "unpriced": make_device(None),
            "unbilled": make_device(7),
            "closed": make_device(7, isTerminated=True),
        },
        device_charges={
            "1": make_charge("agrees", "2026-09-01", 10),
            "2": make_charge("agrees", "2026-09-30", "2.504"),
            "3": make_charge("agrees", "2026-10-02", 99, "Activation"),
            "4": make_charge("differs", "2026-09-01", 10.01),
            "5": make_charge("unpriced", "2026-09-01", 5),
            "6": make_charge("unbilled", "2026-08-31", 7),
            "7": make_charge("unbilled", "2026-09-15", -3, "Credit"),
            "8": make_charge("closed", "2026-09-01", 7),
            "9": make_charge(None, "2026-12-01", 1),
        },
    ),
}


def test_ended_subscription_stays_in_churn_base_for_one_year(built):
    weekly_rows = normalized_rows(built(subscriptions.weekly_churn))
    assert len(weekly_rows) == 158
    assert weekly_rows >= {
        ("2024-12-28", 0, 0, None),
        ("2025-01-04", 1, 1, 100),
        ("2026-01-03", 1, 1, 100),
        ("2026-01-10", 2, 1, 50),
        ("2026-10-10", 2, 1, 50),
        ("2026-10-17", 1, 0, 0),
    }


def test_recurring_revenue_coverage_of_monthly_expense(built):
    assert normalized_rows(built(subscriptions.recurring_revenue_coverage)) == {
        ("next_billing", "2026-11-01", 1, 55, 0.02),
        ("invoiced", "2026-01-01", 1, 55, 0.02),
        ("invoiced", "2026-09-01", 3, 305, 0.1109),
    }


def test_lifecycle_counts_only_whole_active_months(built):
    assert normalized_rows(built(subscriptions.subscription_lifecycle)) == {
        ("Gold", 2, 1, 1, 1, 50, 8.5),
        (None, 1, 0, 1, 1, 100, 1),
    }


def test_draft_invoice_counts_toward_customers_but_not_revenue(built):
    assert normalized_rows(built(subscriptions.subscription_revenue)) == {
        ("2026-01-01", 1, 50, 50, 0, 0, 1, 50),
        ("2026-09-01", 0, 30, 0, 30, 30, 2, 15),
    }


def test_invoice_becomes_overdue_the_day_after_due_date(built):
    assert normalized_rows(built(subscriptions.invoice_status_metrics)) == {
        ("Paid", "Subscription", 5, 1, 55, 5, 55),
        ("Open", "Subscription", 1, 1, 30, 0, 30),
        ("Draft", "Subscription", 2, 1, 55, 0, 55),
        ("Overdue", "Invoice", 1, 1, 220, 0, 220),
        ("Paid", "Invoice", 5, 1, 9, 0, 9),
    }


def test_running_totals_reset_each_month_and_year(built):
    assert normalized_rows(built(subscriptions.invoice_period_to_date)) == {
        ("2025-12-31", 1, 9, 1, 9, 1, 9, 0),
        ("2026-01-31", 1, 55, 1, 55, 1, 55, 50),
        ("2026-09-23", 1, 55, 1, 55, 2, 110, 100),
        ("2026-09-24", 2, 250, 3, 305, 4, 360, 130),
    }


def test_device_reconciliation_uses_latest_month_with_recurring_charges(built):
    assert normalized_rows(built(reconcile_device_charges)) == {
        ("agrees", "2026-09-01", "Active", 12.5, 2, 12.5, 0, 0, "agrees"),
        (
            "differs",
            "2026-09-01",
            "Pending Termination",
            10,
            1,
            10.01,
            0,
            0.01,
            "differs",
        ),
        ("unpriced", "2026-09-01", "Active", None, 1, 5, 0, None, "no_price"),
        ("unbilled", "2026-09-01", "Active", 7, 0, 0, -3, None, "not_billed"),
        ("closed", "2026-09-01", None, None, 1, 7, 0, None, "not_in_roster"),
    }


def test_leak_goal_does_not_treat_null_cost_as_zero(spark):
    audit_df = make_df(
        [
            (BILLED_NO_SUBSCRIPTION, "1", Decimal(10), "name", False),
            (BILLED_NO_SUBSCRIPTION, "1", None, "email", None),
            (BILLED_NO_SUBSCRIPTION, "2", Decimal(5), "billing", True),
            ("BILLED_DUPLICATE_PROFILE", "3", None, "name", True),
            ("OK", "4", Decimal(99), "name", False),
        ],
        "finding string, customer_id string, monthly_cost decimal(18,2), match_via string, "
        "name_overlaps boolean",
    )
    assert normalized_rows(goal_subscription_leak(audit_df)) == {
        (BILLED_NO_SUBSCRIPTION, 3, 2, 15, 1, 1, 1),
        ("BILLED_DUPLICATE_PROFILE", 1, 1, None, 1, 1, 0),
    }


def test_leak_movement_assigns_cause_to_each_entry_and_exit(spark):
    def make_audit_df(**accounts):
        return make_df(
            [("device", account, *state) for account, state in accounts.items()],
            "vendor string, account_no string, finding string, customer_id string, "
            "ledger_customer_id string, monthly_cost decimal(18,2)",
        )

    leak_state = (BILLED_NO_SUBSCRIPTION, "1", None, Decimal(10))
    ok_state = ("OK", "1", None, None)
    before_df = make_audit_df(
        dearer=leak_state,
        paying=leak_state,
        ending=leak_state,
        rematched=ok_state,
        fine=ok_state,
    )
    after_df = make_audit_df(
        dearer=(BILLED_NO_SUBSCRIPTION, "2", None, Decimal(12)),
        paying=ok_state,
        ending=("DEACTIVATED", "2", None, Decimal(10)),
        rematched=(BILLED_NO_SUBSCRIPTION, "1", "9", Decimal(10)),
        new=(BILLED_NO_SUBSCRIPTION, "1", None, None),
        fine=ok_state,
    )
    columns = ("account_no", "movement", "cause", "leak_cost_change")
    assert normalized_rows(leak_movement(before_df, after_df), *columns) == {
        ("dearer", "stayed", None, 2),
        ("paying", "left", "evidence", -10),
        ("ending", "left", "roster", -10),
        ("rematched", "entered", "match", 10),
        ("new", "entered", "roster", None),
    }
