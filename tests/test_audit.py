"""Subscription audit tests on synthetic customers covering every match method and finding."""

from decimal import Decimal

import pytest

from tallyhouse import Settings, Tables, Warehouse
from tallyhouse.marts.audit import kpi_subscription_audit
from tallyhouse.matching.roster import vendor_roster
from tallyhouse.plans import marts
from tests.helpers import append_raw_rows, assert_same_rows, landed, rows


def make_billing_customer(key, name, street=None, **contact):
    return landed(
        "customers",
        key,
        {
            "display_name": name,
            "billing_address": {"address": street, "zip": "23000"},
            **contact,
        },
    )


def make_device_customer(key, name, street=None, **fields):
    return landed(
        "device_customers",
        key,
        {
            "companyName": name,
            "installAddress": {"street1": street, "zip": "23000"},
            **fields,
        },
    )


def make_statement_line(
    key, account_number, amount, period_end, statement="2026-09-25"
):
    line = {
        "statement_date": statement,
        "section": "recurring",
        "customer_name": "KIT",
        "account_number": account_number,
    }
    return landed(
        "station_statement_lines",
        key,
        line
        | {"amount": amount, "period_start": "2026-10-01", "period_end": period_end},
    )


def make_monitoring_invoice(customer_id, total):
    line = {
        "DetailType": "SalesItemLineDetail",
        "SalesItemLineDetail": {"ItemRef": {"value": "fee"}},
    }
    return landed(
        "invoice",
        customer_id,
        {"CustomerRef": {"value": customer_id}, "TotalAmt": total, "Line": [line]},
    )


BILLING_ROWS = [
    make_billing_customer("ada", "Ada Vane", "1 North Elm Street"),
    make_billing_customer("bo", "Bo Quill"),
    make_billing_customer("cy", "Cy Marlow"),
    make_billing_customer("di", "Di Sorrel", email="di@mail.example"),
    make_billing_customer("seller", "Old Owner", "4 Fir St"),
    make_billing_customer("eve", "Eve Northcott", "5 Yew St", phone="804-555-0105"),
    make_billing_customer("eve twin", "E. Northcott", phone="(804) 555 0105"),
    make_billing_customer("namesake 1", "Sam Reed"),
    make_billing_customer("namesake 2", "SAM REED"),
    make_billing_customer("retired", "Gil Thorne **", "7 Bay St"),
    make_billing_customer("kit", "Kit Lark", "8 Ivy St"),
    *(
        landed(
            "subscriptions", key, {"customer_id": key, "status": "live", "amount": 30}
        )
        for key in ("ada", "di", "eve twin", "kit")
    ),
    landed("subscriptions", "bo", {"customer_id": "bo", "status": "cancelled"}),
]
LEDGER_ROWS = [
    landed(
        "customer",
        "cy",
        {
            "DisplayName": "cy marlow ",
            "BillAddr": {"Line1": "3 Ash Rd", "PostalCode": "23000"},
        },
    ),
    landed("customer", "bo", {"DisplayName": "Quill, Bo"}),
    landed("customer", "eve", {"DisplayName": "Eve Northcott"}),
    landed("item", "fee", {"IncomeAccountRef": {"name": "Security Monitoring Income"}}),
    make_monitoring_invoice("cy", 30),
    make_monitoring_invoice("eve", 30),
    make_monitoring_invoice("bo", 0),
]
VENDOR_ROWS = [
    make_device_customer("own address", "Someone Else", "1 N Elm St"),
    make_device_customer("voided invoice", "Bo Quill", "2 Oak Ln"),
    make_device_customer("invoiced directly", "Cy Marlow", "3 Ash Road"),
    make_device_customer("moved in", "Di Sorrel", "4 Fir St", email=" DI@mail.example"),
    make_device_customer("name never overrides", "Ada Vane", "4 Fir St"),
    make_device_customer("twin pays", "Eve Northcott", "5 Yew St"),
    make_device_customer("ambiguous", "Sam Reed"),
    make_device_customer("retired profile", "Gil Thorne", "7 Bay St"),
    make_device_customer(
        "leaving", "Ada Vane", pendingTerminationDateUtc="2026-11-01T00:00:00Z"
    ),
    make_device_customer("terminated", "Ada Vane", isTerminated=True),
    make_device_customer(
        "bridged",
        None,
        centralStationInfo={"accountPrefix": "A1000", "accountNumber": "8"},
    ),
    landed("support_accounts", "inverted", {"SUBSCRIBER": "Sorrel, Di"}),
    landed(
        "station_accounts",
        "A1000-8",
        {"SUBSCRIBER": "Kit Lark|8 Ivy St||Elm, VA 23000-1111"},
    ),
    make_statement_line("1", "A10008", 0.01, "2026-12-31"),
    make_statement_line("2", None, 0.01, "2026-12-31"),
    make_statement_line("3", None, 60.05, "2027-03-31"),
    make_statement_line("4", None, 99, None),
    make_statement_line("5", "A10009", 5, "2026-10-31", statement="2026-08-25"),
]
CRM_ROWS = [
    landed(
        "accounts",
        "1",
        {
            "Account_Name": "BO QUILL",
            "Billing_Street": "2 Oak Lane",
            "Billing_Code": "23000",
        },
    )
]


@pytest.fixture(scope="module")
def audit(spark, tmp_path_factory):
    warehouse = Warehouse.over(spark, str(tmp_path_factory.mktemp("town")))
    append_raw_rows(
        warehouse,
        raw_billing=BILLING_ROWS * 2,
        raw_ledger=LEDGER_ROWS,
        raw_vendor=VENDOR_ROWS * 2,
        raw_crm=CRM_ROWS,
    )
    return Tables(warehouse).build(kpi_subscription_audit).toArrow().to_pylist()


def test_assigns_expected_match_method_and_finding(audit):
    actual = [
        (
            row["account_no"],
            row["customer_id"],
            row["match_via"],
            row["name_overlaps"],
            row["finding"],
        )
        for row in audit
    ]
    assert sorted(actual) == [
        ("A1000-8", "kit", "billing", True, "OK"),
        ("ambiguous", None, None, None, "BILLED_NO_MATCH"),
        ("bridged", "kit", "sc_account", False, "OK"),
        ("inverted", "di", "name", True, "OK"),
        ("invoiced directly", "cy", "ledger", True, "PAID_OUTSIDE_BILLING"),
        ("leaving", "ada", "name", True, "DEACTIVATED"),
        ("moved in", "di", "email", True, "OK"),
        ("name never overrides", "seller", "billing", False, "BILLED_NO_SUBSCRIPTION"),
        ("own address", "ada", "billing", False, "OK"),
        ("retired profile", None, None, None, "BILLED_NO_MATCH"),
        ("twin pays", "eve", "billing", True, "BILLED_DUPLICATE_PROFILE"),
        ("voided invoice", "bo", "crm", True, "BILLED_NO_SUBSCRIPTION"),
    ]


def test_costs_are_prorated_monthly_and_unknown_costs_stay_null(audit):
    costs = {row["account_no"]: row["monthly_cost"] for row in audit}
    assert (costs["A1000-8"], costs["inverted"]) == (Decimal("10.02"), None)


def test_worklist_contains_audit_leaks_with_names_and_addresses(result_of):
    audit = result_of(marts.kpi_subscription_audit)
    worklist = result_of(marts.subscription_leak_worklist)
    leak_rows = [
        row for row in audit.to_pylist() if row["finding"] == "BILLED_NO_SUBSCRIPTION"
    ]
    assert_same_rows(worklist.select(audit.column_names).to_pylist(), leak_rows)
    assert {"subscriber_name", "street", "customer_name"} < set(worklist.column_names)


@pytest.mark.parametrize(
    "newest_only, expected", [(False, ["kept", "left"]), (True, ["kept"])]
)
def test_support_accounts_can_be_limited_to_latest_invoice(
    warehouse, newest_only, expected
):
    invoiced_accounts = [("kept", 1), ("left", 1), ("kept", 2)]
    append_raw_rows(
        warehouse,
        raw_vendor=[
            landed("support_accounts", key, {}, loaded=day)
            for key, day in invoiced_accounts
        ],
    )
    tables = Tables(warehouse, Settings(newest_support_invoice_only=newest_only))
    assert rows(tables.build(vendor_roster), "account_no") == [
        (key,) for key in expected
    ]
