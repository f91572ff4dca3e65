"""Subscription audit: reconcile vendor-billed accounts against paying customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_money, or_zero
from tallyhouse.functions.text import is_true
from tallyhouse.matching.customers import billing_matches, ledger_matches
from tallyhouse.matching.evidence import live_subscriptions, monitoring_revenue
from tallyhouse.matching.profiles import subscribed_twins
from tallyhouse.matching.roster import (
    ACCOUNT_COLUMNS,
    ACCOUNT_DETAIL_COLUMNS,
    ACCOUNT_KEY,
    vendor_roster,
)
from tallyhouse.models import model
from tallyhouse.operators.joins import lookup_join

DEACTIVATED = "DEACTIVATED"
LEAK_FINDING = "BILLED_NO_SUBSCRIPTION"
DUPLICATE_PROFILE_FINDING = "BILLED_DUPLICATE_PROFILE"


def classify_finding() -> Column:
    """Return the audit finding for an account. The first matching rule takes precedence."""
    return (
        F.when(~F.col("is_active"), DEACTIVATED)
        .when(F.col("customer_id").isNull(), "BILLED_NO_MATCH")
        .when(F.col("active_subscriptions") > 0, "OK")
        .when(F.col("active_on_twins") > 0, DUPLICATE_PROFILE_FINDING)
        .when(F.col("has_monitoring_revenue"), "PAID_OUTSIDE_BILLING")
        .otherwise(LEAK_FINDING)
    )


@model(
    vendor_roster,
    billing_matches,
    ledger_matches,
    live_subscriptions,
    subscribed_twins,
    monitoring_revenue,
    shares=(live_subscriptions,),
    columns={
        **{name: ACCOUNT_COLUMNS[name] for name in (*ACCOUNT_KEY, "monthly_cost")},
        "customer_id": "The billing profile that the account belongs to; null if none was found.",
        "match_via": "How it was found: by an address from billing, crm or ledger; by that of "
        "the station account (sc_account); by email or phone; or, weakest, by name.",
        "name_overlaps": "Whether the two names share a word. If not, check the match by hand.",
        "active_subscriptions": "Live subscriptions on that profile.",
        "subscription_amount": "Their amount. It repeats on each of the customer's accounts.",
        "twin_via": "The keys that the profile shares with one that has a live subscription.",
        "ledger_customer_id": "The ledger customer, matched independently of billing.",
        "has_monitoring_revenue": "Whether the ledger has ever invoiced them for monitoring.",
        "last_invoiced_on": "When it last did. Old revenue clears a leak too, so look at this.",
        "finding": "DEACTIVATED, BILLED_NO_MATCH (unknown, not a leak), OK, "
        f"{DUPLICATE_PROFILE_FINDING} (merge the profiles), PAID_OUTSIDE_BILLING or {LEAK_FINDING} (the leak).",
    },
    details={
        **{
            name: ACCOUNT_COLUMNS[name]
            for name in (
                "subscriber_name",
                "street",
                "zip",
                "account_type",
                "is_active",
            )
        },
        **ACCOUNT_DETAIL_COLUMNS,
        "customer_name": "Name on the billing profile.",
        "plan_names": "Plans of its live subscriptions.",
        "twin_name": "Name on the twin profile that has a live subscription.",
        "ledger_customer_name": "Name of the ledger customer.",
        "ledger_match_via": "How that was found: address, email, phone or name.",
        "ledger_name_overlaps": "Whether its name shares a word with the account's.",
        "last_settled_on": "Date of its latest monitoring invoice that is paid in full.",
    },
)
def kpi_subscription_audit(
    roster: DataFrame,
    in_billing: DataFrame,
    in_ledger: DataFrame,
    subscriptions: DataFrame,
    twins: DataFrame,
    revenue: DataFrame,
) -> DataFrame:
    """Return one row per vendor-billed account, showing whether a customer pays for it."""
    in_ledger = in_ledger.withColumnsRenamed(
        {
            name: f"ledger_{name}"
            for name in in_ledger.columns
            if name not in ACCOUNT_KEY
        }
    )
    revenue = revenue.withColumnRenamed("customer_id", "ledger_customer_id").withColumn(
        "has_monitoring_revenue", F.lit(True)
    )
    accounts = roster.join(in_billing, ACCOUNT_KEY, "left").join(
        in_ledger, ACCOUNT_KEY, "left"
    )
    profiles = subscriptions.join(twins, "customer_id", "full")
    accounts = lookup_join(accounts, profiles, "customer_id", salt="account_no")
    return lookup_join(
        accounts, revenue, "ledger_customer_id", salt="account_no"
    ).withColumns(
        {
            "active_subscriptions": or_zero("active_subscriptions"),
            "subscription_amount": to_money(or_zero("subscription_amount")),
            "has_monitoring_revenue": is_true("has_monitoring_revenue"),
            "finding": classify_finding(),
        }
    )


@model(kpi_subscription_audit, columns=kpi_subscription_audit.descriptions)
def subscription_leak_worklist(audit: DataFrame) -> DataFrame:
    """Return accounts flagged as revenue leaks, with names and addresses for follow-up."""
    return audit.filter(F.col("finding") == LEAK_FINDING)
