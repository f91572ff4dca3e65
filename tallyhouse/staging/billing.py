"""Staging models for the subscription billing system: customers, subscriptions and invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.fields import (
    DerivedField,
    day,
    describe,
    integer,
    number,
    parse_payload,
    text,
    time,
)
from tallyhouse.functions.text import non_blank
from tallyhouse.models import model
from tallyhouse.operators.versions import get_latest_listed_version
from tallyhouse.staging.records import (
    LOADED_AT_FIELD,
    filter_by_entity,
    record_id,
    record_model,
)

CUSTOMER_VERSION_ORDER = ("_modified_at", "_has_address", "_loaded_at", "payload")

_CREATED_AT_FIELD = time(
    "created_at", "created_time", "When the record was created in billing."
)
_MODIFIED_AT_FIELD = time(
    "modified_at", "last_modified_time", "When the record last changed in billing."
)

_CUSTOMER_FIELDS = (
    record_id(
        "customer_id", "The profile's id in billing. A household may have several."
    ),
    text("display_name", "display_name", "Name on the profile."),
    text("company_name", "company_name", "Company on the profile."),
    text("email", "email", "Email, lower-cased.", F.lower),
    text("phone", "phone", "Phone, as typed."),
    text(
        "street",
        "billing_address.address",
        "Street line; known only from a detail fetch.",
    ),
    text("city", "billing_address.city", "City of the billing address."),
    text("state", "billing_address.state", "State of the billing address."),
    text("zip", "billing_address.zip", "ZIP of the billing address, as typed."),
    _CREATED_AT_FIELD,
    _MODIFIED_AT_FIELD,
    LOADED_AT_FIELD,
)


@model("raw_billing", name="billing_customers", columns=describe(_CUSTOMER_FIELDS))
def customers(landed: DataFrame) -> DataFrame:
    """One row per billing profile listed in the latest run. Unlisted profiles have been deleted.

    Only detail fetches include an address, so when versions tie on modified time, one with an
    address takes precedence over a list row that was loaded later.
    """
    versions = filter_by_entity(landed, "customers")
    return parse_payload(
        get_latest_listed_version(versions, CUSTOMER_VERSION_ORDER, rankable),
        _CUSTOMER_FIELDS,
    )


def rankable(versions: DataFrame) -> DataFrame:
    """Add `_has_address` so raw customer rows can be ranked by `CUSTOMER_VERSION_ORDER`."""
    has_address_field = text(
        "_has_address", "billing_address.address", then=F.isnotnull
    )
    return parse_payload(versions, [has_address_field])


subscriptions = record_model(
    "billing",
    "subscriptions",
    "One row per subscription, in any status.",
    (
        record_id("subscription_id", "The subscription's id in billing."),
        text(
            "subscription_name", "name", "Product and plan, as billing displays them."
        ),
        text(
            "status", "status", "Status in billing, such as live, cancelled or expired."
        ),
        DerivedField(
            "is_live",
            lambda: F.col("status").eqNullSafe("live"),
            "Whether it is being billed.",
        ),
        text("customer_id", "customer_id", "The profile that holds it."),
        text("customer_name", "customer_name", "That profile's name."),
        text("email", "email", "That profile's email, lower-cased.", F.lower),
        text("plan_code", "plan_code", "Code of the plan."),
        text("plan_name", "plan_name", "Name of the plan."),
        number("amount", "amount", "Amount billed per interval."),
        text("interval_unit", "interval_unit", "Unit of the billing interval."),
        integer("interval_count", "interval", "Units per billing interval."),
        day("activated_on", "activated_at", "When it became active."),
        day("next_billing_on", "next_billing_at", "When it is billed next."),
        day("expires_on", "expires_at", "When it expires or expired."),
        day("cancelled_on", "cancelled_at", "When it was cancelled."),
        DerivedField(
            "ended_on",
            lambda: F.expr("if(status = 'expired', expires_on, cancelled_on)"),
            "Expiry of an expired subscription, else its cancellation; null if it hasn't ended.",
        ),
        _CREATED_AT_FIELD,
        DerivedField(
            "created_date", lambda: utc_date("created_at"), "The day it was created."
        ),
        _MODIFIED_AT_FIELD,
    ),
)

invoices = record_model(
    "billing",
    "invoices",
    "One row per invoice raised by billing, in any status.",
    (
        record_id("invoice_id", "The invoice's id in billing."),
        text("customer_id", "customer_id", "The profile invoiced."),
        text(
            "subscription_id",
            "subscription_id",
            "The subscription invoiced; blank for one-offs.",
        ),
        DerivedField(
            "is_subscription",
            lambda: non_blank("subscription_id").isNotNull(),
            "Whether it bills a subscription.",
        ),
        text("status", "status", "Status in billing."),
        day("invoice_date", "invoice_date", "Date of the invoice."),
        day("due_date", "due_date", "When payment is due."),
        number("sub_total", "sub_total", "Amount before discount and tax."),
        number(
            "discount_percent",
            "discount_percent",
            "Discount on the subtotal, in percent.",
        ),
        number("total", "total", "Amount invoiced."),
        _MODIFIED_AT_FIELD,
    ),
)
