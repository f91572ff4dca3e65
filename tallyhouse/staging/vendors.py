"""Staging models for the three vendors that bill us per customer account.

The station monitors alarms, the device vendor runs the smart-home service, and the support vendor
provides remote support. Each reports its accounts and charges in its own formats.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import leading_date, short_date, us_date
from tallyhouse.functions.fields import (
    DerivedField,
    amount,
    day,
    flag,
    integer,
    number,
    rate,
    text,
)
from tallyhouse.functions.keys import ZIP_PATTERN, address_key
from tallyhouse.functions.text import (
    regexp_extract_or_null,
    is_true,
    non_blank,
    non_empty,
    strip,
)
from tallyhouse.models import model
from tallyhouse.operators.joins import lookup_join
from tallyhouse.staging.records import record_id, record_model

_parse_report_date = partial(short_date, last_century_from=69)


def _person_or_company_name() -> Column:
    return F.coalesce(
        non_blank(F.concat_ws(" ", "first_name", "last_name")), "company_name"
    )


def _subscriber_field(index: int) -> Column:
    return strip(F.get(F.split("_subscriber", r"\|"), index))


_SUBSCRIBER = DerivedField(
    "subscriber_name", _person_or_company_name, "The person, else the company."
)
_ADDRESS_KEY = DerivedField(
    "address_key", lambda: address_key("street", "zip"), "house|street|zip match key."
)
_CITY = DerivedField(
    "city",
    lambda: strip(regexp_extract_or_null("city_line", "^([^,]+),")),
    "City in that line.",
)
_STATE = DerivedField(
    "state",
    lambda: regexp_extract_or_null("city_line", r",\s*([A-Za-z]+)"),
    "State in that line.",
)
_STATION_STATUS_FIELDS = (
    text("status", "STATUS", "Status at the station."),
    DerivedField(
        "is_active",
        lambda: F.col("status").eqNullSafe("Active"),
        "Whether it is monitored.",
    ),
)

device_customers = record_model(
    "vendor",
    "device_customers",
    "One row per smart-home account in the device vendor's API, terminated ones included.",
    (
        record_id("account_id", "The account's id at the vendor."),
        text("first_name", "firstName", "Given name."),
        text("last_name", "lastName", "Family name."),
        text("company_name", "companyName", "Company name."),
        _SUBSCRIBER,
        text("email", "email", "Email, as typed."),
        text("street", "installAddress.street1", "Street line of the installation."),
        text("city", "installAddress.city", "City of the installation."),
        text("state", "installAddress.state", "State of the installation."),
        text("zip", "installAddress.zip", "ZIP of the installation, as typed."),
        _ADDRESS_KEY,
        text("_prefix", "centralStationInfo.accountPrefix"),
        text("_number", "centralStationInfo.accountNumber"),
        DerivedField(
            "station_account",
            lambda: F.concat("_prefix", F.lit("-"), "_number"),
            "The station account that its alarms go to.",
        ),
        text(
            "service_package",
            "servicePlanInfo.packageDescription",
            "The vendor's plan.",
        ),
        number(
            "monthly_price",
            "servicePlanInfo.totalServicePrice",
            "What we pay for it a month.",
        ),
        flag(
            "is_active",
            "isTerminated",
            "Whether it hasn't been terminated.",
            lambda is_terminated: ~is_terminated,
        ),
        text("started_on", "joinDate", "When it was opened.", leading_date),
        text("terminated_on", "termDate", "When it was terminated.", leading_date),
        text(
            "terminates_on",
            "pendingTerminationDateUtc",
            "When it is set to end.",
            leading_date,
        ),
        text("dealer_id", "dealerId", "Our dealer number at the vendor."),
    ),
)

device_accounts = record_model(
    "vendor",
    "device_accounts",
    "One row per smart-home account in the device vendor's exported customer list.",
    (
        record_id("account_id", "The account's id at the vendor."),
        text("first_name", "First Name", "Given name."),
        text("last_name", "Last Name", "Family name."),
        text("company_name", "Customer Company Name", "Company name."),
        _SUBSCRIBER,
        text(
            "property_label",
            "System Description",
            "Which of the customer's properties it is.",
        ),
        text("email", "Primary E-Mail", "Email, as typed."),
        text("street", "Street 1", "Street line of the installation."),
        text("city", "City", "City of the installation."),
        text("state", "State", "State of the installation."),
        text("zip", "Postal Code", "ZIP of the installation, as typed."),
        _ADDRESS_KEY,
        text(
            "station_prefix", "CS Account Prefix", "First part of its station account."
        ),
        text(
            "station_number", "CS Account Number", "Second part of its station account."
        ),
        text(
            "station_account",
            "SC_ACCOUNT",
            "The station account that its alarms go to.",
        ),
        text("service_package", "Service Package", "The vendor's plan."),
        text("started_on", "Join Date (EDT)", "When it was opened.", us_date),
        text(
            "pending_termination",
            "Pending Termination Date (EDT)",
            "When it is set to end.",
        ),
        DerivedField(
            "is_active",
            lambda: non_blank("pending_termination").isNull(),
            "Whether no termination is pending.",
        ),
    ),
)

device_charges = record_model(
    "vendor",
    "device_charges",
    "One row per charge on the device vendor's billing export.",
    (
        record_id("charge_id", "Account, description and date together."),
        text("account_no", "Customer ID", "The account charged for."),
        text("first_name", "First Name", "Given name on the account."),
        text("last_name", "Last Name", "Family name on the account."),
        text("company_name", "Company Name", "Company on the account."),
        _SUBSCRIBER,
        text("description", "Charge Description", "What is charged."),
        text("package_description", "Package Description", "The plan charged for."),
        text("addon_description", "Add-on Description", "The add-on charged for."),
        text("charge_type", "Charge Type", "The vendor's kind of charge."),
        DerivedField(
            "is_recurring",
            lambda: F.col("charge_type").eqNullSafe("FutureService"),
            "Whether it comes every month, unlike activations and part months.",
        ),
        rate("amount", "Charge Amount", "Amount; negative for a credit."),
        day("charge_date", "Charge Date", "Date of the charge."),
        text(
            "station_number",
            "Customer CS Account Number",
            "Number at the station.",
            non_empty,
        ),
        text(
            "term_date", "Term Date", "When the account ended, as printed.", non_empty
        ),
    ),
)

support_accounts = record_model(
    "vendor",
    "support_accounts",
    "One row per property that has ever been on an invoice of the support vendor.",
    (
        record_id("account_id", "Our key for the account; the vendor numbers none."),
        text(
            "subscriber_name",
            "SUBSCRIBER",
            "Name on the invoice, usually 'Last, First'.",
        ),
        text("property_label", "LABEL", "Which of the customer's properties it is."),
        text("street", "STREET", "Street line."),
        text("city_line", "CITY_STATE_ZIP", "City, state and ZIP as printed."),
        _CITY,
        _STATE,
        DerivedField(
            "zip",
            lambda: regexp_extract_or_null("city_line", ZIP_PATTERN),
            "Five-digit ZIP in that line.",
        ),
        _ADDRESS_KEY,
        text("service_tier", "TIER", "The vendor's service level."),
        number("monthly_rate", "RATE", "What we pay for it a month."),
        DerivedField(
            "is_active",
            lambda: F.lit(True),
            "Always true: only active accounts are invoiced.",
        ),
    ),
)

station_accounts = record_model(
    "vendor",
    "station_accounts",
    "One row per account on the station's roster.",
    (
        record_id("account_id", "The account number at the station."),
        text("contract_no", "CONTRACT", "The station's contract number."),
        text("_subscriber", "SUBSCRIBER"),
        DerivedField(
            "subscriber_name", partial(_subscriber_field, 0), "Name on the account."
        ),
        DerivedField("street", partial(_subscriber_field, 1), "Street line."),
        DerivedField("unit", partial(_subscriber_field, 2), "Apartment or suite."),
        DerivedField(
            "city_line",
            partial(_subscriber_field, 3),
            "City, state and ZIP as printed.",
        ),
        _CITY,
        _STATE,
        DerivedField(
            "zip",
            lambda: regexp_extract_or_null("city_line", r"(\d{5})(?:-\d{4})?\z"),
            "Five-digit ZIP that ends that line.",
        ),
        _ADDRESS_KEY,
        text("phone", "CONTACT", "Phone of a contact, as typed."),
        text("account_type", "TYPE", "Residential, commercial and so on."),
        *_STATION_STATUS_FIELDS,
        text("started_on", "STARTED", "When monitoring began.", leading_date),
    ),
)

station_status = record_model(
    "vendor",
    "station_status",
    "One row per contract in the station's weekly status report.",
    (
        record_id("account_id", "The station's contract number."),
        text("_subscriber", "SUBSCRIBER"),
        DerivedField(
            "subscriber_name",
            lambda: strip(F.regexp_replace("_subscriber", r"\[[^\]]*\]", "")),
            "Name on the account, without the bracketed account number.",
        ),
        DerivedField(
            "station_account",
            lambda: F.translate(
                regexp_extract_or_null("_subscriber", r"\[([^\]]*)\]"), "/", "-"
            ),
            "That account number, written as on the roster.",
        ),
        *_STATION_STATUS_FIELDS,
        text("started_on", "STARTED", "When monitoring began.", us_date),
    ),
)

station_recurring = record_model(
    "vendor",
    "station_recurring",
    "One row per service in the station's recurring-charges report.",
    (
        record_id("charge_id", "Customer number, service code and account together."),
        text("account_no", "ACCOUNT", "The account charged for."),
        text("customer_no", "CUSTOMER_NO", "The station's customer number."),
        text("monitoring_no", "MONITORING_NO", "The station's contract number."),
        text("subscriber_name", "SUBSCRIBER", "Name on the account."),
        text("resource_code", "RESOURCE", "Code of the service."),
        text("description", "DESCRIPTION", "Name of the service."),
        text("frequency", "FRQ", "How often it is billed, such as 3M or 1Y."),
        rate(
            "amount", "MONTHLY_AMOUNT", "Cost a month, whatever the billing frequency."
        ),
        rate(
            "bill_price",
            "BILL_PRICE",
            "What the station bills the subscriber on our behalf.",
        ),
        text(
            "payment_method", "PMT_METHOD", "How the subscriber pays that.", non_empty
        ),
        text(
            "activated_on", "ACTIVATED", "When the service began.", _parse_report_date
        ),
        text(
            "next_invoice_on",
            "NEXT_INVOICE",
            "When it is billed next.",
            _parse_report_date,
        ),
    ),
)

_raw_statement_lines = record_model(
    "vendor",
    "station_statement_lines",
    "The lines of the station's monthly statements, as printed.",
    (
        record_id("line_key", "File and line number together."),
        day("statement_date", "statement_date", "Date of the statement."),
        text("section", "section", "activation, disconnect or recurring."),
        text("customer_name", "customer_name", "Name on the line."),
        text("street", "street", "Street line."),
        text(
            "account_number",
            "account_number",
            "The account, hyphenated as on the roster; if not printed, that of a sibling line.",
            lambda raw_number: F.regexp_replace(
                raw_number, r"^([A-Z]\d{4})(?=\d+\z)", "$1-"
            ),
        ),
        text("service", "service", "The service charged."),
        day("period_start", "period_start", "First day charged for."),
        day("period_end", "period_end", "Last day charged for."),
        amount(
            "amount", "amount", "Amount for the whole period; negative for a credit."
        ),
        text(
            "invoice_number",
            "invoice_number",
            "The invoice that the section belongs to.",
        ),
        integer("line_no", "line", "Position on the statement."),
        text("file_id", "file_id", "The statement file."),
        text("source_file", "file", "Name of the statement file."),
    ),
)


@model(
    _raw_statement_lines,
    name=_raw_statement_lines.name,
    columns={
        **_raw_statement_lines.columns,
        "is_latest_statement": "Whether it is on the most recent statement.",
    },
    shares=(_raw_statement_lines,),
)
def station_statement_lines(lines: DataFrame) -> DataFrame:
    """One row per line of the station's monthly statements.

    The station prints an account number on only some of a customer's lines, so missing numbers
    are filled from a line with the same statement, section, name and street.
    """
    join_keys = ["statement_date", "section", "customer_name", "street"]
    account_numbers = lines.groupBy(*join_keys).agg(
        F.max("account_number").alias("_sibling_number")
    )
    latest_date = lines.agg(F.max("statement_date")).scalar()
    return lookup_join(lines, account_numbers, join_keys, match_nulls=True).withColumns(
        {
            "account_number": F.coalesce("account_number", "_sibling_number"),
            "is_latest_statement": is_true(F.col("statement_date") == latest_date),
        }
    )
