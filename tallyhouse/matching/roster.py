"""Combine all vendor-billed accounts into a single roster with a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_months_between
from tallyhouse.functions.keys import address_key
from tallyhouse.functions.numbers import to_money, decimal_divide
from tallyhouse.functions.text import concat_distinct, map_literal_values
from tallyhouse.models import model
from tallyhouse.operators.joins import union_by_name
from tallyhouse.settings import Settings
from tallyhouse.staging import vendors

ACCOUNT_KEY = ["vendor", "account_no"]
ACCOUNT_COLUMNS = {
    "vendor": "station, device or support.",
    "account_no": "The account's id at that vendor.",
    "subscriber_name": "Name on the account.",
    "street": "Street line of the property.",
    "zip": "ZIP of the property.",
    "address_key": "house|street|zip match key.",
    "email": "Email on a device account.",
    "phone": "Contact phone on a station account.",
    "station_account": "The station account that a device account's alarms go to.",
    "account_type": "The vendor's plan, tier or services.",
    "is_active": "Whether the account is active at the vendor, with no termination pending.",
    "monthly_cost": "What the vendor charges us a month. Null means unknown, not free.",
}
ACCOUNT_DETAIL_COLUMNS = {
    "contract_no": "The station's contract number.",
    "city": "City of the property.",
    "state": "State of the property.",
    "started_on": "When the account was opened.",
    "vendor_status": "Active or Pending Termination; or Billed, where the vendor says no more.",
    "status_source": "Where that comes from: the vendor's statement, api or invoice.",
    "status_as_of": "When the vendor's word on the account was landed.",
}
STATUS_SOURCES = {"station": "statement", "device": "api", "support": "invoice"}
_PROPERTY_COLUMNS = ("subscriber_name", "street", "city", "state", "zip")


def compute_statement_monthly_cost(statement_lines: DataFrame) -> DataFrame:
    """Compute each account's monthly cost from recurring charges on the latest station statement.

    Quarterly and yearly services are listed at their full price, so each line is prorated over
    the calendar months of its billing period.
    """
    period_months = calendar_months_between("period_start", "period_end") + 1
    monthly_amount = decimal_divide(
        "amount", F.when(period_months < 1, 1).otherwise(period_months)
    )
    return (
        statement_lines.filter("is_latest_statement AND section = 'recurring'")
        .dropna(subset=["account_number"])
        .groupBy(F.col("account_number").alias("account_no"))
        .agg(
            # Round to 9 places first: decimal thirds can sum to just under an exact half cent.
            to_money(F.round(F.sum(monthly_amount), 9)).alias("monthly_cost"),
            concat_distinct("service").alias("account_type"),
            F.min("customer_name").alias("printed_name"),
            F.min("street").alias("printed_street"),
            F.max("loaded_at").alias("status_as_of"),
        )
    )


@model(
    vendors.station_statement_lines,
    vendors.station_accounts,
    vendors.device_customers,
    vendors.support_accounts,
    columns=ACCOUNT_COLUMNS,
    details=ACCOUNT_DETAIL_COLUMNS,
    reused=True,
)
def vendor_roster(
    statement_lines: DataFrame,
    stations: DataFrame,
    devices: DataFrame,
    support: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row per vendor and billed account.

    A property billed by several vendors has one row for each, since each is a separate cost.
    """
    if settings.newest_support_invoice_only:
        support = support.filter(
            F.col("loaded_at") == support.agg(F.max("loaded_at")).scalar()
        )
    accounts = union_by_name(
        [
            _build_station_roster(statement_lines, stations, devices),
            build_device_roster(devices),
            _build_support_roster(support),
        ]
    )
    return accounts.withColumns(
        {
            "address_key": address_key("street", "zip"),
            "vendor_status": F.coalesce("vendor_status", F.lit("Billed")),
            "status_source": map_literal_values("vendor", STATUS_SOURCES),
        }
    )


def _build_station_roster(
    statement_lines: DataFrame, stations: DataFrame, devices: DataFrame
) -> DataFrame:
    """Build roster rows for the accounts billed on the station's latest statement.

    Location comes from the station's roster, falling back to the device feed.
    """
    station_details = stations.select(
        F.col("account_id").alias("account_no"),
        *_PROPERTY_COLUMNS,
        "phone",
        "contract_no",
        "started_on",
    )
    location_columns = ("city", "state", "zip")
    device_locations = devices.groupBy(
        F.col("station_account").alias("account_no")
    ).agg(*(F.min(column).alias(f"device_{column}") for column in location_columns))
    return (
        compute_statement_monthly_cost(statement_lines)
        .join(station_details, "account_no", "left")
        .join(device_locations, "account_no", "left")
        .withColumns(
            {
                "vendor": F.lit("station"),
                "is_active": F.lit(True),
                "subscriber_name": F.coalesce("subscriber_name", "printed_name"),
                "street": F.coalesce("street", "printed_street"),
                **{
                    column: F.coalesce(column, f"device_{column}")
                    for column in location_columns
                },
            }
        )
    )


def build_device_roster(devices: DataFrame) -> DataFrame:
    """Build roster rows for device accounts that have not been terminated."""
    no_pending_termination = F.isnull("terminates_on")
    return devices.filter("is_active").select(
        *_common_roster_columns(
            "device", account_type="service_package", cost="monthly_price"
        ),
        "email",
        "station_account",
        "started_on",
        no_pending_termination.alias("is_active"),
        F.when(no_pending_termination, "Active")
        .otherwise("Pending Termination")
        .alias("vendor_status"),
    )


def _build_support_roster(support: DataFrame) -> DataFrame:
    return support.select(
        *_common_roster_columns(
            "support", account_type="service_tier", cost="monthly_rate"
        ),
        "is_active",
    )


def _common_roster_columns(
    vendor: str, account_type: str, cost: str
) -> list[Column | str]:
    return [
        F.lit(vendor).alias("vendor"),
        F.col("account_id").alias("account_no"),
        *_PROPERTY_COLUMNS,
        F.col(account_type).alias("account_type"),
        to_money(cost).alias("monthly_cost"),
        F.col("loaded_at").alias("status_as_of"),
    ]
