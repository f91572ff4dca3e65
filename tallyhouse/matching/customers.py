"""Match vendor accounts to billing customers and to ledger customers.

The two matches are computed independently so that an error in one cannot propagate to the other
and be mistaken for confirmation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import (
    complete_address_or_null,
    email_key,
    inverted_name_key,
    is_complete_address,
    name_key,
    names_overlap,
    phone_key,
)
from tallyhouse.functions.text import folded, is_true
from tallyhouse.matching.profiles import MATCH_KEY_TYPES, eligible_profiles
from tallyhouse.matching.roster import ACCOUNT_KEY, vendor_roster
from tallyhouse.models import model
from tallyhouse.operators.joins import (
    lookup_join,
    union_by_name,
    build_unique_key_index,
    find_waterfall_matches,
)
from tallyhouse.staging import crm, ledger, vendors

# Source systems for a profile's address, in priority order (most trusted first).
ADDRESS_MATCH_SOURCES = ("billing", "crm", "ledger")
_CUSTOMER_COLUMNS = ("customer_id", "display_name")
_ACCOUNT_COLUMNS = (*ACCOUNT_KEY, "subscriber_name")


@model(eligible_profiles, crm.accounts, ledger.customers)
def address_index(
    profiles: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Map each complete address to a single billing profile.

    Many profiles have no address, so addresses are also taken from CRM accounts and ledger
    customers with the same normalized name. Candidates are ranked by source priority, then by
    lowest customer id.
    """

    def select_addresses(
        df: DataFrame, source: str, *columns: Column | str
    ) -> DataFrame:
        rank = F.lit(ADDRESS_MATCH_SOURCES.index(source))
        return df.filter(is_complete_address("address_key")).select(
            "address_key", rank.alias("rank"), F.lit(source).alias("route"), *columns
        )

    # Only the lowest id per name can be selected, so deduplicate by name to avoid join fan-out.
    profiles_by_name = (
        profiles.groupBy(folded("display_name").alias("name"))
        .agg(F.min(F.struct(*_CUSTOMER_COLUMNS)).alias("least"))
        .select("name", "least.*")
    )
    fallback_sources = [
        select_addresses(accounts, "crm", folded("account_name").alias("name")),
        select_addresses(customers, "ledger", folded("display_name").alias("name")),
    ]
    fallback_addresses = lookup_join(
        union_by_name(fallback_sources), profiles_by_name, "name", "inner"
    )
    return (
        union_by_name(
            [
                select_addresses(profiles, "billing", *_CUSTOMER_COLUMNS),
                fallback_addresses,
            ]
        )
        .groupBy("address_key")
        .agg(F.min(F.struct("rank", *_CUSTOMER_COLUMNS, "route")).alias("winner"))
        .select(
            "address_key", "winner.customer_id", "winner.display_name", "winner.route"
        )
    )


@model(vendor_roster, vendors.station_accounts)
def station_addresses(roster: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station account's complete address.

    Prefers the billed address and falls back to the address on the station's own roster.
    """
    billed_addresses = roster.filter(F.col("vendor") == "station").select(
        F.col("account_no").alias("station_account"),
        complete_address_or_null("address_key").alias("billed"),
    )
    listed_addresses = stations.select(
        F.col("account_id").alias("station_account"),
        complete_address_or_null("address_key").alias("listed"),
    )
    return (
        union_by_name([billed_addresses, listed_addresses])
        .groupBy("station_account")
        .agg(F.coalesce(F.max("billed"), F.max("listed")).alias("station_address"))
    )


@model(vendor_roster, station_addresses, address_index, eligible_profiles)
def billing_matches(
    roster: DataFrame, stations: DataFrame, addresses: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Match vendor accounts to billing customers, returning one row per matched account.

    An address can match a previous owner of the property. If the address match's name does not
    overlap the subscriber name but the email or phone match's name does, the email or phone match
    takes precedence.
    """
    rules = [
        ("address", complete_address_or_null("address_key")),
        ("address", F.col("station_address")),
        ("email", email_key("email")),
        ("phone", phone_key("phone")),
        ("name", name_key("subscriber_name")),
        ("name", inverted_name_key("subscriber_name")),
    ]
    unique_keys = {key_type: F.col(f"{key_type}_key") for key_type in MATCH_KEY_TYPES}
    index = union_by_name(
        [
            addresses.withColumnRenamed("address_key", "key").withColumn(
                "kind", F.lit("address")
            ),
            build_unique_key_index(profiles, unique_keys, _CUSTOMER_COLUMNS),
        ]
    )
    accounts = lookup_join(roster, stations, "station_account", salt="account_no")
    match_via = F.when(F.col("rule") == 1, "sc_account").otherwise(
        F.coalesce("route", "kind")
    )
    candidates = (
        find_waterfall_matches(accounts, rules, index, *_ACCOUNT_COLUMNS)
        .withColumn("hit", _match_struct(match_via))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.min("hit").alias("first"),
            F.min(F.when(F.col("kind").isin("email", "phone"), F.col("hit"))).alias(
                "contact"
            ),
        )
    )
    prefer_contact_match = (
        (F.col("first.kind") == "address")
        & ~is_true("first.name_overlaps")
        & F.col("contact.name_overlaps")
    )
    best_match = F.when(prefer_contact_match, F.col("contact")).otherwise(
        F.col("first")
    )
    return _matches(candidates.withColumn("hit", best_match))


@model(vendor_roster, ledger.customers)
def ledger_matches(roster: DataFrame, customers: DataFrame) -> DataFrame:
    """Match vendor accounts to ledger customers, returning one row per matched account.

    Match keys are tried in priority order: address, email, phone, name.
    """

    def build_match_keys(name_col: str) -> dict[str, Column]:
        return {
            "address": complete_address_or_null("address_key"),
            "email": email_key("email"),
            "phone": phone_key("phone"),
            "name": inverted_name_key(name_col),
        }

    index = build_unique_key_index(
        customers, build_match_keys("display_name"), _CUSTOMER_COLUMNS
    )
    candidates = find_waterfall_matches(
        roster,
        list(build_match_keys("subscriber_name").items()),
        index,
        *_ACCOUNT_COLUMNS,
    )
    return _matches(
        candidates.groupBy(*ACCOUNT_KEY).agg(
            F.min(_match_struct(F.col("kind"))).alias("hit")
        )
    )


def ledger_customers_by_name(customers: DataFrame) -> DataFrame:
    """Map each normalized name (`client`) to its numerically lowest `customer_id`."""
    numeric_id = F.col("customer_id").try_cast("decimal(38,0)")
    lowest_id = F.min_by(
        "customer_id", F.struct(numeric_id.isNull(), numeric_id, "customer_id")
    )
    by_name = customers.groupBy(folded("display_name").alias("client"))
    return by_name.agg(lowest_id.alias("customer_id"))


def _match_struct(match_via: Column) -> Column:
    name_overlaps = names_overlap("subscriber_name", "display_name").alias(
        "name_overlaps"
    )
    return F.struct(
        "rule", "kind", *_CUSTOMER_COLUMNS, match_via.alias("match_via"), name_overlaps
    )


def _matches(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        *ACCOUNT_KEY,
        "hit.customer_id",
        "hit.match_via",
        "hit.name_overlaps",
        F.col("hit.display_name").alias("customer_name"),
    )
