"""Entry points for inspecting each step of matching vendor accounts to customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import keys
from tallyhouse.matching import customers, evidence, profiles, roster
from tallyhouse.models import Model, Tables
from tallyhouse.operators.joins import union_with_label
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.staging import billing, crm, ledger, vendors


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address match key for each CRM account, ledger customer and device account."""
    tables = Tables.over(spark, data_dir)
    records_df = union_with_label(
        "system",
        crm=tables.build(crm.accounts),
        ledger=tables.build(ledger.customers),
        device=tables.build(vendors.device_customers),
    )
    return records_df.select(
        "system",
        F.coalesce("account_id", "customer_id").alias("record_id"),
        "address_key",
        keys.is_complete_address("address_key").alias("is_complete"),
    )


def standardize_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, email and phone match keys for each billing profile and ledger customer."""
    tables = Tables.over(spark, data_dir)
    customers_df = union_with_label(
        "system",
        billing=tables.build(billing.customers),
        ledger=tables.build(ledger.customers),
    )
    return customers_df.select(
        "system",
        "customer_id",
        keys.name_key("display_name").alias("name_key"),
        keys.inverted_name_key("display_name").alias("inverted_key"),
        keys.tokenize_name("display_name").alias("name_words"),
        keys.email_key("email").alias("email_key"),
        keys.phone_key("phone").alias("phone_key"),
    )


def vendor_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor-billed account with its address, contact and monthly cost."""
    return Tables.over(spark, data_dir).headline(roster.vendor_roster)


def address_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one billing profile per complete address, with how the address was resolved."""
    return Tables.over(spark, data_dir).build(customers.address_index)


def match_billing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor account with its billing profile and match method, or nulls if unmatched."""
    return _join_matches_to_accounts(
        Tables.over(spark, data_dir), customers.billing_matches
    )


def match_ledger_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor account with its ledger customer and match method, or nulls if unmatched."""
    return _join_matches_to_accounts(
        Tables.over(spark, data_dir), customers.ledger_matches
    )


def duplicate_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each billing profile with any active subscriptions on a duplicate profile."""
    return Tables.over(spark, data_dir, settings).build(profiles.duplicate_profiles)


def duplicate_profile_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the merge queue: connected components of profiles that share a name, email or phone."""
    return Tables.over(spark, data_dir, settings).build(
        profiles.duplicate_profile_groups
    )


def payment_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active billing subscriptions or ledger monitoring invoices."""
    tables = Tables.over(spark, data_dir)
    return union_with_label(
        "system",
        billing=tables.build(evidence.live_subscriptions),
        ledger=tables.build(evidence.monitoring_revenue),
    )


def _join_matches_to_accounts(tables: Tables, match_model: Model) -> DataFrame:
    matches_df = tables.build(match_model).drop("customer_name")
    accounts_df = tables.read(roster.vendor_roster).select(*roster.ACCOUNT_KEY)
    return accounts_df.join(matches_df, roster.ACCOUNT_KEY, "left")
