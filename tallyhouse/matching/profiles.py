"""Select the billing profiles that represent real customers and detect duplicates among them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import address_key, email_key, name_key, phone_key
from tallyhouse.functions.numbers import or_zero
from tallyhouse.functions.text import concat_distinct, folded, is_true
from tallyhouse.matching.evidence import live_subscriptions
from tallyhouse.models import model
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import explode_match_keys, lookup_join
from tallyhouse.settings import Settings
from tallyhouse.staging import billing

MATCH_KEY_TYPES = ("name", "email", "phone")


@model(billing.customers, reused=True)
def eligible_profiles(customers: DataFrame) -> DataFrame:
    """Return profiles with match keys, excluding retired ('**') and catch-all ('Service') ones."""
    name = F.col("display_name")
    return customers.filter(
        ~is_true(name.contains("**") | (folded(name) == "service"))
    ).select(
        "customer_id",
        "display_name",
        address_key("street", "zip").alias("address_key"),
        name_key(name).alias("name_key"),
        email_key("email").alias("email_key"),
        phone_key("phone").alias("phone_key"),
    )


@model(eligible_profiles, live_subscriptions)
def subscribed_profiles(profiles: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add each eligible profile's active subscription count as the `live` column."""
    counts = subscriptions.select(
        "customer_id", F.col("active_subscriptions").alias("live")
    )
    return profiles.join(counts, "customer_id", "left").withColumn(
        "live", or_zero("live")
    )


@model(subscribed_profiles)
def shared_keys(profiles: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per profile and shared match key, with per-key aggregates.

    Aggregating by key avoids a pairwise self-join, so the cost stays linear even when millions of
    profiles share a name.
    """
    keys = [(key_type, F.col(f"{key_type}_key")) for key_type in MATCH_KEY_TYPES]
    profile_keys = explode_match_keys(
        profiles, keys, "customer_id", "display_name", "live"
    )
    subscriber = F.when(F.col("live") > 0, F.struct("customer_id", "display_name"))
    profile_count = F.col("holders")
    shared_key_stats = (
        profile_keys.groupBy("kind", "key")
        .agg(
            F.count("*").alias("holders"),
            F.min("customer_id").alias("first_holder"),
            F.sum("live").alias("live_on_key"),
            F.min(subscriber).alias("first_subscriber"),
            F.max(subscriber).alias("last_subscriber"),
        )
        .filter(
            (profile_count > 1)
            & ((F.col("kind") == "name") | (profile_count <= settings.household_size))
        )
    )
    return lookup_join(profile_keys, shared_key_stats, ["kind", "key"], "inner")


@model(shared_keys)
def subscribed_twins(keys: DataFrame) -> DataFrame:
    """Return one row per profile that shares a match key with another active subscriber."""
    is_first_subscriber = F.col("first_subscriber.customer_id") == F.col("customer_id")
    duplicate = F.when(is_first_subscriber, F.col("last_subscriber")).otherwise(
        F.col("first_subscriber")
    )
    return (
        keys.withColumn("score", F.col("live_on_key") - F.col("live"))
        .filter(F.col("score") > 0)
        .groupBy("customer_id")
        .agg(
            F.max("score").alias("active_on_twins"),
            concat_distinct("kind").alias("twin_via"),
            F.max_by(duplicate["display_name"], F.struct("score", "kind")).alias(
                "twin_name"
            ),
        )
    )


@model(eligible_profiles, subscribed_twins)
def duplicate_profiles(profiles: DataFrame, twins: DataFrame) -> DataFrame:
    """Return every eligible profile with the count of active subscriptions on its duplicates."""
    joined = profiles.select("customer_id").join(twins, "customer_id", "left")
    return joined.withColumn("active_on_twins", or_zero("active_on_twins"))


@model(subscribed_profiles, shared_keys, shares=(subscribed_profiles,))
def duplicate_profile_groups(profiles: DataFrame, keys: DataFrame) -> DataFrame:
    """Group profiles transitively linked by name, email or phone into merge candidates."""
    # An edge from each profile to the key's lowest id yields the same components as all pairs.
    edges = keys.select(
        F.col("customer_id").alias("a"), F.col("first_holder").alias("b")
    )
    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    groups = (
        members.join(profiles, "customer_id")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.sum("live").alias("live_subscriptions"),
        )
    )
    return lookup_join(members, groups, "component", "inner").drop("component")
