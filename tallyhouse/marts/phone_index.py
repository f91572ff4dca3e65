"""Index of CRM records by hashed phone number, for joining call logs to sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import hash_phone
from tallyhouse.functions.text import is_true
from tallyhouse.marts.sales import exclude_test_deals
from tallyhouse.models import model
from tallyhouse.operators.joins import lookup_join, union_with_label
from tallyhouse.settings import Settings
from tallyhouse.staging import crm

_DEAL_COLUMNS = crm.deals.describe(
    "deal_id", "created_date", "outcome", "amount", "is_service_call"
)


@model(crm.leads, crm.contacts, crm.accounts, reused=True)
def phone_records(
    leads: DataFrame, contacts: DataFrame, accounts: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per CRM record and distinct hashed phone number."""

    def explode_phones(
        records: DataFrame, id_column: str, phone_columns: list[str], *join_keys: str
    ) -> DataFrame:
        hashes = F.array(
            *(hash_phone(column, settings.phone_salt) for column in phone_columns)
        )
        phone_key = F.explode(F.array_distinct(F.array_compact(hashes))).alias(
            "phone_key"
        )
        return records.select(
            phone_key, F.col(id_column).alias("record_id"), "created_date", *join_keys
        )

    return union_with_label(
        "record_type",
        lead=explode_phones(leads, "lead_id", ["phone"]),
        contact=explode_phones(
            contacts, "contact_id", ["phone", "mobile"], "contact_id", "account_id"
        ),
        account=explode_phones(accounts, "account_id", ["phone"], "account_id"),
    )


@model(
    phone_records,
    crm.deals,
    columns={
        "phone_key": "Salted SHA-256 of the ten digits. Hash a caller's number alike to join.",
        "record_type": "lead, contact or account.",
        "record_id": "The record's id in the CRM.",
        "records_sharing_phone": "Records with this number. If many, it identifies nobody.",
        "deals": "Real deals of the record or of a contact's account, oldest first; never null.",
        **{f"deals.{name}": description for name, description in _DEAL_COLUMNS.items()},
    },
    details={
        "contact_id": "The record's id, if it is a contact.",
        "account_id": "The account that the record is or belongs to.",
        "created_date": "The day the record was created.",
    },
)
def kpi_crm_phone_index(records: DataFrame, deals: DataFrame) -> DataFrame:
    """Return one row per hashed phone number and CRM record, with the record's deals.

    Plaintext phone numbers are not stored.
    """
    record_counts = records.groupBy("phone_key").agg(
        F.count("*").alias("records_sharing_phone")
    )
    indexed_records = records
    records = lookup_join(records, record_counts, "phone_key")

    # Joining on "same account OR same contact" would need a nested-loop join, so use two equi-joins
    # on pre-aggregated deal lists. Account lists are larger, so join them last to avoid
    # shuffling them again.
    for join_key in ("contact_id", "account_id"):
        records = lookup_join(
            records,
            _collect_deal_lists(deals, indexed_records, join_key),
            join_key,
            salt="record_id",
        )
    return records.withColumn("deals", _merge_deal_lists())


@model(
    crm.deals,
    columns={
        "record_type": "account or contact.",
        "record_id": "The record's id in the CRM.",
        **_DEAL_COLUMNS,
    },
)
def crm_record_deals(deals: DataFrame) -> DataFrame:
    """Return one row per non-test deal and linked account or contact.

    This is the flattened form of the phone index's `deals` arrays, for accounts with too many deals
    to fit in one row. Join it to the index's `account_id` and `contact_id`.
    """
    ids_by_type = F.create_map(
        F.lit("account"), "account_id", F.lit("contact"), "contact_id"
    )
    exploded = exclude_test_deals(deals).select(
        "*", F.explode(ids_by_type).alias("record_type", "record_id")
    )
    return exploded.dropna(subset=["record_id"])


def _collect_deal_lists(
    deals: DataFrame, indexed_records: DataFrame, join_key: str
) -> DataFrame:
    """Collect non-test deals, oldest first, for each `join_key` value in `indexed_records`."""
    sortable_deal = F.struct(
        "created_date", F.struct(*_DEAL_COLUMNS).alias("deal"), "account_id"
    )
    matched_deals = lookup_join(
        exclude_test_deals(deals),
        indexed_records.select(join_key).distinct(),
        join_key,
        "left_semi",
    )
    return matched_deals.groupBy(join_key).agg(
        F.sort_array(F.collect_list(sortable_deal)).alias(f"by_{join_key}")
    )


def _merge_deal_lists() -> Column:
    """Merge the account and contact deal lists into one sorted array without duplicates.

    The account's list is re-sorted only when the contact has deals outside that account.
    """
    account_deals = F.coalesce("by_account_id", F.array())
    account_id = F.col("account_id")
    contact_only_deals = F.filter(
        "by_contact_id", lambda deal: ~is_true(deal["account_id"] == account_id)
    )
    merged_deals = F.sort_array(F.concat(account_deals, contact_only_deals))
    return F.when(F.size(contact_only_deals) > 0, merged_deals).otherwise(
        account_deals
    )["deal"]
