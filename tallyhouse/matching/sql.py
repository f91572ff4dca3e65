"""Cross-check SQL for matching vendor accounts to customers."""

from tallyhouse.functions.sql import (
    MONEY,
    address_key,
    as_date,
    count,
    latest_records,
    day,
    normalize_text,
    is_complete_address,
    money,
    number,
    text,
    sum_or_zero,
)
from tallyhouse.staging.sql import (
    BILLING_CUSTOMERS,
    CRM_ACCOUNTS,
    LEDGER_CUSTOMERS,
    LEDGER_LINES_WITH_PAYLOAD,
    STATION_STATEMENT,
    SUBSCRIPTIONS,
    VENDOR_ACCOUNTS_WITH_PAYLOAD,
)


def _identity_keys_sql(name_col: str) -> str:
    """Return select-list SQL for the match keys derived from `name_col`, `email` and `phone`."""

    def normalize_separators(expr: str) -> str:
        return f"nullif(trim(regexp_replace({expr}, '[^a-z0-9]+', ' ', 'g')), '')"

    base_name = rf"regexp_replace(lower({name_col}), '(?s)\(.*?\)', ' ', 'g')"
    name_letters = (
        f"lower(regexp_replace(coalesce({name_col}, ''), '[^A-Za-z ]', '', 'g'))"
    )
    phone_digits = "regexp_replace(phone, '[^0-9]', '', 'g')"
    return f"""{normalize_separators(base_name)} AS name_key,
        {normalize_separators(rf"regexp_replace({base_name}, '(?s)^(.*?),(.*)', '\2 \1')")} AS inverted_key,
        list_filter(string_split({name_letters}, ' '), lambda word: length(word) >= 3) AS name_words,
        {normalize_text("email")} AS email_key,
        if(length({phone_digits}) >= 10, right({phone_digits}, 10), NULL) AS phone_key"""


def _name_overlap_sql(name_col: str) -> str:
    has_overlap = f"len(list_filter(a.name_words, lambda word: contains(lower({name_col}), word))) > 0"
    return f"if({name_col} IS NULL, NULL, {has_overlap})"


def _unique_match_sql(
    lookup_table: str, lookup_key: str, account_key: str, match_via: str
) -> str:
    return f"""(SELECT {{id: min(customer_id), name: min(display_name), via: '{match_via}'}}
        FROM {lookup_table} h WHERE h.{lookup_key} = a.{account_key} HAVING count(*) = 1)"""


_CRM_ACCOUNTS = f"""
SELECT account_id AS id, account_name AS display_name, address_key FROM ({CRM_ACCOUNTS})
"""
_LEDGER_CUSTOMERS = (
    f"SELECT *, {_identity_keys_sql('display_name')} FROM ({LEDGER_CUSTOMERS})"
)
_ELIGIBLE_PROFILES = f"""
SELECT *, {address_key("street", "zip")} AS address_key, {_identity_keys_sql("display_name")}
FROM ({BILLING_CUSTOMERS})
WHERE (contains(display_name, '**') OR {normalize_text("display_name")} = 'service') IS NOT TRUE
"""

ADDRESS_KEYS = f"""
SELECT *, {is_complete_address("address_key")} AS is_complete FROM (
    SELECT 'crm' AS system, id AS record_id, address_key FROM ({_CRM_ACCOUNTS})
    UNION ALL SELECT 'ledger', customer_id, address_key FROM ({_LEDGER_CUSTOMERS})
    UNION ALL SELECT 'device', id,
        {address_key(text("installAddress.street1"), text("installAddress.zip"))}
    FROM {latest_records("vendor", "device_customers")})
"""

IDENTITY_KEYS = f"""
SELECT 'billing' AS system, customer_id, {_identity_keys_sql("display_name")} FROM ({BILLING_CUSTOMERS})
UNION ALL
SELECT 'ledger', customer_id, name_key, inverted_key, name_words, email_key, phone_key
FROM ({_LEDGER_CUSTOMERS})
"""

VENDOR_ROSTER = f"""
WITH accounts AS ({VENDOR_ACCOUNTS_WITH_PAYLOAD}), billed AS (
    SELECT account_number, min(customer_name) AS least_name, min(street) AS least_street,
        string_agg(DISTINCT service, ', ' ORDER BY service) AS account_type,
        sum(amount / greatest(date_diff('month', period_start, period_end) + 1, 1))
            FILTER (period_start IS NOT NULL AND period_end IS NOT NULL)
            ::DECIMAL(24,8)::{MONEY} AS monthly_cost
    FROM ({STATION_STATEMENT})
    WHERE is_latest_statement AND section = 'recurring' AND account_number IS NOT NULL GROUP BY ALL)
SELECT vendor, account_id AS account_no, subscriber_name, street, zip,
    {address_key("street", "zip")} AS address_key, email, phone, station_account, account_type,
    active AS is_active, monthly_cost
FROM (
    SELECT 'station' AS vendor, account_number AS account_id, phone, account_type, monthly_cost,
        coalesce(r.subscriber_name, least_name) AS subscriber_name,
        coalesce(r.street, least_street) AS street, true AS active,
        coalesce(r.zip, (SELECT min(d.zip) FROM accounts d
            WHERE d.entity = 'device_customers' AND d.station_account = account_number)) AS zip
    FROM billed LEFT JOIN accounts r
        ON entity = 'station_accounts' AND r.account_id = account_number
    UNION ALL BY NAME
    SELECT *, 'device' AS vendor, {text("servicePlanInfo.packageDescription")} AS account_type,
        {money("servicePlanInfo.totalServicePrice")} AS monthly_cost,
        {as_date(text("pendingTerminationDateUtc") + "[:10]")} IS NULL AS active
    FROM accounts WHERE entity = 'device_customers' AND is_active
    UNION ALL BY NAME
    SELECT *, 'support' AS vendor, {text("TIER")} AS account_type, {money("RATE")} AS monthly_cost,
        true AS active
    FROM accounts WHERE entity = 'support_accounts')
"""
_KEYED_ROSTER = f"""
SELECT *, if({is_complete_address("address_key")}, address_key, NULL) AS whole_address,
    {_identity_keys_sql("subscriber_name")}
FROM ({VENDOR_ROSTER})
"""

ADDRESS_INDEX = f"""
WITH profiles AS ({_ELIGIBLE_PROFILES})
FROM (
    SELECT address_key, customer_id, display_name, 'billing' AS route FROM profiles
    UNION ALL SELECT o.address_key, b.customer_id, b.display_name, 'crm'
    FROM ({_CRM_ACCOUNTS}) o JOIN profiles b
        ON {normalize_text("o.display_name")} = {normalize_text("b.display_name")}
    UNION ALL SELECT o.address_key, b.customer_id, b.display_name, 'ledger'
    FROM ({_LEDGER_CUSTOMERS}) o JOIN profiles b
        ON {normalize_text("o.display_name")} = {normalize_text("b.display_name")})
WHERE {is_complete_address("address_key")}
QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY route, customer_id) = 1
"""

BILLING_MATCHES = f"""
WITH profiles AS ({_ELIGIBLE_PROFILES}), roster AS ({_KEYED_ROSTER}), addresses AS ({ADDRESS_INDEX}),
bridged AS (
    SELECT a.*, coalesce(s.whole_address, {address_key("r.street", "r.zip")}) AS station_address
    FROM roster a
    LEFT JOIN roster s ON s.vendor = 'station' AND s.account_no = a.station_account
    LEFT JOIN ({VENDOR_ACCOUNTS_WITH_PAYLOAD}) r
        ON r.entity = 'station_accounts' AND r.account_id = a.station_account
), hits AS (
    SELECT *,
        coalesce(
            (SELECT {{id: customer_id, name: display_name, via: route}} FROM addresses i
                WHERE i.address_key = a.address_key),
            {_unique_match_sql("addresses", "address_key", "station_address", "sc_account")})
                AS by_address,
        coalesce({_unique_match_sql("profiles", "email_key", "email_key", "email")},
            {_unique_match_sql("profiles", "phone_key", "phone_key", "phone")}) AS by_contact,
        coalesce({_unique_match_sql("profiles", "name_key", "name_key", "name")},
            {_unique_match_sql("profiles", "name_key", "inverted_key", "name")}) AS by_name
    FROM bridged a
), chosen AS (
    SELECT *, if({_name_overlap_sql("by_contact.name")} AND {_name_overlap_sql("by_address.name")} IS NOT TRUE,
        by_contact, coalesce(by_address, by_contact, by_name)) AS hit
    FROM hits a)
SELECT vendor, account_no, hit.id AS customer_id, hit.via AS match_via,
    {_name_overlap_sql("hit.name")} AS name_overlaps
FROM chosen a
"""

LEDGER_MATCHES = f"""
WITH customers AS ({_LEDGER_CUSTOMERS}), chosen AS (
    SELECT *, coalesce({_unique_match_sql("customers", "address_key", "whole_address", "address")},
        {_unique_match_sql("customers", "email_key", "email_key", "email")},
        {_unique_match_sql("customers", "phone_key", "phone_key", "phone")},
        {_unique_match_sql("customers", "inverted_key", "inverted_key", "name")}) AS hit
    FROM ({_KEYED_ROSTER}) a)
SELECT vendor, account_no, hit.id AS customer_id, hit.via AS match_via,
    {_name_overlap_sql("hit.name")} AS name_overlaps
FROM chosen a
"""

_DUPLICATE_PAIR_CTES = f"""
profiles AS (
    SELECT *, (SELECT count(*) FROM ({SUBSCRIPTIONS}) s
        WHERE s.customer_id = e.customer_id AND status = 'live') AS live
    FROM ({_ELIGIBLE_PROFILES}) e
), held AS (
    FROM (SELECT customer_id, display_name, live, unnest(['name', 'email', 'phone']) AS kind,
        unnest([name_key, email_key, phone_key]) AS key FROM profiles)
    QUALIFY kind = 'name' OR count(*) OVER (PARTITION BY kind, key) <= 4
), twins AS (
    SELECT a.customer_id, kind, b.customer_id AS twin, b.display_name, b.live
    FROM held a JOIN held b USING (kind, key) WHERE a.customer_id <> b.customer_id)
"""

DUPLICATE_PROFILES = f"""
WITH {_DUPLICATE_PAIR_CTES}, scores AS (
    SELECT customer_id, kind, sum(live) AS score,
        if(customer_id < min(twin) AND any_value(own_live) > 0,
            last(display_name ORDER BY twin), first(display_name ORDER BY twin)) AS holder
    FROM twins JOIN (SELECT customer_id, live AS own_live FROM profiles) USING (customer_id)
    WHERE live > 0 GROUP BY customer_id, kind)
SELECT customer_id, coalesce(max(score), 0)::BIGINT AS active_on_twins,
    string_agg(kind, ', ' ORDER BY kind) AS twin_via, last(holder ORDER BY score, kind) AS twin_name
FROM profiles LEFT JOIN scores USING (customer_id) GROUP BY ALL
"""

PROFILE_GROUPS = f"""
WITH RECURSIVE {_DUPLICATE_PAIR_CTES}, reach AS (
    SELECT customer_id, twin FROM twins
    UNION SELECT reach.customer_id, twins.twin FROM reach JOIN twins
        ON twins.customer_id = reach.twin)
SELECT reach.customer_id, min(twin) AS group_id, count(*) AS group_size,
    sum(live)::BIGINT AS live_subscriptions
FROM reach JOIN profiles ON profiles.customer_id = twin GROUP BY ALL
"""

PAYMENT_EVIDENCE = f"""
SELECT 'billing' AS system, customer_id, {count("status = 'live'")} AS active_subscriptions,
    {sum_or_zero("amount", "status = 'live'")} AS subscription_amount,
    string_agg(DISTINCT plan_name, ', ' ORDER BY plan_name) FILTER (status = 'live') AS plan_names
FROM ({SUBSCRIPTIONS}) WHERE customer_id IS NOT NULL GROUP BY ALL
UNION ALL BY NAME
SELECT 'ledger' AS system, party_id AS customer_id, max({day("TxnDate")}) AS last_invoiced_on,
    max({day("TxnDate")}) FILTER ({number("Balance")} = 0) AS last_settled_on
FROM ({LEDGER_LINES_WITH_PAYLOAD})
WHERE entity = 'invoice' AND {number("TotalAmt")} > 0 AND party_id IS NOT NULL AND item_id IN (
    SELECT id FROM {latest_records("ledger", "item")} WHERE {text("IncomeAccountRef.name")}
        IN ('Security Monitoring Income', 'Remote Monitoring Income', 'Security Discounts'))
GROUP BY ALL
"""
