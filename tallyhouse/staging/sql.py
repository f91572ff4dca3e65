"""Reference SQL queries used to cross-check the staging models."""

from tallyhouse.functions.sql import (
    MONEY,
    RATE,
    address_key,
    as_date,
    as_number,
    boolean,
    columns,
    count,
    latest_records,
    day,
    unnest_elements,
    equals,
    landed,
    to_in_list,
    money,
    number,
    percent,
    text,
    time,
    trim,
    to_utc,
)
from tallyhouse.staging.crm import (
    JOB_VISIT_STATUSES,
    JOB_VISIT_TYPES,
    LOST_STAGES,
    WON_STAGES,
)

ALL_LANDED = " UNION ALL ".join(
    f"SELECT '{source}' AS source_name, * FROM raw_{source}"
    for source in ("crm", "billing", "ledger", "projects", "timecards", "vendor")
)
_LOADED_AT_COLUMN = f"{to_utc('_loaded_at')} AS loaded_at"

CURRENT_RECORDS = f"""
SELECT source_name, entity, _source_id, payload,
    {to_utc("r._modified_at")} AS _modified_at, {to_utc("r._loaded_at")} AS _loaded_at,
    count(DISTINCT payload) OVER record AS versions
FROM ({ALL_LANDED}) r WHERE _source_id IS NOT NULL
WINDOW record AS (PARTITION BY source_name, entity, _source_id)
QUALIFY row_number() OVER (record ORDER BY
    if(source_name IN ('timecards', 'vendor') OR entity IN ('budgets', 'v2_project_billing'),
        NULL, r._modified_at) DESC NULLS LAST,
    r._loaded_at DESC, payload DESC, r._modified_at DESC NULLS LAST) = 1
"""

_OWNED_RECORD_COLUMNS = f"""{columns(text, owner_name="Owner.name", owner_email="Owner.email")},
    {time("Created_Time")} AS created_at, created_at::DATE AS created_date,
    {time("Modified_Time")} AS modified_at, {_LOADED_AT_COLUMN}"""
_PERSON_COLUMNS = f"""{columns(text, first_name="First_Name", last_name="Last_Name")},
    {text("Full_Name")} AS full_name, lower({text("Email")}) AS email, {text("Phone")} AS phone"""

CRM_ACCOUNTS = f"""
SELECT id AS account_id,
    {columns(text, account_name="Account_Name", industry="Industry", phone="Phone")},
    {columns(text, website="Website", street="Billing_Street", city="Billing_City")},
    {columns(text, state="Billing_State", zip="Billing_Code")},
    {address_key("street", "zip")} AS address_key, {_OWNED_RECORD_COLUMNS}
FROM {latest_records("crm", "accounts")}
"""

CRM_CONTACTS = f"""
SELECT id AS contact_id, {_PERSON_COLUMNS}, {text("Mobile")} AS mobile,
    {columns(text, account_id="Account_Name.id", account_name="Account_Name.name")}, {_OWNED_RECORD_COLUMNS}
FROM {latest_records("crm", "contacts")}
"""

CRM_LEADS = f"""
SELECT id AS lead_id, {_PERSON_COLUMNS},
    {columns(text, company="Company", lead_source="Lead_Source", lead_status="Lead_Status")},
    {columns(text, industry="Industry", city="City", state="State")}, {_OWNED_RECORD_COLUMNS}
FROM {latest_records("crm", "leads")}
"""

CRM_MEETINGS = f"""
SELECT id AS meeting_id, {text("$se_module")} AS attached_to,
    if(attached_to = 'Deals', {text("What_Id.id")}, NULL) AS deal_id,
    {trim(text("Event_Type"))} AS event_type, {trim(text("Event_Status"))} AS event_status,
    coalesce(event_type IN {to_in_list(JOB_VISIT_TYPES)}
        AND event_status IN {to_in_list(JOB_VISIT_STATUSES)}, false) AS is_job_visit,
    {columns(time, start_at="Start_DateTime", end_at="End_DateTime")},
    {number("Duration_Man_Hrs")} AS man_hours, {number("Num_Resources")}::INT AS technicians,
    {text("Owner.name")} AS owner_name, {time("Modified_Time")} AS modified_at, {_LOADED_AT_COLUMN}
FROM {latest_records("crm", "meetings")}
"""

DEALS_WITH_PAYLOAD = f"""
SELECT id AS deal_id, {text("Stage")} AS stage,
    CASE WHEN stage IN {to_in_list(WON_STAGES)} THEN 'won'
        WHEN stage IN {to_in_list(LOST_STAGES)} THEN 'lost'
        ELSE 'open' END AS outcome,
    {money("Amount")} AS amount, {number("Probability")}::INT AS probability,
    {money("Expected_Revenue")} AS expected_revenue, {time("Created_Time")}::DATE AS created_date,
    {day("Closing_Date")} AS closing_date,
    coalesce(closing_date, {time("Modified_Time")}::DATE) AS closed_date,
    {text("Owner.name")} AS owner_name, {equals("Test_Record", "true")} AS is_test, p
FROM {latest_records("crm", "deals")}
"""
CRM_DEALS = f"SELECT * EXCLUDE (p) FROM ({DEALS_WITH_PAYLOAD})"

BILLING_CUSTOMERS = f"""
WITH versions AS (FROM {landed("billing", "customers")} WHERE id IS NOT NULL)
SELECT id AS customer_id, {text("display_name")} AS display_name, lower({text("email")}) AS email,
    {text("phone")} AS phone, {text("billing_address.address")} AS street,
    {text("billing_address.zip")} AS zip, {_LOADED_AT_COLUMN}
FROM versions WHERE id IN (SELECT id FROM versions WHERE _run_id =
    (SELECT _run_id FROM versions ORDER BY _loaded_at DESC, _run_id DESC LIMIT 1))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    _modified_at DESC NULLS LAST, street IS NULL, _loaded_at DESC, payload DESC) = 1
"""

SUBSCRIPTIONS = f"""
SELECT id AS subscription_id, {columns(text, subscription_name="name", status="status")},
    {equals("status", "live")} AS is_live,
    {columns(text, customer_id="customer_id", customer_name="customer_name")},
    lower({text("email")}) AS email, {columns(text, plan_code="plan_code", plan_name="plan_name")},
    {number("amount")} AS amount, {text("interval_unit")} AS interval_unit,
    {number("interval")}::INT AS interval_count,
    {columns(day, activated_on="activated_at", next_billing_on="next_billing_at")},
    {columns(day, expires_on="expires_at", cancelled_on="cancelled_at")},
    if(status = 'expired', expires_on, cancelled_on) AS ended_on,
    {time("created_time")} AS created_at, created_at::DATE AS created_date,
    {time("last_modified_time")} AS modified_at, {_LOADED_AT_COLUMN}
FROM {latest_records("billing", "subscriptions")}
"""

_LEDGER_TIMESTAMP_COLUMNS = f"""{time("MetaData.CreateTime")} AS created_at,
    {time("MetaData.LastUpdatedTime")} AS modified_at, {_LOADED_AT_COLUMN}"""
_PARTY_COLUMNS = f"""{columns(text, display_name="DisplayName", company_name="CompanyName")},
    lower({text("PrimaryEmailAddr.Address")}) AS email,
    {text("PrimaryPhone.FreeFormNumber")} AS phone, {number("Balance")} AS balance,
    {boolean("Active")} AS is_active"""

LEDGER_ACCOUNTS = f"""
SELECT id AS account_id, {columns(text, account_name="Name", account_type="AccountType")},
    {columns(text, account_sub_type="AccountSubType", classification="Classification")},
    {number("CurrentBalance")} AS current_balance, {boolean("Active")} AS is_active,
    {_LEDGER_TIMESTAMP_COLUMNS}
FROM {latest_records("ledger", "account")}
"""

LEDGER_CUSTOMERS = f"""
SELECT id AS customer_id, {_PARTY_COLUMNS},
    {columns(text, street="BillAddr.Line1", city="BillAddr.City", zip="BillAddr.PostalCode")},
    {address_key("street", "zip")} AS address_key, {_LEDGER_TIMESTAMP_COLUMNS}
FROM {latest_records("ledger", "customer")}
"""

LEDGER_VENDORS = f"""
SELECT id AS vendor_id, {_PARTY_COLUMNS}, {_LEDGER_TIMESTAMP_COLUMNS} FROM {latest_records("ledger", "vendor")}
"""

LEDGER_ITEMS = f"""
SELECT id AS item_id, {columns(text, item_name="Name", item_type="Type")},
    {columns(number, unit_price="UnitPrice", purchase_cost="PurchaseCost")},
    {boolean("Active")} AS is_active, {text("IncomeAccountRef.value")} AS income_account_id,
    {text("IncomeAccountRef.name")} AS income_account_name,
    {text("ExpenseAccountRef.value")} AS expense_account_id,
    {text("ExpenseAccountRef.name")} AS expense_account_name, {_LEDGER_TIMESTAMP_COLUMNS}
FROM {latest_records("ledger", "item")}
"""

LEDGER_DOCUMENTS = " UNION ALL ".join(
    f"""
    SELECT entity, id AS document_id, {day("TxnDate")} AS txn_date, {day(due_path)} AS due_date,
        {text(f"{party_path}.value")} AS party_id, {text(f"{party_path}.name")} AS party_name,
        {money("TotalAmt")} AS total_amount, {money(balance_path)} AS balance,
        {text(status_path) if status_path else "NULL::VARCHAR"} AS status,
        if(entity = 'invoice', coalesce(balance, 0) = 0, NULL) AS is_paid,
        {time("MetaData.LastUpdatedTime")} AS modified_at
    FROM {latest_records("ledger", entity)}
    """
    for entity, party_path, due_path, balance_path, status_path in (
        ("invoice", "CustomerRef", "DueDate", "Balance", None),
        ("bill", "VendorRef", "DueDate", "Balance", None),
        ("payment", "CustomerRef", "DueDate", "UnappliedAmt", None),
        ("estimate", "CustomerRef", "ExpirationDate", "Balance", "TxnStatus"),
        ("purchaseorder", "VendorRef", "DueDate", "Balance", "POStatus"),
    )
)

LEDGER_LINES_WITH_PAYLOAD = " UNION ALL ".join(
    f"""
    SELECT entity, id AS document_id, n::INT AS line_no,
        id || '-' || coalesce({text("Id", "e")}, n::VARCHAR) AS line_id,
        {day("TxnDate")} AS txn_date,
        {text(f"{party_path}.value")} AS party_id, {text(f"{party_path}.name")} AS party_name,
        {money("Amount", "e")} AS amount, {text("AccountRef.value", "d")} AS account_id,
        {text("AccountRef.name", "d")} AS account_name, {text("ItemRef.value", "d")} AS item_id,
        {number("Qty", "d")}::{RATE} AS quantity, {number("UnitPrice", "d")}::{RATE} AS unit_price,
        {text("CustomerRef.value", "d")} AS job_customer_id, p
    FROM (SELECT *, json_extract(e, {text("DetailType", "e")}) AS d
        FROM (SELECT *, {unnest_elements("Line")} FROM {latest_records("ledger", entity)})
        WHERE regexp_full_match({text("DetailType", "e")}, '{detail_type_pattern}LineDetail'))
    """
    for entity, party_path, detail_type_pattern in (
        ("invoice", "CustomerRef", "SalesItem"),
        ("bill", "VendorRef", "(Account|Item)BasedExpense"),
        ("purchase", "EntityRef", "(Account|Item)BasedExpense"),
    )
)
LEDGER_LINES = f"SELECT * EXCLUDE (p) FROM ({LEDGER_LINES_WITH_PAYLOAD})"

BUDGET_LINES = f"""
SELECT id AS budget_id, {text("Name")} AS budget_name, {text("BudgetType")} AS budget_type,
    {boolean("Active")} AS is_active,
    {text("AccountRef.value", "e")} AS account_id, {text("AccountRef.name", "e")} AS account_name,
    {day("BudgetDate", "e")} AS month, {number("Amount", "e")} AS amount,
    {_LOADED_AT_COLUMN}
FROM (SELECT *, {unnest_elements("BudgetDetail")} FROM {latest_records("ledger", "budgets")})
"""

REPORT_LINES = f"""
SELECT {text("report")} AS report, {day("period_start")} AS month,
    {day("period_end")} AS period_end,
    {number("row_seq")}::INT AS row_seq, {number("depth")}::INT AS depth,
    {text("section_path")} AS section_path, {text("group")} AS report_group,
    {text("label")} AS label,
    {text("account_id")} AS account_id, {text("line_type")} AS line_type,
    {money("amount")} AS amount, {_LOADED_AT_COLUMN}
FROM {landed("ledger", "report_lines")} WHERE report IS NOT NULL
QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY report)
"""

_STAGE_PATHS = "stage.name, stage, stageGroup.name, stageGroup"
_SYSTEM_STATE_PATHS = "systemState.name, systemState"
_CLIENT_NAME_EXPR = text("client.name, clientName")
PROJECT_RECORDS = f"""
SELECT entity, id AS record_id, record_number, {text("name")} AS record_name, client_name, status,
    price, cost, {time("createdDate")} AS created_at
FROM (
    SELECT *, {_CLIENT_NAME_EXPR} AS client_name, {text("stage.name, stage")} AS status,
        {money("price, estimatedPrice, value")} AS price
    FROM {latest_records("projects", "opportunities")}
    UNION ALL BY NAME
    SELECT *, {_CLIENT_NAME_EXPR} AS client_name, {text(f"{_STAGE_PATHS}, {_SYSTEM_STATE_PATHS}")} AS status,
        {money("price, totalPrice, contractPrice")} AS price
    FROM {latest_records("projects", "projects")}
    UNION ALL BY NAME
    SELECT *, {text("quoteNumber, number")} AS record_number,
        {text(f"state.name, state, {_SYSTEM_STATE_PATHS}")} AS status,
        {money("price, totalPrice, total")} AS price, {money("cost, totalCost")} AS cost
    FROM {latest_records("projects", "quotes")}
    UNION ALL BY NAME
    SELECT *, {text("number")} AS record_number, {text("clientName")} AS client_name,
        {text(_STAGE_PATHS)} AS status, {money("price")} AS price
    FROM {latest_records("projects", "v2_projects")})
"""

PROJECT_PROPOSALS = f"""
SELECT id AS project_id,
    nullif({trim(text("proposal_info.quoteNumber, proposal_info.dataTags.quoteNumber"))}, '')
        AS quote_number,
    {text("proposal_info.quoteStateName")} AS quote_state,
    {columns(number, "s", sold_price="price", sold_cost="cost")},
    sold_price - sold_cost AS sold_margin,
    {percent("sold_margin", "sold_price")} AS sold_margin_pct,
    {columns(number, "s", sold_product_price="productPrice", sold_product_cost="productCost")},
    {columns(number, "s", sold_labor_price="laborPrice", sold_labor_cost="laborCost")},
    {time("project_modified_date")} AS project_modified_at, {_LOADED_AT_COLUMN}
FROM (SELECT *, json_extract(p, '$.proposal.summary') AS s
    FROM {latest_records("projects", "v2_project_proposals")})
"""

ORDER_LINES = f"""
SELECT id AS purchase_order_id,
    {columns(text, order_number="number", order_status="status.name, status")},
    {columns(time, ordered_at="orderedDate", modified_at="modifiedDate")}, (n + 1)::INT AS line_no,
    nullif({text("projectId", "e")}, '') AS project_id,
    {columns(text, "e", brand="brand", model="model")},
    {columns(number, "e", quantity="quantity", received_quantity="receivedQuantity")},
    {number("unitCost", "e")} AS unit_cost, (quantity::{RATE} * unit_cost)::{MONEY} AS line_cost,
    {_LOADED_AT_COLUMN}
FROM (SELECT *, {unnest_elements("products")} FROM {latest_records("projects", "v2_purchase_orders")})
"""

_CURRENT_PROJECT_BILLING = latest_records("projects", "v2_project_billing")
_PAYMENT_TERMS = f"(SELECT e AS t, n AS place FROM (SELECT {unnest_elements('paymentPaymentTerms', 'i.e')}))"
PROJECT_BILLING = f"""
SELECT kind, {text("id", "e")} AS item_id, id AS project_id, status, amount, open_balance,
    is_archived, billing_date, due_date, shared_date, payment_terms, has_change_order
FROM (
    SELECT *, 'invoice' AS kind, {text("status", "e")} AS status,
        {money("totalAmount", "e")} AS amount,
        (amount - coalesce({number("paidAmount", "e")}, 0))::{MONEY} AS open_balance,
        {equals("archived", "true", "e")} AS is_archived,
        {as_date(text("billingDate", "e") + "[:10]")} AS billing_date,
        {as_date(text("dueDate", "e") + "[:10]")} AS due_date,
        {time("sharedOn", "e")}::DATE AS shared_date,
        (SELECT string_agg(
            coalesce({text("term", "t")}, 'Change order ' || {text("changeOrderNumber", "t")}),
            ' + ' ORDER BY {number("order", "t")}, place) FROM {_PAYMENT_TERMS}) AS payment_terms,
        EXISTS (FROM {_PAYMENT_TERMS} WHERE {text("changeOrderId", "t")} IS NOT NULL) AS has_change_order
    FROM (SELECT *, {unnest_elements("invoices")} FROM {_CURRENT_PROJECT_BILLING}) i
    UNION ALL BY NAME
    SELECT *, 'change_order' AS kind, {text("state", "e")} AS status,
        {money("price", "e")} AS amount
    FROM (SELECT *, {unnest_elements("change_orders")} FROM {_CURRENT_PROJECT_BILLING}))
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, item_id ORDER BY _loaded_at DESC, id DESC, n) = 1
"""

TIMECARD_HOURS = f"""
WITH pulls AS (
    FROM {landed("timecards", "timecard_days")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC, _run_id DESC) = 1)
SELECT {day("work_date")} AS work_date, {trim(text("record.employeeFirstName"))} AS first_name,
    {trim(text("record.employeeLastName"))} AS last_name, {text("payItemName", "e")} AS pay_item,
    sum({number("payItemHours", "e")})::{MONEY} AS hours,
    pay_item IN ('Hourly Regular', 'Overtime') AS is_time_on_clock
FROM (SELECT c.p, unnest(json_extract(c.p, '$.record.timecardData[*].payItems[*]')) AS e
    FROM {landed("timecards", "timecards")} c
    JOIN pulls ON pulls._run_id = c._run_id AND pulls.id = {text("work_date", "c.p")})
WHERE pay_item IS NOT NULL GROUP BY 1, 2, 3, 4
"""

_EVENT_PARAM = (
    "list_filter(event_params, lambda entry: entry.key = '{}')[1].value".format
)
WEB_SESSIONS_WITH_END = f"""
WITH hits AS (
    SELECT *, {_EVENT_PARAM("ga_session_id")}.int_value AS session_id,
        {_EVENT_PARAM("page_location")}.string_value AS page,
        {_EVENT_PARAM("session_engaged")} AS engaged,
        session_traffic_source_last_click.cross_channel_campaign AS c, collected_traffic_source AS u
    FROM web_events WHERE regexp_full_match(shard_suffix, '[0-9]{{8}}')
), sessions AS (
    SELECT user_pseudo_id, session_id, min(event_date) AS session_date,
        make_timestamp(min(event_timestamp)) AS started_at,
        make_timestamp(max(event_timestamp)) AS ended_at,
        first(c ORDER BY event_timestamp, c.source NULLS FIRST, c.medium NULLS FIRST,
            c.campaign_name NULLS FIRST, c.default_channel_group NULLS FIRST)
            FILTER (coalesce(c.source, c.medium, c.default_channel_group) IS NOT NULL) AS click,
        first(u ORDER BY event_timestamp, u.manual_source NULLS FIRST, u.manual_medium NULLS FIRST,
            u.manual_campaign_name NULLS FIRST)
            FILTER (coalesce(u.manual_source, u.manual_medium) IS NOT NULL) AS tags,
        first(page ORDER BY event_timestamp, page)
            FILTER (event_name IN ('session_start', 'page_view') AND page IS NOT NULL) AS landing,
        {count("engaged.string_value = '1' OR engaged.int_value = 1")} > 0 AS is_engaged,
        count(u.gclid) > 0 AS is_ad_click, {count("event_name = 'page_view'")} AS page_views,
        count(*) AS event_count, list(DISTINCT event_name ORDER BY event_name) AS event_names
    FROM hits WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL)
SELECT user_pseudo_id, session_id, session_date, started_at, ended_at,
    coalesce(click.default_channel_group, 'Unassigned') AS channel_group,
    coalesce(click.source, tags.manual_source, '(direct)') AS source,
    coalesce(click.medium, tags.manual_medium, '(none)') AS medium,
    coalesce(click.campaign_name, tags.manual_campaign_name) AS campaign,
    nullif(regexp_extract(landing, '^https?://[^/?#]+(/[^?#]*)', 1), '') AS landing_path,
    is_engaged, is_ad_click, page_views, event_count, event_names
FROM sessions
"""
WEB_SESSIONS = f"SELECT * EXCLUDE (ended_at) FROM ({WEB_SESSIONS_WITH_END})"

AD_CAMPAIGN_DAILY = f"""
SELECT segments_date AS report_date, campaign_id, min(customer_id) AS customer_id,
    (sum(metrics_cost_micros)::DECIMAL(24,0) * 0.000001)::{MONEY} AS cost,
    sum(metrics_clicks)::BIGINT AS clicks, sum(metrics_impressions)::BIGINT AS impressions,
    sum(metrics_interactions)::BIGINT AS interactions, sum(metrics_conversions) AS conversions,
    sum(metrics_conversions_value) AS conversions_value, {to_utc("max(partition_time)")} AS loaded_at
FROM ad_stats WHERE segments_date = {to_utc("partition_time")}::DATE GROUP BY 1, 2
"""

AD_CAMPAIGNS = f"""
SELECT campaign_id, customer_id,
    if(c.campaign_advertising_channel_type = 'LOCAL_SERVICES'
        AND c.campaign_name LIKE 'LocalServicesCampaign:%', 'Local Services Ads', c.campaign_name)
        AS campaign_name,
    campaign_status, campaign_advertising_channel_type AS channel_type,
    (campaign_budget_amount_micros::DECIMAL(24,0) * 0.000001)::{MONEY} AS daily_budget,
    {to_utc("campaign_start_date_time")}::DATE AS start_date, {to_utc("partition_time")} AS loaded_at
FROM ad_campaigns c QUALIFY row_number() OVER (PARTITION BY campaign_id
    ORDER BY partition_time DESC, c.campaign_name DESC, campaign_status DESC, channel_type DESC,
        daily_budget DESC, campaign_start_date_time DESC, customer_id DESC) = 1
"""


def _subscriber_name_sql(
    first_name_path: str, last_name_path: str, company_path: str
) -> str:
    full_name_sql = f"concat_ws(' ', {text(first_name_path)}, {text(last_name_path)})"
    return f"coalesce(nullif({trim(full_name_sql)}, ''), {text(company_path)})"


VENDOR_ACCOUNTS_WITH_PAYLOAD = rf"""
SELECT entity, id AS account_id, subscriber_name, street, zip, email, phone, station_account,
    is_active, p
FROM (
    SELECT *, {_subscriber_name_sql("firstName", "lastName", "companyName")} AS subscriber_name,
        {text("installAddress.street1")} AS street, {text("installAddress.zip")} AS zip,
        {text("email")} AS email, NOT {equals("isTerminated", "true")} AS is_active,
        {text("centralStationInfo.accountPrefix")} || '-'
            || {text("centralStationInfo.accountNumber")} AS station_account
    FROM {latest_records("vendor", "device_customers")}
    UNION ALL BY NAME
    SELECT *, {_subscriber_name_sql("First Name", "Last Name", "Customer Company Name")} AS subscriber_name,
        {text("Street 1")} AS street, {text("Postal Code")} AS zip,
        {text("Primary E-Mail")} AS email,
        coalesce({trim(text("Pending Termination Date (EDT)"))}, '') = '' AS is_active,
        {text("SC_ACCOUNT")} AS station_account
    FROM {latest_records("vendor", "device_accounts")}
    UNION ALL BY NAME
    SELECT *, string_split({text("SUBSCRIBER")}, '|') AS parts,
        {trim("parts[1]")} AS subscriber_name,
        {trim("parts[2]")} AS street,
        nullif(regexp_extract({trim("parts[4]")}, '(\d{{5}})(-\d{{4}})?$', 1), '') AS zip,
        {text("CONTACT")} AS phone, {equals("STATUS", "Active")} AS is_active
    FROM {latest_records("vendor", "station_accounts")}
    UNION ALL BY NAME
    SELECT *, {text("SUBSCRIBER")} AS packed, {equals("STATUS", "Active")} AS is_active,
        {trim(r"regexp_replace(packed, '\[.*?\]', '', 'g')")} AS subscriber_name,
        replace(nullif(regexp_extract(packed, '\[(.*?)\]', 1), ''), '/', '-') AS station_account
    FROM {latest_records("vendor", "station_status")}
    UNION ALL BY NAME
    SELECT *, {text("SUBSCRIBER")} AS subscriber_name, {text("STREET")} AS street,
        true AS is_active,
        nullif(regexp_extract({text("CITY_STATE_ZIP")}, '\b\d{{5}}\b'), '') AS zip
    FROM {latest_records("vendor", "support_accounts")})
"""
VENDOR_ACCOUNTS = f"SELECT * EXCLUDE (p) FROM ({VENDOR_ACCOUNTS_WITH_PAYLOAD})"

VENDOR_CHARGES = f"""
SELECT entity, id AS charge_id, {text("Customer ID")} AS account_no,
    {text("Charge Description")} AS description, NULL AS frequency,
    {number("Charge Amount")}::{RATE} AS amount, {day("Charge Date")} AS charge_date,
    {equals("Charge Type", "FutureService")} AS is_recurring
FROM {latest_records("vendor", "device_charges")}
UNION ALL
SELECT entity, id, {text("ACCOUNT")}, {text("DESCRIPTION")}, {text("FRQ")},
    {number("MONTHLY_AMOUNT")}::{RATE}, try_strptime({text("ACTIVATED")}, '%m/%d/%y')::DATE, true
FROM {latest_records("vendor", "station_recurring")}
"""

STATION_STATEMENT = rf"""
SELECT line_key, statement_date,
    coalesce(statement_date = max(statement_date) OVER (), false) AS is_latest_statement,
    section, customer_name, street,
    coalesce(printed,
    max(printed) OVER (PARTITION BY statement_date, section, customer_name, street))
        AS account_number,
    {text("service")} AS service, {day("period_start")} AS period_start,
    {day("period_end")} AS period_end, {money("amount")} AS amount
FROM (SELECT id AS line_key, p, {day("statement_date")} AS statement_date,
    {text("section")} AS section,
        {text("customer_name")} AS customer_name, {text("street")} AS street,
        regexp_replace({text("account_number")}, '^([A-Z]\d{{4}})(\d+)$', '\1-\2') AS printed
    FROM {latest_records("vendor", "station_statement_lines")})
"""


def _cell_number_sql(name: str, ignore: str = ",") -> str:
    return as_number(f"translate({text(f'cells.{name}')}, '{ignore}', '')")


LEGACY_SALES_LINES = f"""
WITH exports AS (
    SELECT {text("file_id")} AS file_id, {text("folder")} AS folder, {text("file")} AS source_file,
        {day("period_start")} AS first_day, {day("period_end")} AS last_day
    FROM {landed("vendor", "legacy_files")}
    WHERE {equals("report", "sales-by-customer-detail")} AND {equals("truncated", "false")}
    QUALIFY row_number() OVER (
        PARTITION BY folder, source_file ORDER BY _loaded_at DESC, payload DESC) = 1
), lines AS (
    SELECT id, p, {text("file_id")} AS file_id, {text("cells.Name")} AS full_name,
        try_strptime({text("cells.Date")}, '%m/%d/%Y')::DATE AS line_date
    FROM {landed("vendor", "legacy_sales_lines")} WHERE {equals("kind", "data")})
SELECT id AS line_key, folder, source_file, line_date,
    {trim("string_split(full_name, ':')[1]")} AS customer_name,
    nullif({trim("regexp_extract(full_name, '(?s):(.*)', 1)")}, '') AS job_name,
    {trim(f"string_split({text('cells.Item')}, '(')[1]")} AS item_code,
    {_cell_number_sql("Qty")}::{RATE} AS quantity,
    {_cell_number_sql("Sales Price", ",%")}::{RATE} AS unit_price,
    {_cell_number_sql("Amount")}::{MONEY} AS amount
FROM lines JOIN exports own USING (file_id)
WHERE line_date IS NOT NULL AND NOT EXISTS (
    FROM exports other WHERE other.folder = own.folder
        AND line_date BETWEEN other.first_day AND other.last_day
        AND other.last_day - other.first_day < own.last_day - own.first_day)
"""


def _latest_workbook_rows_sql(entity: str) -> str:
    return f"""(SELECT id, p, {columns(text, file_id="file_id", version="version")},
        {number("row")}::INT AS sheet_row, {_LOADED_AT_COLUMN}
    FROM {landed("vendor", entity)} QUALIFY version =
        first(version) OVER (PARTITION BY file_id ORDER BY _loaded_at DESC, version DESC))"""


INVENTORY_DEFERRALS = rf"""
WITH lines AS (
    SELECT *, {day("tab_month")} AS tab_month, {equals("revised", "true")} AS is_revised
    FROM {_latest_workbook_rows_sql("deferral_lines")})
SELECT id AS line_key, file_id, tab_month, is_revised,
    NOT is_revised AND bool_or(is_revised) OVER (PARTITION BY file_id, tab_month) AS is_superseded,
    {text("section")} AS section, {text("customer")} AS customer_name,
    regexp_replace({text("estimate")}, '\.0$', '') AS estimate_number,
    {money("total")} AS job_amount,
    {number("percent")}::DOUBLE AS share_deferred, {money("amount_to_defer")} AS amount_to_defer
FROM lines
"""

DEFERRAL_CHECKS = f"""
SELECT id AS check_key, {day("tab_month")} AS tab_month,
    {columns(text, tab="tab", section="section", total_kind="kind")},
    {number("lines")}::INT AS line_count,
    {columns(money, sheet_total="sheet_total", lines_total="lines_total", difference="difference")},
    {boolean("ok")} AS ties, * EXCLUDE (id, p)
FROM {_latest_workbook_rows_sql("deferral_checks")}
"""

_SCHEDULE_AMOUNTS = (
    "discount_3yr discount_5yr discount_total deferred_3yr deferred_5yr deferred_month_total "
    "deferred_cumulative amortized_3yr amortized_5yr amortization_month_total "
    "amortized_cumulative balance_check"
).split()
DISCOUNT_SCHEDULE = f"""
SELECT {day("month")} AS month, {columns(money, **{name: name for name in _SCHEDULE_AMOUNTS})},
    {text("note")} AS note, * EXCLUDE (id, p)
FROM {_latest_workbook_rows_sql("discount_schedule")}
"""
