"""Reference SQL used to cross-check the mart and goal models."""

from collections.abc import Callable

from tallyhouse.functions.sql import (
    MONEY,
    TODAY,
    count,
    latest_records,
    day,
    equals,
    normalize_text,
    to_in_list,
    month,
    number,
    percent,
    rounded_ratio,
    saturday,
    text,
    time,
    sum_or_zero,
    trim,
)
from tallyhouse.marts.marketing import CHANNEL_GROUPS, MARKETING_GROUP
from tallyhouse.matching import sql as matching
from tallyhouse.staging import sql as staging

THIS_MONTH = month(TODAY)
CHANNEL = f"nullif(upper({trim(text('Marketing_Channel'))}), '')"
MARKETING_CHANNELS = to_in_list(CHANNEL_GROUPS[MARKETING_GROUP])

_NON_TEST_DEALS = f"""
SELECT *, {CHANNEL} AS channel, {text("Contact_Name.id")} AS contact_id,
    {text("Account_Name.id")} AS account_id,
    contains(lower(concat({text("Deal_Name")}, ' ', stage)), 'service call') AS is_service_call
FROM ({staging.DEALS_WITH_PAYLOAD}) WHERE NOT is_test
"""
JOB_VISITS = f"""
SELECT deal_id, man_hours, start_at::DATE AS started_on, end_at::DATE AS ended_on
FROM ({staging.CRM_MEETINGS}) WHERE is_job_visit
"""

SUBSCRIPTION_AUDIT = f"""
WITH roster AS ({matching.VENDOR_ROSTER}), b AS ({matching.BILLING_MATCHES}),
    l AS ({matching.LEDGER_MATCHES}), t AS ({matching.DUPLICATE_PROFILES}),
    evidence AS ({matching.PAYMENT_EVIDENCE})
SELECT vendor, account_no, monthly_cost, b.customer_id, b.match_via, b.name_overlaps,
    coalesce(s.active_subscriptions, 0) AS active_subscriptions,
    coalesce(s.subscription_amount, 0)::{MONEY} AS subscription_amount, twin_via,
    l.customer_id AS ledger_customer_id, m.system IS NOT NULL AS has_monitoring_revenue,
    m.last_invoiced_on,
    CASE WHEN NOT is_active THEN 'DEACTIVATED' WHEN b.customer_id IS NULL THEN 'BILLED_NO_MATCH'
        WHEN s.active_subscriptions > 0 THEN 'OK'
        WHEN active_on_twins > 0 THEN 'BILLED_DUPLICATE_PROFILE'
        WHEN has_monitoring_revenue THEN 'PAID_OUTSIDE_BILLING'
        ELSE 'BILLED_NO_SUBSCRIPTION' END AS finding
FROM roster JOIN b USING (vendor, account_no) JOIN l USING (vendor, account_no)
LEFT JOIN t ON t.customer_id = b.customer_id
LEFT JOIN evidence s ON s.system = 'billing' AND s.customer_id = b.customer_id
LEFT JOIN evidence m ON m.system = 'ledger' AND m.customer_id = l.customer_id
"""

CASH = f"""
SELECT {TODAY} AS as_of_date, {sum_or_zero("balance", "ar")} AS ar_total,
    {count("ar")} AS ar_open_invoices,
    {sum_or_zero("balance", "ar AND (late <= 0 OR late IS NULL)")} AS ar_current,
    {sum_or_zero("balance", "ar AND late BETWEEN 1 AND 30")} AS ar_1_30,
    {sum_or_zero("balance", "ar AND late BETWEEN 31 AND 60")} AS ar_31_60,
    {sum_or_zero("balance", "ar AND late BETWEEN 61 AND 90")} AS ar_61_90,
    {sum_or_zero("balance", "ar AND late > 90")} AS ar_over_90,
    {count("ar AND late > 0")} AS ar_overdue_invoices,
    {sum_or_zero("balance", "ap")} AS ap_total, {sum_or_zero("balance", "ap AND late > 0")} AS ap_overdue,
    {sum_or_zero("amount", "entity = 'invoice' AND age <= 30")} AS invoiced_last_30d,
    {sum_or_zero("amount", "entity = 'invoice' AND age <= 90")} AS invoiced_last_90d,
    {sum_or_zero("amount", "entity = 'payment' AND age <= 30")} AS collected_last_30d,
    {sum_or_zero("amount", "entity = 'payment' AND age <= 90")} AS collected_last_90d
FROM (
    SELECT entity, {number("Balance")} AS balance, {number("TotalAmt")} AS amount,
        {TODAY} - {day("DueDate")} AS late, {TODAY} - {day("TxnDate")} AS age,
        entity = 'invoice' AND balance > 0 AS ar, entity = 'bill' AND balance > 0 AS ap
    FROM ({" UNION ALL ".join(latest_records("ledger", entity) for entity in ("invoice", "bill", "payment"))}))
"""

EXPENSES_MONTHLY = f"""
SELECT month, account_id, account_name, {text("AccountType", "a.p")} AS account_type,
    {text("Classification", "a.p")} AS classification, vendor_id, vendor_name, source, payment_type,
    count(DISTINCT document_id) AS txn_count, count(*) AS line_count, {sum_or_zero("amount")} AS amount
FROM (
    SELECT {month("txn_date")} AS month, document_id, amount, l.entity AS source,
        coalesce(l.account_id, {text("ExpenseAccountRef.value", "i.p")}) AS account_id,
        coalesce(l.account_name, {text("ExpenseAccountRef.name", "i.p")}) AS account_name,
        if(source = 'bill' OR {equals("EntityRef.type", "Vendor", "l.p")}, party_id,
        NULL) AS vendor_id,
        party_name AS vendor_name,
        if(source = 'purchase', {text("PaymentType", "l.p")}, NULL) AS payment_type
    FROM ({staging.LEDGER_LINES_WITH_PAYLOAD}) l LEFT JOIN {latest_records("ledger", "item")} i
        ON i.id = item_id
    WHERE source <> 'invoice' AND txn_date IS NOT NULL)
LEFT JOIN {latest_records("ledger", "account")} a ON a.id = account_id GROUP BY ALL
"""


def _funnel_sql(
    to_period: Callable[[str], str], last_period: str, interval: str
) -> str:
    """Build SQL that aggregates leads created and deals created, closed or due per period."""
    created = f"{to_period('created_date')} = period"
    won, lost = (
        f"outcome = '{outcome}' AND {to_period('closed_date')} = period"
        for outcome in ("won", "lost")
    )
    closing = f"outcome = 'open' AND {to_period('closing_date')} = period"
    return f"""
    WITH deals AS ({_NON_TEST_DEALS}),
    leads AS (SELECT {time("Created_Time")}::DATE AS created_date FROM {latest_records("crm", "leads")}),
    periods AS (
        SELECT unnest(generate_series({to_period("first_day")}, {last_period}, INTERVAL {interval}))::DATE
            AS period
        FROM (SELECT coalesce(min(created_date), {TODAY}) AS first_day
            FROM (SELECT created_date FROM deals UNION ALL FROM leads)))
    SELECT period, (SELECT count(*) FROM leads WHERE {created}) AS leads_created,
        {count(created)} AS deals_created, {sum_or_zero("amount", created)} AS created_amount,
        {count(won)} AS deals_won, {sum_or_zero("amount", won)} AS won_amount,
        {count(lost)} AS deals_lost, {sum_or_zero("amount", lost)} AS lost_amount,
        {percent("deals_won", "deals_won + deals_lost")} AS win_rate_pct,
        quantile_disc(closed_date - created_date, 0.5) FILTER ({won})::INT AS median_days_to_win,
        {count(closing)} AS open_deals_closing, {sum_or_zero("amount", closing)} AS open_amount_closing,
        {sum_or_zero("expected_revenue", closing)} AS open_expected_closing
    FROM periods LEFT JOIN deals ON period IN (
        {to_period("created_date")}, {to_period("closed_date")}, {to_period("closing_date")})
    GROUP BY period
    """


SALES_MONTHLY = f"""
SELECT period AS month, * EXCLUDE (period) FROM ({_funnel_sql(month, "DATE '2027-01-01'", "1 MONTH")})
"""

SALES_WEEKLY = f"""
SELECT period AS week_ending, leads_created, deals_created, created_amount, deals_won, won_amount,
    deals_lost, lost_amount, win_rate_pct AS close_rate_pct,
    sum(won_amount) OVER (ORDER BY period ROWS 3 PRECEDING)::{MONEY} AS won_amount_trailing_4w
FROM ({_funnel_sql(saturday, saturday(TODAY), "7 DAY")})
"""

MARKETING_ATTRIBUTION = f"""
WITH deals AS ({_NON_TEST_DEALS})
SELECT {saturday("dated")} AS week_ending, coalesce(channel, '(unset)') AS marketing_channel,
    marketing_channel IN {MARKETING_CHANNELS} AS is_marketing_sourced,
    {count("step = 'created'")} AS deals_created,
    {sum_or_zero("amount", "step = 'created'")} AS created_amount,
    {count("step = 'won'")} AS deals_won, {sum_or_zero("amount", "step = 'won'")} AS won_amount,
    {count("step = 'lost'")} AS deals_lost,
    {percent("deals_won", "deals_won + deals_lost")} AS close_rate_pct
FROM (SELECT channel, amount, 'created' AS step, created_date AS dated FROM deals
    UNION ALL SELECT channel, amount, outcome, closed_date FROM deals WHERE outcome <> 'open')
WHERE dated IS NOT NULL GROUP BY 1, 2
"""

DEAL_ATTRIBUTION = f"""
SELECT deal_id, created_date,
    CASE WHEN channel = 'EXISTING/REPEAT CLIENT' OR unreviewed AND is_service_call
            THEN 'Existing / repeat clients'
        WHEN channel IN ('REFERRAL - BUILDER/TRADE', 'REFERRAL - CLIENT/WORD-OF-MOUTH',
            'BUSINESS DEVELOPMENT/OUTBOUND') THEN 'Referrals & business dev'
        WHEN channel IN {MARKETING_CHANNELS} THEN 'Marketing & website'
        WHEN channel = 'UNKNOWN/CAN''T DETERMINE' THEN 'Unattributed / unknown'
        WHEN unreviewed THEN 'Not reviewed' ELSE 'Other (unmapped)' END AS channel_group,
    unreviewed AND is_service_call AS channel_inferred, is_service_call, outcome, amount,
    contact_id,
    if(contact_id IS NULL, NULL, min(created_date) OVER (PARTITION BY contact_id))
        AS contact_first_deal_date
FROM (SELECT *, coalesce(channel = 'NOT REVIEWED', true) AS unreviewed FROM ({_NON_TEST_DEALS}))
"""

PAID_MEDIA = f"""
WITH daily AS ({staging.AD_CAMPAIGN_DAILY}), campaigns AS ({staging.AD_CAMPAIGNS})
SELECT report_date, campaign_id,
    coalesce(campaign_name, 'campaign ' || campaign_id) AS campaign_name, channel_type,
    campaign_status, cost, clicks, impressions, interactions, conversions, conversions_value,
    max(daily.loaded_at) OVER () AS data_through
FROM daily LEFT JOIN campaigns USING (campaign_id)
"""

WEBSITE_TRAFFIC = f"""
SELECT session_date, channel_group, source, medium, campaign, count(*) AS sessions,
    {count("is_engaged")} AS engaged_sessions, count(DISTINCT user_pseudo_id) AS users,
    sum(page_views)::BIGINT AS page_views, {count("is_ad_click")} AS ad_click_sessions,
    {count("form OR phone OR booking OR event_names && ['Chat', 'email_link_click']")}
        AS key_event_sessions,
    {count("form")} AS form_sessions, {count("phone")} AS phone_sessions,
    {count("booking")} AS booking_sessions
FROM (SELECT *, 'form_submission' IN event_names AS form,
    'visit_bookings' IN event_names AS booking,
    event_names && ['phone_call', 'phone_link_click'] AS phone FROM ({staging.WEB_SESSIONS}))
GROUP BY ALL
"""

PHONE_INDEX = rf"""
WITH numbers AS (
    SELECT 'lead' AS record_type, id, NULL AS account, {text("Phone")} AS phone
    FROM {latest_records("crm", "leads")}
    UNION ALL SELECT 'account', id, id, {text("Phone")} FROM {latest_records("crm", "accounts")}
    UNION ALL SELECT 'contact', id, {text("Account_Name.id")},
        unnest([{text("Phone")}, {text("Mobile")}])
    FROM {latest_records("crm", "contacts")}
), records AS (
    SELECT DISTINCT sha256('phone-salt:' || right(digits, 10)) AS phone_key, record_type, id,
        account
    FROM (SELECT *, regexp_replace(regexp_replace(lower(phone),
        '(x|ext|ext\.|extension|#) *\d+ *$', ''), '\D', '', 'g') AS digits FROM numbers)
    WHERE regexp_full_match(digits, '1?[2-9]..[2-9]......'))
SELECT phone_key, record_type, id AS record_id,
    count(*) OVER (PARTITION BY phone_key) AS records_sharing_phone,
    coalesce((SELECT list(struct_pack(deal_id, created_date, outcome, amount, is_service_call)
            ORDER BY created_date NULLS FIRST, deal_id)
        FROM ({_NON_TEST_DEALS}) d
        WHERE d.account_id = r.account OR record_type = 'contact' AND d.contact_id = r.id),
        []) AS deals
FROM records r
"""

_FINANCIAL_CTES = f"""
lines AS ({staging.REPORT_LINES}),
posted AS (FROM lines WHERE report = 'ProfitAndLoss' AND line_type = 'account'),
budget AS (FROM ({staging.BUDGET_LINES}) WHERE is_active AND budget_type = 'ProfitAndLoss')
"""

FINANCIAL_STATEMENTS = f"""
WITH {_FINANCIAL_CTES}
SELECT report, month,
    coalesce(month < {THIS_MONTH} AND period_end = last_day(month), false) AS is_complete_month,
    row_seq, section_path, report_group, label, account_id, line_type, amount,
    if(report = 'ProfitAndLoss' AND line_type = 'account', (SELECT {sum_or_zero("b.amount")} FROM budget b
        WHERE b.account_id = l.account_id AND b.month = l.month HAVING count(*) > 0), NULL)
        AS budget_amount
FROM lines l
"""

FINANCIAL_CATEGORIES = f"""
WITH {_FINANCIAL_CTES}, actual AS (
    SELECT *, string_split(section_path, ' > ') AS pieces,
        if(depth <= 1, label, pieces[2]) AS category,
        CASE WHEN depth <= 1 THEN NULL WHEN depth = 2 THEN label ELSE pieces[3] END AS subcategory
    FROM posted WHERE month IS NOT NULL
), places AS (
    FROM actual QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY month DESC,
        row_seq) = 1)
SELECT month, month < {THIS_MONTH} AS is_complete_month, report_group, category, subcategory,
    sum(amount)::{MONEY} AS amount, sum(planned)::{MONEY} AS budget_amount
FROM (SELECT month, report_group, category, subcategory, amount, NULL AS planned FROM actual
    UNION ALL SELECT b.month, report_group, category, subcategory, NULL, b.amount
    FROM budget b JOIN places USING (account_id) WHERE b.month IS NOT NULL)
GROUP BY ALL
"""


def group_total(report: str, group: str) -> str:
    return f"""first(amount ORDER BY depth, row_seq, amount NULLS FIRST)
        FILTER (report = '{report}' AND report_group = '{group}' AND line_type = 'total')"""


def _budget_total_sql(group: str) -> str:
    return sum_or_zero("amount", f"report_group = '{group}'")


FINANCIAL_MONTHLY = f"""
WITH {_FINANCIAL_CTES}, planned AS (
    SELECT month, {_budget_total_sql("Income")} AS budget_income,
        budget_income - {_budget_total_sql("COGS")} AS budget_gross_profit,
        {_budget_total_sql("Expenses")} AS budget_expenses,
        budget_gross_profit - budget_expenses AS budget_net_operating_income,
        budget_net_operating_income + {_budget_total_sql("OtherIncome")} - {_budget_total_sql("OtherExpenses")}
            AS budget_net_income,
        {count("report IS NULL")} AS budget_lines_unplaced
    FROM budget LEFT JOIN (SELECT DISTINCT account_id, report, report_group
    FROM posted) USING (account_id)
    GROUP BY month)
FROM (
    SELECT month, month < {THIS_MONTH} AS is_complete_month,
        {group_total("ProfitAndLoss", "Income")} AS income,
        {group_total("ProfitAndLoss", "COGS")} AS cogs,
        {group_total("ProfitAndLoss", "GrossProfit")} AS gross_profit,
        {group_total("ProfitAndLoss", "Expenses")} AS expenses,
        {group_total("ProfitAndLoss", "NetOperatingIncome")} AS net_operating_income,
        {group_total("ProfitAndLoss", "NetOtherIncome")} AS net_other_income,
        {group_total("ProfitAndLoss", "NetIncome")} AS net_income,
        {group_total("BalanceSheet", "CurrentAssets")} AS current_assets,
        {group_total("BalanceSheet", "CurrentLiabilities")} AS current_liabilities,
        {group_total("BalanceSheet", "BankAccounts")} AS bank_balance,
        {group_total("BalanceSheet", "AR")} AS accounts_receivable,
        {group_total("BalanceSheet", "AP")} AS accounts_payable,
        {group_total("CashFlow", "OperatingActivities")} AS operating_cash_flow,
        {group_total("CashFlow", "CashIncrease")} AS net_cash_change,
        {rounded_ratio("current_assets", "current_liabilities", 2)}::{MONEY} AS current_ratio,
        current_assets - current_liabilities AS working_capital
    FROM lines WHERE line_type = 'total' AND month IS NOT NULL GROUP BY month)
LEFT JOIN planned USING (month)
"""


def _line_amount_sql(
    label: str, line_type: str = "account", report: str = "ProfitAndLoss"
) -> str:
    predicate = (
        f"report = '{report}' AND line_type = '{line_type}' AND label = '{label}'"
    )
    return f"max(amount) FILTER ({predicate})"


def _total_or_line_amount_sql(label: str) -> str:
    totals = f"greatest({_line_amount_sql(f'Total {label}', 'total')}, {_line_amount_sql(label, 'total')})"
    return f"coalesce({totals}, {_line_amount_sql(label)})"


def _margin_pct_sql(sales: str, *cost_labels: str) -> str:
    return percent(
        " - ".join(
            [
                sales,
                *(
                    f"coalesce({_total_or_line_amount_sql(label)}, 0)"
                    for label in cost_labels
                ),
            ]
        ),
        sales,
    )


_MONITORING_INCOME = "Security Monitoring Income"
FINANCIAL_MARGINS = f"""
SELECT month, {percent("gross_profit", "income")} AS gross_margin_pct,
    {_total_or_line_amount_sql("Merchandise Sales")} AS sales_merchandise, {_total_or_line_amount_sql("Parts Sales")} AS sales_parts,
    {_total_or_line_amount_sql("Service Sales")} AS sales_services,
    {percent("sales_merchandise", "income")} AS material_mix_pct,
    {percent("sales_parts", "income")} AS parts_mix_pct,
    {percent("sales_services", "income")} AS labor_mix_pct,
    {_margin_pct_sql("sales_merchandise", "Merchandise Cost", "Legacy Cost")} AS equipment_margin_pct,
    {_margin_pct_sql("sales_parts", "Parts Cost")} AS parts_margin_pct,
    {_margin_pct_sql("sales_services", "Direct Labor", "Outsourced Labor")} AS labor_margin_pct,
    {percent(_line_amount_sql(f"Total {_MONITORING_INCOME}", "total"), _line_amount_sql(_MONITORING_INCOME))} AS monitoring_margin_pct,
    {_line_amount_sql("CUSTOMER DEPOSITS", report="BalanceSheet")} AS customer_deposits
FROM ({FINANCIAL_MONTHLY}) JOIN ({staging.REPORT_LINES}) USING (month)
GROUP BY month, gross_profit, income
"""

PROJECT_MARGIN = f"""
WITH matched AS (
    SELECT *, (SELECT id FROM {latest_records("ledger", "customer")}
        WHERE {normalize_text(text("DisplayName"))} = {normalize_text("client_name")}
        ORDER BY TRY_CAST(id AS HUGEINT), id LIMIT 1) AS customer_id
    FROM ({staging.PROJECT_RECORDS}) WHERE entity = 'projects'
), billed AS (
    SELECT party_id AS customer_id, {sum_or_zero("total_amount")} AS invoiced, {sum_or_zero("balance")} AS owed
    FROM ({staging.LEDGER_DOCUMENTS}) WHERE entity = 'invoice' GROUP BY ALL)
SELECT record_id AS project_id, client_name, status, price AS quoted_price,
    NULL::{MONEY} AS quoted_margin, customer_id,
    nullif(count(customer_id) OVER (PARTITION BY customer_id), 0) AS customer_project_count,
    invoiced AS invoiced_to_date, invoiced - owed AS collected_to_date, owed AS ar_balance
FROM matched LEFT JOIN billed USING (customer_id)
"""

JOB_COSTING = f"""
WITH proposals AS (
    SELECT project_id AS id, quote_number, sold_price AS price, sold_cost AS cost,
        sold_product_cost AS product_cost
    FROM ({staging.PROJECT_PROPOSALS})
), bought AS (
    SELECT project_id AS project, count(DISTINCT purchase_order_id) AS purchase_orders,
        sum(line_cost)::{MONEY} AS spent
    FROM ({staging.ORDER_LINES}) GROUP BY ALL
), numbered AS (
    SELECT {trim(text("QB_Estimate_Num"))} AS quote_number, count(*) AS deals,
        if(deals = 1, min(deal_id), NULL) AS deal, min({number("FO_Hours_Sold")}) AS hours_sold
    FROM ({_NON_TEST_DEALS}) GROUP BY 1
), worked AS (
    SELECT deal, count(deal_id) AS job_visits, coalesce(sum(man_hours), 0) AS hours
    FROM numbered LEFT JOIN ({JOB_VISITS}) ON deal_id = deal GROUP BY deal)
SELECT j.id AS project_id, quote_number, price::{MONEY} AS sold_price, cost::{MONEY} AS sold_cost,
    {percent("price - cost", "price")} AS sold_margin_pct, cost > price AS cost_above_price,
    spent AS actual_equipment_cost, purchase_orders,
    (spent - product_cost)::{MONEY} AS equipment_cost_over_sold,
    CASE WHEN proposals.id IS NULL THEN 'no proposal' WHEN quote_number IS NULL THEN
        'no quote number'
        WHEN deals IS NULL THEN 'no deal with this estimate number'
        WHEN deals > 1 THEN 'several deals' ELSE 'linked' END AS link_status,
    deal AS deal_id, job_visits, hours::{MONEY} AS hours_worked,
    (hours - hours_sold)::{MONEY} AS hours_over_sold
FROM {latest_records("projects", "v2_projects")} j LEFT JOIN proposals ON proposals.id = j.id
LEFT JOIN bought ON project = j.id LEFT JOIN numbered USING (quote_number) LEFT
JOIN worked USING (deal)
"""

PROJECT_RECEIVABLES = f"""
WITH payments AS (
    SELECT id, {day("TxnDate")} AS paid_on, {number("TotalAmt")} AS paid,
        {text("CustomerRef.name")} AS payer
    FROM {latest_records("ledger", "payment")})
SELECT item_id AS invoice_id, project_id, {text("clientName")} AS client_name, status, open_balance,
    coalesce(status = 'Overdue' OR due_date < {TODAY}, false) AS is_past_due,
    ({TODAY} - coalesce(due_date, billing_date, shared_date))::INT AS age_days,
    count(payments.id) AS same_amount_payments, min(paid_on) AS payment_date,
    first(payer ORDER BY paid_on, payments.id) AS payment_customer,
    CASE WHEN same_amount_payments > 0 THEN 'check_quickbooks' WHEN status = 'Draft' THEN 'not_sent'
        ELSE 'collect' END AS next_step
FROM ({staging.PROJECT_BILLING}) LEFT JOIN {latest_records("projects", "v2_projects")} j
    ON j.id = project_id
LEFT JOIN payments ON abs(paid - amount) < 0.01
    AND paid_on >= coalesce(billing_date, shared_date, DATE '2000-01-01') - 7
WHERE kind = 'invoice' AND NOT is_archived AND open_balance > 0.5
    AND status IN ('Draft', 'Sent', 'Due', 'Overdue')
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

RECEIVABLES_GOAL = f"""
WITH ancient AS (
    FROM ({staging.LEDGER_DOCUMENTS})
    WHERE entity = 'invoice' AND balance > 0 AND {TODAY} - due_date > 365)
SELECT as_of_date, ar_total, ar_over_90, {percent("ar_over_90", "ar_total")} AS ar_over_90_pct,
    {percent("collected_last_90d", "invoiced_last_90d")} AS collected_90d_pct,
    (ar_over_90 - 25000)::{MONEY} AS gap_to_ceiling, ar_over_90 <= 25000 AS is_met,
    (SELECT {sum_or_zero("balance")} FROM ancient) AS ar_over_one_year,
    (SELECT count(*) FROM ancient) AS invoices_over_one_year
FROM ({CASH})
"""

NET_INCOME_GOAL = f"""
SELECT month, is_complete_month, net_income, budget_net_income,
    if(is_complete_month, net_income - budget_net_income, NULL) AS gap, gap >= 0 AS is_met,
    sum(net_income) FILTER (is_complete_month) OVER so_far::{MONEY} AS net_income_ytd,
    sum(budget_net_income) FILTER (is_complete_month) OVER so_far::{MONEY} AS budget_ytd
FROM ({FINANCIAL_MONTHLY}) WHERE month >= DATE '2025-01-01'
WINDOW so_far AS (PARTITION BY year(month) ORDER BY month)
"""

WON_REVENUE_GOAL = f"""
SELECT month, ['complete', 'current', 'future'][2 + sign(month - {THIS_MONTH})] AS period,
    won_amount, deals_won, if(period = 'future', NULL, won_amount - 400000)::{MONEY} AS gap,
    if(period = 'complete', gap >= 0, NULL) AS is_met,
    if(period = 'complete', 0, open_expected_closing)::{MONEY} AS forecast_expected,
    if(period = 'complete', open_expected_closing, 0)::{MONEY} AS overdue_expected
FROM ({SALES_MONTHLY}) WHERE month BETWEEN DATE '2025-10-01' AND DATE '2026-12-01'
"""

SUBSCRIPTION_LEAK_GOAL = f"""
SELECT finding, count(*) AS accounts, count(DISTINCT customer_id) AS households,
    sum(a.monthly_cost)::{MONEY} AS monthly_cost,
    {count("a.monthly_cost IS NULL")} AS accounts_cost_unknown,
    {count("match_via = 'name'")} AS matched_by_name_only,
    {count("NOT name_overlaps")} AS name_does_not_overlap
FROM ({SUBSCRIPTION_AUDIT}) a
WHERE finding IN ('BILLED_NO_SUBSCRIPTION', 'BILLED_DUPLICATE_PROFILE') GROUP BY finding
"""

RECORD_DEALS = f"""
SELECT record_type, record_id, deal_id, created_date, outcome, amount, is_service_call
FROM (UNPIVOT (SELECT *, account_id AS account, contact_id AS contact FROM ({_NON_TEST_DEALS}))
    ON account, contact INTO NAME record_type VALUE record_id)
"""

LABOR_UTILIZATION = f"""
WITH paid AS (SELECT *, {saturday("work_date")} AS week_ending FROM ({staging.TIMECARD_HOURS})),
    weeks AS (SELECT
        unnest(generate_series(min(week_ending), max(week_ending), INTERVAL 7 DAY))::DATE
        AS week_ending FROM paid),
    visits AS (SELECT {saturday("started_on")} AS week_ending, man_hours FROM ({JOB_VISITS}))
SELECT week_ending, count(DISTINCT [first_name, last_name]) FILTER (is_time_on_clock) AS employees,
    {sum_or_zero("hours", "is_time_on_clock")} AS clock_hours,
    {sum_or_zero("hours", "pay_item = 'Overtime'")} AS overtime_hours,
    {sum_or_zero("hours", "NOT is_time_on_clock")} AS other_hours,
    job_visits, job_hours,
    {percent("job_hours", sum_or_zero("hours", "is_time_on_clock"))} AS utilization_pct
FROM (SELECT week_ending, count(v.week_ending) AS job_visits, {sum_or_zero("man_hours")} AS job_hours
    FROM weeks LEFT JOIN visits v USING (week_ending) GROUP BY ALL)
LEFT JOIN paid USING (week_ending) GROUP BY week_ending, job_visits, job_hours
"""

_profit_and_loss_amount_sql = "max(amount) FILTER ((report, line_type, label) = ('ProfitAndLoss', '{}', '{}'))".format
MONTH_END_CLOSE = f"""
WITH jobs AS (SELECT tab_month AS month, {count("NOT is_superseded")} AS deferred_jobs,
        sum(amount_to_defer) FILTER (NOT is_superseded) AS inventory_deferred
        FROM ({staging.INVENTORY_DEFERRALS}) GROUP BY ALL),
    totals AS (SELECT tab_month AS month, {count("NOT ties")} AS totals_not_tied
        FROM ({staging.DEFERRAL_CHECKS}) GROUP BY ALL),
    discounts AS (SELECT month, sum(deferred_month_total) AS discounts_deferred,
        sum(amortization_month_total) AS discounts_amortized, sum(balance_check) AS discount_balance
        FROM ({staging.DISCOUNT_SCHEDULE}) GROUP BY ALL),
    booked AS (SELECT month, {_profit_and_loss_amount_sql("account", "Security Monitoring Income")} AS monitoring_gross,
        {_profit_and_loss_amount_sql("account", "Security Discounts")} AS discounts_booked,
        {_profit_and_loss_amount_sql("total", "Total Security Monitoring Income")} AS monitoring_net
        FROM ({staging.REPORT_LINES}) GROUP BY ALL),
    months AS (SELECT month FROM ({FINANCIAL_MONTHLY}) UNION SELECT month FROM jobs
        UNION SELECT month FROM totals UNION SELECT month FROM discounts)
SELECT month, coalesce(deferred_jobs, 0) AS deferred_jobs, inventory_deferred,
    inventory_deferred - (SELECT last.inventory_deferred FROM jobs last
        WHERE last.month = months.month - INTERVAL 1 MONTH) AS inventory_change,
    coalesce(totals_not_tied, 0) AS totals_not_tied, discounts.* EXCLUDE (month),
    booked.* EXCLUDE (month)
FROM months LEFT JOIN jobs USING (month) LEFT JOIN totals USING (month)
LEFT JOIN discounts USING (month) LEFT JOIN booked USING (month) WHERE month IS NOT NULL
"""

SALES_HISTORY = f"""
WITH customers AS ({staging.LEDGER_CUSTOMERS}),
    old AS (SELECT *, (SELECT customer_id FROM customers
            WHERE {normalize_text("display_name")} = {normalize_text("customer_name")}
            ORDER BY TRY_CAST(customer_id AS HUGEINT), customer_id LIMIT 1) AS customer_id
        FROM ({staging.LEGACY_SALES_LINES}) WHERE line_date < DATE '2022-04-01'),
    lines AS (SELECT customer_id, if(customer_id IS NULL, {normalize_text("customer_name")}, NULL)
            AS unmatched_name, line_date AS sold_on, amount, true AS is_old FROM old
        UNION ALL SELECT party_id, NULL, txn_date, amount, false FROM ({staging.LEDGER_LINES})
        WHERE entity = 'invoice' AND txn_date >= DATE '2022-04-01')
SELECT customer_id, unmatched_name, year(sold_on) AS sales_year, display_name,
    count(*) AS line_count, {sum_or_zero("amount", "is_old")} AS legacy_amount,
    {sum_or_zero("amount", "NOT is_old")} AS ledger_amount,
    sum({sum_or_zero("amount")}) OVER (buyer ORDER BY sales_year) AS amount_to_date,
    min(min(sold_on)) OVER buyer AS first_sale_date
FROM lines LEFT JOIN customers USING (customer_id) GROUP BY 1, 2, 3, 4
WINDOW buyer AS (PARTITION BY customer_id, unmatched_name)
"""

COST_PER_DEAL = f"""
SELECT *, {rounded_ratio("ad_cost", "paid_sessions", 2)}::{MONEY} AS cost_per_session,
    {rounded_ratio("ad_cost", "deals_created", 2)}::{MONEY} AS cost_per_deal,
    {rounded_ratio("ad_cost", "deals_won", 2)}::{MONEY} AS cost_per_win
FROM (
    SELECT month, ad_cost, clicks, paid_sessions, paid_lead_sessions,
        count(deal_id) AS deals_created,
        {count("contact_first_deal_date >= month")} AS new_client_deals,
        {count("outcome = 'won'")} AS deals_won, {sum_or_zero("amount", "outcome = 'won'")} AS won_amount
    FROM (SELECT {month("report_date")} AS month, {sum_or_zero("cost")} AS ad_cost,
        {sum_or_zero("clicks", as_type="BIGINT")} AS clicks FROM ({PAID_MEDIA}) GROUP BY ALL)
    LEFT JOIN (SELECT {month("session_date")} AS month,
        {sum_or_zero("sessions", "channel_group = 'Paid Search'", "BIGINT")} AS paid_sessions,
        {sum_or_zero("key_event_sessions", "channel_group = 'Paid Search'", "BIGINT")}
            AS paid_lead_sessions
        FROM ({WEBSITE_TRAFFIC}) GROUP BY ALL) USING (month)
    LEFT JOIN ({DEAL_ATTRIBUTION})
        ON {month("created_date")} = month AND channel_group = 'Marketing & website'
    GROUP BY 1, 2, 3, 4, 5)
"""
