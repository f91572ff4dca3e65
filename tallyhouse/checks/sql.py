"""Reference SQL for cross-checking the data quality checks that gate a build."""

from functools import partial

from tallyhouse.functions.sql import (
    MONEY,
    TODAY,
    count,
    month,
    rounded_ratio,
    sum_or_zero,
    to_utc,
)
from tallyhouse.marts.sql import group_total
from tallyhouse.matching.sql import VENDOR_ROSTER
from tallyhouse.staging.sql import (
    ALL_LANDED,
    DISCOUNT_SCHEDULE,
    REPORT_LINES,
    VENDOR_CHARGES,
)

FEED_FRESHNESS = f"""
SELECT *, ({TODAY} - newest::DATE)::INT AS age_days,
    if(source_name = 'vendor' AND entity IN ('support_accounts', 'station_statement_lines'), 45, 3)
        AS max_age_days,
    coalesce(newest < TIMESTAMP '2026-10-14 09:15:00' - to_days(max_age_days), true) AS is_stale,
    CASE WHEN NOT is_stale THEN NULL
        WHEN max_age_days = 45 THEN
            'Put the vendor''s latest statement or invoice in its drop folder.'
        WHEN source_name IN ('web',
        'ads') THEN 'Check that the platform''s daily export still runs.'
        ELSE 'Find out why the ' || source_name || ' ingest stopped, and run it again.' END
            AS remedy
FROM (
    SELECT source_name, entity, {to_utc("max(_loaded_at)")} AS newest
    FROM (SELECT source_name, entity, _loaded_at FROM ({ALL_LANDED})
        UNION ALL SELECT source_name, entity, ran_at FROM ingest_log)
    WHERE source_name <> 'vendor' OR entity NOT IN ('device_accounts', 'device_charges',
        'station_accounts', 'station_status', 'station_recurring', 'legacy_files',
        'legacy_sales_lines', 'file_manifest')
    GROUP BY ALL
    UNION ALL SELECT 'web', 'events', make_timestamp(max(event_timestamp))
    FROM web_events WHERE regexp_full_match(shard_suffix, '[0-9]{{8}}')
    UNION ALL SELECT 'ads', 'stats', {to_utc("max(partition_time)")} FROM ad_stats
    UNION ALL SELECT 'ads', 'campaigns', {to_utc("max(partition_time)")} FROM ad_campaigns)
"""

_profit_and_loss_total = partial(group_total, "ProfitAndLoss")
_balance_sheet_total = partial(group_total, "BalanceSheet")
_NET_INCOME = "max(amount) FILTER (line_type = 'account' AND label = 'Net Income' AND report = '{}')".format

STATEMENT_DIFFERENCES = f"""
WITH lines AS (
    SELECT * REPLACE (coalesce(amount, 0) AS amount) FROM ({REPORT_LINES}) WHERE month IS NOT NULL
), months AS (
    SELECT month, {_profit_and_loss_total("Income")} - {_profit_and_loss_total("COGS")} AS margin,
        {_profit_and_loss_total("GrossProfit")} AS gross,
        {_profit_and_loss_total("Expenses")} AS expenses, {_profit_and_loss_total("NetOperatingIncome")} AS operating,
        {_profit_and_loss_total("OtherIncome")} - {_profit_and_loss_total("OtherExpenses")} AS sundry,
        {_profit_and_loss_total("NetOtherIncome")} AS other, {_profit_and_loss_total("NetIncome")} AS net,
        {_NET_INCOME("CashFlow")} AS cash_net, {_NET_INCOME("BalanceSheet")} AS sheet_net,
        {_balance_sheet_total("TotalAssets")} AS assets, {_balance_sheet_total("TotalLiabilitiesAndEquity")} AS claims
    FROM lines GROUP BY month
), sides (check_name, month, computed, printed) AS (
    SELECT 'gross_profit', month, margin, gross FROM months
    UNION ALL SELECT 'operating_income', month, gross - expenses, operating FROM months
    UNION ALL SELECT 'other_income', month, sundry, other FROM months
    UNION ALL SELECT 'net_income', month, operating + other, net FROM months
    UNION ALL SELECT 'cash_flow', month, net, cash_net FROM months
    UNION ALL SELECT 'year_to_date', month, sum(net) OVER (PARTITION BY year(month) ORDER BY month),
        sheet_net FROM months
    UNION ALL SELECT 'balance', month, assets, claims FROM months
    UNION ALL SELECT 'accounts:' || report || ':' || report_group AS name, month,
        sum(amount) FILTER (line_type = 'account') AS added,
        first(amount ORDER BY depth, row_seq, amount) FILTER (line_type = 'total') AS stated
    FROM lines GROUP BY ALL
    HAVING added + stated IS NOT NULL AND name <> 'accounts:CashFlow:OperatingActivities')
SELECT check_name, month, s.computed::{MONEY} AS computed, s.printed::{MONEY} AS printed,
    (coalesce(s.computed, 0) - coalesce(s.printed, 0))::{MONEY} AS difference
FROM sides s WHERE abs(difference) > 0.01
"""

EXPECTED_FEEDS = f"""
WITH feeds AS (SELECT source_name, unnest(regexp_split_to_array(entities, '\\s+')) AS entity
        FROM (VALUES ('crm', 'accounts contacts deals leads meetings'),
            ('billing', 'customers subscriptions'),
            ('ledger', 'account bill budgets customer estimate invoice item payment purchase
                purchaseorder report_lines vendor'),
            ('projects', 'opportunities projects quotes v2_projects v2_project_proposals
                v2_purchase_orders v2_project_billing'),
            ('vendor', 'device_customers support_accounts station_statement_lines deferral_lines
                deferral_checks discount_schedule'),
            ('web', 'events'), ('ads', 'stats campaigns')) t(source_name, entities)),
    days AS (SELECT unnest([DATE '2026-07-01', DATE '2026-10-01', {TODAY}]) AS checked_on),
    signs AS (SELECT source_name, entity, {to_utc("_loaded_at")} AS seen_at, NULL AS run_id
        FROM ({ALL_LANDED})
        UNION ALL SELECT source_name, entity, {to_utc("ran_at")}, run_id FROM ingest_log
        UNION ALL SELECT 'web', 'events', make_timestamp(event_timestamp), NULL
        FROM web_events WHERE regexp_full_match(shard_suffix, '[0-9]{{8}}')
        UNION ALL SELECT 'ads', 'stats', {to_utc("partition_time")}, NULL FROM ad_stats
        UNION ALL SELECT 'ads', 'campaigns', {to_utc("partition_time")}, NULL FROM ad_campaigns)
SELECT checked_on, f.source_name, f.entity, count(seen_at) FILTER (run_id IS NULL) AS landed_rows,
    min(seen_at) FILTER (run_id IS NULL) AS first_landed_at, count(DISTINCT run_id) AS logged_runs,
    CASE WHEN landed_rows > 0 THEN 'landed' WHEN logged_runs > 0 THEN 'ran_empty' ELSE 'missing' END
        AS status
FROM (FROM feeds, days) f LEFT JOIN signs s ON (s.source_name, s.entity) = (f.source_name, f.entity)
    AND seen_at <= checked_on + TIME '09:15:00'
GROUP BY 1, 2, 3
"""

DEVICE_BILL = f"""
WITH charges AS (FROM ({VENDOR_CHARGES})
        WHERE entity = 'device_charges' AND account_no IS NOT NULL AND charge_date IS NOT NULL),
    latest AS (SELECT {month("max(charge_date)")} AS billed_month FROM charges WHERE is_recurring),
    accounts AS (
        SELECT account_no, (FROM latest) AS billed_month,
            CASE is_active WHEN true THEN 'Active' WHEN false THEN 'Pending Termination' END
                AS vendor_status,
            monthly_cost AS plan_price, {count("is_recurring")} AS recurring_charges,
            {sum_or_zero("amount", "is_recurring")} AS recurring_amount,
            {sum_or_zero("amount", "NOT is_recurring")} AS one_off_amount
        FROM (FROM charges WHERE {month("charge_date")} = (FROM latest))
        FULL JOIN (FROM ({VENDOR_ROSTER}) WHERE vendor = 'device') USING (account_no)
        GROUP BY account_no, is_active, monthly_cost)
SELECT *, if(recurring_charges > 0, recurring_amount - plan_price, NULL) AS difference,
    CASE WHEN vendor_status IS NULL THEN 'not_in_roster'
        WHEN recurring_charges = 0 THEN 'not_billed'
        WHEN plan_price IS NULL THEN 'no_price' WHEN difference = 0 THEN 'agrees' ELSE 'differs' END
        AS result
FROM accounts
"""

SCHEDULE_GAPS = f"""
WITH months AS (FROM ({DISCOUNT_SCHEDULE}) WHERE month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, month ORDER BY sheet_row) = 1)
SELECT m.file_id, m.month,
    {rounded_ratio("36 * m.discount_3yr - m.deferred_3yr", "36", 2)}::{MONEY} AS share_3yr_gap,
    {rounded_ratio("60 * m.discount_5yr - m.deferred_5yr", "60", 2)}::{MONEY} AS share_5yr_gap,
    m.deferred_cumulative - (last.deferred_cumulative + m.deferred_month_total) AS deferred_gap,
    m.amortized_cumulative - (last.amortized_cumulative + m.amortization_month_total)
        AS amortized_gap,
    m.balance_check - (m.deferred_cumulative - m.amortized_cumulative) AS balance_gap,
    coalesce(greatest(abs(share_3yr_gap), abs(share_5yr_gap), abs(deferred_gap), abs(amortized_gap),
        abs(balance_gap)) <= 0.01, true) AS ties
FROM months m LEFT JOIN months last
    ON last.file_id IS NOT DISTINCT FROM m.file_id AND last.month = m.month - INTERVAL 1 MONTH
"""
