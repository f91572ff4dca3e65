"""Reference SQL for cross-checking the dashboard metrics."""

from tallyhouse.functions.sql import (
    MONEY,
    RATE,
    TODAY,
    count,
    latest_records,
    day,
    safe_divide,
    equals,
    month,
    number,
    percent,
    saturday,
    week_ending_series,
    text,
    time,
    sum_or_zero,
    trim,
)
from tallyhouse.marts.sql import CHANNEL, JOB_VISITS, MARKETING_CHANNELS
from tallyhouse.staging.sql import DEALS_WITH_PAYLOAD, SUBSCRIPTIONS


def _tier(value: str, *bounds: int) -> str:
    exceeded_count = " + ".join(f"({value} > {bound})::INT" for bound in bounds)
    return f"if({value} >= 0, 1 + {exceeded_count}, 6)"


def _week_number(value: str) -> str:
    return f"((dayofyear({value}) - 1 + dayofweek(date_trunc('year', {value}))) // 7 + 1)::INT"


_DEALS = rf"""
SELECT *, {text("Deal_Name")} AS deal_name,
    CASE WHEN stage = 'RFP Sent' THEN 'won' WHEN stage IN ('Closed Won - Cash and Carry',
        'Tentatively_Scheduled', 'Finish Out Complete', 'Closed Lost') THEN 'open'
        ELSE outcome END AS shown,
    shown = 'won' AS won, shown = 'lost' AS lost, {equals("Commercial", "Yes")} AS commercial,
    {equals("Built_Using_Packages", "true")} AS packaged, {number("FO_Hours_Sold")} AS sold_hours,
    (coalesce(closing_date, {TODAY}) - created_date)::INT AS age_days,
    greatest(TRY_CAST(regexp_extract({text("Labor_Needed")}, '(\d+) Man', 1) AS INT), 1) AS crew,
    ceil(sold_hours / crew / 8)::BIGINT AS man_days,
    coalesce(probability = 100 AND (contains({text("Alarm_Monitoring_Plan")}, '$')
        OR regexp_matches({text("Pick_Service_Plan")}, '[$]|Prepaid')), false) AS is_recurring
FROM ({DEALS_WITH_PAYLOAD})
"""

DEAL_PROFILES = f"""
SELECT deal_id, age_days, {_tier("age_days", 60, 120, 180, 360)} AS age_tier,
    {_tier("amount", 10_000, 20_000, 30_000, 40_000)} AS amount_tier,
    if(probability < 100, expected_revenue * 0.003, 0)::{RATE} AS labor_hours, man_days,
    is_recurring,
    CASE len(used) WHEN 0 THEN 'none' WHEN 1 THEN used[1] ELSE 'combined' END AS activity_mix,
    if({CHANNEL} IN {MARKETING_CHANNELS}, amount, 0)::{MONEY} AS marketing_amount
FROM (SELECT *, list_distinct([if({number("Tasks_Involved")} = 1, 'tasks', NULL),
        if({number("Events_Involved")} = 1, 'events', NULL),
        if({number("Calls_Involved")} = 1, 'calls', NULL)]) AS used
    FROM ({_DEALS}))
"""

DEAL_OUTCOMES = f"""
SELECT owner_name, year(created_date)::INT AS created_year, {count("won")} AS won_deals,
    {count("lost")} AS lost_deals, {count("shown = 'open'")} AS open_deals,
    {sum_or_zero("amount", "won")} AS won_amount, {sum_or_zero("amount", "lost")} AS lost_amount,
    {sum_or_zero("amount", "shown = 'open'")} AS open_amount,
    {safe_divide("100 * won_deals", "won_deals + lost_deals")} AS win_rate_pct,
    {safe_divide("100 * lost_deals", "won_deals + lost_deals")} AS loss_rate_pct,
    avg(amount) FILTER (won) AS avg_won_size, avg(age_days) FILTER (won OR lost) AS avg_cycle_days,
    {safe_divide("100 * won_amount", "sum(expected_revenue)")} AS won_vs_expected_pct,
    {percent(count("packaged"), count("amount > 160"), 2)} AS package_pct
FROM ({_DEALS}) GROUP BY 1, 2
"""

SALES_FORECAST = f"""
SELECT {TODAY} AS as_of_date, {count("won AND recent")} AS won_365d,
    {count("lost AND recent")} AS lost_365d,
    {count("created_date > DATE '2025-10-14'")} AS created_365d,
    {count(f"shown = 'open' AND closing_date BETWEEN {TODAY} AND DATE '2027-01-11'")}
        AS open_next_90d,
    {safe_divide("100 * won_365d", "won_365d + lost_365d")} AS win_rate_pct,
    avg(amount) FILTER (won AND recent) AS avg_won_size,
    win_rate_pct / 100 * open_next_90d AS predicted_wins,
    predicted_wins * avg_won_size AS predicted_open_revenue,
    win_rate_pct / 100 * avg_won_size * created_365d * 90 / 365 AS predicted_new_business
FROM (SELECT *, closing_date > DATE '2025-10-14' AS recent FROM ({_DEALS}))
"""

ACTIVITY_WIN_RATES = f"""
SELECT activity_mix, count(*) AS deals, {count("won")} AS won_deals,
    100 * won_deals / deals AS win_rate_pct, 100 * deals / sum(deals) OVER () AS share_pct
FROM ({_DEALS}) JOIN ({DEAL_PROFILES}) USING (deal_id) GROUP BY 1
"""

LEAD_CONVERSION = f"""
SELECT lead_source, count(DISTINCT lead) AS leads, count(deal) AS conversions,
    100 * conversions / leads AS conversion_pct,
    {safe_divide("coalesce(sum(days), 0)", "conversions")} AS days_per_conversion,
    coalesce(sum(days), 0) / leads AS days_per_lead
FROM (SELECT {text("Lead_Source", "l.p")} AS lead_source, l.id AS lead, d.id AS deal,
        {time("Created_Time", "d.p")}::DATE - {time("Created_Time", "l.p")}::DATE AS days
    FROM {latest_records("crm", "leads")} l
    LEFT JOIN {latest_records("crm", "deals")} d ON {text("Converted_From_Lead", "d.p")} = l.id)
GROUP BY 1
"""

ANNUALIZED_RUN_RATE = f"""
SELECT created_year, week_number, won_amount,
    52 * sum(won_amount) OVER so_far / week_number AS sales_run_rate,
    52 * sum(commercial_amount) OVER so_far / week_number AS commercial_run_rate, recurring_pct,
    lag(recurring_pct) OVER (ORDER BY created_year, week_number) AS previous_recurring_pct
FROM (SELECT year(created_date)::INT AS created_year, {_week_number("created_date")} AS week_number,
        {sum_or_zero("amount", "won")} AS won_amount,
        {sum_or_zero("amount", "won AND commercial")} AS commercial_amount,
        100 * {safe_divide(count("is_recurring"), count("won"))} AS recurring_pct
    FROM ({_DEALS}) WHERE created_date IS NOT NULL GROUP BY 1, 2)
WINDOW so_far AS (PARTITION BY created_year ORDER BY week_number)
"""

COMMERCIAL_OPEN_DEALS = f"""
SELECT owner_name, deal_name, stage, probability, amount, count(*) AS deals,
    {sum_or_zero("amount")} AS total_amount, {sum_or_zero("expected_revenue")} AS expected_revenue
FROM ({_DEALS}) WHERE commercial AND probability BETWEEN 1 AND 99 GROUP BY 1, 2, 3, 4, 5
"""

CLOSED_REVENUE = f"""
SELECT deal_id, deal_name, owner_name, stage, closing_date,
    {saturday("closing_date")} AS week_ending, amount
FROM ({_DEALS}) WHERE probability = 100 AND {equals("Test_Record", "false")}
    AND closing_date BETWEEN DATE '2025-04-14' AND {TODAY}
"""

WON_REVENUE_DIFFERENCES = f"""
WITH sides AS (
    SELECT *, outcome = 'won' AND NOT is_test AS mart,
        definition = 'stage_list' OR {equals("Test_Record", "false")} AS is_real,
        coalesce(if(definition = 'stage_list', won, probability = 100), false) AND is_real
            AND closing_date IS NOT NULL AS dashboard
    FROM ({_DEALS}), (VALUES ('probability'), ('stage_list')) definitions(definition)
    WHERE closed_date BETWEEN DATE '2025-05-01' AND DATE '2026-09-30')
SELECT definition, date_trunc('month', closed_date)::DATE AS month,
    CASE WHEN mart AND dashboard THEN 'agrees' WHEN closing_date IS NULL THEN 'no_closing_date'
        WHEN is_test OR NOT is_real THEN 'test_flag' ELSE 'won_rule' END AS cause,
    count(*) FILTER (mart) AS mart_deals,
    coalesce(sum(amount) FILTER (mart), 0)::{MONEY} AS mart_amount,
    count(*) FILTER (dashboard) AS dashboard_deals,
    coalesce(sum(amount) FILTER (dashboard), 0)::{MONEY} AS dashboard_amount,
    (mart_amount - dashboard_amount)::{MONEY} AS difference
FROM sides WHERE mart OR dashboard GROUP BY 1, 2, 3
"""

WRITTEN_BUSINESS = f"""
SELECT deal_id, deal_name, owner_name, stage,
    coalesce({day("DE_Completed")}, {day("DE_Complete_Date")}) AS design_completed_on,
    {saturday("design_completed_on")} AS week_ending, amount
FROM ({_DEALS}) WHERE {equals("DE_Used", "Yes")} AND design_completed_on IS NOT NULL
"""

_CLOSED_THIS_YEAR = (
    "year(closing_date) = year(week_ending) AND closing_date <= week_ending"
)
WEEKLY_SNAPSHOTS = f"""
WITH history AS (
    SELECT *, changed::DATE AS dated,
        lead(changed::DATE) OVER (PARTITION BY deal_id ORDER BY changed, history_id) AS next_dated
    FROM (SELECT id AS history_id, {text("Deal_Id")} AS deal_id, {text("Stage")} AS stage,
            {number("Probability")}::INT AS probability,
            {number("Expected_Revenue")}::{MONEY} AS revenue, {time("Modified_Time")} AS changed
        FROM {latest_records("crm", "stage_history")})
    WHERE changed IS NOT NULL)
SELECT week_ending, deal_id, history_id, h.stage, h.probability, revenue AS expected_revenue,
    if(h.probability < 100, revenue, NULL) AS open_revenue,
    (open_revenue * 0.0033)::{RATE} AS open_hours,
    if(h.probability = 100 AND {_CLOSED_THIS_YEAR}, revenue, NULL) AS accrued_revenue
FROM history h JOIN ({DEALS_WITH_PAYLOAD}) USING (deal_id)
JOIN {week_ending_series("DATE '2025-04-19'")} ON created_date BETWEEN DATE '2023-01-01' AND week_ending
WHERE h.probability > 0 AND (
    next_dated > {saturday("dated")} AND week_ending BETWEEN dated AND next_dated
    OR next_dated IS NULL AND dated < week_ending AND h.probability <= 100)
"""
_SNAPSHOTS = f"({WEEKLY_SNAPSHOTS}) s JOIN ({_DEALS}) d USING (deal_id)"

_CLOSED_THIS_WEEK = "closing_date BETWEEN week_ending - 6 AND week_ending"
_PACKAGEABLE = (
    f"{_CLOSED_THIS_WEEK} AND s.probability = 100 AND s.expected_revenue >= 221"
)
WEEKLY_RUN_RATES = f"""
SELECT week_ending, {_week_number("week_ending")} AS week_number,
    52 * {sum_or_zero("accrued_revenue")} / week_number AS sales_run_rate,
    52 * {sum_or_zero("accrued_revenue", "commercial")} / week_number AS commercial_run_rate,
    {count(f"{_CLOSED_THIS_YEAR} AND is_recurring")} AS recurring_deals,
    {safe_divide("100 * recurring_deals", count(_CLOSED_THIS_YEAR))} AS recurring_pct,
    100 * (recurring_deals / week_number * 52 / 12) / 28 AS recurring_run_rate,
    {count(f"{_CLOSED_THIS_WEEK} AND is_recurring")} AS weekly_recurring_deals,
    {percent(count(f"{_PACKAGEABLE} AND packaged"), count(_PACKAGEABLE), 2)} AS packaged_pct
FROM {_SNAPSHOTS} GROUP BY week_ending
"""

WEEKLY_DELIVERY = f"""
SELECT week_ending, count(*) AS jobs,
    100 * {safe_divide(count("man_days >= days"), "count(man_days)")} AS on_time_pct,
    {sum_or_zero("hours")} AS hours_spent, {sum_or_zero("sold_hours", "d.probability = 100")} AS hours_sold,
    {safe_divide("100 * hours_spent", "hours_sold")} AS actual_vs_billed_pct
FROM {_SNAPSHOTS} JOIN (
    SELECT deal_id, max(ended_on) AS finished, count(DISTINCT started_on) AS days,
        ceil(sum(man_hours)) AS hours
    FROM ({JOB_VISITS}) GROUP BY deal_id) USING (deal_id)
WHERE {saturday("finished")} = week_ending GROUP BY week_ending
"""

OPEN_HOURS_BY_OWNER = f"""
SELECT week_ending, owner_name, count(*) AS open_deals,
    {sum_or_zero("open_hours", as_type=RATE)} AS open_hours
FROM {_SNAPSHOTS} WHERE s.probability < 100 AND week_ending BETWEEN DATE '2025-10-14' AND {TODAY}
GROUP BY 1, 2
"""

WEEKLY_CHURN = f"""
SELECT week_ending, count(activated_on) AS base_subscriptions,
    count(ended_on) AS ended_subscriptions,
    {safe_divide("100 * ended_subscriptions", "base_subscriptions")} AS churn_pct
FROM {week_ending_series("DATE '2023-10-14'")} LEFT JOIN ({SUBSCRIPTIONS}) ON activated_on <= week_ending
    AND (ended_on IS NULL OR ended_on + INTERVAL 12 MONTH >= week_ending)
GROUP BY week_ending
"""


def _weekly_total_subquery(
    value: str, source: str, where: str = "true", as_type: str = MONEY
) -> str:
    sum_expr = sum_or_zero(value, where, as_type)
    return f"(SELECT {sum_expr} FROM {source} x WHERE x.week_ending = w.week_ending)"


OPERATING_SCORECARD = f"""
WITH snapshots AS (SELECT week_ending, open_hours, open_revenue, commercial FROM {_SNAPSHOTS}),
trackers AS (
    SELECT {saturday(day("Tracker_Date"))} AS week_ending, {number("Consults_Actual")} AS held
    FROM {latest_records("crm", "sales_trackers")})
SELECT w.week_ending, {_weekly_total_subquery("amount", f"({CLOSED_REVENUE})")} AS closed_revenue,
    {_weekly_total_subquery("amount", f"({WRITTEN_BUSINESS})")} AS written_business,
    {_weekly_total_subquery("held", "trackers", as_type="BIGINT")} AS consults,
    {_weekly_total_subquery("x.open_hours", "snapshots", as_type=RATE)} AS open_hours,
    {_weekly_total_subquery("x.open_revenue", "snapshots")} AS open_revenue,
    {_weekly_total_subquery("x.open_revenue", "snapshots", "commercial")} AS commercial_open_revenue,
    weekly_recurring_deals, sales_run_rate, recurring_run_rate, commercial_run_rate, packaged_pct,
    on_time_pct, actual_vs_billed_pct, churn_pct
FROM {week_ending_series("DATE '2025-04-19'")} w LEFT JOIN ({WEEKLY_RUN_RATES}) USING (week_ending)
LEFT JOIN ({WEEKLY_DELIVERY}) USING (week_ending) LEFT JOIN ({WEEKLY_CHURN}) USING (week_ending)
"""

_INVOICES = f"""
SELECT {text("subscription_id")} AS subscription_id, {text("status")} AS status,
    coalesce({trim("subscription_id")} <> '', false) AS recurs,
    {day("invoice_date")} AS invoice_date,
    {day("due_date")} AS due_date, {number("sub_total")} AS sub_total, {number("total")} AS total,
    {number("discount_percent")}::{RATE} AS discount_percent
FROM {latest_records("billing", "invoices")}
"""

EXPENSE_COVERAGE = f"""
SELECT measure, {month("dated")} AS month, count(*) AS records, {sum_or_zero("amount")} AS revenue,
    100 * coalesce(sum(amount), 0) / 275000 AS expense_share_pct
FROM (SELECT 'next_billing' AS measure, next_billing_on AS dated, amount
    FROM ({SUBSCRIPTIONS}) WHERE status = 'live'
    UNION ALL SELECT 'invoiced', invoice_date, total
    FROM ({_INVOICES}) WHERE invoice_date BETWEEN DATE '2026-01-01' AND {TODAY})
GROUP BY 1, 2
"""

SUBSCRIPTION_LIFECYCLE = f"""
SELECT plan_name, count(*) AS subscriptions, {count("status = 'live'")} AS live,
    {count("status IN ('cancelled', 'expired')")} AS cancelled, count(ended_on) AS churned,
    {safe_divide("100 * churned", "churned + live")} AS churn_pct,
    avg(date_diff('month', created_date, until) - (day(until) < day(created_date))::INT)
        AS avg_months_active
FROM (SELECT *, coalesce(ended_on, {TODAY}) AS until FROM ({SUBSCRIPTIONS})) GROUP BY 1
"""

SUBSCRIPTION_REVENUE = f"""
SELECT month, {count("is_new")} AS new_invoices, {sum_or_zero("earned")} AS revenue,
    {sum_or_zero("earned", "is_new")} AS new_revenue,
    {sum_or_zero("earned", "is_new IS NOT TRUE")} AS existing_revenue,
    {sum_or_zero("earned", "ended_on IS NOT NULL")} AS ended_revenue,
    count(DISTINCT customer_id) AS customers,
    {safe_divide("coalesce(sum(earned), 0)", "customers")} AS revenue_per_customer
FROM (SELECT {month("invoice_date")} AS month, {month("activated_on")} = month AS is_new, ended_on,
        customer_id, if(i.status NOT IN ('Draft', 'Void'), sub_total, 0) AS earned
    FROM ({_INVOICES}) i LEFT JOIN ({SUBSCRIPTIONS}) USING (subscription_id)
    WHERE recurs AND invoice_date IS NOT NULL)
GROUP BY month
"""

LIFETIME_VALUE = f"""
WITH subscriptions AS ({SUBSCRIPTIONS}),
issued AS (FROM ({_INVOICES}) WHERE status NOT IN ('Draft', 'Void'))
SELECT plan_name, count(DISTINCT subscription_id) AS ended_subscriptions,
    count(issued.status) AS invoices, {sum_or_zero("sub_total")} AS lifetime_value,
    coalesce(sum(sub_total), 0) / ended_subscriptions AS value_per_subscription,
    {safe_divide("coalesce(sum(sub_total), 0)", "invoices")} AS value_per_invoice
FROM subscriptions LEFT JOIN issued USING (subscription_id) WHERE ended_on IS NOT NULL GROUP BY 1
"""

INVOICE_STATUS = f"""
SELECT if(due_date < {TODAY} AND status IN ('Open', 'Partially Paid'), 'Overdue',
    status) AS derived_status,
    if(recurs, 'Subscription', 'Invoice') AS invoice_type,
    {_tier(f"({TODAY} - invoice_date)", 20, 60, 90, 180)} AS age_tier, count(*) AS invoices,
    {sum_or_zero("total")} AS total_value,
    {sum_or_zero("sub_total * discount_percent * 0.01")} AS discount_amount,
    coalesce(sum(total), 0) / invoices AS avg_sale
FROM ({_INVOICES}) GROUP BY 1, 2, 3
"""

INVOICES_TO_DATE = f"""
SELECT invoice_date, count(*) AS invoices, {sum_or_zero("total")} AS invoice_value,
    sum(invoices) OVER mtd::BIGINT AS mtd_invoices,
    sum(coalesce(sum(total), 0)) OVER mtd::{MONEY} AS mtd_value,
    sum(invoices) OVER ytd::BIGINT AS ytd_invoices,
    sum(coalesce(sum(total), 0)) OVER ytd::{MONEY} AS ytd_value,
    sum(coalesce(sum(sub_total) FILTER (recurs), 0)) OVER ytd::{MONEY} AS ytd_subscription_revenue
FROM ({_INVOICES}) WHERE invoice_date IS NOT NULL GROUP BY invoice_date
WINDOW mtd AS (PARTITION BY {month("invoice_date")} ORDER BY invoice_date),
    ytd AS (PARTITION BY year(invoice_date) ORDER BY invoice_date)
"""
