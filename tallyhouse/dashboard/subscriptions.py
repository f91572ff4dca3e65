"""Recurring revenue metrics: subscriptions, churn and billing invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    last_saturday,
    month_of,
    calendar_months_between,
    get_week_ending,
    shift_months,
    week_ending,
)
from tallyhouse.functions.numbers import (
    to_money,
    sum_money,
    decimal_multiply,
    safe_divide,
    assign_tier,
    sum_or_zero,
)
from tallyhouse.functions.text import is_true
from tallyhouse.models import model
from tallyhouse.operators.joins import lookup_join, union_by_name, union_with_label
from tallyhouse.operators.periods import (
    WEEK,
    explode_periods,
    build_week_endings,
    period_to_date_window,
)
from tallyhouse.settings import Settings
from tallyhouse.staging import billing

CHURN_MONTHS_SHOWN = 36
INVOICE_AGE_TIER_DAYS = (20, 60, 90, 180)
UNPAID_STATUSES = ("Open", "Overdue", "Partially Paid")
UNISSUED_STATUSES = ("Draft", "Void")


@model(billing.subscriptions)
def weekly_churn(subscriptions: DataFrame, settings: Settings) -> DataFrame:
    """Compute trailing twelve-month churn for each Saturday of the last three years.

    A subscription counts toward the base from activation until a year after it ends. Subscriptions
    with the same week range are pre-aggregated before exploding to one row per week, so the
    exploded row count is bounded by the date range rather than the number of subscriptions.
    """
    start_week = get_week_ending(shift_months(settings.today, -CHURN_MONTHS_SHOWN))
    end_week = get_week_ending(settings.today)
    cohorts = (
        subscriptions.dropna(subset=["activated_on"])
        .groupBy(
            F.greatest(week_ending("activated_on"), F.lit(start_week)).alias(
                "first_week"
            ),
            F.least(last_saturday(F.add_months("ended_on", 12)), F.lit(end_week)).alias(
                "last_week"
            ),
        )
        .agg(F.count("*").alias("base"), F.count("ended_on").alias("ended"))
        .withColumn("week_ending", explode_periods("first_week", "last_week", WEEK))
    )
    return (
        union_by_name(
            [
                cohorts,
                build_week_endings(subscriptions.sparkSession, start_week, end_week),
            ]
        )
        .groupBy("week_ending")
        .agg(
            sum_or_zero("base").alias("base_subscriptions"),
            sum_or_zero("ended").alias("ended_subscriptions"),
            safe_divide(sum_or_zero("ended") * 100, sum_or_zero("base")).alias(
                "churn_pct"
            ),
        )
    )


@model(billing.subscriptions, billing.invoices)
def recurring_revenue_coverage(
    subscriptions: DataFrame, invoices: DataFrame, settings: Settings
) -> DataFrame:
    """Compute upcoming billing and year-to-date invoices as percentages of monthly operating expense."""
    upcoming = subscriptions.filter("is_live").selectExpr(
        "next_billing_on AS day", "amount"
    )
    year_start = settings.today.replace(month=1, day=1)
    is_ytd = F.col("invoice_date").between(year_start, settings.today)
    invoiced = invoices.filter(is_ytd).selectExpr(
        "invoice_date AS day", "total AS amount"
    )
    monthly_expense = F.lit(settings.monthly_operating_expense)
    return (
        union_with_label("measure", next_billing=upcoming, invoiced=invoiced)
        .groupBy("measure", month_of("day").alias("month"))
        .agg(
            F.count("*").alias("records"),
            sum_money("amount").alias("revenue"),
            safe_divide(sum_or_zero("amount") * 100, monthly_expense).alias(
                "expense_share_pct"
            ),
        )
    )


@model(billing.subscriptions)
def subscription_lifecycle(subscriptions: DataFrame, settings: Settings) -> DataFrame:
    """Count live, cancelled and churned subscriptions per plan, with average tenure in full months."""
    start = F.col("created_date")
    end = F.coalesce("ended_on", F.lit(settings.today))
    full_months = calendar_months_between(start, end) - (
        F.day(end) < F.day(start)
    ).cast("int")
    live_count = F.count_if("is_live")
    churned_count = F.count("ended_on")
    return subscriptions.groupBy("plan_name").agg(
        F.count("*").alias("subscriptions"),
        live_count.alias("live"),
        F.count_if(F.col("status").isin("cancelled", "expired")).alias("cancelled"),
        churned_count.alias("churned"),
        safe_divide(churned_count * 100, churned_count + live_count).alias("churn_pct"),
        F.avg(full_months).alias("avg_months_active"),
    )


@model(billing.invoices, billing.subscriptions)
def subscription_revenue(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute monthly subscription revenue, split into new and existing, and revenue per customer."""
    subscription_invoices = invoices.filter(
        "is_subscription AND invoice_date IS NOT NULL"
    ).select(
        "subscription_id",
        month_of("invoice_date").alias("month"),
        F.when(_is_issued(), F.col("sub_total")).alias("earned"),
    )
    subscription_lookup = subscriptions.select(
        "subscription_id", "customer_id", "activated_on", "ended_on"
    )
    is_new = is_true(month_of("activated_on") == F.col("month"))
    customer_count = F.count_distinct("customer_id")
    return (
        lookup_join(subscription_invoices, subscription_lookup, "subscription_id")
        .groupBy("month")
        .agg(
            F.count_if(is_new).alias("new_invoices"),
            sum_money("earned").alias("revenue"),
            sum_money("earned", is_new).alias("new_revenue"),
            sum_money("earned", ~is_new).alias("existing_revenue"),
            sum_money("earned", F.isnotnull("ended_on")).alias("ended_revenue"),
            customer_count.alias("customers"),
            safe_divide(sum_or_zero("earned"), customer_count).alias(
                "revenue_per_customer"
            ),
        )
    )


@model(billing.invoices, billing.subscriptions)
def subscription_lifetime_value(
    invoices: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Compute the lifetime value of ended subscriptions per plan."""
    invoice_totals = (
        invoices.filter(_is_issued())
        .groupBy("subscription_id")
        .agg(F.count("*").alias("issued"), F.sum("sub_total").alias("earned"))
    )
    return (
        subscriptions.dropna(subset=["ended_on"])
        .join(invoice_totals, "subscription_id", "left")
        .groupBy("plan_name")
        .agg(
            F.count("*").alias("ended_subscriptions"),
            sum_or_zero("issued").alias("invoices"),
            sum_money("earned").alias("lifetime_value"),
            safe_divide(sum_or_zero("earned"), F.count("*")).alias(
                "value_per_subscription"
            ),
            safe_divide(sum_or_zero("earned"), sum_or_zero("issued")).alias(
                "value_per_invoice"
            ),
        )
    )


@model(billing.invoices)
def invoice_status_metrics(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate invoices by status, type and age tier. Unpaid invoices past due count as overdue."""
    today = F.lit(settings.today)
    status = F.col("status")
    is_overdue = (F.col("due_date") < today) & status.isin(*UNPAID_STATUSES)
    total_discount = (
        sum_or_zero(decimal_multiply("discount_percent", "sub_total")).cast(
            "decimal(30,11)"
        )
        / 100
    )
    return invoices.groupBy(
        F.when(is_overdue, "Overdue").otherwise(status).alias("derived_status"),
        F.when(F.col("is_subscription"), "Subscription")
        .otherwise("Invoice")
        .alias("invoice_type"),
        assign_tier(F.datediff(today, "invoice_date"), INVOICE_AGE_TIER_DAYS).alias(
            "age_tier"
        ),
    ).agg(
        F.count("*").alias("invoices"),
        sum_money("total").alias("total_value"),
        to_money(total_discount).alias("discount_amount"),
        safe_divide(sum_or_zero("total"), F.count("*")).alias("avg_sale"),
    )


@model(billing.invoices)
def invoice_period_to_date(invoices: DataFrame) -> DataFrame:
    """Compute month-to-date and year-to-date invoice counts and values for each invoice date."""
    daily_totals = (
        invoices.dropna(subset=["invoice_date"])
        .groupBy("invoice_date")
        .agg(
            F.count("*").alias("invoices"),
            sum_or_zero("total").alias("value"),
            sum_or_zero("sub_total", F.col("is_subscription")).alias("recurring"),
        )
    )
    mtd_window = period_to_date_window("month", "invoice_date")
    ytd_window = period_to_date_window("year", "invoice_date")
    return daily_totals.select(
        "invoice_date",
        "invoices",
        to_money("value").alias("invoice_value"),
        F.sum("invoices").over(mtd_window).alias("mtd_invoices"),
        to_money(F.sum("value").over(mtd_window)).alias("mtd_value"),
        F.sum("invoices").over(ytd_window).alias("ytd_invoices"),
        to_money(F.sum("value").over(ytd_window)).alias("ytd_value"),
        to_money(F.sum("recurring").over(ytd_window)).alias("ytd_subscription_revenue"),
    )


def _is_issued() -> Column:
    return ~F.col("status").isin(*UNISSUED_STATUSES)
