"""Reconcile won revenue between the sales mart and the dashboard."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.dashboard.deals import OPEN_ON_DASHBOARD, WON_ON_DASHBOARD
from tallyhouse.dashboard.snapshots import shown_since
from tallyhouse.functions.dates import month_of
from tallyhouse.functions.numbers import to_money, sum_money
from tallyhouse.functions.text import is_true
from tallyhouse.models import model
from tallyhouse.settings import Settings
from tallyhouse.staging import crm

# The mart and dashboard refresh at different times, so wait this long after month end to compare.
GRACE_PERIOD = timedelta(hours=48)


@model(
    crm.deals,
    columns={
        "definition": "How the dashboard tells a won deal: by 'probability' or by 'stage_list'.",
        "month": "A settled month that lies wholly within the dashboard's range.",
        "cause": "agrees, or the first reason to differ: no_closing_date, test_flag or won_rule.",
        "mart_deals": "Deals that the sales mart counts as won.",
        "mart_amount": "Their amount.",
        "dashboard_deals": "Deals that the dashboard counts as won.",
        "dashboard_amount": "Their amount.",
        "difference": "The mart's amount less the dashboard's.",
    },
)
def won_revenue_differences(deals: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate won deals by dashboard definition, month and cause of any mismatch with the mart.

    Each deal has exactly one cause per definition, so a month's rows sum to both the mart and
    dashboard totals.
    """
    in_mart = (F.col("outcome") == "won") & ~F.col("is_test")
    has_closing_date = F.isnotnull("closing_date")

    def classify_deal(
        definition: str, is_won: Column, passes_test_filter: Column
    ) -> Column:
        on_dashboard = is_true(is_won) & passes_test_filter & has_closing_date
        cause = (
            F.when(in_mart & on_dashboard, "agrees")
            .when(~has_closing_date, "no_closing_date")
            .when(F.col("is_test") | ~passes_test_filter, "test_flag")
            .otherwise("won_rule")
        )
        return F.struct(
            F.lit(definition).alias("definition"),
            cause.alias("cause"),
            in_mart.alias("mart"),
            on_dashboard.alias("dashboard"),
        )

    won_stages = {*crm.WON_STAGES, *WON_ON_DASHBOARD} - {*OPEN_ON_DASHBOARD}
    classifications = F.array(
        classify_deal(
            "probability", F.col("probability") == 100, is_true(~F.col("test_record"))
        ),
        classify_deal(
            "stage_list", F.col("stage").isin(sorted(won_stages)), F.lit(True)
        ),
    )
    month = month_of("closed_date")
    cutoff_month = (settings.today - GRACE_PERIOD).replace(day=1)
    sides = ("mart", "dashboard")
    return (
        deals.filter((month >= shown_since(settings)) & (month < cutoff_month))
        .select(month.alias("month"), "amount", F.inline(classifications))
        .filter("mart OR dashboard")
        .groupBy("definition", "month", "cause")
        .agg(
            *(F.count_if(side).alias(f"{side}_deals") for side in sides),
            *(
                sum_money("amount", F.col(side)).alias(f"{side}_amount")
                for side in sides
            ),
        )
        .withColumn(
            "difference", to_money(F.col("mart_amount") - F.col("dashboard_amount"))
        )
    )
