"""Labor utilization: payroll hours compared to job hours logged in the CRM."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date, week_ending
from tallyhouse.functions.numbers import to_money, sum_money, or_zero, percent
from tallyhouse.models import model
from tallyhouse.operators.periods import WEEK, fill_gaps
from tallyhouse.staging import crm, timecards


@model(
    timecards.timecard_hours,
    crm.meetings,
    columns={
        "week_ending": "Saturday of the week.",
        "employees": "People who were on the clock, told apart by name.",
        "clock_hours": "Hours worked.",
        "overtime_hours": "The part of them that was overtime, not multiplied.",
        "other_hours": "Leave and other hours that were paid but not worked.",
        "job_visits": "Finished installation visits that started in the week.",
        "job_hours": "Their man-hours, for the whole crew.",
        "utilization_pct": "Job hours over clock hours. It can exceed 100.",
    },
)
def labor_utilization(hours: DataFrame, meetings: DataFrame) -> DataFrame:
    """Compute labor utilization for every week in the payroll date range.

    Only weekly totals are reported, because payroll and the CRM share no employee join key.
    """
    is_on_clock = F.col("is_time_on_clock")
    weekly_payroll = hours.groupBy(week_ending("work_date").alias("week_ending")).agg(
        F.count_distinct(
            F.when(is_on_clock, F.struct("first_name", "last_name"))
        ).alias("employees"),
        sum_money("hours", is_on_clock).alias("clock_hours"),
        sum_money("hours", F.col("pay_item") == timecards.OVERTIME_PAY_ITEM).alias(
            "overtime_hours"
        ),
        sum_money("hours", ~is_on_clock).alias("other_hours"),
    )
    weekly_visits = (
        meetings.filter("is_job_visit")
        .groupBy(week_ending(utc_date("start_at")).alias("week_ending"))
        .agg(F.count("*").alias("visits"), F.sum("man_hours").alias("man_hours"))
    )
    weekly = fill_gaps(weekly_payroll, "week_ending", WEEK).join(
        weekly_visits, "week_ending", "left"
    )
    return weekly.withColumns(
        {
            "job_visits": or_zero("visits"),
            "job_hours": to_money(or_zero("man_hours")),
            "utilization_pct": percent(or_zero("man_hours"), "clock_hours"),
        }
    )
