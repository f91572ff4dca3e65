"""Payroll timecard staging. Each day is re-extracted for weeks to capture late manager edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.fields import (
    day,
    items,
    number,
    explode_items,
    parse_payload,
    text,
)
from tallyhouse.functions.numbers import to_money
from tallyhouse.functions.text import strip
from tallyhouse.models import model
from tallyhouse.operators.versions import get_latest_pull_records
from tallyhouse.staging.records import filter_by_entity

OVERTIME_PAY_ITEM = "Overtime"
# Pay items for time actually worked, as opposed to leave.
WORKED_PAY_ITEMS = ("Hourly Regular", OVERTIME_PAY_ITEM)
HOURS_KEY = ("work_date", "first_name", "last_name", "pay_item")

_WORK_DATE_FIELD = day("work_date", "work_date")
_TIMECARD_FIELDS = (
    _WORK_DATE_FIELD,
    text("first_name", "record.employeeFirstName", then=strip),
    text("last_name", "record.employeeLastName", then=strip),
    items("_entries", "record.timecardData"),
)
_PAY_ITEM_FIELDS = (text("pay_item", "payItemName"), number("hours", "payItemHours"))


def extract_pay_items(landed: DataFrame) -> DataFrame:
    """Explode raw timecards into one row per pay item, dropping items with a null name."""
    timecards_df = parse_payload(
        filter_by_entity(landed, "timecards"), _TIMECARD_FIELDS
    )
    entries_df = explode_items(
        timecards_df, "_entries", [items("_pay_items", "payItems")]
    )
    pay_items_df = explode_items(entries_df, "_pay_items", _PAY_ITEM_FIELDS).dropna(
        subset=["pay_item"]
    )
    return pay_items_df.select(*HOURS_KEY, "hours", "_run_id", "_loaded_at")


def extract_day_markers(landed: DataFrame) -> DataFrame:
    """Return the completion markers, one row per completed pull of a work date."""
    markers_df = filter_by_entity(landed, "timecard_days")
    return markers_df.select(
        parse_iso_date("_source_id").alias("work_date"), "_run_id", "_loaded_at"
    )


def aggregate_daily_hours(pay_items_df: DataFrame) -> DataFrame:
    """Sum hours by day, employee and pay item."""
    return pay_items_df.groupBy(*HOURS_KEY).agg(
        to_money(F.sum("hours")).alias("hours"), F.max("_loaded_at").alias("loaded_at")
    )


@model(
    "raw_timecards",
    columns={
        "work_date": "The day worked.",
        "first_name": "The employee's given name. Payroll sends no id, so namesakes merge.",
        "last_name": "The employee's family name.",
        "pay_item": "What the hours are paid as.",
        "hours": "Hours; null if none was readable.",
        "is_time_on_clock": "Whether the hours were worked, rather than leave.",
    },
    details={
        "employee_name": "Given and family name together.",
        "loaded_at": "When the day's pull was landed.",
    },
    dated_by="work_date",
)
def timecard_hours(landed: DataFrame) -> DataFrame:
    """Hours per day, employee and pay item, using only the latest completed pull for each day."""
    # Most timecards belong to superseded pulls, so filter them out before parsing the nested arrays.
    timecards_df = parse_payload(
        filter_by_entity(landed, "timecards"), [_WORK_DATE_FIELD]
    )
    latest_df = get_latest_pull_records(
        timecards_df, extract_day_markers(landed), "work_date"
    ).drop("work_date")
    return aggregate_daily_hours(extract_pay_items(latest_df)).withColumns(
        {
            "is_time_on_clock": F.col("pay_item").isin(*WORKED_PAY_ITEMS),
            "employee_name": strip(F.concat_ws(" ", "first_name", "last_name")),
        }
    )
