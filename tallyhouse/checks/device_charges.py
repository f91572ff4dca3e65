"""Reconcile the device vendor's itemized bill with the plan prices the audit uses as costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_of
from tallyhouse.functions.numbers import to_money, sum_money
from tallyhouse.matching.roster import build_device_roster
from tallyhouse.models import model
from tallyhouse.operators.joins import union_by_name
from tallyhouse.staging import vendors


@model(
    vendors.device_charges,
    vendors.device_customers,
    columns={
        "account_no": "The account at the device vendor.",
        "billed_month": "The latest month with any recurring charge. Its charges are the bill.",
        "vendor_status": "Active or Pending Termination; null if terminated or unknown.",
        "plan_price": "The monthly price of the account's plan.",
        "recurring_charges": "Its recurring charges on the bill, base fee and add-ons alike.",
        "recurring_amount": "Their sum.",
        "one_off_amount": "The sum of its other charges and credits on the bill.",
        "difference": "Recurring amount less plan price, where there are both.",
        "result": "not_in_roster, not_billed, no_price, agrees or differs.",
    },
)
def reconcile_device_charges(charges: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one reconciliation row per account on the latest bill, in the roster, or both."""
    charges = charges.dropna(subset=["account_no", "charge_date"])
    is_recurring = F.col("is_recurring")
    billed_month = (
        charges.filter(is_recurring).agg(month_of(F.max("charge_date"))).scalar()
    )
    bill_df = charges.filter(month_of("charge_date") == billed_month)
    difference = F.col("recurring_amount") - F.col("plan_price")
    result = (
        F.when(F.isnull("vendor_status"), "not_in_roster")
        .when(F.col("recurring_charges") == 0, "not_billed")
        .when(F.isnull("plan_price"), "no_price")
        .when(difference == 0, "agrees")
        .otherwise("differs")
    )
    return (
        union_by_name(
            [
                bill_df.select("account_no", "is_recurring", "amount"),
                build_device_roster(devices),
            ]
        )
        .groupBy("account_no")
        .agg(
            F.max("vendor_status").alias("vendor_status"),
            F.max("monthly_cost").alias("plan_price"),
            F.count_if(is_recurring).alias("recurring_charges"),
            sum_money("amount", is_recurring).alias("recurring_amount"),
            sum_money("amount", ~is_recurring).alias("one_off_amount"),
        )
        .withColumns(
            {
                "billed_month": billed_month,
                "difference": to_money(
                    F.when(F.col("recurring_charges") > 0, difference)
                ),
                "result": result,
            }
        )
    )
