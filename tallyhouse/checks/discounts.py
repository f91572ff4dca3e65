"""Detect data entry errors in the manually maintained deferred discount schedules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_money, decimal_divide
from tallyhouse.functions.text import is_true
from tallyhouse.models import model
from tallyhouse.operators.periods import previous_month_value
from tallyhouse.operators.versions import get_top_row_per_key
from tallyhouse.staging.books import get_schedule_rows

TOLERANCE_CENTS = 1


@model(
    "raw_vendor",
    columns={
        "file_id": "The workbook.",
        "month": "The month.",
        "share_3yr_gap": "The typed three-year share less a 36th of what was deferred.",
        "share_5yr_gap": "The typed five-year share less a 60th of what was deferred.",
        "deferred_gap": "Deferred to date, less last month's and this month's addition.",
        "amortized_gap": "Amortized to date, less last month's and this month's addition.",
        "balance_gap": "The typed balance, less deferred net of amortized to date.",
        "ties": "Whether no gap is over a cent. A gap is null where a term of it is missing.",
    },
)
def check_discount_schedule(landed: DataFrame) -> DataFrame:
    """Return the variances per workbook and month, using the first row of any duplicated month.

    Each month is compared with the previous month's values as entered, so a one-time jump in a
    running total is flagged only once.
    """
    dated_df = get_schedule_rows(landed).dropna(subset=["month"])
    monthly_df = get_top_row_per_key(
        dated_df, ["file_id", "month"], [-F.col("sheet_row"), "payload"]
    )
    window = Window.partitionBy("file_id").orderBy("month")
    deferred = F.col("deferred_cumulative")
    amortized = F.col("amortized_cumulative")
    variances = {
        "share_3yr_gap": F.col("discount_3yr")
        - decimal_divide("deferred_3yr", F.lit(36)),
        "share_5yr_gap": F.col("discount_5yr")
        - decimal_divide("deferred_5yr", F.lit(60)),
        "deferred_gap": deferred
        - previous_month_value(deferred, window)
        - F.col("deferred_month_total"),
        "amortized_gap": (
            amortized
            - previous_month_value(amortized, window)
            - F.col("amortization_month_total")
        ),
        "balance_gap": F.col("balance_check") - (deferred - amortized),
    }
    max_abs_variance = F.greatest(*map(F.abs, variances))
    return monthly_df.withColumns(
        {name: to_money(variance) for name, variance in variances.items()}
    ).withColumn("ties", ~is_true(max_abs_variance * 100 > TOLERANCE_CENTS))
