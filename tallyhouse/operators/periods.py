"""Time series operators at daily, weekly or monthly grain.

Inputs must already be aggregated to one row per period, so the row count is bounded by the date
range regardless of the underlying data volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import or_zero
from tallyhouse.functions.text import ColumnOrName, to_column

WEEK = "INTERVAL 7 DAYS"
MONTH = "INTERVAL 1 MONTH"


def explode_periods(start: ColumnOrName, end: ColumnOrName, step: str) -> Column:
    """Generate one row per period from `start` through `end`, or none if `start` is after `end`."""
    start, end = to_column(start), to_column(end)
    return F.explode(F.when(start <= end, F.sequence(start, end, F.expr(step))))


def explode_grains(**periods: Column) -> Column:
    """Generate a (grain, period) row per keyword, to aggregate at several grains in one pass."""
    return F.explode(
        F.map_from_arrays(F.lit(list(periods)), F.array(*periods.values()))
    )


def build_week_endings(spark: SparkSession, start: date, end: date) -> DataFrame:
    weeks = explode_periods(F.lit(start), F.lit(end), WEEK)
    return spark.range(1, numPartitions=1).select(weeks.alias("week_ending"))


def fill_gaps(
    df: DataFrame,
    period_col: str,
    step: str,
    end: date | None = None,
    keep_null: Sequence[str] = (),
) -> DataFrame:
    """Zero-fill missing periods from the series' first period through `end` (default: its last)."""
    df = df.filter(F.col(period_col) <= end) if end else df
    next_period = F.lead(period_col).over(global_period_window(period_col))
    fill_until = F.coalesce(F.date_sub(next_period, 1), F.lit(end), F.col(period_col))
    exploded_df = df.withColumn("_until", fill_until).select(
        "*", explode_periods(period_col, "_until", step).alias("_period")
    )
    is_original_row = F.col("_period") == F.col(period_col)

    def fill_measure(name: str, data_type: str) -> Column:
        value = F.when(is_original_row, F.col(name))
        return (value if name in keep_null else or_zero(value).cast(data_type)).alias(
            name
        )

    measures = (
        fill_measure(name, data_type)
        for name, data_type in df.dtypes
        if name != period_col
    )
    return exploded_df.select(F.col("_period").alias(period_col), *measures)


def global_period_window(*period_cols: str, whole: bool = False) -> WindowSpec:
    """Return an unpartitioned window ordered by period.

    All rows go to a single task, so never use it on unaggregated data.
    """
    window = Window.orderBy(*period_cols)
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return window.rowsBetween(*unbounded_frame) if whole else window


def period_to_date_window(unit: str, period_col: str) -> WindowSpec:
    """Return a month-to-date or year-to-date window, for a `unit` of 'month' or 'year'."""
    return Window.partitionBy(F.trunc(period_col, unit)).orderBy(period_col)


def previous_month_value(value: Column, window: WindowSpec) -> Column:
    """Return `value` for the calendar month before a row's `month`, or null if it has no row."""
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    return F.when(is_consecutive, F.lag(value).over(window))
