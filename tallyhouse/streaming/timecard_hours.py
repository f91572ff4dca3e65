"""Streaming aggregation of daily hours, recomputed whenever a day is pulled again."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.numbers import EXACT_DECIMAL
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.versions import get_latest_pull_records
from tallyhouse.session import materialize
from tallyhouse.sources.tables import Batch, MergeOnReadTable, PartitionOverwriteTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.timecards import (
    HOURS_KEY,
    aggregate_daily_hours,
    extract_day_markers,
    extract_pay_items,
)
from tallyhouse.streaming import batches

NAME = "timecard_hours"


def table(warehouse: Warehouse) -> PartitionOverwriteTable:
    return PartitionOverwriteTable(
        warehouse.spark, f"{warehouse.root}/live/{NAME}", slice_by=["work_date"]
    )


def follow(
    warehouse: Warehouse, every: str | None = None, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the stream on the warehouse's `raw_timecards` landing table."""
    return start(warehouse, warehouse.stream("raw_timecards", files_per_batch), every)


def start(
    warehouse: Warehouse, landed: DataFrame, every: str | None = None
) -> StreamingQuery:
    return batches.start(
        warehouse, NAME, landed, partial(apply_batch, warehouse), every
    )


def apply_batch(warehouse: Warehouse, landed: DataFrame, batch: Batch) -> None:
    """Recompute only the days affected by a micro-batch.

    A pull's marker and timecards may arrive in different batches and in either order, so totals
    are stored for every pull. Markers are stored in the same table as rows with a null pay item.
    """
    pulls_table = MergeOnReadTable(
        warehouse.spark,
        f"{warehouse.root}/live/_timecard_pulls",
        _aggregate_hours_per_pull,
    )
    batch_totals = materialize(
        _aggregate_hours_per_pull(
            union_by_name([extract_pay_items(landed), extract_day_markers(landed)])
        ),
        "arrived",
    )
    pulls_table.upsert(batch_totals, batch)

    affected_days = batch_totals.select("work_date").distinct()
    # Pulls look back only a few weeks, so this lower bound lets the scan skip all older row groups.
    recent_totals = pulls_table.read().filter(
        F.col("work_date") >= affected_days.agg(F.min("work_date")).scalar()
    )
    affected_totals = recent_totals.join(affected_days, "work_date", "left_semi")
    is_marker = F.isnull("pay_item")
    latest_totals = get_latest_pull_records(
        affected_totals.filter(~is_marker),
        affected_totals.filter(is_marker),
        "work_date",
    )
    hours = aggregate_daily_hours(latest_totals)
    table(warehouse).replace_slices(hours, slices=affected_days, batch=batch)


def _aggregate_hours_per_pull(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*HOURS_KEY, "_run_id").agg(
        F.sum("hours").try_cast(EXACT_DECIMAL).alias("hours"),
        F.max("_loaded_at").alias("_loaded_at"),
    )
