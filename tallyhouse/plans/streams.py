"""Streaming jobs, each run until it has processed all available rows of a raw table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import file_drop, latest_state, timecard_hours, web_sessions


def stream_file_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest vendor uploads as a stream and return each upload's outcome and landed records."""
    warehouse = Warehouse.over(spark, data_dir)
    file_drop.start(warehouse, warehouse.stream("drop_files")).awaitTermination()
    return file_drop.outcomes(warehouse)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed CRM changes as a stream and return the current version of each record."""
    warehouse = Warehouse.over(spark, data_dir)
    latest_state.start(warehouse, warehouse.stream("raw_crm")).awaitTermination()
    return latest_state.table(warehouse).read()


def stream_timecard_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply timecard pulls as a stream and return hours per day, employee and pay item."""
    warehouse = Warehouse.over(spark, data_dir)
    timecard_hours.start(
        warehouse, warehouse.stream("raw_timecards")
    ).awaitTermination()
    return timecard_hours.table(warehouse).read().drop("loaded_at")


def stream_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize web events as a stream and return all sessions, including late-arriving events."""
    warehouse = Warehouse.over(spark, data_dir)
    web_sessions.start(warehouse, warehouse.stream("web_events")).awaitTermination()
    return web_sessions.table(warehouse).read()
