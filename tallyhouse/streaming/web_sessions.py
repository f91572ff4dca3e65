"""Streaming aggregation of web sessions from raw events or shard loads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.tables import Batch, MergeOnReadTable, PartitionOverwriteTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.web import (
    SESSION_KEY,
    SESSION_MEASURES,
    to_single_event_sessions,
    session_aggregates,
)
from tallyhouse.streaming import batches

NAME = "web_sessions"
SESSIONS_BY_SHARD_TABLE = "web_sessions_by_shard"
LOADS_PER_BATCH = 100


def sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions that `follow` has processed so far."""
    shard_table = _shard_table(warehouse)
    return (
        _merge_partial_sessions(shard_table.read())
        if shard_table.exists()
        else table(warehouse).read()
    )


def follow(
    warehouse: Warehouse, every: str | None = None, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the stream on the warehouse's loaded event feed, falling back to its raw table."""
    if feed := warehouse.loaded_feed("web_events"):
        return _stream_shard_loads(
            warehouse, feed, every, files_per_batch or LOADS_PER_BATCH
        )
    return start(warehouse, warehouse.stream("web_events", files_per_batch), every)


def table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.spark, f"{warehouse.root}/live/{NAME}", _merge_partial_sessions
    )


def start(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert sessions from a stream of events. Late events are always merged into their session."""
    partial_sessions = to_single_event_sessions(events).select(
        *SESSION_KEY, *SESSION_MEASURES
    )
    return batches.start(
        warehouse, NAME, partial_sessions, table(warehouse).upsert, every
    )


def _stream_shard_loads(
    warehouse: Warehouse,
    feed: PartitionOverwriteTable,
    every: str | None,
    loads_per_batch: int,
) -> StreamingQuery:
    """Maintain partial sessions per shard, because reloading a shard replaces its events."""

    def process_batch(loads: DataFrame, batch: Batch) -> None:
        versions = [version for (version,) in loads.collect()]
        by_shard = to_single_event_sessions(feed.read(versions)).groupBy(
            *SESSION_KEY, *feed.slice_by
        )
        partial_sessions = by_shard.agg(*session_aggregates())
        _shard_table(warehouse).replace_slices(
            partial_sessions, feed.slices(versions), batch
        )

    return batches.start(
        warehouse,
        SESSIONS_BY_SHARD_TABLE,
        feed.stream_loads(loads_per_batch),
        process_batch,
        every,
    )


def _shard_table(warehouse: Warehouse) -> PartitionOverwriteTable:
    return PartitionOverwriteTable(
        warehouse.spark,
        f"{warehouse.root}/live/{SESSIONS_BY_SHARD_TABLE}",
        ["shard_suffix"],
    )


def _merge_partial_sessions(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SESSION_KEY).agg(*session_aggregates())
