"""Helper for running a function on each micro-batch of a stream."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import short_lived_scratch
from tallyhouse.sources import storage
from tallyhouse.sources.tables import Batch
from tallyhouse.sources.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    apply: Callable[[DataFrame, Batch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query, resuming from its checkpoint.

    `every` is the trigger interval. Without it, the query processes all available data and stops.
    Spark may replay a batch after a restart, so `apply` must be idempotent. For aggregations, each
    batch contains only the groups that its input updated.
    """
    checkpoint = f"{warehouse.root}/checkpoints/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(storage.read_text(f"{checkpoint}/metadata"))["id"]
        with short_lived_scratch(warehouse.spark):
            apply(batch_df, Batch(query_id, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
