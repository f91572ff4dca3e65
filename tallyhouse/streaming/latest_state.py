"""Streaming upserts that maintain the latest version of every CRM record.

Spark stores each record's latest version as aggregation state, partitioned by key. A micro-batch
shuffles only its own rows to that state and emits the records that it updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.versions import ORDER_BY_MODIFIED
from tallyhouse.sources.patched import PatchedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import batches

NAME = "crm_state"
_RECORD_KEY = ["entity", "_source_id"]


def table(warehouse: Warehouse) -> PatchedTable:
    return PatchedTable(warehouse.spark, f"{warehouse.root}/live/{NAME}", _RECORD_KEY)


def follow(
    warehouse: Warehouse, every: str | None = None, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the stream on the warehouse's `raw_crm` landing table."""
    return start(warehouse, warehouse.stream("raw_crm", files_per_batch), every)


def start(
    warehouse: Warehouse, landed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of landed rows. A late-arriving old version never overwrites a newer one."""
    latest_records = (
        landed.dropna(subset=_RECORD_KEY)
        .groupBy(_RECORD_KEY)
        .agg(F.max(F.struct(*ORDER_BY_MODIFIED)).alias("newest"))
        .select(
            *_RECORD_KEY, "newest.payload", "newest._modified_at", "newest._loaded_at"
        )
    )
    upsert = table(warehouse).upsert
    return batches.start(warehouse, f"{NAME}_by_key", latest_records, upsert, every)
