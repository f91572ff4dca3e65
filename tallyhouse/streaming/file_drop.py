"""Streaming ingestion of vendor uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.ingest.files import with_landed_counts
from tallyhouse.ingest.vendor_files import REPORT_TABLES, land_uploads, read_upload_log
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import materialize
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources.files import in_folder, is_larger_than
from tallyhouse.sources.tables import Batch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import batches

NAME = "file_drop"


def start(
    warehouse: Warehouse,
    uploads: DataFrame,
    every: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Ingest or quarantine each upload in a stream. A rejected file doesn't block the others."""

    def process_batch(batch_df: DataFrame, _: Batch) -> None:
        # Micro-batches don't support column pruning, and most steps need only the file metadata.
        land_uploads(warehouse, materialize(batch_df, "uploads"), settings).or_warn()

    uploads = uploads.filter(in_folder(*REPORT_TABLES))
    too_large = is_larger_than(settings.max_report_bytes)
    oversized_metadata = uploads.filter(too_large).drop("file_bytes")
    return batches.start(
        warehouse,
        NAME,
        union_by_name([uploads.filter(~too_large), oversized_metadata]),
        process_batch,
        every,
    )


def outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each upload's outcome so far, with its record counts from the landing tables."""
    uploads = read_upload_log(warehouse).select(
        "file_id", "folder", "status", "reason", F.col("file_key").alias("_batch")
    )
    return with_landed_counts(warehouse, uploads).drop("_batch")
