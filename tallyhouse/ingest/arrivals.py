"""Read a landing table incrementally, delivering each row once in numbered micro-batches.

Load time can't be used as a watermark: a pull may land days after it was fetched, and is then
written to an old partition. Instead, the checkpoint is a table of the immutable landed files and
how much of each has been consumed. Only partitions with unconsumed data are scanned.
"""

import uuid
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date, utc_date
from tallyhouse.functions.text import regexp_extract_or_null, is_true
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.session import materialize
from tallyhouse.sources.schemas import LANDING_SCHEMA
from tallyhouse.sources.tables import Batch, Table
from tallyhouse.sources.warehouse import Warehouse

FAR_FUTURE_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)
_ENVELOPE_COLUMNS = [
    "entity",
    "_source_id",
    "payload",
    "_modified_at",
    "_loaded_at",
    "_run_id",
]
_PARTITION_PATTERN = r"^(.*/load_date=([^/]*))/[^/]*\z"


class MicroBatch(NamedTuple):
    batch: Batch
    rows: DataFrame
    entities: set[str]


class IncrementalReader:
    """Tracks one consumer's progress through a landing table, checkpointed in `folder`.

    Each micro-batch is persisted before it is returned, so `last` can replay it after an
    interruption. The consumer must finish processing it before calling `next`.
    """

    def __init__(self, warehouse: Warehouse, table: str, folder: str):
        self._spark = warehouse.spark
        self._locations = warehouse.locations(table)
        self._rows = Table(self._spark, f"{folder}/arrivals")
        self._files = Table(self._spark, f"{folder}/files")

    def last(self) -> MicroBatch | None:
        batch = self._files.last_batch()
        if batch is None:
            return None
        # Rows from a later batch mean the consumer finished this one and `next` was interrupted.
        batch_df = (
            self._rows.read()
            if self._rows.last_batch() == batch
            else self._rows.read().limit(0)
        )
        entities = {
            entity for (entity,) in batch_df.select("entity").distinct().collect()
        }
        return MicroBatch(batch, batch_df, entities)

    def next(self, until: datetime = FAR_FUTURE_TIMESTAMP) -> MicroBatch | None:
        """Return the unconsumed rows loaded up to `until`, or None if no file can contain any."""
        last_batch = self._files.last_batch()
        cutoff = F.lit(until)
        is_consumed = is_true("is_whole") | is_true(F.col("taken_until") >= cutoff)
        is_pending = ~is_consumed & ~is_true(F.col("load_date") > utc_date(cutoff))
        files_df = materialize(
            self._listing().withColumn("is_open", is_pending), "landed-files"
        )
        pending_files_df = files_df.filter("is_open")
        partitions_by_location = (
            pending_files_df.groupBy("location").agg(F.collect_set("folder")).collect()
        )
        if last_batch and not partitions_by_location:
            return None

        batch = (
            Batch(last_batch.stream, last_batch.number + 1)
            if last_batch
            else Batch(uuid.uuid4().hex, 0)
        )
        landed_df = lookup_join(
            self._read(partitions_by_location),
            pending_files_df.select("file", "taken_until"),
            "file",
            "inner",
        )
        is_after_cutoff = is_true(F.col("_loaded_at") > cutoff)
        is_new = F.isnull("taken_until") | (F.col("_loaded_at") > F.col("taken_until"))
        self._rows.replace(
            landed_df.filter(is_new & ~is_after_cutoff).select(_ENVELOPE_COLUMNS),
            batch=batch,
        )

        remaining_df = landed_df.filter(F.col("_loaded_at") > cutoff).selectExpr(
            "file", "true AS has_more"
        )
        checkpoint_df = files_df.join(remaining_df.distinct(), "file", "left").select(
            "file",
            F.when(F.col("is_open"), cutoff)
            .otherwise(F.col("taken_until"))
            .alias("taken_until"),
            F.expr("if(is_open, has_more IS NULL, is_whole)").alias("is_whole"),
        )
        self._files.replace(checkpoint_df, batch=batch)
        return self.last()

    def _listing(self) -> DataFrame:
        """List every landed file with its partition and checkpoint state, without reading it."""

        def list_files(location: str) -> DataFrame:
            return self._spark.read.load(
                location, "binaryFile", recursiveFileLookup=True
            ).select(
                F.col("_metadata.file_path").alias("file"),
                F.lit(location).alias("location"),
                F.coalesce(
                    regexp_extract_or_null("path", _PARTITION_PATTERN), F.lit(location)
                ).alias("folder"),
                parse_iso_date(
                    regexp_extract_or_null("path", _PARTITION_PATTERN, 2)
                ).alias("load_date"),
            )

        files_df = union_by_name(map(list_files, self._locations))
        if self._files.exists():
            return files_df.join(self._files.read(), "file", "left")
        return files_df.selectExpr(
            "*", "timestamp(NULL) AS taken_until", "false AS is_whole"
        )

    def _read(self, partitions_by_location: list[tuple[str, list[str]]]) -> DataFrame:
        def read_partitions(location: str, partitions: list[str]) -> DataFrame:
            options = {} if partitions == [location] else {"basePath": location}
            df = (
                self._spark.read.schema(LANDING_SCHEMA)
                .options(**options)
                .parquet(*partitions)
            )
            return df.select(
                *_ENVELOPE_COLUMNS, F.col("_metadata.file_path").alias("file")
            )

        if not partitions_by_location:
            return self._spark.createDataFrame([], f"{LANDING_SCHEMA}, file string")
        return union_by_name(
            read_partitions(*entry) for entry in partitions_by_location
        )
