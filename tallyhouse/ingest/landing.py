"""Idempotent appends to the landing tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_of, utc_date
from tallyhouse.sources import storage
from tallyhouse.sources.schemas import LANDING_SCHEMA, PROVENANCE_SCHEMA
from tallyhouse.sources.warehouse import Warehouse

_SCHEMA = f"{LANDING_SCHEMA}, {PROVENANCE_SCHEMA}, load_date date"
_ROW_KEY = ["entity", "_batch", "_position"]


def read_local_rows(warehouse: Warehouse, source: str) -> DataFrame:
    """Read the rows landed under the warehouse root, including their provenance columns."""
    return warehouse.own(f"raw_{source}", _SCHEMA)


def copy_by_load_date(landed: DataFrame, path: str, daily_from: date) -> None:
    """Write landed rows to a new directory, partitioned by `load_date`.

    Rows loaded before `daily_from` are partitioned by the first of the month to avoid small files.
    """
    load_date = utc_date("_loaded_at")
    dated = landed.withColumn(
        "load_date",
        F.when(load_date < daily_from, month_of(load_date)).otherwise(load_date),
    )
    rebalanced = dated.hint("rebalance", "load_date").sortWithinPartitions(
        "load_date", "entity"
    )
    rebalanced.write.partitionBy("load_date").parquet(path)


def read_landed_since(
    warehouse: Warehouse, source: str, start_date: str | None
) -> DataFrame:
    """Read rows loaded on or after an ISO date, pruning older partitions. None returns no rows."""
    return read_local_rows(warehouse, source).filter(
        F.col("load_date") >= F.lit(start_date)
    )


def read_landed_batches(
    warehouse: Warehouse, source: str, batches: DataFrame
) -> DataFrame:
    """Read the landed rows for the given batches.

    If `batches` has a `_not_before` column (a lower bound on the load time), older partitions are
    pruned.
    """
    rows = read_local_rows(warehouse, source)
    if "_not_before" in batches.columns:
        min_load_date = batches.agg(F.min(utc_date("_not_before"))).scalar()
        rows = rows.filter(F.col("load_date") >= min_load_date)
    return rows.join(batches, "_batch", "left_semi")


class LandingWriter:
    """Appends batches of records to a source's landing table, skipping records already landed.

    A batch is one pull or one file, and records are keyed by `_batch` and `_position` within it.
    Replays are therefore idempotent, while duplicates in the source data are preserved.
    """

    def __init__(self, warehouse: Warehouse, source: str, batches: DataFrame):
        self._warehouse = warehouse
        self._table = f"raw_{source}"
        # Only a restart finds existing rows, so a normal run avoids shuffling payloads for a join.
        existing_rows = read_landed_batches(warehouse, source, batches)
        self._earlier = None if existing_rows.isEmpty() else existing_rows

    def create_tables(self, *entities: str) -> None:
        """Ensure each entity's table exists, even if no records are ever written to it."""
        for entity in entities:
            storage.make_folder(f"{self._warehouse.path(self._table)}/entity={entity}")

    def append(self, records: DataFrame) -> None:
        if "_modified_at" not in records.columns:
            records = records.withColumn("_modified_at", F.lit(None).cast("timestamp"))
        envelope_columns = (
            "_source_id",
            "payload",
            "_modified_at",
            "_loaded_at",
            "_run_id",
        )
        rows = records.select(
            *_ROW_KEY, *envelope_columns, utc_date("_loaded_at").alias("load_date")
        )
        if self._earlier is not None:
            rows = rows.join(self._earlier, _ROW_KEY, "left_anti")
        clustered = rows.sortWithinPartitions("entity", "load_date", "_source_id")
        self._warehouse.append(self._table, clustered, "entity", "load_date")
