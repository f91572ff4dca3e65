"""Shared ingestion logic for file sources: skip rules, landing writes and the file manifest."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import flag, parse_payload, to_payload
from tallyhouse.functions.numbers import or_zero
from tallyhouse.functions.text import ColumnOrName, to_column
from tallyhouse.ingest.landing import LandingWriter, read_landed_batches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize
from tallyhouse.settings import Settings
from tallyhouse.sources.files import file_key, filter_files_by_id
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.records import filter_by_entity

MANIFEST_TABLE = "file_manifest"
_SOURCE = "vendor"


def read_manifest(warehouse: Warehouse) -> DataFrame:
    """Return one row per attempted file version, with `ok` set if any attempt succeeded."""
    attempts = filter_by_entity(
        warehouse.raw("raw_vendor", missing_ok=True), MANIFEST_TABLE
    )
    return (
        parse_payload(attempts, [flag("ok", "ok")])
        .groupBy(F.col("_source_id").alias("file_key"))
        .agg(F.bool_or("ok").alias("ok"))
    )


def with_landed_counts(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Add `records`, the number of landed records for each file version (`_batch`)."""
    landed = read_landed_batches(warehouse, _SOURCE, files).filter(
        F.col("entity") != MANIFEST_TABLE
    )
    counts = landed.groupBy("_batch").agg(F.count("*").alias("records"))
    return files.join(counts, "_batch", "left").withColumn(
        "records", or_zero("records")
    )


def load_outcome(is_loaded: Column) -> Column:
    """Return a file's `FileLoad` skip reason if it has one, otherwise 'loaded' or 'failed'."""
    return F.coalesce("skipped", F.when(is_loaded, "loaded").otherwise("failed"))


def needs_attention() -> Column:
    """Return whether a `load_outcome` means the file's records are missing from the warehouse."""
    return F.col("outcome").isin("failed", "too_large")


class FileLoad:
    """A file ingestion run: extract from `pending`, `land` the records, then `record` the files.

    `skip` evaluates to a file's skip reason, or null to load it. It can reference the file listing
    and the columns of `history`, which has one row per `file_key`. Skip decisions are materialized
    in `plan` before any file content is read, so the run's own writes can't change them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        files: DataFrame,
        history: DataFrame,
        skip: Column,
        settings: Settings,
    ):
        self.warehouse = warehouse
        self.run_id = f"files-{settings.now:%Y-%m-%dT%H:%M:%S}"
        listing = files.drop("file_bytes").withColumn("file_key", file_key())
        loaded_at_override = settings.files_loaded_at
        loaded_at = (
            F.lit(loaded_at_override)
            if loaded_at_override
            else _ordered_load_time(F.lit(settings.now))
        )
        plan = listing.join(history, "file_key", "left").withColumns(
            {
                "skipped": skip,
                "_batch": F.col("file_key"),
                "_not_before": F.least("modified_at", loaded_at),
                "_run_id": F.lit(self.run_id),
                "_loaded_at": loaded_at,
            }
        )
        self.plan = materialize(plan, "file-plan")
        self.attempted = self.plan.filter(F.isnull("skipped"))
        self._files = files
        self._landing = LandingWriter(warehouse, _SOURCE, self.attempted)

    @cached_property
    def pending(self) -> DataFrame:
        """The attempted files, including their binary content."""
        return filter_files_by_id(self._files, self.attempted)

    def about(self, df: DataFrame, *columns: str) -> DataFrame:
        """Filter to rows from attempted files, adding load metadata and the given `plan` columns."""
        file_metadata = self.attempted.select(
            "file_id", "_batch", "_run_id", "_loaded_at", *columns
        )
        return lookup_join(df, file_metadata, "file_id", "inner")

    def create_tables(self, *entities: str) -> None:
        self._landing.create_tables(*entities)

    def land(self, records: DataFrame) -> None:
        self._landing.append(records)

    def landed(self) -> DataFrame:
        return read_landed_batches(self.warehouse, _SOURCE, self.attempted)

    def record(self, outcomes: DataFrame, is_ok: Column, *extra_columns: str) -> None:
        """Append a manifest row for each attempted file in `outcomes`, which extends `plan`."""
        payload = to_payload(
            "file_id",
            F.col("file_name").alias("file"),
            is_ok.alias("ok"),
            *extra_columns,
        )
        attempt_key = F.concat_ws(":", "_run_id", is_ok)
        attempted = outcomes.filter(F.isnull("skipped"))
        self.land(
            to_landing_records(
                attempted, MANIFEST_TABLE, "file_key", attempt_key, payload
            )
        )


def to_landing_records(
    df: DataFrame,
    entity: Column | str,
    source_id: ColumnOrName,
    position: ColumnOrName,
    payload: Column,
) -> DataFrame:
    """Convert rows that have `FileLoad` metadata columns to the landing schema."""
    return df.select(
        F.lit(entity).alias("entity"),
        to_column(source_id).alias("_source_id"),
        to_column(position).cast("string").alias("_position"),
        payload.alias("payload"),
        "_batch",
        "_run_id",
        "_loaded_at",
    )


def _ordered_load_time(now: Column) -> Column:
    """Return a load time near `now` that follows `modified_at` order and is never before it.

    Staging keeps the most recently loaded row. Backdating each file by one microsecond per second
    of age gives the latest upload precedence, regardless of processing order or batching.
    """
    age_seconds = F.unix_seconds(now) - F.unix_seconds("modified_at")
    return F.greatest(
        F.timestamp_micros(F.unix_micros(now) - age_seconds), F.col("modified_at")
    )
