"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place leaves readers without data during the write, and loses the
data if the job fails. Instead, each write goes to a new `_version=` folder, which becomes visible
only once its commit marker exists. Nothing is overwritten or deleted; `expired()` lists the
versions that a retention policy may remove. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources import storage
from tallyhouse.sources.descriptions import apply_descriptions

MARKER_FILE = "_table.json"
VERSION_COLUMN = "_version"


class Batch(NamedTuple):
    """A micro-batch ID. A new checkpoint starts a new stream, whose batches are numbered from 0."""

    stream: str
    number: int


class Table:
    """A table that is fully replaced on each write, along with its descriptions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]

    def exists(self) -> bool:
        return bool(self._versions())

    def replace(
        self,
        rows: DataFrame,
        description: str = "",
        columns: Mapping[str, str] | None = None,
        batch: Batch | None = None,
    ) -> DataFrame:
        """Commit `rows` as a new version, recording `batch` if given, and read them back."""
        schema = apply_descriptions(rows.schema, columns or {})
        folder = self._new_version()
        rows.to(schema).write.options(**storage.NO_SUCCESS_FILE_OPTIONS).parquet(folder)
        self._commit(folder, schema, description=description, batch=batch)
        return self.spark.read.schema(schema).parquet(folder)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self._live())

    def expired(self) -> list[str]:
        """Return the version folders that `read` no longer uses."""
        return sorted(set(self._versions()) - set(self._live()))

    def has_batch(self, batch: Batch | None) -> bool:
        """Return whether this micro-batch, or a later one from the same stream, is committed."""
        last = self.last_batch() if batch else None
        return (
            last is not None
            and batch.stream == last.stream
            and batch.number <= last.number
        )

    def last_batch(self) -> Batch | None:
        committed_batch = self._facts().get("batch") if self.exists() else None
        return Batch(*committed_batch) if committed_batch else None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._facts()["schema"])

    @property
    def description(self) -> str:
        return self._facts().get("description", "")

    def _versions(self) -> list[str]:
        markers = storage.glob(f"{self.path}/{VERSION_COLUMN}=*/{MARKER_FILE}")
        return [marker.rpartition("/")[0] for marker in markers]

    def _live(self) -> list[str]:
        return self._versions()[-1:]

    def _facts(self, version: str | None = None) -> dict:
        versions = [version] if version else self._versions()
        if not versions:
            raise FileNotFoundError(f"no table at {self.path}")
        return json.loads(storage.read_text(f"{versions[-1]}/{MARKER_FILE}"))

    def _new_version(self, suffix: str = "") -> str:
        """Return a new version path that sorts last and cannot collide with a failed attempt."""
        numbers = (
            int(folder.rpartition("=")[2].split("-")[0]) for folder in self._versions()
        )
        next_number = max(numbers, default=0) + 1
        return f"{self.path}/{VERSION_COLUMN}={next_number:010d}-{uuid.uuid4().hex[:8]}{suffix}"

    def _commit(self, folder: str, schema: StructType, **metadata) -> None:
        storage.write_text(
            f"{folder}/{MARKER_FILE}",
            json.dumps({**metadata, "schema": schema.jsonValue()}),
        )


class PartitionOverwriteTable(Table):
    """A table where each load overwrites only its slices (logical partitions, e.g. shards or days).

    Each load writes a manifest that maps every slice to its current version, and its commit marker
    lists the versions that still hold current data. Reads use only the latest manifest, and only to
    filter versions that have been partially overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slice_by: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.slice_by = list(slice_by)
        self.partition_by = list(partition_by)

    def replace_slices(
        self,
        rows: DataFrame,
        slices: DataFrame | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the slices present in `rows`, or the given `slices`, which may end up empty."""
        if self.has_batch(batch):
            return
        folder = self._new_version()
        version = folder.rpartition("=")[2]
        # Rebalance to write few files per partition while still splitting skewed partitions.
        rebalanced = (
            rows.hint("rebalance", *self.partition_by) if self.partition_by else rows
        )
        rebalanced.write.partitionBy(*self.partition_by).parquet(folder)

        replaced_slices = (
            (rows if slices is None else slices).select(*self.slice_by).distinct()
        )
        manifest = replaced_slices.withColumn(VERSION_COLUMN, F.lit(version))
        intact_versions, partial_versions = [], []
        if self.exists():
            manifest, intact_versions, partial_versions = self._carry_forward(manifest)
        manifest.write.parquet(self._slices_of(folder))
        self._commit(
            folder,
            rows.schema,
            batch=batch,
            intact=[*intact_versions, version],
            worn=partial_versions,
        )
        storage.write_text(f"{self.path}/loads/{version}.txt", version)

    def read(self, versions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally only those written by the given `versions`."""
        metadata, schema = self._facts(), self.schema
        intact_folders, partial_folders = (
            [
                self._folder_of(version)
                for version in metadata[state]
                if versions is None or version in versions
            ]
            for state in ("intact", "worn")
        )
        rows = self._read_versions(intact_folders, schema)
        if partial_folders:
            join_keys = [*self.slice_by, VERSION_COLUMN]
            stored_rows = self._read_versions(partial_folders, schema)
            current_rows = lookup_join(
                stored_rows, self._owners(), join_keys, "left_semi", match_nulls=True
            )
            rows = rows.unionByName(current_rows)
        return rows.select(*schema.names)

    def slices(self, versions: Collection[str]) -> DataFrame:
        """Return the slices written by `versions` that have not since been overwritten."""
        return (
            self._owners()
            .filter(F.col(VERSION_COLUMN).isin(*versions))
            .drop(VERSION_COLUMN)
        )

    def stream_loads(self, loads_per_batch: int) -> DataFrame:
        """Stream the `version` of each load once it has been committed."""
        options = {"pathGlobFilter": "*.txt", "maxFilesPerTrigger": loads_per_batch}
        return (
            self.spark.readStream.options(**options)
            .text(f"{self.path}/loads")
            .toDF("version")
        )

    def _carry_forward(
        self, loaded_slices: DataFrame
    ) -> tuple[DataFrame, list[str], list[str]]:
        """Return the updated manifest and the intact and partially overwritten earlier versions."""
        manifest = (
            self._owners()
            .withColumn("before", F.col(VERSION_COLUMN))
            .unionByName(loaded_slices, allowMissingColumns=True)
            .groupBy(*self.slice_by)
            .agg(
                F.max(VERSION_COLUMN).alias(VERSION_COLUMN),
                F.max("before").alias("before"),
            )
        )
        is_unchanged = F.col(VERSION_COLUMN) == F.col("before")
        version_status = (
            manifest.dropna(subset=["before"])
            .groupBy("before")
            .agg(
                F.bool_or(is_unchanged).alias("keeps_some"),
                F.bool_and(is_unchanged).alias("keeps_all"),
            )
        )
        has_live_slices = dict(
            version_status.filter("NOT keeps_all").drop("keeps_all").collect()
        )
        metadata = self._facts()
        intact_versions = [
            version for version in metadata["intact"] if version not in has_live_slices
        ]
        partial_versions = [
            version
            for version in {*metadata["worn"], *has_live_slices}
            if has_live_slices.get(version, True)
        ]
        return manifest.drop("before"), intact_versions, sorted(partial_versions)

    def _live(self) -> list[str]:
        metadata = self._facts()
        return sorted(map(self._folder_of, metadata["intact"] + metadata["worn"]))

    def _owners(self) -> DataFrame:
        """Read the manifest that maps each slice to the version that last overwrote it."""
        schema = self.schema
        manifest_schema = StructType([schema[name] for name in self.slice_by]).add(
            VERSION_COLUMN, "string"
        )
        return self.spark.read.schema(manifest_schema).parquet(
            self._slices_of(self._versions()[-1])
        )

    def _folder_of(self, version: str) -> str:
        return f"{self._location}/{VERSION_COLUMN}={version}"

    @cached_property
    def _location(self) -> str:
        return storage.qualify_path(self.path)

    def _slices_of(self, folder: str) -> str:
        return f"{self.path}/slices/{folder.rpartition('=')[2]}"

    def _read_versions(self, folders: list[str], schema: StructType) -> DataFrame:
        versioned_schema = StructType(list(schema)).add(VERSION_COLUMN, "string")
        return (
            self.spark.read.schema(versioned_schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


class MergeOnReadTable(Table):
    """A keyed table that writes changes as small delta versions and merges them at read time.

    `merge` reduces the rows for each key and must give the same result regardless of batching.
    An upsert writes only the changed keys and `read` merges them in; after `compact_after` deltas
    the table is compacted into a full snapshot. A new stream reads its input from the beginning,
    so its first batch overwrites the table.
    """

    _WHOLE = "-whole"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
    ):
        super().__init__(spark, path)
        self.merge = merge
        self.compact_after = compact_after

    def upsert(self, changes: DataFrame, batch: Batch | None = None) -> None:
        if self.has_batch(batch):
            return
        live_folders = [] if batch and batch.number == 0 else self._live()
        should_compact = len(live_folders) > self.compact_after
        rows = self.merge(
            changes.unionByName(super().read()) if should_compact else changes
        )
        folder = self._new_version(
            self._WHOLE if should_compact or not live_folders else ""
        )
        rows.write.parquet(folder)
        self._commit(folder, rows.schema, batch=batch)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the merged rows. If given, `key_filter` selects keys before the merge."""
        rows = key_filter(super().read()) if key_filter else super().read()
        return self.merge(rows) if len(self._live()) > 1 else rows

    def _live(self) -> list[str]:
        versions = self._versions()
        snapshot_indexes = [
            index
            for index, folder in enumerate(versions)
            if folder.endswith(self._WHOLE)
        ]
        return versions[max(snapshot_indexes, default=0) :]
