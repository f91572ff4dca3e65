"""Storage layout and table access for a single business's warehouse.

<root>/raw_<source>.parquet/entity=*/load_date=*   append-only landing tables
<root>/ingest_log.parquet/source_name=*            run log and cursors
<root>/feeds/<name>                                web events and ad transfers
<root>/upkeep/<source>-*                           incremental staging progress
<root>/<layer>/<name>                              staging, marts, gates, reports, live tables
"""

import secrets
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.fields import allow_duplicate_json_keys
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import scratch_path
from tallyhouse.sources import storage
from tallyhouse.sources.patched import PatchedTable
from tallyhouse.sources.schemas import (
    LANDING_SCHEMA,
    PARTITIONED_LANDING_SCHEMA,
    RAW_TABLE_SCHEMAS,
)
from tallyhouse.sources.tables import PartitionOverwriteTable, Table

# Feeds that are reloaded by overwriting slices: (slice key columns, partition columns).
FEEDS = {
    "web_events": (["shard_suffix"], ["event_date"]),
    "ad_stats": (["customer_id", "transfer_date"], ["transfer_date"]),
    "ad_campaigns": (["customer_id", "transfer_date"], ["transfer_date"]),
}


class Warehouse:
    """A warehouse at `root`, optionally overlaid on the read-only raw tables in `base`.

    With a base, a raw table is the union of the base rows and any rows appended under the root.
    This acts as a zero-copy clone: jobs read and write normally, and the base is never modified. A
    feed loaded under the root overrides the one in the base. Raw tables listed in `disabled` are
    treated as missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        disabled: Collection[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.base = base
        self.disabled = disabled
        allow_duplicate_json_keys(spark)

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Create a warehouse in scratch space, overlaid on the raw tables in `data_dir`."""
        return cls(spark, scratch_path(spark, "warehouse"), base=data_dir)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        return bool(self.locations(name)) or self.loaded_feed(name) is not None

    def raw(self, name: str, missing_ok: bool = False) -> DataFrame:
        """Read a raw table with its declared schema. With `missing_ok`, a missing one is empty."""
        if feed := self.loaded_feed(name):
            return feed.read()
        locations = self.locations(name)
        if not locations and not missing_ok:
            raise FileNotFoundError(f"no table {name} in {self.base or self.root}")
        dfs = [
            self.spark.read.schema(RAW_TABLE_SCHEMAS[name]).parquet(path)
            for path in locations
        ]
        return (
            union_by_name(dfs).drop("load_date")
            if dfs
            else self._empty(RAW_TABLE_SCHEMAS[name])
        )

    def own(self, name: str, schema: str | None = None) -> DataFrame:
        """Read only the rows appended under the root, or an empty DataFrame if there are none."""
        schema = schema or RAW_TABLE_SCHEMAS[name]
        if not storage.exists(self.path(name)):
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def append(
        self, name: str, rows: DataFrame, *partition_by: str, within: str = ""
    ) -> None:
        """Append to a table. Concurrent writers are safe if each is `within` its own partition."""
        # Hadoop commits all output staged under the attempt ID, which defaults to 0 for every job.
        # A random ID prevents this append from committing task output left by a killed job.
        writer = rows.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").partitionBy(*partition_by).parquet(
            f"{self.path(name)}/{within}"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw table as a file stream. For feeds, see `loaded_feed`.

        A checkpoint is tied to its sources, so the root is always included, even while it is empty.
        """
        if not self.locations(name):
            raise FileNotFoundError(f"no table {name} in {self.base or self.root}")
        storage.make_folder(self.path(name))
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        schema = (
            PARTITIONED_LANDING_SCHEMA
            if RAW_TABLE_SCHEMAS[name] == LANDING_SCHEMA
            else RAW_TABLE_SCHEMAS[name]
        )
        reader = self.spark.readStream.schema(schema).options(**options)
        sources = (
            reader.parquet(_to_stream_path(path)) for path in self.locations(name)
        )
        return union_by_name(sources).drop("load_date")

    def feed(self, name: str) -> PartitionOverwriteTable:
        return PartitionOverwriteTable(
            self.spark, f"{self.root}/feeds/{name}", *FEEDS[name]
        )

    def loaded_feed(self, name: str) -> PartitionOverwriteTable | None:
        """Return the feed that overrides a raw table, or None if none has been loaded."""
        folders = reversed(self._folders(name)) if name in FEEDS else ()
        feeds = (Warehouse(self.spark, folder).feed(name) for folder in folders)
        return next((feed for feed in feeds if feed.exists()), None)

    def table(self, layer: str, name: str, key: Sequence[str] = ()) -> PatchedTable:
        """Return a published table. `key` is only required for replacing rows by key."""
        return PatchedTable(self.spark, f"{self.root}/{layer}/{name}", key)

    def tables(self, layer: str) -> list[Table]:
        candidates = (
            PatchedTable(self.spark, path)
            for path in storage.glob(f"{self.root}/{layer}/*")
        )
        return [table for table in candidates if table.exists()]

    def register_views(self, layer: str = "marts") -> list[str]:
        """Register a layer's tables as temporary views and return their names."""
        tables = self.tables(layer)
        for table in tables:
            table.read().createOrReplaceTempView(table.name)
        return [table.name for table in tables]

    def locations(self, name: str) -> list[str]:
        """Return the existing paths of a raw table: in the base, under the root, or both."""
        paths = (f"{folder}/{name}.parquet" for folder in self._folders(name))
        return [path for path in paths if storage.exists(path)]

    def _folders(self, name: str) -> list[str]:
        return (
            [] if name in self.disabled else list(filter(None, (self.base, self.root)))
        )

    def _empty(self, schema: str) -> DataFrame:
        return self.spark.sql(
            f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
        )


def _to_stream_path(path: str) -> str:
    """Convert a single file's path to a glob, since file streams require a folder or a glob."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/{{{name}}}" if storage.is_file(path) else path
