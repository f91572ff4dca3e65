"""Distributed file listing and reading on the executors, using Arrow file systems.

Spark's built-in file sources hold every file status on the driver. Here the listing is a DataFrame:
the tree is traversed breadth-first, and the folders at each level are distributed across tasks.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.python_rows import ROWS_PER_BATCH, pickle_by_value
from tallyhouse.operators.tuning import repartition_for_compute
from tallyhouse.session import materialize_observed
from tallyhouse.sources import storage

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {
    **{
        scheme: scheme
        for scheme in ("abfs", "abfss", "file", "gs", "hdfs", "s3", "viewfs")
    },
    "s3a": "s3",
}
_ENTRY_SCHEMA = pa.schema(
    {"path": "string", "is_folder": "bool", "length": "int64", "millis": "int64"}
)


def arrow_uri(location: str) -> str | None:
    """Return the Arrow URI for a location, or None if its scheme is unsupported."""
    scheme, _, path = storage.qualify_path(location).partition(":")
    return (
        f"{_SCHEMES[scheme]}:{quote(path, safe='/:@')}" if scheme in _SCHEMES else None
    )


def list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List files under `uri` recursively, with relative `path`, `length` and `modificationTime`.

    Like Spark's file sources, this skips empty files, in-progress copies and hidden entries (with a
    leading dot or underscore). The listing is materialized, so it is a point-in-time snapshot.
    """

    def list_folder_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = pa.array(
                _list_entries(file_system, root, folder), pa.struct(_ENTRY_SCHEMA)
            )
            yield from pa.Table.from_struct_array(entries).to_batches(ROWS_PER_BATCH)

    folders = spark.sql("SELECT '' AS path")
    levels = []
    while True:
        listing = folders.mapInArrow(
            pickle_by_value(list_folder_entries), from_arrow_schema(_ENTRY_SCHEMA)
        )
        level, metrics = materialize_observed(
            listing, "listing", has_folders=F.bool_or("is_folder")
        )
        levels.append(level)
        if not metrics["has_folders"]:
            files = union_by_name(levels).where("NOT is_folder")
            modification_time = F.timestamp_millis("millis").alias("modificationTime")
            return files.select("path", "length", modification_time)
        folders = repartition_for_compute(
            level.where("is_folder").select("path"), "path"
        )


def read_file_content(uri: str, path_col: str) -> Column:
    """Read the file at each relative path in `path_col`, one at a time. Missing files give null."""

    @F.arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, root = FileSystem.from_uri(uri)
        for relative_path in (path for batch in batches for path in batch.to_pylist()):
            try:
                with file_system.open_input_file(f"{root}/{relative_path}") as file:
                    yield pa.array([file.read()], pa.binary())
            except FileNotFoundError:
                yield pa.nulls(1, pa.binary())

    return read(path_col)


def _list_entries(file_system: FileSystem, root: str, folder: str) -> Iterator[tuple]:
    """Yield a folder's entries, or none if it has been deleted. Folder paths end in a slash."""
    selector = FileSelector(f"{root}/{folder}".removesuffix("/"), allow_not_found=True)
    for entry in file_system.get_file_info(selector):
        if _is_hidden(entry.base_name):
            continue
        if entry.type == FileType.Directory:
            yield f"{folder}{entry.base_name}/", True, None, None
        elif entry.size:
            yield folder + entry.base_name, False, entry.size, entry.mtime_ns // 10**6


def _is_hidden(name: str) -> bool:
    is_internal = name.startswith("_") and "=" not in name
    return is_internal or name.startswith(".") or name.endswith("._COPYING_")
