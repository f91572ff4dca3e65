"""Uploaded files as a table: one row per file, with its folder, metadata and binary content."""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.operators.tuning import computed_once, repartition_for_compute
from tallyhouse.sources import storage
from tallyhouse.sources.folders import arrow_uri, read_file_content, list_files
from tallyhouse.sources.warehouse import Warehouse

LEGACY_FOLDERS = "legacy/"
SHEET_FOLDERS = "sheets/"

_IN_FOLDER = "in_folder"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def uploads(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    """Return the `drop_files` rows in the given folders, or all rows if none are given."""
    files = Warehouse.over(spark, data_dir).raw("drop_files")
    return files.filter(in_folder(*folders)) if folders else files


def read_drop_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under `root` with the `drop_files` schema, using relative paths as IDs.

    Listing runs on the executors unless Arrow does not support the file system. Content is read
    lazily, only by queries that use it. For the same reason no checksum is computed; the
    modification time identifies the file version.
    """
    if not storage.exists(root):
        raise FileNotFoundError(f"no folder at {root}")
    if not (uri := arrow_uri(root)):
        return _to_drop_files(_load_binary_files(spark.read, root))
    files = list_files(spark, uri).withColumn("content", read_file_content(uri, "path"))
    return _to_drop_files(files).withMetadata("file_bytes", {_IN_FOLDER: uri})


def stream_drop_folder(spark: SparkSession, root: str) -> DataFrame:
    """Stream new files in the `read_drop_folder` format. In-place changes are not detected."""
    return _to_drop_files(_load_binary_files(spark.readStream, root))


def filter_files_by_id(files: DataFrame, requested_files: DataFrame) -> DataFrame:
    """Return the files whose `file_id` is in `requested_files`, which must include `modified_at`.

    For a folder source, the listing is semi-joined with the IDs and the executors open only the
    matching files, using Arrow file systems and their own credentials. For a table source, content
    can only be skipped per row group, so the minimum `modified_at` is pushed down to the scan.
    Folders that Arrow does not support are handled like tables.
    """
    file_ids = requested_files.select("file_id").distinct()
    if uri := files.schema["file_bytes"].metadata.get(_IN_FOLDER):
        listing = repartition_for_compute(
            files.drop("file_bytes").join(file_ids, "file_id", "left_semi"), "file_id"
        )
        return computed_once(listing, file_bytes=read_file_content(uri, "file_id"))
    min_modified_at = requested_files.agg(F.min("modified_at")).scalar()
    return files.filter(F.col("modified_at") >= min_modified_at).join(
        file_ids, "file_id", "left_semi"
    )


def has_extension(*extensions: str) -> Column:
    return F.col("file_name").rlike(rf"(?i)\.({'|'.join(extensions)})\z")


def in_folder(*folders: str) -> Column:
    return F.col("folder").isin(*folders)


def under(prefix: str) -> Column:
    return F.col("folder").startswith(prefix)


def is_larger_than(max_bytes: int) -> Column:
    """Check the file size, treating null as 0. Avoids coalesce to allow predicate pushdown."""
    return F.isnotnull("size_bytes") & (F.col("size_bytes") > max_bytes)


def file_key() -> Column:
    """Build a key that identifies a file version, so that modified files are reloaded."""
    utc_time = F.expr(
        "timestampadd(SECOND, unix_seconds(modified_at), TIMESTAMP_NTZ '1970-01-01')"
    )
    modified_iso = F.concat(F.translate(utc_time.cast("string"), " ", "T"), F.lit("Z"))
    version = F.when(under(SHEET_FOLDERS), F.col("file_version").cast("string"))
    return F.concat_ws(
        ":", "file_id", F.coalesce(version, "md5_checksum", modified_iso)
    )


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    """Load files with Spark's `binaryFile` source and make `path` relative to `root`."""
    files = reader.load(
        root, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    # Derive the path from the metadata column so that filters prune files before they are opened.
    location = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    prefix = f"^{re.escape(storage.qualify_path(root))}/"
    return files.withColumn("path", F.regexp_replace(location, prefix, ""))


def _to_drop_files(files: DataFrame) -> DataFrame:
    path = F.col("path")
    return files.select(
        path.alias("file_id"),
        F.regexp_extract(path, "^(.*)/", 1).alias("folder"),
        F.substring_index(path, "/", -1).alias("file_name"),
        F.lit("application/octet-stream").alias("mime_type"),
        F.col("length").alias("size_bytes"),
        F.lit(None).cast("string").alias("md5_checksum"),
        F.unix_millis("modificationTime").alias("file_version"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").alias("file_bytes"),
    )
