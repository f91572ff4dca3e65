"""Profile the fields in source payloads to detect incorrect staging paths and schema drift."""

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.numbers import percent
from tallyhouse.operators.joins import lookup_join, union_with_label
from tallyhouse.operators.python_rows import pickle_by_value
from tallyhouse.sources.schemas import SOURCES
from tallyhouse.sources.warehouse import Warehouse

# Maps each JSON type to its count column. All numbers are parsed as floats.
JSON_TYPE_COLUMNS = {
    str: "strings",
    float: "numbers",
    bool: "booleans",
    dict: "objects",
    list: "arrays",
    type(None): "json_nulls",
}
_FEED_KEY = ["source_name", "entity"]
_COUNT_COLUMNS = [*JSON_TYPE_COLUMNS.values(), "rows_present", "rows_filled"]
_PATH_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys([*_FEED_KEY, "path"], "string")
    | dict.fromkeys([*_COUNT_COLUMNS, "first", "last"], "int64")
)


def profile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run `profile_payload_fields` on all landing tables, including old record versions."""
    tables = {
        source: warehouse.raw(f"raw_{source}", missing_ok=True) for source in SOURCES
    }
    return profile_payload_fields(union_with_label("source_name", **tables))


def profile_payload_fields(raw_df: DataFrame) -> DataFrame:
    """Return one row per `source_name`, `entity` and JSON `path` found in the payloads of `raw_df`.

    Paths have the form `$.Line[].Amount`. Values are counted by JSON type, including objects and
    arrays. `rows_present` counts rows that contain the path, and `rows_filled` counts those with a
    value other than null or ''. For duplicate keys, the last value is used. A payload that isn't a
    JSON object has no paths, but still counts toward the denominator of `filled_pct`.

    Payloads are traversed in Python because paths aren't known in advance and can nest to any
    depth. Each task pre-aggregates its batches by path, so only the partial counts are shuffled.
    """
    payloads_df = raw_df.select(
        *_FEED_KEY, "payload", F.unix_micros("_loaded_at").alias("loaded")
    )
    path_counts_df = (
        payloads_df.mapInArrow(
            pickle_by_value(_count_path_values), from_arrow_schema(_PATH_COUNTS_SCHEMA)
        )
        .groupBy(*_FEED_KEY, "path")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.timestamp_micros(F.min("first")).alias("first_loaded_at"),
            F.timestamp_micros(F.max("last")).alias("last_loaded_at"),
        )
    )
    filled_pct = percent("rows_filled", "count").alias("filled_pct")
    joined_df = lookup_join(
        path_counts_df, raw_df.groupBy(_FEED_KEY).count(), _FEED_KEY, match_nulls=True
    )
    return joined_df.select(
        *_FEED_KEY,
        "path",
        *_COUNT_COLUMNS,
        filled_pct,
        "first_loaded_at",
        "last_loaded_at",
    )


def _count_path_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats_by_path = defaultdict(lambda: dict.fromkeys(_COUNT_COLUMNS, 0))
        columns = batch.sort_by("loaded").to_pydict().values()
        for source, entity, payload, loaded_at in zip(*columns):
            for path, values in _group_values_by_path(payload).items():
                stats = stats_by_path[source, entity, path]
                for value in values:
                    stats[JSON_TYPE_COLUMNS[type(value)]] += 1
                stats["rows_present"] += 1
                stats["rows_filled"] += values.count(None) + values.count("") < len(
                    values
                )
                if loaded_at is not None:
                    stats.setdefault("first", loaded_at)
                    stats["last"] = loaded_at
        # A JSON key may contain an unpaired surrogate, which can't be encoded as UTF-8.
        records = [
            dict(zip(_FEED_KEY, feed), path=path.encode(errors="replace"), **stats)
            for (*feed, path), stats in stats_by_path.items()
        ]
        yield pa.RecordBatch.from_pylist(records, _PATH_COUNTS_SCHEMA)


def _group_values_by_path(payload: str | None) -> dict[str, list]:
    try:
        # `parse_constant=int` rejects NaN and Infinity, which aren't valid JSON.
        root = json.loads(payload or "", parse_int=float, parse_constant=int)
    except (ValueError, RecursionError):
        return {}
    values_by_path = defaultdict(list)
    containers = [("$", root)] if isinstance(root, dict) else []
    for path, container in containers:
        if isinstance(container, dict):
            children = ((f"{path}.{key}", value) for key, value in container.items())
        else:
            children = ((f"{path}[]", value) for value in container)
        for child_path, value in children:
            values_by_path[child_path].append(value)
            if isinstance(value, dict | list):
                containers.append((child_path, value))
    return values_by_path
