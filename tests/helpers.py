"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import Warehouse
from tallyhouse.sources.schemas import RAW_TABLE_SCHEMAS


def october_time(day, hour=0):
    """Return a UTC timestamp in October 2026."""
    return datetime(2026, 10, day, hour, tzinfo=UTC)


def _to_arrow_table(rows, schema):
    schema = to_arrow_schema(StructType.fromDDL(RAW_TABLE_SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(rows, schema):
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or a raw table name."""
    return SparkSession.active().createDataFrame(_to_arrow_table(rows, schema))


def append_raw_rows(warehouse, **tables):
    """Append the rows as one new Parquet file per raw table in the warehouse's base directory."""
    for name, rows in tables.items():
        table_dir = Path(warehouse.base, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows, name),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )


def _to_json(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def landed(entity, source_id, payload, modified=None, loaded=1, run=None):
    """Build a landing table row. `modified` and `loaded` are days in October 2026."""
    return (
        entity,
        source_id,
        _to_json(payload),
        modified and october_time(modified),
        october_time(loaded),
        run or f"run-{loaded:02}",
    )


def make_landing_rows(**entities):
    """Build one landing row per record from `entity={source_id: payload}` arguments."""
    return [
        landed(entity, *record)
        for entity, payloads in entities.items()
        for record in payloads.items()
    ]


def make_api_page(source, entity, run_day, page_no, body, status=200, key=None):
    """Build a stored API response page for the run on day `run_day`."""
    return {
        "source_name": source,
        "entity": entity,
        "run_id": f"run-{run_day:02}",
        "page_no": page_no,
        "request_key": key,
        "fetched_at": october_time(run_day, 6),
        "http_status": status,
        "response_body": _to_json(body),
    }


def make_drop_file(file_id, path, data, **overrides):
    folder, _, name = path.rpartition("/")
    return {
        "file_id": file_id,
        "folder": folder,
        "file_name": name,
        "mime_type": "application/octet-stream",
        "size_bytes": len(data or b""),
        "md5_checksum": None,
        "file_version": 1,
        "modified_at": october_time(1),
        "file_bytes": data.encode() if isinstance(data, str) else data,
        **overrides,
    }


def evaluate(expression, values, data_type="string"):
    """Evaluate `expression` over a `value` column of `values`, returning results in input order."""
    input_df = make_df(enumerate(values), f"place int, value {data_type}")
    return [
        result
        for _, result in sorted(
            rows(input_df.select("place", expression.alias("result")))
        )
    ]


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=str)


def normalized_rows(df, *columns):
    """Collect rows into a set, asserting that there are no duplicates.

    Dates become ISO strings; floats and decimals are rounded to four decimal places.
    """

    def normalize(value):
        if isinstance(value, float | Decimal):
            return round(float(value), 4)
        return value.isoformat() if isinstance(value, date) else value

    normalized = [tuple(map(normalize, row)) for row in rows(df, *columns)]
    assert len(set(normalized)) == len(normalized)
    return set(normalized)


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return tuple((key, _to_comparable(value[key])) for key in sorted(value))
    if isinstance(value, list | tuple):
        return tuple(map(_to_comparable, value))
    return value


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing doubles to ten significant digits."""
    actual, expected = (
        Counter(map(_to_comparable, records)) for records in (actual, expected)
    )
    unexpected, missing = (
        sorted(diff, key=str)[:3] for diff in (actual - expected, expected - actual)
    )
    assert (unexpected, missing) == ([], [])


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_before_append(number):
    """Simulate a crash just before the `number`th append to any table, and assert that it occurs."""
    original_append, calls = Warehouse.append, []

    def append_or_crash(*args, **kwargs):
        calls.append(args)
        if len(calls) == number:
            raise Stopped
        original_append(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Warehouse, "append", append_or_crash)
        yield
