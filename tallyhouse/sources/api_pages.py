"""Parse saved API responses and extract their records.

An external fetcher calls the source and saves each response as a row of `api_pages`. A pull is
the set of pages for one source, entity and run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import (
    allow_duplicate_json_keys,
    field_sql,
    parse_variant,
    text,
    time,
)
from tallyhouse.operators.tuning import computed_once
from tallyhouse.operators.versions import get_top_row_per_key

# Join key between a listed record and its detail page.
REQUEST_KEY_COLUMNS = ["_run_id", "request_key"]
NOT_FOUND, GONE, TOO_MANY_REQUESTS = 404, 410, 429
# Matches a decimal number with more digits than double precision can hold.
_LONG_DECIMAL_PATTERN = r"(?<![\d.])(?=[\d.]{17})\d+\.\d"


def with_parsed_body(pages: DataFrame) -> DataFrame:
    """Add `body`: the parsed response, or null if invalid JSON. The last duplicate key wins."""
    allow_duplicate_json_keys(pages.sparkSession)
    # The parser stops after one value, so wrap the body in an array with its hash as a sentinel.
    # Any trailing content makes the array invalid, closes it early or displaces the sentinel.
    sentinel = F.xxhash64("response_body")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "response_body", F.lit(","), sentinel, F.lit("]"))
    )
    is_valid_json = F.try_variant_get("body", "$[1]", "bigint") == sentinel
    body = F.when(is_valid_json, F.try_variant_get("body", "$[0]", "variant"))
    return computed_once(pages, body=wrapped).withColumn("body", body)


def is_failed_page() -> Column:
    """Check for a 5xx status or invalid JSON, either of which blocks ingestion of the whole pull."""
    return (F.col("http_status") >= 500) | (
        F.isnotnull("response_body") & F.isnull("body")
    )


def is_successful_response() -> Column:
    return (F.col("http_status") == 200) & F.isnotnull("response_body")


def is_resource_gone() -> Column:
    """Check whether the requested resource no longer exists, so a retry would not help."""
    return F.col("http_status").isin(NOT_FOUND, GONE)


def is_object(variant_col: str, path: str = "$") -> Column:
    return F.try_variant_get(variant_col, path, "struct<>").isNotNull()


def json_array_at(path: Column) -> Column:
    """Return the array at a JSON path of a successful response, or null if there is none."""
    return F.when(
        is_successful_response(), F.try_variant_get("body", path, "array<variant>")
    )


def first_json_array(*paths: Column | str) -> Column:
    """Return the first JSON path that holds an array, for APIs with inconsistent envelopes."""
    return F.coalesce(
        *(F.when(json_array_at(F.lit(path)).isNotNull(), F.lit(path)) for path in paths)
    )


def raw_json_at(path: Column) -> Column:
    """Return the raw JSON at a path, preserving the source's key order and number formatting.

    The result is null where it could differ from the parsed `body`: `get_json_object` converts
    numbers through doubles, and uses the first occurrence of a duplicate key on the path.
    """
    body = F.col("response_body")

    def is_duplicate_key(key: Column) -> Column:
        quoted_key = F.concat(F.lit('"'), key, F.lit('"'))
        return F.call_function("substring_index", body, quoted_key, F.lit(2)) != body

    may_differ = F.exists(F.split(path, r"\."), is_duplicate_key) | body.rlike(
        _LONG_DECIMAL_PATTERN
    )
    return F.when(~may_differ, F.call_function("get_json_object", body, path))


def explode_page_records(pages: DataFrame, path: Column) -> DataFrame:
    """Explode each page's array into one row per object, with parsed `_item` and text `payload`."""
    raw_items = F.from_json(raw_json_at(path), "array<string>")
    pairs = F.arrays_zip(
        json_array_at(path).alias("parsed"),
        F.coalesce(raw_items, F.array()).alias("text"),
    )
    return (
        pages.select("*", F.posexplode(pairs).alias("_index", "pair"))
        .withColumn("_item", F.col("pair.parsed"))
        .filter(is_object("_item"))
        .withColumns(
            {
                "payload": F.coalesce("pair.text", F.to_json("_item")),
                "_position": F.concat_ws(":", "page_no", "_index"),
            }
        )
        .drop("pair", "body", "response_body")
    )


def extract_listed_records(
    pages: DataFrame, path: Column, id_field: str, time_field: str
) -> DataFrame:
    """Return the rows of `explode_page_records` with `_source_id` and `_modified_at` added."""
    metadata_fields = [text("_source_id", id_field), time("_modified_at", time_field)]
    return parse_variant(
        explode_page_records(pages, path), "_item", metadata_fields
    ).drop("_item")


def max_record_timestamp(records_col: str, field: str) -> Column:
    """Return the latest parseable timestamp in `field` across an array column of records."""
    return F.expr(
        f"array_max(transform({records_col}, record -> {field_sql('time', 'record', field)}))"
    )


def get_latest_responses(pages: DataFrame) -> DataFrame:
    """Deduplicate retried detail fetches, keeping the last page of each request."""
    return get_top_row_per_key(
        pages.dropna(subset=["request_key"]), REQUEST_KEY_COLUMNS, ["page_no"]
    )
