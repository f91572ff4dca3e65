"""Ingest the device vendor's customers, which must be fetched individually from a list of IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import (
    extract_field,
    build_json_object,
    json_text,
    parse_variant,
    text,
    prepend_json_member,
)
from tallyhouse.functions.text import strip
from tallyhouse.ingest.pulls import PullLoad
from tallyhouse.operators.joins import lookup_join
from tallyhouse.results import JobResult
from tallyhouse.session import materialize
from tallyhouse.sources.api_pages import (
    REQUEST_KEY_COLUMNS,
    first_json_array,
    is_successful_response,
    is_object,
    get_latest_responses,
    explode_page_records,
)
from tallyhouse.sources.warehouse import Warehouse

ENTITY = "device_customers"
REFUSED_STATUSES = (403, 404)
_STUB_PREFIX = "stub:"


def land_device_customers(warehouse: Warehouse, pages: DataFrame) -> JobResult:
    """Ingest each listed customer that has a detail response, and a stub for each terminated one.

    The vendor returns no details for a terminated account, so without the stub it would stay active
    indefinitely. If most IDs in a run are refused, API access is assumed lost: the run fails and
    writes no rows.
    """
    pages = pages.filter(F.col("entity").isin("device_ids", "device_detail"))
    load = PullLoad(warehouse, "vendor", pages, feed=F.lit(ENTITY), paired=True)
    customers_df = materialize(_build_customer_records(load), "device-customers")
    refused_runs_df = (
        customers_df.groupBy("_batch", "entity", "_run_id")
        .agg(F.count_if("is_refused").alias("refused"), F.count("*").alias("ids"))
        .filter(F.col("refused") * 2 > F.col("ids"))
    )
    load.land(
        lookup_join(
            customers_df.dropna(subset=["payload"]),
            refused_runs_df,
            "_batch",
            "left_anti",
        )
    )
    return load.finish(refused=refused_runs_df)


def is_stub() -> Column:
    """Check whether a raw customer row is a generated stub rather than a vendor record."""
    return F.col("_position").startswith(_STUB_PREFIX)


def _extract_listed_ids(load: PullLoad) -> DataFrame:
    """Return each run's distinct IDs, as a string (`request_key`) and as the original JSON value."""
    records_path = first_json_array(
        "$", "$.data", "$.items", "$.results", "$.customers"
    )
    records_df = explode_page_records(load.pages("device_ids"), records_path).drop(
        "request_key"
    )
    fields = [text("request_key", "customerId"), json_text("listed_id", "customerId")]
    return (
        parse_variant(records_df, "_item", fields)
        .filter(F.col("request_key") != "0")
        .groupBy("_batch", "_loaded_at", *REQUEST_KEY_COLUMNS)
        .agg(F.max("listed_id").alias("listed_id"))
    )


def _build_customer_records(load: PullLoad) -> DataFrame:
    """Build one row per listed ID, with a null payload if there is nothing to ingest."""
    responses_df = get_latest_responses(load.pages("device_detail"))
    responses_df = responses_df.select(
        *REQUEST_KEY_COLUMNS, "http_status", "response_body", "body"
    )
    status = F.col("http_status")
    message = extract_field("text", "body", "message")
    is_terminated = (status == 400) & message.rlike("(?i)terminated")
    stub = build_json_object(customerId="listed_id", isTerminated=F.lit("true"))
    payload = F.when(is_terminated, stub).when(
        is_successful_response() & is_object("body"), _payload_with_id()
    )
    return (
        _extract_listed_ids(load)
        .join(responses_df, REQUEST_KEY_COLUMNS, "left")
        .select(
            F.lit(ENTITY).alias("entity"),
            F.col("request_key").alias("_source_id"),
            F.concat_ws("", F.when(is_terminated, _STUB_PREFIX), "request_key").alias(
                "_position"
            ),
            payload.alias("payload"),
            status.isin(*REFUSED_STATUSES).alias("is_refused"),
            "_batch",
            "_run_id",
            "_loaded_at",
        )
    )


def _payload_with_id() -> Column:
    """Return the response body, prepending the requested `customerId` if it is missing."""
    body = strip("response_body")
    has_id = F.try_variant_get("body", "$.customerId", "variant").isNotNull()
    return F.when(has_id, body).otherwise(
        prepend_json_member(body, "customerId", "listed_id")
    )
