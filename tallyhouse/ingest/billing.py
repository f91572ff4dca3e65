"""Ingest billing data. Customer addresses are only in detail responses, not in the list."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import (
    extract_field,
    json_text,
    parse_payload,
    parse_variant,
    text,
    time,
)
from tallyhouse.ingest.pulls import PullLoad, is_due
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.results import JobResult
from tallyhouse.session import materialize
from tallyhouse.sources.api_pages import (
    REQUEST_KEY_COLUMNS,
    TOO_MANY_REQUESTS,
    is_successful_response,
    is_resource_gone,
    is_object,
    extract_listed_records,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.records import filter_by_entity

DETAIL_ENTITY = "customer_detail"
# Billing API error code, returned with HTTP 400, for a merged or deleted customer.
CUSTOMER_NOT_FOUND_CODE = 3004
# Report a customer list whose count falls below this fraction of the previous list's.
SHARP_DROP_THRESHOLD = 0.5
_MODIFIED_FIELD = "last_modified_time"


def land_billing(
    warehouse: Warehouse, pages: DataFrame, full_refresh: bool = False
) -> JobResult:
    """Ingest the full customer and subscription lists, and the details of changed customers.

    Details are slow to fetch, so they have their own cursor, which may lag the list's. They may be
    saved and ingested long after the corresponding list.
    """
    return land_with_outcomes(warehouse, pages, full_refresh)[0]


def land_with_outcomes(
    warehouse: Warehouse, pages: DataFrame, full_refresh: bool = False
) -> tuple[JobResult, DataFrame]:
    """Like `land_billing`, but also return each customer's outcome in the processed runs.

    Customers are identified by `request_key`. The `outcome` is not_due, landed, gone, throttled or
    unanswered. Throttled and unanswered customers remain due for a detail fetch.
    """
    pages = pages.filter(
        F.col("entity").isin("customers", "subscriptions", DETAIL_ENTITY)
    )
    load = PullLoad(warehouse, "billing", pages, paired=True, full_refresh=full_refresh)
    customers_df = _extract_listed_records(load, "customers", "customer_id")
    subscriptions_df = _extract_listed_records(load, "subscriptions", "subscription_id")

    responses_df = load.pages(DETAIL_ENTITY)
    outcomes_df = materialize(
        _classify_outcomes(
            load.with_cursor_of(DETAIL_ENTITY, customers_df), responses_df
        ),
        "customers",
    )
    fetched_df = outcomes_df.filter("outcome = 'landed'").select(
        *REQUEST_KEY_COLUMNS, "listed_time"
    )
    load.land(
        union_by_name(
            [
                customers_df,
                subscriptions_df,
                _build_detail_records(responses_df, fetched_df),
            ]
        )
    )

    pending_df = outcomes_df.filter("outcome IN ('throttled', 'unanswered')")
    result = load.finish(pending_df.withColumn("feed", F.lit(DETAIL_ENTITY)))
    return (
        replace(
            result,
            problems=union_by_name([result.problems, _detect_sharp_drop(warehouse)]),
        ),
        outcomes_df,
    )


def is_detail() -> Column:
    """Check whether a raw billing row came from a detail response rather than a list."""
    return F.col("_batch").startswith(f"{DETAIL_ENTITY}/")


def _extract_listed_records(load: PullLoad, entity: str, id_field: str) -> DataFrame:
    return extract_listed_records(
        load.pages(entity), F.lit(f"$.{entity}"), id_field, _MODIFIED_FIELD
    )


def _classify_outcomes(customers_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    status = F.col("http_status")
    is_not_found = (status == 400) & (
        extract_field("integer", "body", "code") == CUSTOMER_NOT_FOUND_CODE
    )
    time_fields = [
        text("time_text", _MODIFIED_FIELD),
        json_text("listed_time", _MODIFIED_FIELD),
    ]
    listed_time = F.when(F.isnotnull("time_text"), F.col("listed_time")).alias(
        "listed_time"
    )
    needs_fetch = is_due(F.col("cursor")).alias("is_due")
    listed_df = parse_payload(customers_df, time_fields).select(
        "_run_id",
        F.col("_source_id").alias("request_key"),
        F.struct(needs_fetch, "_modified_at", "time_text", listed_time).alias(
            "version"
        ),
    )
    response_flags_df = responses_df.select(
        *REQUEST_KEY_COLUMNS,
        is_successful_response().alias("landed"),
        (is_resource_gone() | is_not_found).alias("gone"),
        (status == TOO_MANY_REQUESTS).alias("throttled"),
    )
    outcome = F.when(~F.bool_or("version.is_due"), "not_due")
    for name in ("landed", "gone", "throttled"):
        outcome = outcome.when(F.bool_or(name), name)
    return (
        union_by_name([listed_df, response_flags_df])
        .dropna(subset=["request_key"])
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            outcome.otherwise("unanswered").alias("outcome"),
            F.max("version").alias("version"),
        )
        .filter(F.isnotnull("version"))
        .select(
            *REQUEST_KEY_COLUMNS,
            "outcome",
            "version._modified_at",
            "version.listed_time",
        )
    )


def _build_detail_records(pages: DataFrame, fetched_df: DataFrame) -> DataFrame:
    """Build detail records, each with the modified time of its list row.

    A detail with an older or missing timestamp would lose to the list row during deduplication.
    """
    matched_df = lookup_join(
        pages.filter(is_successful_response()), fetched_df, REQUEST_KEY_COLUMNS, "inner"
    )
    customer_map = F.try_variant_get("body", "$.customer", "map<string, variant>")
    timestamped_map = F.map_concat(
        F.map_filter(customer_map, lambda key, _: key != _MODIFIED_FIELD),
        F.create_map(F.lit(_MODIFIED_FIELD), F.try_parse_json("listed_time")),
    )
    details_df = parse_variant(
        matched_df.filter(is_object("body", "$.customer")),
        "body",
        [text("_source_id", "customer.customer_id")],
    ).withColumns(
        {
            "entity": F.lit("customers"),
            "_position": F.col("page_no").cast("string"),
            "payload": F.to_json(
                F.when(F.isnull("listed_time"), customer_map).otherwise(timestamped_map)
            ),
        }
    )
    return parse_payload(details_df, [time("_modified_at", _MODIFIED_FIELD)])


def _detect_sharp_drop(warehouse: Warehouse) -> DataFrame:
    """Return a warning row if the latest customer list is much shorter than the previous one.

    Customers missing from a list are treated as deleted, so a possibly truncated list needs manual
    review. The check is informational and doesn't affect any data.
    """
    customers_df = filter_by_entity(warehouse.raw("raw_billing"), "customers")
    runs_df = customers_df.groupBy("_run_id").agg(F.max("_loaded_at").alias("ran_at"))
    last_two_runs_df = runs_df.orderBy(F.desc("ran_at"), F.desc("_run_id")).limit(2)
    run_stats = F.struct("ran_at", "_run_id", "listed")
    return (
        customers_df.join(last_two_runs_df, "_run_id")
        .groupBy("entity", "ran_at", "_run_id")
        .agg(F.count_distinct("_source_id").alias("listed"))
        .groupBy("entity")
        .agg(
            F.max(run_stats).alias("newest"),
            F.min(run_stats)["listed"].alias("listed_before"),
        )
        .select("entity", "newest._run_id", "newest.listed", "listed_before")
        .filter(F.col("listed") < F.col("listed_before") * SHARP_DROP_THRESHOLD)
    )
