"""Ingest the project system: full snapshots from its legacy API and changes from its v2 API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import (
    build_json_object,
    json_text,
    parse_payload,
    time,
)
from tallyhouse.functions.text import strip, map_literal_values
from tallyhouse.ingest.pulls import PullLoad, is_due
from tallyhouse.operators.joins import lookup_join, union_by_name
from tallyhouse.results import JobResult
from tallyhouse.session import materialize
from tallyhouse.sources.api_pages import (
    REQUEST_KEY_COLUMNS,
    first_json_array,
    is_successful_response,
    is_resource_gone,
    get_latest_responses,
    extract_listed_records,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.staging.records import filter_by_entity

LEGACY_LIST_ENTITIES = ("opportunities", "projects", "quotes")
PROJECTS = "v2_projects"
PROPOSALS = "v2_project_proposals"
ORDERS = "v2_purchase_orders"
# Maps each v2 API pull to its target landing entity.
FEED_BY_ENTITY = {
    PROJECTS: PROJECTS,
    "proposal": PROPOSALS,
    "proposal_info": PROPOSALS,
    ORDERS: ORDERS,
    "purchase_order_detail": ORDERS,
}


def land_project_lists(warehouse: Warehouse, pages: DataFrame) -> JobResult:
    """Land full snapshots from the legacy API, which doesn't support incremental queries."""
    load = PullLoad(
        warehouse, "projects", pages.filter(F.col("entity").isin(*LEGACY_LIST_ENTITIES))
    )
    records_path = first_json_array("$", F.concat(F.lit("$."), "entity"), "$.items")
    load.land(extract_listed_records(load.pages(), records_path, "id", "modifiedDate"))
    return load.finish()


def land_project_costs(
    warehouse: Warehouse, pages: DataFrame, full_refresh: bool = False
) -> JobResult:
    """Land changed projects (proposals first) and changed purchase orders with their lines."""
    pages = pages.filter(F.col("entity").isin(*FEED_BY_ENTITY))
    feed = map_literal_values("entity", FEED_BY_ENTITY)
    load = PullLoad(
        warehouse, "projects", pages, feed=feed, paired=True, full_refresh=full_refresh
    )

    records_path = map_literal_values(
        "entity", {PROJECTS: "$.projects", ORDERS: "$.purchaseOrders"}
    )
    listed = extract_listed_records(
        load.pages(PROJECTS, ORDERS), records_path, "id", "modifiedDate"
    )
    changed = listed.filter(is_due(F.col("cursor"))).withColumn(
        "request_key", F.col("_source_id")
    )
    changed = materialize(changed, "changed")
    projects = filter_by_entity(changed, PROJECTS)
    orders = filter_by_entity(changed, ORDERS)
    load.land(_build_proposal_records(load, projects))
    load.land(union_by_name([projects, _build_order_records(load, orders)]))
    requested = changed.dropna(subset=["request_key"])
    return load.finish(
        lookup_join(
            requested,
            _get_resolved_records(load),
            ["feed", *REQUEST_KEY_COLUMNS],
            "left_anti",
        )
    )


def _get_resolved_records(load: PullLoad) -> DataFrame:
    """Return the listed records with no detail left to fetch, keyed by their list's `feed`.

    Only successful and not-found responses count. Any other response, such as an authorization
    error or rate limit, leaves the record due.
    """
    entity = F.col("entity")
    responses = load.pages("proposal", "proposal_info", "purchase_order_detail")
    feed = (
        F.when(entity == "purchase_order_detail", ORDERS)
        .otherwise(PROJECTS)
        .alias("feed")
    )
    is_final = (entity == "purchase_order_detail") | (
        (entity == "proposal") & is_resource_gone()
    )
    return (
        responses.filter(is_successful_response() | is_resource_gone())
        .groupBy(feed, *REQUEST_KEY_COLUMNS)
        .agg(
            (F.bool_or(is_final) | (F.min(entity) != F.max(entity))).alias(
                "has_every_part"
            )
        )
        .filter("has_every_part")
    )


def _get_detail_responses(load: PullLoad, entity: str, *columns: str) -> DataFrame:
    """Return the latest successful response per ID, with its body in a column named after `entity`."""
    responses = get_latest_responses(
        load.pages(entity).filter(is_successful_response())
    )
    return responses.select(
        *REQUEST_KEY_COLUMNS, strip("response_body").alias(entity), *columns
    )


def _build_proposal_records(load: PullLoad, projects: DataFrame) -> DataFrame:
    """Wrap each proposal with its project's ID and modified date, which the response omits."""
    metadata_columns = ("_batch", "_loaded_at")
    project_fields = [
        json_text("project_id", "id"),
        json_text("modified", "modifiedDate"),
    ]
    projects = parse_payload(projects.drop(*metadata_columns), project_fields)
    proposals = lookup_join(
        projects,
        _get_detail_responses(load, "proposal", *metadata_columns),
        REQUEST_KEY_COLUMNS,
        "inner",
    )
    payload = build_json_object(
        project_id="project_id",
        project_modified_date="modified",
        proposal="proposal",
        proposal_info="proposal_info",
    )
    enriched = lookup_join(
        proposals, _get_detail_responses(load, "proposal_info"), REQUEST_KEY_COLUMNS
    )
    # A separate position lets the complete record land too if `proposal_info` is fetched later.
    position = F.concat_ws(":", "_position", F.when(F.isnull("proposal_info"), "bare"))
    return enriched.withColumns(
        {"entity": F.lit(PROPOSALS), "payload": payload, "_position": position}
    )


def _build_order_records(load: PullLoad, orders: DataFrame) -> DataFrame:
    """Use each order's detail response as its payload, since the list only has order headers."""
    order_details = lookup_join(
        orders,
        _get_detail_responses(load, "purchase_order_detail"),
        REQUEST_KEY_COLUMNS,
        "inner",
    )
    records = order_details.withColumn("payload", F.col("purchase_order_detail")).drop(
        "_modified_at"
    )
    return parse_payload(records, [time("_modified_at", "modifiedDate")])
